"""Tests for the corpus pipeline. All personal data is synthetic."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from tastemill.llm.queries import WORD_TOKENIZER
from tastemill.llm.vocabularies import vocabulary_path
from tastemill.operators.frames import literal_rows
from tastemill.sources.scratch import materialize
from tests.llm.corpus import (
    apply_random_edits,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    clean_text, original_text, pii_prefix = (
        generate_random_text(rng, 120) for _ in range(3)
    )
    texts = [
        None,
        "",
        "spam " * 99,
        clean_text,
        original_text,
        apply_random_edits(rng, original_text, 1),
        original_text,
        f"{pii_prefix} kim@example.com",
    ]
    records = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs_df = add_conflicting_columns(
        literal_rows(spark, records + records[3:4], DOCUMENTS_SCHEMA),
        "kept count length pii_spans",
    )

    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in rows(docs_df.select("doc_id"))
        ]
    assert doc_ids_by_stage == {
        "quality": [3, 3, 4, 5, 6, 7],
        "near_duplicates": [3, 4, 7],
        "personal_data": [3, 4, 7],
    }
    expected_texts = {3: clean_text, 4: original_text, 7: f"{pii_prefix} [EMAIL]"}
    assert rows(docs_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]

    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    expected_lengths = [
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False)) + 1)
        for doc_id, text in expected_texts.items()
    ]
    assert (
        rows(corpus_pipeline.pack(spark, docs_df, "").select("doc_id", "length"))
        == expected_lengths
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    literal_rows(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
