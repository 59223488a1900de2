import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tastemill.llm import bins, queries
from tastemill.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tastemill.llm.vocabularies import vocabulary_path
from tastemill.llm.word_tokenizer import WordTokenizer
from tastemill.operators.frames import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_texts,
    add_conflicting_columns,
)
from tests.support import rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_max_pairs(lengths, capacity):
    if len(lengths) < 2:
        return 0
    first, *rest = lengths
    candidate_indices = [
        i for i, length in enumerate(rest) if first + length <= capacity
    ]
    pair_counts = (
        1 + count_max_pairs(rest[:i] + rest[i + 1 :], capacity)
        for i in candidate_indices
    )
    return max([count_max_pairs(rest, capacity), *pair_counts])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(11, 30), max_size=8), st.lists(st.integers(1, 10), max_size=20)
)
def test_packing_maximises_large_item_pairs(large, small):
    bin_ids, offsets = bins.pack(large + small, 30)
    count_gapless_sequences(zip(bin_ids, offsets, large + small), 30)
    assert list(Counter(bin_ids[: len(large)]).values()).count(2) == count_max_pairs(
        large, 30
    )


def test_small_item_uses_best_fit_bin():
    assert bins.pack([20, 25, 27, 4], 30) == ([2, 1, 0, 1], [0, 0, 0, 25])


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    path = vocabulary_path(name)
    fragments = [
        *"  \n\t\x0b'sTΣİ1.!é🌡\u0301\u00a0\u2028\x1c\x85\x00",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    texts += [
        f"a{chr(codepoint)} {chr(codepoint)}É{chr(codepoint)}"
        for codepoint in range(0x250)
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    tokenizer = WordTokenizer(Path(path).read_bytes())
    assert tokenizer._by_word == (name == queries.WORD_TOKENIZER)
    for offset in (0, 1_000):
        actual = tokenizer.encode(pa.array(texts)[offset:]).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected[
            offset:
        ]


def test_query_splits_only_long_documents_and_packs_near_optimally(
    spark, sample, plain_ids
):
    result_df = queries.packed_documents(spark, sample)
    expected = []
    for doc_id, ids in sorted(
        (doc_id, plain_ids(text)) for doc_id, text in read_texts(sample).items()
    ):
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(ids[start:][:4096]),
                    zlib.crc32(ids[start:][:4096]),
                )
            )
    assert rows(result_df.drop("sequence_id", "offset")) == expected
    n_sequences = count_gapless_sequences(
        rows(result_df.select("sequence_id", "offset", "length")), 4096
    )
    assert n_sequences <= math.ceil(sum(row[3] for row in expected) / 4096) + 1


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_sequences_preserve_all_tokens_of_edge_case_documents(
    request, session, plain_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "one",
        "a " * 31,
        "a " * 32,
        generate_random_text(random.Random(1), 20_000),
    ]
    doc_ids = [None, None, *range(len(EDGE_CASE_TEXTS) - 2), 50, 50, 60, 61, 62]
    docs_df = add_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), texts, doc_ids),
        "length piece ids rank offset",
    )
    pieces_df = tokenize_and_split(
        docs_df, vocabulary_path(queries.WORD_TOKENIZER), end_id=1, capacity=32
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "rank batch offset"),
        capacity=32,
        batch_pieces=500,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    placements = packed_df.collect()
    actual = [
        (row.doc_id, row.start, *sequences[row.sequence_id][row.offset :][: row.length])
        for row in placements
    ]
    tokenized_docs = zip(doc_ids, map(plain_ids, texts))
    expected = [
        (doc_id, start, *tokens[start : start + 32])
        for doc_id, tokens in tokenized_docs
        for start in range(0, len(tokens), 32)
    ]
    assert Counter(actual) == Counter(expected)
    assert rows(pack_pieces(pieces_df.limit(0))) == []


def test_batched_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = sorted(
        np.random.default_rng(0)
        .lognormal(6.5, 1, 6_000)
        .clip(1, 4096)
        .astype(int)
        .tolist()
    )
    pieces_df = literal_rows(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    original_rows, repartitioned_rows = (
        rows(pack_pieces(df, batch_pieces=1_000))
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert original_rows == repartitioned_rows
    assert (
        count_gapless_sequences([(*row[3:], row[2]) for row in original_rows], 4096)
        <= sum(lengths) / 4096 + 6
    )


def test_raises_when_piece_exceeds_sequence_capacity(spark):
    with pytest.raises(PySparkException, match="between 1 and 8"):
        pack_pieces(literal_rows(spark, [(1, 0, 9)], PIECES_SCHEMA), capacity=8)
