"""Tests for byte-level BPE and for counting tokens in flat binary files."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoding, Codec, split_safely
from tastemill.llm.token_files import TokenFormat, count_tokens, write_token_files
from tastemill.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_texts,
    add_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def rank_file():
    return Path(vocabulary_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def plain_encoder(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def eager_splitter(rank_file):
    return Codec(rank_file.read_bytes(), chunk_chars=2)


@settings(max_examples=1_500, deadline=None, derandomize=True, database=None)
@given(st.text("  \n\r\t''stlre19.!é🌡語。\u00a0\u2028\x1c\x85\u0301"))
def test_chunking_preserves_token_ids(plain_encoder, eager_splitter, text):
    ids = eager_splitter.encode(text)
    assert ids.tolist() == plain_encoder(text)
    assert eager_splitter.decode(ids) == text.encode()


def test_long_texts_are_split_into_bounded_chunks_even_without_spaces():
    for text in ("some words " * 9_000, "日本語。" * 9_000):
        chunks = list(split_safely(text, 1_000))
        assert "".join(chunks) == text
        assert max(map(len, chunks)) < 1_010


def test_decode_returns_raw_bytes_for_partial_characters(eager_splitter):
    ids = eager_splitter.encode("🌡")
    assert len(ids) > 1
    assert (
        b"".join(eager_splitter.decode(ids[i : i + 1]) for i in range(len(ids)))
        == "🌡".encode()
    )


def test_round_trip_query_matches_tiktoken(spark, sample, plain_encoder):
    def build_expected_row(doc_id, text):
        ids = np.array(plain_encoder(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = rows(queries.byte_bpe_round_trip(spark, sample))
    assert actual == sorted(
        build_expected_row(*row) for row in read_texts(sample).items()
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_round_trip_preserves_edge_case_texts(spark, rank_file, id_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|>",
        " " * 1_100_000 + "x",
        "ab" * 200_000,
        generate_random_text(random.Random(0), 50_000),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, texts), "ids")
    bpe = BytePairEncoding(spark, str(rank_file), id_bytes)
    decoded_df = docs_df.select("doc_id", bpe.decode(bpe.encode("text")))
    assert rows(decoded_df) == [
        (doc_id, (text or "").encode()) for doc_id, text in enumerate(texts)
    ]
    assert rows(decoded_df.filter("doc_id < 0")) == []


@pytest.mark.parametrize(
    ("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 64), (4, 10**6)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, id_bytes, block_tokens
):
    # Adjacent IDs 0x0100 and 0x0002 contain the separator's bytes, but not aligned to a token boundary.
    separator, filler = 0x0201, [0x0100, 0x0002]
    files = {
        "a b%20.bin": ([3, 0, 0, 200, 6, 7, 13], 0),
        "open": ([0, 5], 90),
        "unbroken": ([], 9),
        "empty": ([], 0),
    }
    expected = []
    for name, (doc_lengths, tail_length) in files.items():
        tokens = []
        for doc_index, length in enumerate(
            [*doc_lengths, tail_length] if tail_length else doc_lengths
        ):
            expected.append(
                (name, doc_index, len(tokens), length, doc_index < len(doc_lengths))
            )
            tokens += (filler * length)[:length] + [separator] * (
                doc_index < len(doc_lengths)
            )
        (tmp_path / name).write_bytes(
            np.array(tokens, f"<u{id_bytes}").tobytes() + b"\x01" * bool(tail_length)
        )
    actual = rows(
        count_tokens(
            spark, str(tmp_path), TokenFormat(separator, id_bytes), block_tokens
        )
    )
    assert [(Path(file).name, *rest) for file, *rest in actual] == sorted(expected)


def test_written_token_files_preserve_per_document_counts(
    spark, rank_file, plain_encoder, tmp_path
):
    rng = random.Random(1)
    bpe = BytePairEncoding(spark, str(rank_file), id_bytes=2)
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        *(generate_random_text(rng, rng.randrange(300)) for _ in range(50)),
    ]
    token_format = TokenFormat(bpe.n_ids)
    docs_df = create_documents_df(spark, texts)
    for name, df, expected_texts in (
        ("all", docs_df, texts),
        ("none", docs_df.limit(0), []),
    ):
        write_token_files(df, bpe.encode("text"), str(tmp_path / name), token_format)
        actual = rows(
            count_tokens(spark, str(tmp_path / name), token_format, block_tokens=500)
        )
        assert [row[3] for row in actual] == [
            len(plain_encoder(text or "")) for text in expected_texts
        ]
