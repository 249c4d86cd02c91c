"""Test token counting, byte-level BPE and chunking against the reference tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from playtally.llm import byte_bpe, queries, transducers
from playtally.llm.pieces import tokenize_into_pieces
from playtally.llm.pre_tokens import PreTokenizer
from playtally.llm.tasks import SLICE_BYTES
from playtally.llm.token_counts import count_tokens
from playtally.session import overridden
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    get_vocabulary_path,
)

BYTE_BPE_PATH = get_vocabulary_path("byte_bpe_50k.json")
WORD_BPE_PATH = get_vocabulary_path("word_bpe_49k.json")
FRAGMENTS = [
    *"'''   stdmrvelx7!\n\t\xa0é汉\x1c",
    "ll",
    "re",
    "the",
    "aaaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTE_BPE_PATH)


@pytest.fixture(scope="module")
def counter(library):
    return transducers.TokenCounter(library.to_str())


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def very_long():
    return [(1, (generate_text(random.Random(5), 999) + ".\n") * 800), (2, "short")]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_token_counts(tokenizer, rows):
    return [
        (doc_id, len((text or "").encode()), len(encode_token_ids(tokenizer, text)))
        for doc_id, text in rows
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_transducer_counts_match_reference_tokenizer(library, counter, texts):
    counts = counter.count([text.encode() for text in texts])
    assert counts.tolist() == [len(encode_token_ids(library, text)) for text in texts]


def test_transition_cache_eviction_preserves_counts(library, counter, monkeypatch):
    monkeypatch.setattr(transducers, "_MAX_TRANSITIONS", 7)
    text = generate_text(random.Random(6), 500)
    assert counter.count([text.encode()]).tolist() == [
        len(encode_token_ids(library, text))
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_docs_df(spark, []), WORD_BPE_PATH)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 200, 1 << 16])
def test_counts_are_independent_of_chunk_size(spark, library, chunk_bytes):
    counts = count_tokens(
        create_docs_df(spark, make_edge_case_rows()), BYTE_BPE_PATH, chunk_bytes
    )
    assert_rows_equal(counts, expected_token_counts(library, make_edge_case_rows()))


def test_long_text_is_counted_without_truncation(spark, library, very_long):
    assert_rows_equal(
        count_tokens(create_docs_df(spark, very_long), BYTE_BPE_PATH),
        expected_token_counts(library, very_long),
    )


def test_invalid_bytes_count_as_replacement_characters(spark, library):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").alias("text")
    )
    assert_rows_equal(
        count_tokens(docs, BYTE_BPE_PATH),
        expected_token_counts(library, [(0, "a\ufffdb")]),
    )


def test_sample_token_counts(spark, sample_dir, library):
    counts = expected_token_counts(
        library, read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 512) for row in counts],
    )


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, encoding, block_bytes):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        encoded = byte_bpe.encode(
            create_docs_df(spark, make_edge_case_rows()), ranks, block_bytes=block_bytes
        )
        assert_rows_equal(
            encoded, [(doc_id, encoding.encode_ordinary(text)) for doc_id, text in rows]
        )
        assert_rows_equal(
            byte_bpe.decode(encoded, ranks),
            [(doc_id, text.encode()) for doc_id, text in rows],
        )


def test_long_text_is_encoded_without_truncation(spark, ranks, encoding, very_long):
    encoded = byte_bpe.encode(create_docs_df(spark, very_long), ranks)
    assert_rows_equal(
        encoded,
        [(doc_id, encoding.encode_ordinary(text)) for doc_id, text in very_long],
    )
    assert_rows_equal(
        byte_bpe.decode(encoded, ranks),
        [(doc_id, text.encode()) for doc_id, text in very_long],
    )


@pytest.mark.parametrize("padding", [0, SLICE_BYTES // 4])
def test_pre_tokenization_matches_tiktoken_for_new_unicode_characters(
    spark, ranks, encoding, padding
):
    unicode_text = "word " * padding + "\u0558's a\ua7ce't 1\U00011de0're \U000323b0'll"
    rows = [(1, unicode_text), (2, "it's plain"), (3, "")]
    encoded = byte_bpe.encode(create_docs_df(spark, rows), ranks)
    assert_rows_equal(
        encoded, [(doc_id, encoding.encode_ordinary(text)) for doc_id, text in rows]
    )


def test_pre_tokenization_matches_tiktoken_across_code_points():
    # These merges apply only within a word, so the token IDs reveal each character's class.
    merged = [b"'s", *(bytes([byte]) + b"7" for byte in range(128, 192))]
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), *merged])
    }
    reference_encoding, presplit_encoding = (
        tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (byte_bpe.SPLIT_PATTERN, r"[^\x00]+")
    )
    code_points = [*range(128, 0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(p)}'s {chr(p)}7 " for p in batch)
        for batch in batched(code_points, 4096)
    ]
    _, chunks = PreTokenizer(byte_bpe.SPLIT_PATTERN).split(pa.array(texts, pa.binary()))
    words = b"\0".join(pa.concat_arrays(chunks).to_pylist()).decode()
    expected = np.concatenate(
        [reference_encoding.encode_ordinary(text) for text in texts]
    )
    assert np.array_equal(presplit_encoding.encode_ordinary(words), expected)


def test_encodes_block_of_empty_and_null_texts(spark, ranks):
    assert_rows_equal(
        byte_bpe.encode(create_docs_df(spark, [(1, ""), (2, None)]), ranks),
        [(1, []), (2, [])],
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    known_id = ranks[b"a"]
    rows = [
        (1, [known_id, known_id]),
        (2, None),
        (3, []),
        (4, [known_id, 99_999]),
        (None, [None]),
    ]
    decoded = byte_bpe.decode(
        spark.createDataFrame(rows, "row int, ids array<int>"), ranks
    )
    assert_rows_equal(
        decoded, [(1, b"aa"), (2, b""), (3, b""), (4, None), (None, None)]
    )


def test_sample_round_trip(spark, sample_dir, encoding):
    def compute_count_and_digests(text):
        ids = encoding.encode_ordinary(text)
        serialized_ids = ",".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in (serialized_ids, text)
        )

    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *compute_count_and_digests(text)) for doc_id, text in rows]
    assert_rows_equal(queries.encoding_round_trip(spark, sample_dir), expected)


def expected_token_chunks(path, rows, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(tokenizer, text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@pytest.mark.parametrize(
    ("path", "by_word"), [(WORD_BPE_PATH, True), (BYTE_BPE_PATH, False)]
)
def test_chunk_token_ids_match_reference_tokenizer(spark, path, by_word):
    pieces = tokenize_into_pieces(
        create_docs_df(spark, make_edge_case_rows()), path, 16, 0, by_word
    )
    assert_rows_equal(
        pieces, list(expected_token_chunks(path, make_edge_case_rows(), 16))
    )


def test_long_text_is_chunked_without_truncation(spark, very_long):
    pieces = tokenize_into_pieces(
        create_docs_df(spark, very_long), WORD_BPE_PATH, 2048, 0, by_word=True
    )
    assert_rows_equal(
        pieces, list(expected_token_chunks(WORD_BPE_PATH, very_long, 2048))
    )


def test_empty_input_returns_no_rows(spark, ranks):
    docs = create_docs_df(spark, [])
    assert_rows_equal(count_tokens(docs, BYTE_BPE_PATH), [])
    assert_rows_equal(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks), [])
    assert_rows_equal(
        tokenize_into_pieces(docs, WORD_BPE_PATH, 16, 0, by_word=True), []
    )
