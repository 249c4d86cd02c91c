"""Byte-level BPE tokenization of a corpus, using one global shuffle of its distinct words.

1. Each block of documents is split into pre-tokens (words) and dictionary-encoded. The block's
   *layout* maps each position to one of its distinct words, which are hash-partitioned into
   buckets. Even a word that makes up a third of the corpus produces only one entry per block.
2. All entries for a word are shuffled to one task, which encodes the word once and emits its
   token ids for each entry.
3. The encoded words are joined back to their block, and the layout restores document order.
   Layouts are already stored by block, so only the encoded words are shuffled.

Positions, words and ids are serialized as compressed arrays. One row per element would take many
times the size of the corpus.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.merges import merge_pairs
from playtally.llm.pre_tokens import PreTokenizer
from playtally.llm.tables import doc_id, get_shuffle_partitions, stored_by, text_bytes
from playtally.llm.tasks import (
    slice_batches,
    lengths_to_offsets,
    release_memory,
    ship_package,
    slice_by_size,
)
from playtally.llm.terms import make_span_hasher

# The standard pre-tokenization pattern for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Per-task LRU cache size. With too few shuffle partitions, rare words are evicted and re-encoded.
_WORD_CACHE_SIZE = 1 << 19

_WORD_LIST_COLUMNS = ("block", "bucket", "lengths", "values")
_LAYOUT_COLUMNS = ("block", "doc_ids", "word_counts", "word_at", "bucket_of")
_SPLIT_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "lengths": pa.binary(),
        "values": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": pa.binary(),
        "word_at": pa.binary(),
        "bucket_of": pa.binary(),
    }
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a rank file with one Base64-encoded token and its id per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including null or duplicate doc ids.

    Each match of ``pattern`` is encoded separately, as in ``tiktoken``, and special-token strings
    are treated as ordinary text. Empty text produces no ids.

    Args:
        ranks: The vocabulary, which must contain all 256 single-byte tokens.
        pattern: A regular expression without capturing groups.
        block_bytes: Approximate amount of text per block. Does not affect the token ids.
    """
    splitter = PreTokenizer(pattern)
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the vocabulary must have a token for every byte")
    spark = docs.sparkSession
    buckets = get_shuffle_partitions(docs)
    ship_package(spark)
    split = partial(
        _split_batches, splitter=splitter, block_bytes=block_bytes, buckets=buckets
    )
    texts = docs.select(doc_id(), text_bytes())
    blocks = stored_by(
        texts.mapInArrow(split, from_arrow_schema(_SPLIT_SCHEMA)), "block"
    )
    words = blocks.where(col("bucket").isNotNull()).select(*_WORD_LIST_COLUMNS)
    layouts = blocks.where(col("bucket").isNull()).select(*_LAYOUT_COLUMNS)
    encode_words = partial(_encode_words, ranks=spark.sparkContext.broadcast(ranks))
    encoded_words = words.repartitionById(buckets, "bucket").mapInArrow(
        encode_words, words.schema
    )
    cogrouped = layouts.groupBy("block").cogroup(encoded_words.groupBy("block"))
    return cogrouped.applyInArrow(_reassemble_documents, "doc_id long, ids array<int>")


def build_token_table(ranks: dict[bytes, int]) -> pa.RecordBatch:
    """Convert the vocabulary to a lookup table with ``id`` and ``bytes`` columns."""
    ids = pa.array(ranks.values(), pa.int32())
    tokens = pa.array(ranks.keys(), pa.binary())
    return pa.record_batch({"id": ids, "bytes": tokens})


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the concatenated bytes of those tokens.

    A null or empty array decodes to empty bytes. One with a null or unknown id decodes to null.

    The token table is bounded by the vocabulary size, so it is broadcast and each task looks up
    its ids in batches. The ids are never shuffled or exploded into rows.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    token_table = spark.sparkContext.broadcast(build_token_table(ranks))

    def decode_batch(ids: pa.Array) -> pa.Array:
        tokens = token_table.value["bytes"].take(
            pc.index_in(ids.flatten(), token_table.value["id"])
        )
        tokens_by_row = pa.ListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths()), tokens
        )
        return pc.binary_join(tokens_by_row, b"")

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        sizes = 16 * ids.value_lengths().to_numpy().astype(np.int64)
        return pa.concat_arrays(
            [decode_batch(ids[rows]) for rows in slice_by_size(sizes)]
        )

    ids = coalesce(col("ids").cast("array<int>"), F.array())
    return encoded.withColumn("decoded", decode_udf(ids)).drop("ids")


def _compress_ints(values: Iterable[int] | np.ndarray) -> bytes:
    """Split 32-bit integers into byte planes and compress them with Zstandard."""
    planes = np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return planes.T.ravel().view("<i4")


def _split_batches(
    batches: Iterator[pa.RecordBatch],
    splitter: PreTokenizer,
    block_bytes: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, parts in enumerate(
        _iter_blocks(batches, block_bytes), start=first_block_id
    ):
        rows = [
            {"block": block_id, **row} for row in _split_block(parts, splitter, buckets)
        ]
        release_memory()
        yield pa.RecordBatch.from_pylist(rows, _SPLIT_SCHEMA)


def _split_block(
    parts: list[pa.RecordBatch], splitter: PreTokenizer, buckets: int
) -> list[dict]:
    """Return the block's layout row, followed by one row of distinct words per bucket."""
    counts, words = zip(*(splitter.split(part["text"]) for part in parts))
    distinct_words, word_indices = _dictionary_encode_by_frequency(
        chain.from_iterable(words)
    )
    offsets, data = _get_buffers(distinct_words)
    word_buckets = (
        make_span_hasher(data)(offsets[:-1], offsets[1:]) >> np.uint64(33)
    ) % buckets
    layout = {
        "doc_ids": [doc for part in parts for doc in part["doc_id"].to_pylist()],
        "word_counts": _compress_ints(np.concatenate(counts)),
        "word_at": _compress_ints(word_indices),
        "bucket_of": _compress_ints(word_buckets),
    }
    return [layout, *_iter_word_lists(distinct_words, word_buckets)]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    parts, size = [], 0
    for part in slice_batches(batches):
        if parts and size + part.nbytes > 1.25 * block_bytes:
            yield parts
            parts, size = [], 0
        parts.append(part)
        size += part.nbytes
    if parts:
        yield parts


def _dictionary_encode_by_frequency(
    chunks: Iterable[pa.Array],
) -> tuple[pa.Array, np.ndarray]:
    """Return the word dictionary and indices, most frequent word first for better compression."""
    words = pa.concat_arrays(list(chunks)).dictionary_encode()
    indices = words.indices.to_numpy()
    order = np.argsort(-np.bincount(indices), kind="stable")
    return words.dictionary.take(order), np.argsort(order).astype(np.int32)[indices]


def _get_buffers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a newly allocated (unsliced) array of words."""
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
    return offsets, np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])


def _iter_word_lists(words: pa.Array, word_buckets: np.ndarray) -> Iterator[dict]:
    offsets, data = _get_buffers(words.take(np.argsort(word_buckets, kind="stable")))
    buckets, sizes = np.unique(word_buckets, return_counts=True)
    for bucket, start, size in zip(buckets.tolist(), lengths_to_offsets(sizes), sizes):
        bounds = offsets[start : start + size + 1]
        values = zstandard.compress(data[bounds[0] : bounds[-1]].tobytes())
        yield {
            "bucket": bucket,
            "lengths": _compress_ints(np.diff(bounds)),
            "values": values,
        }


def _encode_words(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast[dict[bytes, int]]
) -> Iterator[pa.RecordBatch]:
    """Encode each list of words into a list of token ids."""
    token_to_id = ranks.value

    @lru_cache(maxsize=_WORD_CACHE_SIZE)
    def encode_word(word: bytes) -> bytes:
        tokens = (
            [word]
            if word in token_to_id
            else merge_pairs(word, lambda a, b: token_to_id.get(a + b))
        )
        return array("i", [token_to_id[token] for token in tokens]).tobytes()

    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            data = zstandard.decompress(row["values"])
            bounds = pairwise(
                lengths_to_offsets(_decompress_ints(row["lengths"])).tolist()
            )
            ids = [encode_word(data[start:stop]) for start, stop in bounds]
            row["lengths"] = _compress_ints(
                [len(packed_ids) // 4 for packed_ids in ids]
            )
            row["values"] = _compress_ints(np.frombuffer(b"".join(ids), np.int32))
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _reassemble_documents(layouts: pa.Table, answers: pa.Table) -> pa.Table:
    (layout,), rows = layouts.to_pylist(), answers.sort_by("bucket").to_pylist()
    lengths, values = (
        np.concatenate(
            [np.zeros(0, np.int32), *(_decompress_ints(row[name]) for row in rows)]
        )
        for name in ("lengths", "values")
    )
    by_bucket = pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
    by_word = by_bucket.take(
        np.argsort(np.argsort(_decompress_ints(layout["bucket_of"]), kind="stable"))
    )
    by_position = by_word.take(_decompress_ints(layout["word_at"]))
    doc_offsets = by_position.offsets.take(
        lengths_to_offsets(_decompress_ints(layout["word_counts"]))
    )
    ids = pa.ListArray.from_arrays(doc_offsets, by_position.values)
    release_memory()
    return pa.table({"doc_id": pa.array(layout["doc_ids"], pa.int64()), "ids": ids})
