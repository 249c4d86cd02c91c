"""Tokenization of documents into pieces that each fit in one training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playtally.llm.tables import doc_id, text_bytes
from playtally.llm.tasks import (
    slice_batches,
    lengths_to_offsets,
    release_memory,
    ship_package,
    iter_text_chunks,
)

# Each worker caches token ids by word until its cache reaches this size. Nothing is evicted.
_MEMORY_BYTES = 16 << 20
_SLICE_BYTES = 1 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    An empty text yields one piece containing only ``eos_id``. Rows with a null or duplicate id are
    processed like any other.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file, read on the driver.
        by_word: Tokenize each distinct whitespace-separated word only once. This is many times
            faster, and gives the same ids if the tokenizer splits on whitespace and discards it.

    Returns:
        ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its
        ``length``, and its token ``ids`` as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        encode = encoder.by_word if by_word else encoder.whole
        for batch in slice_batches(batches, _SLICE_BYTES):
            rows = []
            for doc, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())
            ):
                ids = np.append(ids, np.uint32(eos_id)).astype("<u4", copy=False)
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity]
                    rows.append((doc, piece_index, start, len(piece), piece.tobytes()))
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), text_bytes()).mapInArrow(tokenize_batches, schema)


class _Encoder:
    """A tokenizer wrapper that caches token ids by word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def whole(self, texts: list[bytes]) -> list[np.ndarray]:
        encoded = (
            self._tokenizer.encode(t.decode(), add_special_tokens=False) for t in texts
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encoded]

    def by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        chunks_by_text = zip(*map(self._stretch_by_word, iter_text_chunks(texts)))
        return [np.concatenate(chunks) for chunks in chunks_by_text]

    def _stretch_by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        release_memory()
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.take(word_lists.offsets)
        return [ids[start:stop] for start, stop in pairwise(offsets.to_pylist())]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._words, distinct_words)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct_words)), cache_hits)
        new_words = distinct_words.take(cache_misses)
        new_ids = self._tokenized(new_words.to_pylist())
        ids = pa.concat_arrays([self._ids.filter(indices.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < _MEMORY_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _tokenized(self, words: list[str]) -> pa.Array:
        ids, counts = [], []
        for batch in batched(words, 1024):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), np.array(ids, np.uint32)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
