"""Helpers for processing text in Python workers in size-limited batches."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from playtally.session import new_work_dir
from playtally.sources import files

SLICE_BYTES = 1 << 22
# A UTF-8 word boundary that is safe for every word splitter: before a space or newline, and after
# a one-, two- or three-byte character from a range that contains no whitespace.
WORD_END = re.compile(
    rb"(?=[ \n])(?:(?<=[!-~])|(?<=[\xc3-\xdf].)|(?<=[\xe0\xe4-\xef]..)|(?<=\xe3.[^\x80]))"
)

_ARCHIVE = "playtally-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once, as a zip in the shared work directory."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_work_dir(spark)}/{_ARCHIVE}"
    files.write_new_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def release_memory() -> None:
    """Release freed Arrow and NumPy buffers to the OS, since an idle worker would retain them."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(
    sizes: np.ndarray | pa.Array, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices whose ``sizes`` total at most ``limit``. An oversized row gets its own."""
    offsets = lengths_to_offsets(np.asarray(sizes) + 1)
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop
    release_memory()


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` by the byte size of their ``text`` column using :func:`slice_by_size`."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(pc.binary_length(batch["text"]), limit)
        )


def iter_text_chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Yield a slice's texts as one chunk, or split a single long text at word boundaries."""
    if len(texts) != 1:
        yield texts
        return
    text, start = texts[0], 0
    while boundary := WORD_END.search(text, start + SLICE_BYTES):
        yield [text[start : boundary.start()]]
        start = boundary.start()
    yield [text[start:]]


def make_text_udf(
    spark: SparkSession,
    compute: Callable[[list[bytes]], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES // 8,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``compute`` to a binary column one slice at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        row_slices = slice_by_size(pc.binary_length(texts), slice_bytes)
        return pa.concat_arrays(
            [compute(texts[rows].to_pylist()) for rows in row_slices]
        )

    ship_package(spark)
    return arrow_udf(process_batch, result_type)
