"""Exact token counts from a tokenizer compiled into transducers, without materializing tokens.

Long texts are split into chunks at arbitrary byte offsets, and separate tasks compute each chunk's
state map. From a chunk's first word end onwards, the transducers no longer depend on the entry
state. The map is therefore compact: a *head* that must still be run from the entry state, the
number of tokens emitted after it, and a *tail* that determines the exit state. A prefix scan over
the text then pairs each exit state with the following head, spanning chunks that have no word end.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
)

from playtally.llm.tables import doc_id, row_key, materialize, text_bytes
from playtally.llm.tasks import SLICE_BYTES, WORD_END, make_text_udf
from playtally.llm.transducers import TokenCounter, compiled

_LAST_WORD_END = regex.compile(WORD_END.pattern, regex.REVERSE)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 1 << 16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, including null or duplicate ids.

    Counts match the ``tokenizers`` library without added special tokens. A special token's string
    inside a text counts as one token, and an empty text has zero tokens.

    Args:
        tokenizer_path: Path to a byte-level BPE tokenizer JSON file, read on the driver.
        chunk_bytes: Longer texts are distributed across tasks in chunks of this size. It does not
            affect the counts, and shorter texts are not shuffled.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    compiled(tokenizer_json)
    definition = spark.sparkContext.broadcast(tokenizer_json)
    # The merger processes each distinct word once per slice, so large slices are more efficient.
    count_udf = make_text_udf(
        spark,
        lambda texts: pa.array(compiled(definition.value).count(texts)),
        "long",
        SLICE_BYTES,
    )
    state_map_udf = make_text_udf(
        spark,
        lambda chunks: _compute_state_maps(compiled(definition.value), chunks),
        "head binary, emitted long, tail binary",
    )
    texts = docs.select(doc_id(), row_key(), text_bytes())
    texts = texts.withColumn("n_bytes", length("text").cast("long"))
    is_long = col("n_bytes") > chunk_bytes
    chunks = _split_into_chunks(texts.filter(is_long), chunk_bytes)
    state_maps = materialize(
        chunks.withColumn("map", state_map_udf("chunk")).drop("chunk")
    )
    unsplit = texts.filter(~is_long).select(
        "doc_id", "n_bytes", count_udf("text").alias("n_tokens")
    )
    return unsplit.unionByName(_composed(state_maps, count_udf))


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk, collapsing duplicate input rows into a ``copies`` count."""
    starts = sequence(lit(1), col("n_bytes").cast("int"), lit(chunk_bytes))
    return (
        texts.withColumn("start", explode(starts))
        .withColumn("chunk", substring("text", col("start"), chunk_bytes))
        .groupBy("row_key", "doc_id", "n_bytes", "start", "chunk")
        .agg(count("*").alias("copies"))
    )


def _compute_state_maps(counter: TokenCounter, chunks: list[bytes]) -> pa.Array:
    """Return each chunk's head, token count and tail. A chunk with no word end has only a head."""
    parts = []
    for chunk in chunks:
        if first_word_end := WORD_END.search(chunk):
            start = first_word_end.start()
            stop = _LAST_WORD_END.search(chunk).start()
            parts.append((chunk[:start], chunk[start:stop], chunk[stop:]))
        else:
            parts.append((chunk, b"", None))
    heads, bodies, tails = map(list, zip(*parts))
    fields = [
        pa.array(heads, pa.binary()),
        counter.count(bodies),
        pa.array(tails, pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["head", "emitted", "tail"])


def _composed(
    state_maps: DataFrame, count_udf: Callable[[Column], Column]
) -> DataFrame:
    """Combine chunk state maps into per-document token counts.

    A ``seam`` is a chunk's tail concatenated with the following heads up to the next word end.
    """
    doc_keys = ["row_key", "doc_id", "n_bytes", "copies"]
    doc_window = Window.partitionBy("row_key").orderBy("start")
    preceding_chunks = doc_window.rowsBetween(Window.unboundedPreceding, -1)

    def make_segment(seam_id: Column, text_col: str, emitted: Column) -> Column:
        return struct(
            seam_id.alias("seam"), col(text_col).alias("text"), emitted.alias("emitted")
        )

    head = make_segment(col("tails_before"), "map.head", col("map.emitted"))
    tail = make_segment(col("tails_before") + 1, "map.tail", lit(0).cast("long"))
    sorted_segments = sort_array(collect_list(struct("start", "text")))["text"]
    seams = (
        state_maps.withColumn("tails_before", count("map.tail").over(preceding_chunks))
        .select(*doc_keys, "start", inline(array(head, tail)))
        .groupBy(*doc_keys, "seam")
        .agg(
            F.sum("emitted").alias("emitted"),
            array_join(sorted_segments.cast("array<string>"), "")
            .cast("binary")
            .alias("text"),
        )
    )
    return (
        seams.withColumn("emitted", col("emitted") + count_udf("text"))
        .groupBy(*doc_keys)
        .agg(F.sum("emitted").alias("n_tokens"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "n_bytes", "n_tokens")
    )
