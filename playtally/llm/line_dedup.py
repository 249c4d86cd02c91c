"""Deduplication of repeated runs of lines, using a suffix array over line ids.

Lines are split on line feeds and matched exactly, by a 96-bit hash and their length. Blank lines
neither count towards a run nor interrupt it, and are never removed. A unique line cannot be part of
a repeat, so only the segments between unique lines are indexed in the suffix array.

All suffixes that start with the same run fall in one longest common prefix (LCP) interval. The
first occurrence in each interval, ordered by id and then by line, is kept and the rest are removed.
This is done for the shortest qualifying run starting at each line and the shortest ending at each
line. Together these cover every maximal repeated run from its first line to its last. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playtally.llm.suffixes import POSITION_KEY, build_suffix_array
from playtally.llm.tables import (
    doc_id,
    row_key,
    get_shuffle_partitions,
    materialize,
    valid_text,
)
from playtally.operators.skew import salted_join


def dedupe_line_runs(
    docs: DataFrame, min_lines: int = 1, min_bytes: int = 1
) -> DataFrame:
    """Remove every run of lines that also starts earlier, in the same document or another.

    By default every repeated run qualifies, however short or rare, since footers and licence lines
    are short. For source code, raise ``min_lines`` or ``min_bytes`` so that a line such as a
    closing brace is only removed as part of a longer run. The first occurrence of a line is always
    kept. Rows with the same id and text are treated as one document and get the same result. Rows
    with a null id are ordered last.

    Returns:
        For every row, ``doc_id``, the remaining ``text`` (nulls are preserved), the line counts
        ``n_lines`` and ``n_removed``, the zero-based ``removed_lines``, and ``longest_repeat``:
        the length in lines of the longest run that also occurs elsewhere, earlier or later.
    """
    if min_lines < 1 or min_bytes < 1:
        raise ValueError("a run has at least one line and one byte")
    lines = materialize(
        _group_repeated_lines(_find_repeated_lines(docs), min_lines, min_bytes)
    )
    suffixes = build_suffix_array(lines.select(*POSITION_KEY, "symbol", "length"))
    suffixes = materialize(lines.drop("symbol", "length").join(suffixes, POSITION_KEY))

    removed = coalesce("removed_lines", array().cast("array<int>"))
    retained = array_except(sequence(lit(0), F.size("lines") - 1), removed)
    deduped_text = array_join(
        transform(retained, lambda index: col("lines")[index]), "\n"
    )
    return (
        docs.select(row_key(), doc_id(), col("text").cast("string"))
        .join(_compute_line_removals(suffixes), "row_key", "left")
        .withColumn("lines", _split_lines())
        .select(
            "doc_id",
            when(F.size(removed) > 0, deduped_text)
            .otherwise(col("text"))
            .alias("text"),
            when(col("text") != "", F.size("lines")).otherwise(0).alias("n_lines"),
            F.size(removed).alias("n_removed"),
            removed.alias("removed_lines"),
            coalesce("longest_repeat", lit(0)).alias("longest_repeat"),
        )
    )


def _split_lines() -> Column:
    return split(valid_text(), "\n")


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return repeated lines with their id and their index among non-blank lines (``place``)."""

    def hash_line(text: Column, index: Column) -> Column:
        hashes = xxhash64(text).alias("hash"), F.hash(text).alias("check")
        size = octet_length(text).alias("bytes")
        return when(text.rlike(r"\S"), struct(index.alias("line"), *hashes, size))

    key_cols = ["hash", "check", "bytes"]
    exploded = posexplode(array_compact(transform(_split_lines(), hash_line))).alias(
        "place", "of"
    )
    keyed = docs.select(row_key(), "text")
    lines = materialize(
        keyed.select("row_key", exploded).select("row_key", "place", "of.*")
    )
    ids = materialize(
        lines.groupBy(*key_cols)
        .count()
        .filter(col("count") > 1)
        .select(*key_cols, monotonically_increasing_id().alias("symbol"))
    )
    return salted_join(lines, ids, key_cols).select(
        "row_key", "place", "line", "bytes", "symbol"
    )


def _group_repeated_lines(
    lines: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Group consecutive repeated lines into segments and compute run length bounds for each line.

    ``needed`` is the length of the shortest qualifying run starting at the line, or null if the
    rest of the segment is too short. A run longer than ``reach`` lines also qualifies without its
    first line, so it is detected from a later line.
    """
    doc_window = Window.partitionBy("row_key").orderBy("place")
    segment_window = Window.partitionBy("row_key", "stretch")
    line_window = segment_window.orderBy("place")
    byte_window = segment_window.orderBy("bytes_before").rangeBetween(0, min_bytes - 1)
    remaining = col("length") - col("position")
    qualifies = (remaining >= min_lines) & (
        col("all_bytes") - col("bytes_before") >= min_bytes
    )
    return (
        lines.repartition("row_key")
        .distinct()
        .withColumn("stretch", col("place") - row_number().over(doc_window))
        .withColumn("number", monotonically_increasing_id())
        .withColumns(
            {
                "sequence": first("number").over(line_window),
                "position": row_number().over(line_window) - 1,
                "bytes_before": F.sum("bytes").over(line_window) - col("bytes"),
                "length": count("*").over(segment_window).cast("int"),
                "all_bytes": F.sum("bytes").over(segment_window),
            }
        )
        .withColumn("needed", greatest(count("*").over(byte_window), lit(min_lines)))
        .withColumn("needed", when(qualifies, col("needed")))
        .withColumn(
            "reach",
            greatest("needed", coalesce(lead("needed").over(line_window), remaining)),
        )
        .select(*POSITION_KEY, "symbol", "length", "row_key", "line", "needed", "reach")
    )


def _find_first_occurrences(suffixes: DataFrame) -> DataFrame:
    """Return ``new_from`` by ``rank``: the length of the shortest run with no earlier occurrence.

    Each ``span`` from ``needed`` to ``reach`` lines has its own LCP intervals. This yields at most
    two runs per line overall, and whether a run is included depends only on its own lines.

    An interval is identified by its starting rank. That rank is forward-filled within blocks (a few
    per task), and then across blocks using one summary row per block. An interval therefore never
    has to fit in a single partition, however large it is.
    """
    block_size = suffixes.count() // (4 * get_shuffle_partitions(suffixes)) + 1
    blocks = (
        suffixes.filter(col("needed").isNotNull())
        .withColumn("span", explode(sequence("needed", "reach")))
        .select(
            "span",
            floor(col("rank") / block_size).alias("block"),
            when(col("lcp") < col("span"), col("rank")).alias("opens"),
            "rank",
            struct("row_key", "line", "rank").alias("origin"),
        )
    )
    block_window = Window.partitionBy("span", "block").orderBy("rank")
    span_window = Window.partitionBy("span").orderBy("block")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_starts = (
        blocks.groupBy("span", "block")
        .agg(F.max("opens").alias("opens"))
        .select("span", "block", F.max("opens").over(preceding_window).alias("carried"))
    )
    return (
        blocks.withColumn("opens", F.max("opens").over(block_window))
        .groupBy("span", "block", "opens")
        .agg(F.min("origin").alias("origin"))
        .join(previous_starts, ["span", "block"])
        .groupBy("span", coalesce("opens", "carried"))
        .agg(F.min("origin").alias("origin"))
        .groupBy(col("origin.rank").alias("rank"))
        .agg(F.min("span").alias("new_from"))
    )


def _compute_line_removals(suffixes: DataFrame) -> DataFrame:
    """Compute ``removed_lines`` and ``longest_repeat`` for each document with a repeated line."""
    first_occurrences = _find_first_occurrences(suffixes)
    next_lcps = suffixes.select(
        (col("rank") - 1).alias("rank"), col("lcp").alias("next_lcp")
    )
    duplicate_length = coalesce(col("new_from") - 1, col("reach"))
    run_end = when(
        duplicate_length >= col("needed"), col("position") + duplicate_length
    )
    running_window = Window.partitionBy("row_key", "sequence").orderBy("position")
    return (
        suffixes.join(first_occurrences, "rank", "left")
        .join(next_lcps, "rank", "left")
        .repartition("row_key")
        .withColumn("is_removed", F.max(run_end).over(running_window) > col("position"))
        .groupBy("row_key")
        .agg(
            sort_array(collect_list(when(col("is_removed"), col("line")))).alias(
                "removed_lines"
            ),
            F.max(greatest("lcp", "next_lcp")).alias("longest_repeat"),
        )
    )
