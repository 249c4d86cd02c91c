"""A generalized suffix array with longest common prefixes (LCP), built with DataFrame operations.

Prefix doubling gives each suffix a lexicographic name (an order-preserving id) for its first 1, 2,
4, ... symbols. Each round derives new names by ranking pairs of a name and the name one span ahead.
Only distinct pairs are sorted, and a sequence is finished once the span covers its length.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
)

from playtally.llm.tables import long_array, get_shuffle_partitions, materialize
from playtally.operators.skew import find_busy

POSITION_KEY = ["sequence", "position"]


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes of all sequences.

    Args:
        symbols: One row per ``sequence`` (a long) and ``position`` (contiguous from 0), with its
            ``symbol`` (a non-negative long) and the sequence's ``length``. This DataFrame is
            scanned several times.

    Returns:
        ``sequence``, ``position``, the suffix's ``rank`` (contiguous from 0, ties broken by position
        and sequence) and ``lcp``, the length of its common prefix with the preceding suffix.
    """
    suffixes = _run_prefix_doubling(symbols)
    sort_cols = [col("names")[0], col("names"), col("position"), col("sequence")]
    return _with_common_prefixes(_with_global_rank(suffixes, sort_cols), symbols)


def _run_prefix_doubling(symbols: DataFrame) -> DataFrame:
    """Return each suffix with its ``names`` from every round. These arrays sort in suffix order."""
    max_length = symbols.agg(F.max("length")).first()[0] or 1
    # A pair can only be a hot key if its first symbol is, so the same salt works for all rounds.
    salt_bucket = pmod(F.hash(*POSITION_KEY), lit(get_shuffle_partitions(symbols)))
    salt = when(find_busy(symbols, ["symbol"]), salt_bucket).otherwise(0).alias("salt")
    suffixes = symbols.select(
        *POSITION_KEY, "length", salt, array("symbol").alias("names")
    )
    window = Window.partitionBy("sequence").orderBy("position")
    finished = []
    for level in range((max_length - 1).bit_length()):
        span = 1 << level
        finished.append(suffixes.filter(col("length") <= span))
        pairs = (
            suffixes.filter(col("length") > span)
            .withColumn("name", col("names")[level])
            .withColumn("onward", lead("name", span, -1).over(window))
        )
        new_names = (
            pairs.groupBy("name", "onward")
            .agg(collect_set("salt").alias("salts"))
            .orderBy("name", "onward")
            .withColumn("new_name", monotonically_increasing_id())
            .select("name", "onward", "new_name", explode("salts").alias("salt"))
        )
        suffixes = materialize(
            pairs.join(new_names, ["name", "onward", "salt"]).select(
                *POSITION_KEY,
                "length",
                "salt",
                array_append("names", col("new_name")).alias("names"),
            )
        )
    suffix_length = (col("length") - col("position")).alias("rest")
    return reduce(DataFrame.union, finished, suffixes).select(
        *POSITION_KEY, suffix_length, "names"
    )


def _with_global_rank(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    """Rank rows by the total order ``sort_cols``, collecting only one count per partition."""
    df = materialize(
        df.orderBy(*sort_cols).withColumn("rank", monotonically_increasing_id())
    )
    partition_id = shiftright("rank", 33).cast("int")
    sizes = dict(df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    return df.withColumn(
        "rank", long_array(offsets)[partition_id] + col("rank") % (1 << 33)
    )


def _with_common_prefixes(ranked: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add ``lcp``, bounding it within a factor of two from ``names`` and then comparing symbols.

    Consecutive suffixes whose predecessors are also consecutive have matches that end at the same
    symbol. Only the last suffix of such a *chain* is compared, for O(n log n) comparisons in total.
    """
    previous = ranked.select(
        (col("rank") + 1).alias("rank"), struct("*").alias("other")
    )
    num_matches = size(
        F.filter("names", lambda name, level: name == get("other.names", level))
    )
    min_length = least("rest", "other.rest")
    lcp_bounds = (
        ranked.join(previous, "rank", "left")
        .withColumn("too_long", F.pow(2, greatest(num_matches, lit(0))).cast("long"))
        .select(
            *POSITION_KEY,
            "rank",
            col("other.sequence").alias("other_sequence"),
            (col("other.position") - col("position")).alias("shift"),
            least(shiftright("too_long", 1), min_length).alias("at_least"),
            least(col("too_long") - 1, min_length).alias("at_most"),
        )
    )
    desc_window = Window.partitionBy("sequence").orderBy(desc("position"))
    alignment = when(col("at_least") > 0, struct("other_sequence", "shift"))
    continues_chain = coalesce(
        alignment == lag(alignment).over(desc_window), lit(False)
    )
    chained = materialize(
        lcp_bounds.withColumn(
            "chain", when(~continues_chain, col("position"))
        ).withColumn("chain", F.min("chain").over(desc_window))
    )

    is_chain_end = col("chain") == col("position")
    positions_to_check = sequence(
        col("chain") + col("at_least"), col("chain") + col("at_most") - 1
    )
    left_symbols = symbols.select(*POSITION_KEY, "symbol")
    right_symbols = left_symbols.toDF(
        "other_sequence", "other_position", "other_symbol"
    )
    mismatches = (
        chained.filter(is_chain_end & (col("at_least") < col("at_most")))
        .withColumn("position", explode(positions_to_check))
        .withColumn("other_position", col("position") + col("shift"))
        .join(left_symbols, POSITION_KEY)
        .join(right_symbols, ["other_sequence", "other_position"])
        .filter(col("symbol") != col("other_symbol"))
        .groupBy("sequence", "chain")
        .agg(F.min("position").alias("mismatch"))
    )
    match_end = when(
        is_chain_end, coalesce("mismatch", col("position") + col("at_most"))
    )
    lcp = F.max(match_end).over(Window.partitionBy("sequence", "chain")) - col(
        "position"
    )
    joined = chained.join(mismatches, ["sequence", "chain"], "left")
    return joined.select(*POSITION_KEY, "rank", lcp.cast("int").alias("lcp"))
