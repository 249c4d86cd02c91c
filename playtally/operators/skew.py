"""Hot key detection and skew handling for joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from playtally.operators.sizing import (
    get_shuffle_partitions,
    estimate_partitions,
    partitioned,
)

# Sketches are first merged into this many buckets so that no single task receives all of them.
_MERGE_PARTITIONS = 256
# A hot key is spread over at most this many tasks, which also bounds the number of hot keys.
_MAX_SALT_BUCKETS = 4096


def find_frequent_values(
    rows: DataFrame, value: Column, share: float, group: Column
) -> DataFrame:
    """Find every ``value`` with at least ``share`` of its ``group``, and none below half of that.

    Only one frequent-items sketch per task and group is shuffled. Its error is at most 3.5 times
    the group's row count divided by the number of items tracked, or under a fifth of ``share``.

    Returns:
        A DataFrame with ``group``, ``value``, ``approx_rows`` and the exact ``group_rows``.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    sketch = expr(f"approx_top_k_accumulate(value, {max_items_tracked})")
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(part, {max_items_tracked}), {top_k})"
    )
    return (
        rows.select(group.alias("group"), value.alias("value"))
        .groupBy("group", spark_partition_id() % _MERGE_PARTITIONS)
        .agg(count("*").alias("rows"), sketch.alias("part"))
        .groupBy("group")
        .agg(F.sum("rows").alias("group_rows"), frequent_items.alias("frequent"))
        .select("group", inline("frequent").alias("value", "approx_rows"), "group_rows")
        .filter(col("approx_rows") >= 0.75 * share * col("group_rows"))
    )


def _get_salt_bucket_count(rows: DataFrame, tasks: int = 1) -> int:
    return min(max(get_shuffle_partitions(rows.sparkSession), tasks), _MAX_SALT_BUCKETS)


def _build_hot_key_condition(
    rows: DataFrame, keys: Sequence[str], tasks: int
) -> Column:
    key_hash = xxhash64(*keys)
    hot_keys_df = find_frequent_values(
        rows, key_hash, share=0.5 / tasks, group=lit("all")
    )
    return key_hash.isin(sorted(row.value for row in hot_keys_df.collect()))


def find_busy(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching hot keys, those that would fill at least half a partition.

    Triggers a Spark job. Callers only use the predicate to choose an execution strategy, so
    results do not depend on exactly which keys it matches.
    """
    return _build_hot_key_condition(rows, keys, _get_salt_bucket_count(rows))


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str], tasks: int) -> Column:
    """Like :func:`find_busy`, but ``tasks`` may exceed the session's shuffle partition count."""
    if (num_buckets := _get_salt_bucket_count(rows, tasks)) > _get_salt_bucket_count(
        rows
    ):
        return _build_hot_key_condition(rows, keys, num_buckets)
    return find_busy(rows, keys)


def split_skewed_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into non-skewed and skewed keys for a shuffle into ``tasks`` partitions."""
    is_hot_key = _find_skewed_keys(rows, keys, tasks)
    return rows.filter(~is_hot_key), rows.filter(is_hot_key)


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn``, a chain of aggregations that rolls finer groups up to ``keys``.

    Non-skewed keys are shuffled once, and all aggregations then run in the same task. Hot keys
    are shuffled for each aggregation, so partial aggregation reduces their rows first.
    """
    num_partitions = estimate_partitions(rows)
    non_skewed_df, skewed_df = split_skewed_keys(rows, keys, num_partitions)
    return aggregate_fn(partitioned(non_skewed_df, keys, num_partitions)).unionByName(
        aggregate_fn(skewed_df)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_busy: Column | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join for ``rows`` that cannot be pre-aggregated.

    Each hot key is spread across salt buckets, and its few ``lookup`` rows are replicated to every
    bucket. The salt comes from the input partition ID, so exact duplicates are spread as well.
    ``is_busy`` is a predicate matching the hot keys; if omitted, a Spark job detects them. If
    ``tasks`` is greater than 1, it is used instead of the session's shuffle partition count.
    """
    if is_busy is None:
        is_busy = _find_skewed_keys(rows, keys, tasks)
    num_buckets = when(is_busy, _get_salt_bucket_count(rows, tasks)).otherwise(1)
    replicated_lookup_df = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    )
    salted_df = rows.withColumn("salt", spark_partition_id() % num_buckets)
    if tasks > 1:
        salted_df = partitioned(salted_df, [*keys, "salt"], tasks)
    return salted_df.join(replicated_lookup_df, [*keys, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply :func:`salted_join` to low-cardinality keys such as countries, salting every key."""
    return salted_join(rows, lookup, keys, how, is_busy=lit(True))
