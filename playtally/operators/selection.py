"""Filters that select log rows by date or by key.

The date filters add a ``day`` column. They use plain comparisons so that Spark can prune
partitions or push timestamp ranges down to the Parquet or JDBC scan.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, to_date, xxhash64

from playtally.functions.dates import DateWindow, date_literal, group_consecutive_days
from playtally.operators.sieve import MAX_SIEVE_KEYS, BloomFilter
from playtally.schemas import ACCOUNT_KEYS, DATE_PARTITION_COLUMNS
from playtally.session import materialize

# Keys are broadcast as 8-byte hashes.
MAX_BROADCAST_KEYS = 4_000_000


def with_day(df: DataFrame) -> DataFrame:
    """Rename the date partition column to ``day``, or else derive ``day`` from ``created_dt``."""
    for col_name in ("day", *DATE_PARTITION_COLUMNS):
        if col_name in df.columns:
            return df.withColumnRenamed(col_name, "day")
    return df.withColumn("day", to_date("created_dt"))


def drop_null_days(df: DataFrame) -> DataFrame:
    """Add the ``day`` column and drop rows where it is null."""
    return with_day(df).filter(col("day").isNotNull())


def between(df: DataFrame, first: date = date.min, last: date = date.max) -> DataFrame:
    """Return rows from day ``first`` to day ``last``, inclusive. Both bounds are optional."""
    filtered_df = drop_null_days(df)
    if first > date.min:
        filtered_df = filtered_df.filter(col("day") >= date_literal(first))
    if last < date.max:
        filtered_df = filtered_df.filter(col("day") <= date_literal(last))
    return filtered_df


def filter_by_window(df: DataFrame, window: DateWindow) -> DataFrame:
    """Return rows whose day falls within ``window``."""
    return between(df, window.start, window.end)


def before(df: DataFrame, as_of: date) -> DataFrame:
    """Return rows dated strictly before ``as_of``."""
    return with_day(df).filter(col("day") < as_of)


def filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter to ``days`` using ranges, as a date list is not pushed down to a timestamp scan."""
    return filter_by_windows(df, group_consecutive_days(days))


def filter_by_windows(df: DataFrame, windows: Sequence[DateWindow]) -> DataFrame:
    """Return rows whose day falls within any of ``windows``."""
    date_ranges = [
        (date_literal(window.start), date_literal(window.end)) for window in windows
    ]
    return drop_null_days(df).filter(
        any_of([col("day").between(*bounds) for bounds in date_ranges])
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with ``OR``, balancing the tree to keep it shallow for the optimizer."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def build_key_filter(
    batch_df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that prefilters stored rows on read to the keys in ``batch_df``.

    Up to :data:`MAX_BROADCAST_KEYS` keys are broadcast. Larger key sets use a Bloom filter, which
    allows false positives, and above :data:`MAX_SIEVE_KEYS` nothing is filtered. The transform is
    therefore only an optimization, and results must not depend on it. Triggers a Spark job to
    count the keys unless the caller provides the batch's ``row_count``.
    """
    key_hashes_df = batch_df.select(xxhash64(*keys).alias("wanted_hash")).distinct()
    if row_count is None:
        key_hashes_df = materialize(key_hashes_df)
        row_count = key_hashes_df.count()
    if row_count > MAX_SIEVE_KEYS:
        return lambda df: df
    if row_count > MAX_BROADCAST_KEYS:
        return BloomFilter.of(batch_df, keys, row_count).passed
    join_condition = xxhash64(*keys) == col("wanted_hash")
    return lambda df: df.join(broadcast(key_hashes_df), join_condition, "semi")


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct non-null days in a log. Triggers a Spark job."""
    return {row.day for row in drop_null_days(df).select("day").distinct().collect()}


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this is pushed down."""
    return df.filter(" AND ".join(f"{col_name} IS NOT NULL" for col_name in col_names))


def filter_valid_account_rows(df: DataFrame) -> DataFrame:
    """Return rows whose day and account keys are all non-null."""
    return filter_not_null(drop_null_days(df), *ACCOUNT_KEYS)
