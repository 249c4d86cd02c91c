"""Activity calendars: one row per key and ``month_start``, with active ``days`` as a bitset.

Shuffles, joins and windows process one row per month instead of one per day. Bitsets are
exploded only when needed, after the shuffle, in the task that counts the days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    date_add,
    datediff,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from playtally.functions.bits import (
    bitset_below,
    bitset_agg,
    bitset_contains,
    bitset_max,
    bitset_min,
)
from playtally.functions.dates import month_start
from playtally.operators.selection import drop_null_days

_MAX_DAYS_IN_MONTH = 31


def to_calendars(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a log into calendars, keeping null keys and ignoring null days and duplicates."""
    grouped = drop_null_days(log).groupBy(
        *keys, month_start("day").alias("month_start")
    )
    return grouped.agg(bitset_agg(dayofmonth("day") - 1).alias("days"))


def each_day(calendars: DataFrame) -> DataFrame:
    """Explode each calendar row into one row per active ``day``."""
    return (
        calendars.withColumn(
            "offset", explode(sequence(lit(0), lit(_MAX_DAYS_IN_MONTH - 1)))
        )
        .filter(bitset_contains("days", col("offset")))
        .withColumn("day", date_add("month_start", "offset"))
        .drop("offset")
    )


def _days_before(cutoff: Column | None) -> Column:
    if cutoff is None:
        return col("days")
    offset = greatest(datediff(cutoff, "month_start"), lit(0))
    return bitset_below(col("days"), least(offset, lit(_MAX_DAYS_IN_MONTH)))


def count_days(since: Column | None = None, before: Column | None = None) -> Column:
    """Count a calendar row's active days from ``since`` (inclusive) to ``before`` (exclusive)."""
    count = bit_count(_days_before(before))
    return count if since is None else count - bit_count(_days_before(since))


def has_day(day: Column) -> Column:
    """Check whether a calendar row contains ``day``, which may fall outside the row's month."""
    return count_days(day, date_add(day, 1)) == 1


def earliest_day() -> Column:
    """Return a calendar row's first active day."""
    return date_add("month_start", bitset_min(col("days")))


def latest_day(before: Column | None = None) -> Column:
    """Return a calendar row's last active day (earlier than ``before``, if given), or null."""
    return date_add("month_start", bitset_max(_days_before(before)))
