"""Exact distinct user counts, per group and over rolling date windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    when,
)

from playtally.operators.calendars import each_day, latest_day


def count_distinct_users(
    df: DataFrame, group_cols: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Count distinct ``uid`` values per group as ``output_col``; all-null groups get 0."""
    return df.groupBy(*group_cols).agg(count_distinct("uid").alias(output_col))


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over rows matching ``condition``; other rows contribute 0."""
    return F.sum(when(condition, col(count_col)).otherwise(0))


def share_of_total(count_col: str, group_cols: Sequence[str]) -> Column:
    """Return each row's share of its group total. Intended for pre-aggregated data."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def count_rolling_users(
    calendars: DataFrame,
    group_cols: Sequence[str],
    window_starts: Mapping[str, Column],
    longest: int,
) -> DataFrame:
    """Count distinct users per group in rolling windows ending on each ``end_day``.

    A user is counted on their first active day in a window, i.e. when their previous active day
    precedes the window. Activity is pre-aggregated by day and previous active day, so only the
    counts are exploded across windows, rather than user-level rows.

    Args:
        calendars: Calendars keyed by ``group_cols`` and ``uid``.
        group_cols: Columns to group by.
        window_starts: Maps each output column to its window's start date in terms of ``end_day``.
        longest: Length of the longest window, in days.

    Returns:
        One row per group and ``end_day`` with an active day in any of its windows.
    """
    user_window = Window.partitionBy("uid", *group_cols).orderBy("month_start")
    previous_day = greatest(
        latest_day(before=col("day")),
        "last_day_of_earlier_months",
        date_sub("day", longest),
    )
    daily_counts = (
        calendars.withColumn(
            "last_day_of_earlier_months", lag(latest_day()).over(user_window)
        )
        .transform(each_day)
        .groupBy(*group_cols, "day", previous_day.alias("previous_day"))
        .agg(count("uid").alias("users"))
    )
    is_first_in_window = {
        name: (col("previous_day") < start) & (start <= col("day"))
        for name, start in window_starts.items()
    }
    return (
        daily_counts.withColumn("days_on", explode(sequence(lit(0), lit(longest - 1))))
        .withColumn("end_day", date_add("day", "days_on"))
        .filter(reduce(or_, is_first_in_window.values()))
        .groupBy(*group_cols, "end_day")
        .agg(
            *(
                sum_if(condition, "users").alias(name)
                for name, condition in is_first_in_window.items()
            )
        )
    )
