"""Order statistics that avoid sorting an entire group or table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    get,
    lit,
    unix_date,
    when,
)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per key as ``output_col``, ignoring null keys and values.

    Spark's built-in ``median`` collects a group's values in one task. This locates the median
    with a histogram of floored values, then sorts only the one or two middle buckets.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, floor(value_col).alias("bucket"), value_col)
        .agg(count("*").alias("copies"))
    )
    key_window = Window.partitionBy(*keys)
    lower_rank = floor((col("total") + 1) / 2)
    upper_rank = floor(col("total") / 2) + 1
    middle_buckets = (
        value_counts.groupBy(*keys, "bucket")
        .agg(F.sum("copies").alias("size"))
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn(
            "below", F.sum("size").over(key_window.orderBy("bucket")) - col("size")
        )
        .filter(
            (col("below") < upper_rank) & (col("below") + col("size") >= lower_rank)
        )
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(value_col)
    ranked = value_counts.join(middle_buckets, [*keys, "bucket"]).withColumn(
        "rank", col("below") + F.sum("copies").over(bucket_window)
    )
    lower = F.min(when(col("rank") >= lower_rank, col(value_col)))
    upper = F.min(when(col("rank") >= upper_rank, col(value_col)))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias(output_col))


def with_max_preceding_day(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: the maximum ``day`` among rows with a smaller ``order_col``, or null.

    The running maximum can increase only at a day's first occurrence. These breakpoints, one per
    day, are collected to the driver, which triggers a Spark job. Each row then looks up its value
    by binary search, so the input rows are never sorted or shuffled.
    """
    first_seen = df.groupBy(unix_date("day").alias("day")).agg(
        F.min(order_col).alias("position")
    )
    breakpoints = sorted((row.position, row.day) for row in first_seen.collect())
    if not breakpoints:
        return df.withColumn(output_col, lit(None).cast("date"))
    positions = lit([position for position, _ in breakpoints])
    running_max_days = lit(list(accumulate((day for _, day in breakpoints), max)))

    index = col("steps_passed")
    df = df.withColumn("steps_passed", lit(0))
    for power in reversed(range(len(breakpoints).bit_length())):
        next_index = index + 2**power
        precedes_row = get(positions, next_index - 1) < col(order_col)
        df = df.withColumn(
            "steps_passed", when(precedes_row, next_index).otherwise(index)
        )
    max_day = date_from_unix_date(get(running_max_days, index - 1))
    return df.withColumn(output_col, max_day).drop("steps_passed")
