"""Reconcile the published active-user tables against each other without reading the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit

from playtally.plans.metrics import build_covering_windows
from playtally.schemas import WAU


def reconcile_active_users(dau: DataFrame, wau: DataFrame, mau: DataFrame) -> DataFrame:
    """Count the groups in each published WAU and MAU window that are inconsistent with DAU.

    A group's user count must lie between the maximum and the sum of its daily counts.
    ``too_low_groups`` indicates that a day was restated and the window was not; ``too_high_groups``
    indicates that a day is missing or stale. ``window_total`` and ``daily_total`` are the sums of
    the window counts and the daily counts.
    """
    daily_counts = dau.select(
        "*", inline(build_covering_windows(col("login_date"), ["wau", "mau"]))
    )
    window_counts = wau.withColumn("metric", lit("wau")).unionByName(
        mau.withColumn("metric", lit("mau"))
    )
    group_counts = (
        daily_counts.withColumnRenamed("login_count", "daily_count")
        .unionByName(window_counts, allowMissingColumns=True)
        .groupBy("metric", *WAU.key)
        .agg(
            count("login_count").alias("published_rows"),
            F.sum("login_count").alias("users"),
            F.max("daily_count").alias("at_least"),
            F.sum("daily_count").alias("at_most"),
        )
        .fillna(0, ["users", "at_least", "at_most"])
    )
    return (
        group_counts.groupBy("metric", "login_start_date", "login_end_date")
        .agg(
            F.sum("published_rows").alias("published_rows"),
            F.sum("users").alias("window_total"),
            F.sum("at_most").alias("daily_total"),
            count_if(col("users") < col("at_least")).alias("too_low_groups"),
            count_if(col("users") > col("at_most")).alias("too_high_groups"),
        )
        .filter(col("published_rows") > 0)
    )
