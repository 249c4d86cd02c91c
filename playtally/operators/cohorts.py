"""Join registration cohorts to login activity to compute retention.

Retention is tracked per player (a user of a game, across all environments) and counts
registration rows, so a player who registered twice is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playtally.operators.calendars import each_day, to_calendars
from playtally.operators.selection import drop_null_days, filter_not_null
from playtally.schemas import PLAYER_SHUFFLE_KEYS, PLAYER_KEYS, RETENTION


def get_player_days(login: DataFrame) -> DataFrame:
    """Return one row per player and login ``day``."""
    return (
        filter_not_null(drop_null_days(login), *PLAYER_KEYS)
        .select(*PLAYER_KEYS, "day")
        .distinct()
    )


def build_cohorts(register: DataFrame) -> DataFrame:
    """Count ``registrations`` per player, environment and ``day``."""
    return (
        filter_not_null(drop_null_days(register), *PLAYER_KEYS)
        .groupBy(*PLAYER_KEYS, "env_code", "day")
        .agg(count("*").alias("registrations"))
    )


def join_cohorts(cohorts: DataFrame, login: DataFrame) -> DataFrame:
    """Join cohort members to their login days (``curr_date``) on or after ``reg_date``."""
    cohorts = cohorts.withColumnRenamed("day", "reg_date")
    return (
        each_day(cohorts.join(to_calendars(login, PLAYER_KEYS), PLAYER_SHUFFLE_KEYS))
        .filter(col("reg_date") <= col("day"))
        .select(*cohorts.columns, col("day").alias("curr_date"))
    )


def count_retained(cohort_activity: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`join_cohorts` into retention table rows."""
    counts = cohort_activity.groupBy(*RETENTION.key).agg(
        F.sum("registrations").alias("ret_count")
    )
    return counts.select(RETENTION.column_names)
