"""Account-level log aggregations. Rows with a null account key or day are dropped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofmonth,
    isnull,
    lit,
    struct,
    to_date,
    weekday,
)

from playtally.functions.bits import count_small_distinct
from playtally.functions.dates import add_days, month_start, week_start
from playtally.operators.calendars import each_day, to_calendars
from playtally.operators.selection import filter_valid_account_rows, before
from playtally.schemas import ACCOUNT_KEYS, ACCOUNT_SHUFFLE_KEYS


def build_account_calendars(log: DataFrame) -> DataFrame:
    """Build one calendar row per account and month."""
    return to_calendars(filter_valid_account_rows(log), ACCOUNT_KEYS)


def get_account_days(log: DataFrame) -> DataFrame:
    """Return one row per account and active ``day``."""
    return each_day(build_account_calendars(log)).select(*ACCOUNT_KEYS, "day")


def get_account_weeks(login: DataFrame) -> DataFrame:
    """Count ``active_days`` per account and ``week_start``."""
    return (
        filter_valid_account_rows(login)
        .groupBy(*ACCOUNT_KEYS, week_start("day").alias("week_start"))
        .agg(count_small_distinct(weekday("day")).alias("active_days"))
    )


def get_first_registration_times(register: DataFrame) -> DataFrame:
    """Return each account's earliest registration time as ``registered_at`` and ``reg_date``."""
    return (
        filter_valid_account_rows(register)
        .groupBy(ACCOUNT_SHUFFLE_KEYS)
        .agg(F.min("created_dt").alias("registered_at"))
        .withColumn("reg_date", to_date("registered_at"))
    )


def get_first_registrations(register: DataFrame) -> DataFrame:
    """Like :func:`get_first_registration_times`, but also return the ``country_code``.

    Timestamp ties are broken by lowest ID, then by lowest country code (null countries last).
    """
    sort_key = struct(
        "created_dt", "id", isnull("country_code").alias("unknown"), "country_code"
    )
    return (
        filter_valid_account_rows(register)
        .groupBy(ACCOUNT_SHUFFLE_KEYS)
        .agg(F.min(sort_key).alias("first"))
        .select(
            *ACCOUNT_KEYS,
            col("first.created_dt").alias("registered_at"),
            to_date("first.created_dt").alias("reg_date"),
            "first.country_code",
        )
    )


def summarize_login_history(login: DataFrame, as_of: date) -> DataFrame:
    """Return each account's first and last login, activity totals and idle days before ``as_of``."""
    monthly_stats = (
        filter_valid_account_rows(before(login, as_of))
        .select(*ACCOUNT_KEYS, "created_dt")
        .distinct()
        .groupBy(*ACCOUNT_KEYS, month_start(to_date("created_dt")))
        .agg(
            F.min("created_dt").alias("first_login_at"),
            F.max("created_dt").alias("last_login_at"),
            count("*").alias("login_times"),
            count_small_distinct(dayofmonth("created_dt")).alias("active_days"),
        )
    )
    account_stats = monthly_stats.groupBy(ACCOUNT_SHUFFLE_KEYS).agg(
        F.min("first_login_at").alias("first_login_at"),
        F.max("last_login_at").alias("last_login_at"),
        F.sum("login_times").alias("login_times"),
        F.sum("active_days").alias("active_days"),
    )
    idle_days = datediff(lit(add_days(as_of, -1)), to_date("last_login_at"))
    return account_stats.withColumn("idle_days", idle_days)
