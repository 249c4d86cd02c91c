"""Account-level tables: profiles and login streaks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, struct, when

from playtally.operators.accounts import (
    build_account_calendars,
    get_first_registration_times,
    summarize_login_history,
)
from playtally.operators.calendars import count_days, each_day, to_calendars
from playtally.operators.selection import before, filter_not_null
from playtally.schemas import ACCOUNT_KEYS, ACCOUNT_SHUFFLE_KEYS


def account_profile(login: DataFrame, register: DataFrame, as_of: date) -> DataFrame:
    """Summarize registration, login history, idle days and main OS for each account in either log.

    The main OS is the one used on the most days. Ties are broken by the lowest ``os_code``.
    """
    account_os_keys = [*ACCOUNT_KEYS, "os_code"]
    main_os = (
        to_calendars(
            filter_not_null(before(login, as_of), *account_os_keys), account_os_keys
        )
        .repartition(*ACCOUNT_SHUFFLE_KEYS)
        .groupBy(account_os_keys)
        .agg(F.sum(count_days()).alias("days"))
        .groupBy(ACCOUNT_SHUFFLE_KEYS)
        .agg(F.min(struct(-col("days"), "os_code"))["os_code"].alias("main_os"))
    )
    activity = summarize_login_history(login, as_of).join(
        main_os, ACCOUNT_SHUFFLE_KEYS, "left"
    )
    return (
        get_first_registration_times(before(register, as_of))
        .join(activity, ACCOUNT_SHUFFLE_KEYS, "full")
        .select(*ACCOUNT_KEYS, "registered_at", *activity.drop(*ACCOUNT_KEYS).columns)
        .fillna({"login_times": 0, "active_days": 0})
    )


def login_streaks(login: DataFrame, as_of: date) -> DataFrame:
    """Compute each account's number of daily login streaks, longest streak and current streak."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(ACCOUNT_SHUFFLE_KEYS).orderBy("day")
    )
    streaks = (
        build_account_calendars(before(login, as_of))
        .repartition(*ACCOUNT_SHUFFLE_KEYS)
        .transform(each_day)
        .withColumn("streak", date_sub("day", row_number))
        .groupBy(*ACCOUNT_KEYS, "streak")
        .agg(F.min("day").alias("start"), count("*").cast("int").alias("days"))
    )
    is_current = date_add("start", "days") == as_of
    measures = {
        "streak_count": count("*").cast("int"),
        "longest_days": F.max("days"),
        "longest_start": F.min(struct(-col("days"), "start"))["start"],
        "current_days": F.max(when(is_current, col("days")).otherwise(0)),
    }
    return (
        streaks.groupBy(ACCOUNT_SHUFFLE_KEYS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(*ACCOUNT_KEYS, *measures)
    )
