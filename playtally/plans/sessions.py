"""Session metrics: per-account sessions, daily totals and peak concurrency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    nullif,
    sequence,
    struct,
    to_date,
    when,
)

from playtally.functions.times import (
    MINUTE,
    day_start,
    seconds_between,
    tumbling_window_start,
)
from playtally.operators.selection import filter_valid_account_rows
from playtally.operators.sizing import estimate_partitions, partitioned
from playtally.operators.skew import split_skewed_keys
from playtally.operators.timelines import sessionize, with_next_row
from playtally.schemas import ACCOUNT_KEYS, ACCOUNT_SHUFFLE_KEYS, GAME_KEYS

SESSION_GAP = timedelta(minutes=30)


def login_sessions(login: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each account's distinct login times, splitting on gaps longer than ``max_gap``."""
    sessions = sessionize(
        filter_valid_account_rows(login), ACCOUNT_SHUFFLE_KEYS, max_gap
    )
    return sessions.select(
        *ACCOUNT_KEYS, "session_no", "started_at", "ended_at", "login_times"
    )


def daily_sessions(login: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute session count, user count and mean duration per game and session start date.

    A session lasts from its first login to its last, so the mean covers only
    ``reconnected_sessions``. Prefer :func:`daily_playtime` when logout events are available.
    """
    duration_seconds = nullif(
        seconds_between(col("started_at"), col("ended_at")), lit(0)
    )
    return (
        login_sessions(login, max_gap)
        .groupBy(*GAME_KEYS, to_date("started_at").alias("report_date"))
        .agg(
            count_distinct("uid").alias("users"),
            count("*").alias("sessions"),
            count(duration_seconds).alias("reconnected_sessions"),
            avg(duration_seconds).alias("mean_seconds"),
        )
        .withColumn("sessions_per_user", col("sessions") / col("users"))
    )


def daily_playtime(
    login: DataFrame, logout: DataFrame, max_duration: timedelta = timedelta(hours=36)
) -> DataFrame:
    """Compute playtime from login to logout per game and login date.

    A login is closed if the account's next event timestamp has a logout and is within
    ``max_duration``. A logout with the same timestamp as the login belongs to the previous session.
    Duplicate rows count once. A falling ``closed_share`` indicates crashes or missing logouts.
    """

    def tag_events(log: DataFrame, flag_col: str) -> DataFrame:
        return filter_valid_account_rows(log).select(
            *ACCOUNT_KEYS, "created_dt", lit(True).alias(flag_col)
        )

    def merge_by_timestamp(df: DataFrame) -> DataFrame:
        flags = (
            F.max(flag_col).alias(flag_col) for flag_col in ("is_login", "is_logout")
        )
        return df.groupBy(*ACCOUNT_SHUFFLE_KEYS, "created_dt").agg(*flags)

    events = tag_events(login, "is_login").unionByName(
        tag_events(logout, "is_logout"), True
    )
    num_partitions = estimate_partitions(events)
    non_skewed, skewed = split_skewed_keys(events, ACCOUNT_SHUFFLE_KEYS, num_partitions)
    account_window = Window.partitionBy(ACCOUNT_SHUFFLE_KEYS).orderBy("created_dt")
    timeline = (
        merge_by_timestamp(
            partitioned(non_skewed, ACCOUNT_SHUFFLE_KEYS, num_partitions)
        )
        .withColumn(
            "next", lead(struct("created_dt", "is_logout")).over(account_window)
        )
        .unionByName(
            with_next_row(
                merge_by_timestamp(skewed),
                ACCOUNT_SHUFFLE_KEYS,
                "created_dt",
                "is_logout",
                tasks=num_partitions,
            )
        )
    )
    gap_seconds = seconds_between(col("created_dt"), col("next.created_dt"))
    played_seconds = when(
        col("next.is_logout") & (gap_seconds <= max_duration.total_seconds()),
        gap_seconds,
    )
    return (
        timeline.filter("is_login")
        .groupBy(*GAME_KEYS, to_date("created_dt").alias("report_date"))
        .agg(
            count("*").alias("logins"),
            (count(played_seconds) / count("*")).alias("closed_share"),
            coalesce(F.sum(played_seconds), lit(0.0)).alias("played_seconds"),
            avg(played_seconds).alias("mean_seconds"),
        )
    )


def peak_concurrency(login: DataFrame, online_minutes: int = 30) -> DataFrame:
    """Compute peak concurrent accounts per game and day, and the first minute at that peak.

    An account is online for ``online_minutes`` from each login, truncated to the minute.
    Session starts and ends are pre-aggregated, so the running total sorts minutes, not users.
    """
    timeout = timedelta(minutes=online_minutes)
    sessions = login_sessions(
        login.withColumn("created_dt", tumbling_window_start("created_dt", MINUTE)),
        timeout,
    )

    def build_event(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("minute"), lit(delta).alias("change"))

    # Split sessions at midnight so that each day's running total starts from zero.
    expires_at = col("ended_at") + lit(timeout)
    session_days = sequence(to_date("started_at"), to_date(expires_at))
    start_event = build_event(greatest("started_at", day_start(col("report_date"))), 1)
    end_event = build_event(
        least(expires_at, day_start(date_add("report_date", 1))), -1
    )
    game_day_keys = [*GAME_KEYS, "report_date"]
    return (
        sessions.withColumn("report_date", explode(session_days))
        .select(*game_day_keys, inline(array(start_event, end_event)))
        .groupBy(*game_day_keys, "minute")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "online",
            F.sum("change").over(Window.partitionBy(game_day_keys).orderBy("minute")),
        )
        .filter(col("online") > 0)
        .groupBy(game_day_keys)
        .agg(
            F.max("online").alias("peak_users"),
            min_by("minute", struct(-col("online"), "minute")).alias("peak_at"),
        )
    )
