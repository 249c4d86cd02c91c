"""Detection of likely bot, shared and farmed accounts, and user counts that exclude them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    hour,
    lag,
    lit,
    log,
    sort_array,
    to_date,
)

from playtally.functions.bits import count_small_distinct
from playtally.functions.times import MINUTE, hour_number
from playtally.operators.accounts import (
    build_account_calendars,
    get_first_registrations,
)
from playtally.operators.attribution import country_or_unknown
from playtally.operators.calendars import each_day
from playtally.operators.selection import filter_valid_account_rows
from playtally.operators.timelines import seconds_since_previous, build_slot_spans
from playtally.schemas import ACCOUNT_KEYS, ACCOUNT_SHUFFLE_KEYS, GAME_KEYS


def detect_login_patterns(
    login: DataFrame,
    min_periodic_gaps: int = 20,
    jitter_seconds: int = 10,
    min_hours: int = 20,
    min_days: int = 3,
) -> DataFrame:
    """Flag each account for periodic (``clockwork``) and round-the-clock (``sleepless``) logins.

    An account is ``clockwork`` if at least ``min_periodic_gaps`` of its login gaps, and at least
    half of them, match the previous gap within ``jitter_seconds``. Gaps under a minute do not count
    as periodic, since reconnects and concurrent users also produce them. An account is
    ``sleepless`` (shared or scripted) if it is active in at least ``min_hours`` distinct hours of
    the day on at least ``min_days`` days.
    """
    gap = col("pause")
    previous_gap = lag(gap).over(
        Window.partitionBy(ACCOUNT_SHUFFLE_KEYS).orderBy("started_at")
    )
    is_periodic = (gap >= MINUTE.total_seconds()) & (
        F.abs(gap - previous_gap) <= jitter_seconds
    )
    periodic_gaps = F.sum("beats")
    return (
        build_slot_spans(filter_valid_account_rows(login), ACCOUNT_KEYS, MINUTE)
        .withColumn("pause", seconds_since_previous(ACCOUNT_SHUFFLE_KEYS))
        .withColumn("is_beat", is_periodic)
        .groupBy(*ACCOUNT_KEYS, to_date("started_at"))
        .agg(
            count(gap).alias("pauses"),
            count_if("is_beat").alias("beats"),
            count_small_distinct(hour("started_at")).alias("hours"),
        )
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            (
                (periodic_gaps >= min_periodic_gaps)
                & (2 * periodic_gaps >= F.sum("pauses"))
            ).alias("clockwork"),
            (count_if(col("hours") >= min_hours) >= min_days).alias("sleepless"),
        )
    )


def find_farmed_accounts(
    register: DataFrame,
    min_accounts: int = 5,
    peak_factor: float = 4,
    min_anomaly_score: float = 12,
) -> DataFrame:
    """Find accounts first registered during an hourly registration spike in a game and country.

    The baseline for a legitimate peak hour is ``peak_factor`` times the mean of the 24 hours on
    either side, so multi-day launches and campaigns raise their own baseline. The anomaly score is
    the log-likelihood ratio of the hour's count against a Poisson rate equal to that baseline.
    """
    cohort_keys = ["hour", *GAME_KEYS, "country_code"]
    registrations_df = get_first_registrations(register).withColumns(
        {
            "country_code": country_or_unknown(),
            "hour": hour_number(col("registered_at")),
        }
    )
    account_count = col("accounts")
    baseline_window = (
        Window.partitionBy(*GAME_KEYS, "country_code")
        .orderBy("hour")
        .rangeBetween(-24, 24)
    )
    baseline = col("allowed")
    anomaly_score = account_count * log(account_count / baseline) - (
        account_count - baseline
    )
    spikes_df = (
        registrations_df.groupBy(cohort_keys)
        .agg(count("*").alias("accounts"))
        .withColumn(
            "allowed",
            peak_factor
            * (F.sum(account_count).over(baseline_window) - account_count + 1)
            / 48,
        )
        .filter(
            (account_count >= min_accounts)
            & (account_count > baseline)
            & (anomaly_score >= min_anomaly_score)
        )
    )
    return registrations_df.join(spikes_df, cohort_keys, "semi").select(*ACCOUNT_KEYS)


def suspect_accounts(login: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row per suspect account with its ``signals``: clockwork, farmed or sleepless."""
    farmed_df = find_farmed_accounts(register).withColumn("farmed", lit(True))
    return (
        detect_login_patterns(login)
        .unionByName(farmed_df, allowMissingColumns=True)
        .unpivot(list(ACCOUNT_KEYS), None, "signal", "is_raised")
        .filter("is_raised")
        .groupBy(*ACCOUNT_KEYS)
        .agg(sort_array(collect_set("signal")).alias("signals"))
    )


def count_users_excluding_suspects(
    suspects_df: DataFrame, login: DataFrame, register: DataFrame
) -> DataFrame:
    """Count active and new accounts per game and day, both with and without suspect accounts."""
    is_login = col("is_login")
    is_clean = col("is_suspect").isNull()
    return (
        build_account_calendars(login)
        .withColumn("is_login", lit(True))
        .unionByName(
            build_account_calendars(register).withColumn("is_login", lit(False))
        )
        .join(
            suspects_df.select(*ACCOUNT_KEYS, lit(True).alias("is_suspect")),
            ACCOUNT_SHUFFLE_KEYS,
            "left",
        )
        .transform(each_day)
        .groupBy(*GAME_KEYS, col("day").alias("report_date"))
        .agg(
            count_if(is_login).alias("active_users"),
            count_if(is_login & is_clean).alias("clean_active_users"),
            count_if(~is_login).alias("new_users"),
            count_if(~is_login & is_clean).alias("clean_new_users"),
        )
    )
