"""New-account lifecycle metrics: activation, retention rates, cohort triangles and survival."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    map_from_arrays,
    product,
    to_date,
    when,
)

from playtally.functions.bits import count_small_distinct
from playtally.functions.dates import add_days, week_start, weeks_between
from playtally.functions.times import seconds_between
from playtally.operators.accounts import (
    build_account_calendars,
    get_first_registration_times,
    get_account_weeks,
    get_first_registrations,
)
from playtally.operators.attribution import country_or_unknown
from playtally.operators.calendars import has_day, latest_day
from playtally.operators.changes import null_safe_join
from playtally.operators.cohorts import build_cohorts, count_retained, join_cohorts
from playtally.operators.ordering import exact_median
from playtally.operators.selection import (
    filter_valid_account_rows,
    before,
    filter_not_null,
)
from playtally.operators.sizing import estimate_partitions
from playtally.operators.skew import salted_join
from playtally.schemas import (
    ACCOUNT_KEYS,
    ACCOUNT_SHUFFLE_KEYS,
    GAME_KEYS,
    PLAYER_KEYS,
    RETENTION,
)
from playtally.session import materialize

ACTIVATION_WINDOW = timedelta(hours=24)
FIRST_WEEK_DAYS = 7
REGULAR_USER_MIN_DAYS = 3


def retention_rates(
    login: DataFrame,
    register: DataFrame,
    as_of: date,
    day_numbers: Sequence[int] = (0, 1, 3, 7, 14, 30),
) -> DataFrame:
    """Compute the published retention metric as cohort rates, including days with zero retention."""
    register = before(register, as_of)
    cohort_logins = join_cohorts(build_cohorts(register), before(login, as_of))
    retained = count_retained(
        cohort_logins.filter(datediff("curr_date", "reg_date").isin(*day_numbers))
    )
    cohort_days = (
        filter_not_null(register, *PLAYER_KEYS)
        .groupBy("game_id", "env_code", col("day").alias("reg_date"))
        .agg(count("*").alias("cohort_size"))
        .withColumn("day_n", explode(lit(list(day_numbers))))
        .withColumn("curr_date", date_add("reg_date", "day_n"))
        .filter(col("curr_date") < as_of)
    )
    return (
        null_safe_join(cohort_days, retained, RETENTION.key, "left")
        .fillna({"ret_count": 0})
        .select("game_id", "env_code", "reg_date", "day_n", "cohort_size", "ret_count")
        .withColumn("ret_rate", col("ret_count") / col("cohort_size"))
    )


def retention_by_country(
    login: DataFrame,
    register: DataFrame,
    as_of: date,
    day_numbers: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Compute day-N and rolling retention by country of first registration.

    Each account is counted once, and only logins in its own environment qualify.
    ``retained_users`` logged in on exactly day N, and ``rolling_users`` on that day or later.
    """
    retained_flags = array(
        [bool_or(has_day(date_add("reg_date", n))) for n in day_numbers]
    )
    accounts = (
        get_first_registrations(before(register, as_of))
        .join(
            build_account_calendars(before(login, as_of)), ACCOUNT_SHUFFLE_KEYS, "left"
        )
        .groupBy(*ACCOUNT_KEYS, "reg_date", country_or_unknown().alias("country_code"))
        .agg(
            map_from_arrays(lit(list(day_numbers)), retained_flags).alias("milestones"),
            datediff(F.max(latest_day()), "reg_date").alias("last_age"),
        )
    )
    return (
        accounts.select("*", explode("milestones").alias("day_n", "was_back"))
        .filter(date_add("reg_date", "day_n") < as_of)
        .groupBy(*GAME_KEYS, "country_code", "day_n")
        .agg(
            count("*").alias("cohort_users"),
            count_if("was_back").alias("retained_users"),
            count_if(col("last_age") >= col("day_n")).alias("rolling_users"),
        )
        .withColumn("ret_rate", col("retained_users") / col("cohort_users"))
        .withColumn("rolling_rate", col("rolling_users") / col("cohort_users"))
    )


def weekly_cohort_retention(login: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort active in its registration week and each later week."""
    cohort_keys = [*GAME_KEYS, "cohort_week"]
    accounts = get_first_registration_times(register).select(
        *ACCOUNT_KEYS, week_start("reg_date").alias("cohort_week")
    )
    cohort_sizes = accounts.groupBy(cohort_keys).agg(count("*").alias("cohort_users"))
    return (
        accounts.join(get_account_weeks(login), ACCOUNT_SHUFFLE_KEYS)
        .filter(col("week_start") >= col("cohort_week"))
        .groupBy(
            *cohort_keys, weeks_between("cohort_week", "week_start").alias("week_n")
        )
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, cohort_keys)
        .select(*cohort_keys, "week_n", "cohort_users", "active_users")
        .withColumn("ret_rate", col("active_users") / col("cohort_users"))
    )


def summarize_first_week(login: DataFrame, register: DataFrame) -> DataFrame:
    """Summarize each registered account's first week of activity.

    ``wait_seconds`` is the time from registration to the next login, or null if there is no login
    within the activation window. ``return_days`` counts distinct login days in the following week.
    """
    registrations = get_first_registration_times(register)
    login_times = filter_valid_account_rows(login).select(*ACCOUNT_KEYS, "created_dt")
    logins = salted_join(
        login_times,
        registrations,
        ACCOUNT_SHUFFLE_KEYS,
        tasks=estimate_partitions(login_times),
    )

    registered_at = col("registered_at")
    login_at = col("created_dt")
    age_days = datediff(to_date(login_at), "reg_date")
    in_activation_window = login_at < registered_at + lit(ACTIVATION_WINDOW)
    first_week_logins = logins.filter(
        (login_at >= registered_at) & (age_days <= FIRST_WEEK_DAYS)
    )
    return (
        registrations.unionByName(first_week_logins, allowMissingColumns=True)
        .groupBy(*ACCOUNT_KEYS, "reg_date", "registered_at")
        .agg(
            seconds_between(
                registered_at, F.min(when(in_activation_window, login_at))
            ).alias("wait_seconds"),
            count_small_distinct(when(age_days > 0, age_days)).alias("return_days"),
        )
    )


def activation_funnel(login: DataFrame, register: DataFrame) -> DataFrame:
    """Count registered, activated, returned and regular users per daily registration cohort."""
    cohort_keys = [*GAME_KEYS, "reg_date"]
    accounts = summarize_first_week(login, register).select(
        *cohort_keys, "wait_seconds", "return_days"
    )
    accounts = materialize(accounts)
    is_activated = col("wait_seconds").isNotNull()
    funnel_counts = accounts.groupBy(cohort_keys).agg(
        count("*").alias("registered_users"),
        count_if(is_activated).alias("activated_users"),
        count_if(is_activated & (col("return_days") >= 1)).alias("returned_users"),
        count_if(is_activated & (col("return_days") >= REGULAR_USER_MIN_DAYS)).alias(
            "regular_users"
        ),
    )
    medians = exact_median(accounts, cohort_keys, "wait_seconds", "median_wait_seconds")
    return funnel_counts.join(medians, cohort_keys, "left")


def lifetime_survival(login: DataFrame, as_of: date, idle_days: int = 14) -> DataFrame:
    """Compute the Kaplan-Meier curve of account lifetime, in days from first to last login.

    An account has churned after ``idle_days`` without a login; the others are censored.
    """
    is_churned = col("last_day") < add_days(as_of, -idle_days)
    lifetimes = (
        filter_valid_account_rows(before(login, as_of))
        .groupBy(*ACCOUNT_KEYS)
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .groupBy(*GAME_KEYS, datediff("last_day", "first_day").alias("lifetime_days"))
        .agg(
            count_if(is_churned).alias("churned_users"),
            count_if(~is_churned).alias("censored_users"),
        )
    )
    game_window = Window.partitionBy(*GAME_KEYS)
    user_count = col("churned_users") + col("censored_users")
    at_risk = F.sum(user_count).over(game_window.orderBy(desc("lifetime_days")))
    conditional_survival = 1 - col("churned_users") / col("at_risk_users")
    return lifetimes.select(
        *GAME_KEYS,
        "lifetime_days",
        at_risk.alias("at_risk_users"),
        "churned_users",
        "censored_users",
    ).withColumn(
        "survival",
        product(conditional_survival).over(game_window.orderBy("lifetime_days")),
    )
