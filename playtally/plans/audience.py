"""Active user metrics by operating system, tenure, hour and login frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    explode,
    last_day,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from playtally.functions.bits import bitset_agg, bitset_contains
from playtally.functions.dates import month_start
from playtally.operators.accounts import (
    build_account_calendars,
    get_first_registration_times,
)
from playtally.operators.attribution import with_country
from playtally.operators.calendars import count_days, each_day
from playtally.operators.counting import share_of_total
from playtally.operators.selection import (
    filter_valid_account_rows,
    drop_null_days,
    filter_not_null,
)
from playtally.operators.sizing import partitioned, estimate_partitions_for_count
from playtally.schemas import ACCOUNT_KEYS, ACCOUNT_SHUFFLE_KEYS, GAME_KEYS


def user_day_activity(login: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate logins by account, day, country and OS, the base grain for active user counts."""
    daily_logins_df = (
        drop_null_days(login)
        .groupBy(*ACCOUNT_KEYS, col("day").alias("login_date"), "os_code")
        .agg(
            count("*").alias("login_rows"),
            F.min("created_dt").alias("first_login_at"),
            F.max("created_dt").alias("last_login_at"),
        )
    )
    key_cols = [*ACCOUNT_KEYS, "login_date", "country_code", "os_code"]
    measure_cols = ["login_rows", "first_login_at", "last_login_at"]
    return with_country(daily_logins_df, register).select(*key_cols, *measure_cols)


def active_user_cube(login: DataFrame, register: DataFrame) -> DataFrame:
    """Compute monthly active users with subtotals, counting each user once per subtotal.

    Rolled-up dimensions are null. The ``rolled_up`` bitmask distinguishes them from null codes:
    4 for the game, 2 for the country and 1 for the operating system.
    """
    dimension_bits = {"game_id": 2, "country_code": 1, "os_code": 0}
    users_df = drop_null_days(login).select(
        month_start("day").alias("month_start"), *ACCOUNT_KEYS, "os_code"
    )
    grouping_ids = list(range(2 ** len(dimension_bits)))
    approx_distinct_rows = users_df.agg(
        approx_count_distinct(xxhash64(*users_df.columns))
    ).first()[0]
    num_partitions = estimate_partitions_for_count(
        login.sparkSession, approx_distinct_rows * len(grouping_ids)
    )
    # Repartition by user before exploding into the eight grouping sets. The exploded rows are
    # then deduplicated within each task, whereas ``cube`` would shuffle all of them.
    return (
        with_country(
            partitioned(users_df.distinct(), ACCOUNT_SHUFFLE_KEYS, num_partitions),
            register,
        )
        .transform(partitioned, ["month_start", "env_code", "uid"], num_partitions)
        .withColumn("rolled_up", explode(lit(grouping_ids)))
        .withColumns(
            {
                dim: when(~bitset_contains("rolled_up", bit), col(dim))
                for dim, bit in dimension_bits.items()
            }
        )
        .groupBy("month_start", "env_code", *dimension_bits, "rolled_up")
        .agg(count_distinct("uid").alias("login_count"))
    )


def stickiness(login: DataFrame) -> DataFrame:
    """Compute stickiness (average DAU / MAU) and a histogram of accounts by active day count."""
    days_in_month = dayofmonth(last_day("month_start"))
    avg_daily_users = col("account_days") / days_in_month
    users_by_days = transform(
        sequence(lit(1), days_in_month),
        lambda active_days: coalesce(try_element_at("histogram", active_days), lit(0)),
    )
    return (
        build_account_calendars(login)
        .groupBy(*GAME_KEYS, "month_start", count_days().alias("active_days"))
        .agg(count("*").alias("users"))
        .groupBy(*GAME_KEYS, "month_start")
        .agg(
            F.sum("users").alias("monthly_users"),
            F.sum(col("users") * col("active_days")).alias("account_days"),
            map_from_entries(collect_list(struct("active_days", "users"))).alias(
                "histogram"
            ),
        )
        .select(
            *GAME_KEYS,
            "month_start",
            "monthly_users",
            avg_daily_users.alias("avg_daily_users"),
            (avg_daily_users / col("monthly_users")).alias("stickiness"),
            users_by_days.alias("users_by_days"),
        )
    )


def dau_by_tenure(login: DataFrame, register: DataFrame) -> DataFrame:
    """Count daily active accounts, bucketed by days since first registration."""
    tenure_days = datediff("day", "reg_date")
    tenure_bucket = (
        when(tenure_days >= 30, "days_30_plus")
        .when(tenure_days >= 7, "days_7_29")
        .when(tenure_days >= 1, "days_1_6")
        .when(tenure_days == 0, "new")
        .otherwise("unregistered")
    )
    return (
        build_account_calendars(login)
        .join(get_first_registration_times(register), ACCOUNT_SHUFFLE_KEYS, "left")
        .transform(each_day)
        .groupBy(
            *GAME_KEYS, col("day").alias("login_date"), tenure_bucket.alias("tenure")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "user_share", share_of_total("active_users", [*GAME_KEYS, "login_date"])
        )
    )


def os_overlap(login: DataFrame) -> DataFrame:
    """Count monthly active accounts by the exact combination of operating systems they used."""
    return (
        filter_not_null(filter_valid_account_rows(login), "os_code")
        .groupBy(*ACCOUNT_SHUFFLE_KEYS, month_start("day").alias("month_start"))
        .agg(sort_array(collect_set("os_code")).alias("os_codes"))
        .groupBy(*GAME_KEYS, "month_start", "os_codes")
        .agg(count("*").alias("active_users"))
        .withColumn(
            "user_share", share_of_total("active_users", [*GAME_KEYS, "month_start"])
        )
    )


def peak_hours(login: DataFrame) -> DataFrame:
    """Find the peak UTC hour by distinct accounts per game and day. Ties go to the earliest."""
    users_by_hour = array(
        *(count_if(bitset_contains("hours", hour)) for hour in range(24))
    )
    peak_users = array_max("users_by_hour")
    return (
        filter_valid_account_rows(login)
        .groupBy(*ACCOUNT_KEYS, col("day").alias("login_date"))
        .agg(bitset_agg(F.hour("created_dt")).alias("hours"))
        .groupBy(*GAME_KEYS, "login_date")
        .agg(
            count("*").alias("daily_users"),
            users_by_hour.alias("users_by_hour"),
            bit_count(bit_or("hours")).alias("active_hours"),
        )
        .select(
            *GAME_KEYS,
            "login_date",
            "daily_users",
            (array_position("users_by_hour", peak_users) - 1)
            .cast("int")
            .alias("peak_hour"),
            peak_users.alias("peak_users"),
            "active_hours",
        )
    )
