"""Geographic metrics: country rankings, point-in-time country attribution and DAU by local date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    row_number,
    struct,
)

from playtally.functions.dates import month_start
from playtally.functions.times import local_date, tumbling_window_start, zone_or_utc
from playtally.operators.attribution import country_or_unknown, with_country
from playtally.operators.counting import count_distinct_users
from playtally.operators.selection import (
    filter_valid_account_rows,
    drop_null_days,
    filter_not_null,
)
from playtally.operators.skew import lookup_join
from playtally.operators.timelines import join_state_as_of
from playtally.schemas import ACCOUNT_KEYS, ACCOUNT_SHUFFLE_KEYS, GAME_KEYS


def top_countries(login: DataFrame, register: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each game's top countries by monthly active users, with their share of its total.

    A user with several countries counts in each of them, but only once in the total.
    """
    game_month_keys = [*GAME_KEYS, "month_start"]
    users_df = filter_not_null(drop_null_days(login), "uid").select(
        *ACCOUNT_KEYS, month_start("day").alias("month_start")
    )
    user_window = Window.partitionBy("uid", *game_month_keys).orderBy("country_code")
    country_counts_df = (
        with_country(users_df.distinct(), register)
        .withColumn("is_first_country", row_number().over(user_window) == 1)
        .groupBy(*game_month_keys, "country_code")
        .agg(
            count("*").alias("login_count"),
            count_if("is_first_country").alias("own_users"),
        )
    )
    game_month_window = Window.partitionBy(*game_month_keys)
    total_users = F.sum("own_users").over(game_month_window)
    country_rank = row_number().over(
        game_month_window.orderBy(desc("login_count"), "country_code")
    )
    return country_counts_df.select(
        *game_month_keys,
        country_rank.alias("place"),
        "country_code",
        "login_count",
        (col("login_count") / total_users).alias("user_share"),
    ).filter(col("place") <= top_n)


def dau_country_as_of(login: DataFrame, register: DataFrame) -> DataFrame:
    """Count daily active users by the country of the latest registration as of each login.

    Unlike the published metric, past days do not change when an account registers again.
    Registration timestamp ties are broken by the greatest ID, then the greatest country code.
    """
    logins_df = drop_null_days(login).select(*ACCOUNT_KEYS, "os_code", "created_dt")
    state = struct("id", "country_code").alias("state")
    country_changes_df = filter_valid_account_rows(register).select(
        *ACCOUNT_KEYS, "created_dt", state
    )
    group_cols = [
        *GAME_KEYS,
        col("day").alias("login_date"),
        country_or_unknown("state.country_code").alias("country_code"),
        "os_code",
    ]
    return count_distinct_users(
        join_state_as_of(logins_df, country_changes_df, ACCOUNT_SHUFFLE_KEYS),
        group_cols,
        "login_count",
    )


def dau_local_day(
    login: DataFrame, register: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count daily active users by market, using the local date in each country's time zone.

    Falls back to UTC if a country is not listed or its time zone is not a valid IANA name.
    """
    # Local dates change on quarter hours, so each 15-minute slot's first and last login suffice.
    slots_df = (
        drop_null_days(login)
        .groupBy(
            *ACCOUNT_KEYS,
            tumbling_window_start("created_dt", timedelta(minutes=15)).alias("slot"),
        )
        .agg(F.min("created_dt").alias("head"), F.max("created_dt").alias("tail"))
    )
    time_zone = zone_or_utc(countries.sparkSession, col("time_zone"))
    time_zones_df = countries.select("country_code", "market", time_zone.alias("zone"))
    local_dates = array(
        *(local_date(col(time_col), col("zone")) for time_col in ("head", "tail"))
    )
    localized_df = (
        lookup_join(
            with_country(slots_df, register), time_zones_df, ["country_code"], "left"
        )
        .fillna({"zone": "UTC"})
        .withColumn("local_date", explode(array_distinct(local_dates)))
    )
    return count_distinct_users(
        localized_df, [*GAME_KEYS, "market", "local_date"], "login_count"
    )
