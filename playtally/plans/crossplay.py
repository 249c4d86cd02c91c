"""Audience overlap and user flow between the platform's games."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, last, lit, struct, when

from playtally.functions.dates import month_start
from playtally.operators.accounts import get_first_registration_times
from playtally.operators.counting import share_of_total
from playtally.operators.libraries import (
    count_users_by_game_set,
    count_shared_users,
    collect_user_games,
)
from playtally.operators.selection import filter_valid_account_rows
from playtally.operators.skew import find_busy, salted_join
from playtally.schemas import ACCOUNT_KEYS

_USER_KEYS = ("uid", "env_code")


def game_overlap(login: DataFrame) -> DataFrame:
    """Compute monthly user overlap per environment for each pair of games with shared users."""
    group_keys = ("env_code", "month_start")
    logins_df = filter_valid_account_rows(login).withColumn(
        "month_start", month_start("day")
    )
    overlaps_df = count_shared_users(
        count_users_by_game_set(collect_user_games(logins_df, group_keys), group_keys),
        group_keys,
    )
    is_same_game = col("game_a") == col("game_b")
    shared_users = col("shared_users")

    def get_audience_size(game_col: str) -> Column:
        return F.max(when(is_same_game, shared_users)).over(
            Window.partitionBy(*group_keys, game_col)
        )

    return (
        overlaps_df.withColumns(
            {
                "users_a": get_audience_size("game_a"),
                "users_b": get_audience_size("game_b"),
            }
        )
        .filter(~is_same_game)
        .select(*group_keys, "game_a", "game_b", "users_a", "users_b", "shared_users")
        .withColumn(
            "jaccard", shared_users / (col("users_a") + col("users_b") - shared_users)
        )
    )


def cross_game_flow(
    login: DataFrame, register: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count each game's new accounts by the last other game the user played before registering.

    ``from_game`` is null if there is none within ``lookback``. Ties go to the lowest game ID.
    """
    registrations_df = get_first_registration_times(register).withColumnRenamed(
        "game_id", "to_game"
    )
    timeline_df = _prune_skewed_logins(login, registrations_df).unionByName(
        registrations_df.select(
            *_USER_KEYS, "to_game", col("registered_at").alias("time")
        ),
        allowMissingColumns=True,
    )

    # For equal timestamps, registrations sort first and the lowest game ID sorts last.
    user_window = Window.partitionBy(*_USER_KEYS).orderBy(
        "time", desc_nulls_first("game_id")
    )

    def get_previous_non_null(value: Column) -> Column:
        preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
        return last(value, ignorenulls=True).over(preceding_window)

    # If the latest login is in the new game itself, use the login before the latest game switch.
    current_login = when(col("game_id").isNotNull(), struct("game_id", "time"))
    last_login = col("last_login")
    last_game = col("last_login.game_id")
    login_before_switch = get_previous_non_null(
        when(col("game_id") != last_game, last_login)
    )
    origin_login = when(col("to_game") != last_game, last_login).otherwise(
        login_before_switch
    )
    is_within_lookback = col("origin.time") >= col("time") - lit(lookback)
    return (
        timeline_df.withColumn("last_login", get_previous_non_null(current_login))
        .withColumn("origin", origin_login)
        .filter(col("to_game").isNotNull())
        .withColumn("from_game", when(is_within_lookback, col("origin.game_id")))
        .groupBy("env_code", "to_game", "from_game")
        .agg(count("*").alias("new_users"))
        .withColumn("user_share", share_of_total("new_users", ["env_code", "to_game"]))
    )


def _prune_skewed_logins(login: DataFrame, registrations_df: DataFrame) -> DataFrame:
    """Drop logins of hot-key users that cannot be the latest before a registration.

    For each of their accounts, keep the last login of each day and the last login before each
    registration on the same day. Other users' logins are not pruned.
    """
    logins_df = filter_valid_account_rows(login).select(
        *ACCOUNT_KEYS, "day", col("created_dt").alias("time")
    )
    is_hot_key = find_busy(logins_df, _USER_KEYS)
    skewed_logins_df = logins_df.filter(is_hot_key)
    last_login_time = F.max("time").alias("time")
    skewed_registrations_df = registrations_df.filter(is_hot_key).withColumnRenamed(
        "reg_date", "day"
    )
    last_per_day_df = skewed_logins_df.groupBy(*ACCOUNT_KEYS, "day").agg(
        last_login_time
    )
    last_before_registration_df = (
        salted_join(
            skewed_logins_df,
            skewed_registrations_df,
            [*_USER_KEYS, "day"],
            is_busy=is_hot_key,
        )
        .filter(col("time") < col("registered_at"))
        .groupBy(*ACCOUNT_KEYS, "day", "registered_at")
        .agg(last_login_time)
        .drop("registered_at")
    )
    pruned_df = (
        logins_df.filter(~is_hot_key)
        .unionByName(last_per_day_df)
        .unionByName(last_before_registration_df)
    )
    return pruned_df.drop("day")
