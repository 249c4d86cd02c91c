"""Intermediate steps of the metric jobs, for tracing a published metric back to its source rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import ONE_DAY, SEVEN_DAYS
from playtally.operators.attribution import country_or_unknown, with_country
from playtally.operators.cohorts import (
    build_cohorts,
    count_retained,
    join_cohorts,
    get_player_days,
)
from playtally.operators.counting import count_distinct_users
from playtally.operators.projection import project_to_dates, with_window_bounds
from playtally.operators.selection import before, filter_by_days, filter_by_window
from playtally.queries.defaults import RUN_DATE, read_login, read_logs, read_register
from playtally.schemas import GAME_KEYS, LOGIN, REGISTER


def login_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logins with the declared schema."""
    return read_login(spark, data_dir).select(LOGIN.column_names)


def register_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations with the declared schema."""
    return read_register(spark, data_dir).select(REGISTER.column_names)


def login_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logins with timestamps truncated to dates."""
    return project_to_dates(read_login(spark, data_dir), LOGIN)


def register_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations with timestamps truncated to dates."""
    return project_to_dates(read_register(spark, data_dir), REGISTER)


def logins_of_yesterday(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the logins for a daily run, which covers the day before ``as_of``."""
    return filter_by_window(read_login(spark, data_dir), ONE_DAY.before(as_of))


def logins_of_days(
    spark: SparkSession,
    data_dir: str,
    days: Collection[date] = (date(2023, 12, 31), date(2024, 2, 29), date(2024, 3, 15)),
) -> DataFrame:
    """Return the logins for a catch-up run over ``days``."""
    return filter_by_days(read_login(spark, data_dir), days)


def logins_of_week(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the logins for a weekly run, which covers the seven days before ``as_of``."""
    return filter_by_window(read_login(spark, data_dir), SEVEN_DAYS.before(as_of))


def logins_with_window(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the logins for a weekly run with the window's start and end dates added."""
    return with_window_bounds(
        logins_of_week(spark, data_dir, as_of), SEVEN_DAYS.before(as_of)
    )


def registrations_so_far(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the registrations for a retention run: all those before ``as_of``."""
    return before(read_register(spark, data_dir), as_of)


def registrations_without(
    spark: SparkSession,
    data_dir: str,
    drop_columns: Collection[str] = ("id", "item_id", "country_code", "os_code"),
) -> DataFrame:
    """Return all registrations without ``drop_columns``, ignoring names not in the schema."""
    return register_log(spark, data_dir).drop(*drop_columns)


def registrations_with_default_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations, filling null country codes with the unknown-country code."""
    return register_log(spark, data_dir).withColumn(
        "country_code", country_or_unknown()
    )


def logins_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per login and attributed country."""
    login_df = login_log(spark, data_dir)
    register_df = read_register(spark, data_dir)
    return with_country(login_df, register_df, aggregated=False)


def users_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per game and operating system across the full log."""
    return count_distinct_users(
        read_login(spark, data_dir), [*GAME_KEYS, "os_code"], "login_count"
    )


def player_login_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login dates for each game and user."""
    return get_player_days(read_login(spark, data_dir))


def retained_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player's daily registrations to the dates on which the player was retained."""
    login_df, register_df = read_logs(spark, data_dir)
    return join_cohorts(build_cohorts(register_df), login_df)


def retained_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained registrations per cohort and day without publishing the result."""
    return count_retained(retained_registrations(spark, data_dir))
