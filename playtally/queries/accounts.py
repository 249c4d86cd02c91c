"""Cohort and account-level reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import lifecycle, profiles, sessions
from playtally.queries.defaults import (
    DAY_AFTER_SEASON,
    resolve_output_folder,
    read_login,
    read_logs,
)


def retention_rates(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Return day 0, 1, 3, 7, 14 and 30 retention rates by registration date."""
    return lifecycle.retention_rates(*read_logs(spark, data_dir), as_of)


def retention_by_country(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Return strict and rolling day 1, 7 and 30 retention by each account's first country."""
    return lifecycle.retention_by_country(*read_logs(spark, data_dir), as_of)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort retention matrix by registration week and activity week."""
    return lifecycle.weekly_cohort_retention(*read_logs(spark, data_dir))


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new-account funnel: registration, first login, return and habitual use."""
    return lifecycle.activation_funnel(*read_logs(spark, data_dir))


def lifetime_survival(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Return the survival curve of account lifetimes for each game."""
    return lifecycle.lifetime_survival(read_login(spark, data_dir), as_of)


def account_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DAY_AFTER_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one row per account summarizing its history, for lookups and win-back lists."""
    profile_df = profiles.account_profile(*read_logs(spark, data_dir), as_of)
    return resolve_output_folder(spark, out_dir).save("account_profile", profile_df)


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's logins, merging reconnects into a single session."""
    return sessions.login_sessions(read_login(spark, data_dir))


def login_streaks(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Return each account's longest and current streak of consecutive login days."""
    return profiles.login_streaks(read_login(spark, data_dir), as_of)
