"""Audits of the logs and the scheduler's run history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import abuse, quality, schedule
from playtally.queries.defaults import (
    DAY_AFTER_SEASON,
    resolve_output_folder,
    read_login,
    read_logs,
    read_register,
)
from playtally.schemas import COUNTRIES, JOB_RUNS
from playtally.sources.parquet import Folder


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's date window, flagging reruns of successful runs."""
    return schedule.window_bounds(Folder(spark, data_dir).read(JOB_RUNS))


def target_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's source row count and whether it had data to write."""
    job_runs_df = Folder(spark, data_dir).read(JOB_RUNS)
    return schedule.target_counts(*read_logs(spark, data_dir), job_runs_df)


def log_quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DAY_AFTER_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a data quality report on rows the metric jobs would drop, miscount or fail to match."""
    countries_df = Folder(spark, data_dir).read(COUNTRIES)
    report_df = quality.check_logs(*read_logs(spark, data_dir), countries_df, as_of)
    return resolve_output_folder(spark, out_dir).save("log_quality_report", report_df)


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with duplicate registrations."""
    return quality.registration_conflicts(read_register(spark, data_dir))


def unknown_country_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down logins with an unknown country by cause, per game and month."""
    return quality.unknown_country_causes(*read_logs(spark, data_dir))


def late_load_profile(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Return the ingestion lag of each day's logins, for sizing the restatement lookback."""
    return quality.late_load_profile(read_login(spark, data_dir), as_of)


def suspect_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write suspected scripted, shared and farmed accounts to a table, with their abuse signals."""
    suspects_df = abuse.suspect_accounts(*read_logs(spark, data_dir))
    return resolve_output_folder(spark, out_dir).save("suspect_accounts", suspects_df)


def users_without_suspects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find suspect accounts and report daily active and new users with and without them."""
    suspects_df = suspect_accounts(spark, data_dir, out_dir)
    return abuse.count_users_excluding_suspects(
        suspects_df, *read_logs(spark, data_dir)
    )
