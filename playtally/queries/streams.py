"""Run the streaming jobs by replaying a data folder's history, with query restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.queries.defaults import resolve_output_folder
from playtally.sources.parquet import Folder
from playtally.streaming.accounts import AccountState, FirstLogins, Sessions
from playtally.streaming.intake import DistinctLogins, LateLogins, RegistrationBursts
from playtally.streaming.job import StreamJob
from playtally.streaming.metrics import (
    DailyActiveUsers,
    NewUsers,
    Retention,
    SlidingWeeklyUsers,
)
from playtally.streaming.replay import replay


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    job_cls: type[StreamJob],
    **options: object,
) -> DataFrame:
    target = resolve_output_folder(spark, out_dir)
    return replay(
        job_cls(target, **options), Folder(spark, data_dir), target.subfolder("landing")
    )


def stream_dau(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the DAU table from the login stream and the full registration log."""
    source = Folder(spark, data_dir)
    return _replay_job(spark, data_dir, out_dir, DailyActiveUsers, registrations=source)


def stream_wau(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count active accounts per game over a sliding seven-day window of the login stream."""
    return _replay_job(spark, data_dir, out_dir, SlidingWeeklyUsers)


def stream_nru(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the NRU table from the registration stream."""
    return _replay_job(spark, data_dir, out_dir, NewUsers)


def stream_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the retention table from the login and registration streams."""
    return _replay_job(spark, data_dir, out_dir, Retention)


def stream_login_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed logins that have a timestamp and write them partitioned by date."""
    return _replay_job(spark, data_dir, out_dir, DistinctLogins)


def stream_account_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each account's last-seen time and operating system from the login stream."""
    return _replay_job(spark, data_dir, out_dir, AccountState)


def stream_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the login stream by account."""
    return _replay_job(spark, data_dir, out_dir, Sessions).drop(
        "start_date", "end_date"
    )


def stream_first_login(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which streamed registrations were followed by a streamed login within an hour."""
    return _replay_job(spark, data_dir, out_dir, FirstLogins)


def stream_registration_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect hourly spikes in the registration stream relative to the previous day."""
    return _replay_job(spark, data_dir, out_dir, RegistrationBursts).drop("day")


def stream_late_logins(
    spark: SparkSession, data_dir: str, grace_days: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Count each day's arrivals in the late-login stream, within and after the grace period."""
    return _replay_job(spark, data_dir, out_dir, LateLogins, grace_days=grace_days)
