"""User activity reports by game, country, operating system and time period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import DateWindow
from playtally.plans import audience, crossplay, geography, sessions, trends
from playtally.queries.defaults import (
    DAY_AFTER_SEASON,
    SEASON_WINDOW,
    resolve_output_folder,
    read_login,
    read_logs,
)
from playtally.schemas import COUNTRIES, LOGOUT
from playtally.sources.parquet import Folder


def user_day_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write logins per account, day, country and OS to a date-partitioned table."""
    activity_df = audience.user_day_activity(*read_logs(spark, data_dir))
    return resolve_output_folder(spark, out_dir).save(
        "user_day_activity", activity_df, "login_date"
    )


def active_user_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active users with distinct-count subtotals over game, country and OS."""
    return audience.active_user_cube(*read_logs(spark, data_dir))


def stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of average DAU to MAU per game and month."""
    return audience.stickiness(read_login(spark, data_dir))


def dau_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active accounts by account tenure."""
    return audience.dau_by_tenure(*read_logs(spark, data_dir))


def os_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active accounts by the combination of operating systems they used."""
    return audience.os_overlap(read_login(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour per game and day."""
    return audience.peak_hours(read_login(spark, data_dir))


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts and durations per game and day."""
    return sessions.daily_sessions(read_login(spark, data_dir))


def daily_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute playtime per game and day by matching logins to logouts."""
    logout_df = Folder(spark, data_dir).read(LOGOUT)
    return sessions.daily_playtime(read_login(spark, data_dir), logout_df)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent accounts per game and day."""
    return sessions.peak_concurrency(read_login(spark, data_dir))


def rolling_active_users(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Count trailing 1, 7 and 30-day and month-to-date active accounts per game and day."""
    return trends.rolling_active_users(read_login(spark, data_dir), as_of)


def daily_kpi_report(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = SEASON_WINDOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the dashboard table of active, new and registered accounts per game and day."""
    report_df = trends.daily_kpi_report(*read_logs(spark, data_dir), window)
    return resolve_output_folder(spark, out_dir).save("daily_kpi_report", report_df)


def dau_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Detect outages and spikes in each game's daily active accounts."""
    return trends.dau_anomalies(read_login(spark, data_dir), as_of)


def growth_accounting(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Count new, retained, reactivated and churned accounts per week."""
    return trends.growth_accounting(read_login(spark, data_dir), as_of)


def top_countries(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the top-ranked countries per game and month."""
    return geography.top_countries(*read_logs(spark, data_dir), top_n)


def dau_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users by the country known as of each login."""
    return geography.dau_country_as_of(*read_logs(spark, data_dir))


def dau_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users by market, using each player's local date."""
    countries_df = Folder(spark, data_dir).read(COUNTRIES)
    return geography.dau_local_day(*read_logs(spark, data_dir), countries_df)


def game_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly audience overlap between games."""
    return crossplay.game_overlap(read_login(spark, data_dir))


def cross_game_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source games of each game's new accounts."""
    return crossplay.cross_game_flow(*read_logs(spark, data_dir))
