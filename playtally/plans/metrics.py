"""The five published metrics: daily, weekly and monthly active users, new users and retention.

Each metric has two forms: a single window for scheduled runs, and a series over every window
that overlaps the input, which backfills any date range in one pass.

Active users are distinct ``uid`` by environment, game, country and operating system. A user with
multiple operating systems or countries is counted under each, so the counts are not additive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, date_sub, last_day, lit, struct

from playtally.functions.dates import MONTH, ONE_DAY, SEVEN_DAYS, DateWindow, Period
from playtally.operators.attribution import with_country
from playtally.operators.calendars import each_day, to_calendars
from playtally.operators.cohorts import build_cohorts, count_retained, join_cohorts
from playtally.operators.counting import count_distinct_users, count_rolling_users
from playtally.operators.projection import with_window_bounds
from playtally.operators.selection import before, drop_null_days, filter_by_window
from playtally.schemas import (
    ACCOUNT_KEYS,
    DATE,
    DAU,
    GAME_KEYS,
    LOGIN,
    MAU,
    NRU,
    REGISTER,
    RETENTION,
    STRING,
    WAU,
    TableSpec,
    columns,
)

_DIMENSION_COLUMNS = (*GAME_KEYS, "country_code", "os_code")


def _count_active_users(users: DataFrame, *period_cols: Column) -> DataFrame:
    # Rows are already deduplicated, so a plain count is exact and avoids shuffling by user.
    return users.groupBy(*_DIMENSION_COLUMNS, *period_cols).agg(
        count("uid").alias("login_count")
    )


def build_user_calendars(login: DataFrame, register: DataFrame) -> DataFrame:
    """Build login calendars by account, OS and country, the only input to active-user counts."""
    return with_country(to_calendars(login, [*ACCOUNT_KEYS, "os_code"]), register)


def count_daily(calendars: DataFrame) -> DataFrame:
    """Compute DAU rows from the output of :func:`build_user_calendars`."""
    return _count_active_users(
        each_day(calendars), col("day").alias("login_date")
    ).select(DAU.column_names)


def count_weekly(calendars: DataFrame) -> DataFrame:
    """Compute WAU rows from the output of :func:`build_user_calendars`."""
    start_date = date_sub("end_day", SEVEN_DAYS.length - 1)
    return (
        count_rolling_users(
            calendars,
            _DIMENSION_COLUMNS,
            {"login_count": start_date},
            SEVEN_DAYS.length,
        )
        .withColumns({"login_start_date": start_date, "login_end_date": col("end_day")})
        .select(WAU.column_names)
    )


def count_monthly(calendars: DataFrame) -> DataFrame:
    """Compute MAU rows from the output of :func:`build_user_calendars`."""
    counts = _count_active_users(
        calendars, col("month_start").alias("login_start_date")
    )
    with_end_date = counts.withColumn("login_end_date", last_day("login_start_date"))
    return with_end_date.select(MAU.column_names)


# Jobs that need all three tables build the calendars once and reuse them for each aggregation.
ACTIVE_USER_COUNTS = {"dau": count_daily, "wau": count_weekly, "mau": count_monthly}


def count_active_users_in_window(
    login: DataFrame, register: DataFrame, window: DateWindow
) -> DataFrame:
    """Count active users in a single date window."""
    users = filter_by_window(login, window).select(*ACCOUNT_KEYS, "os_code").distinct()
    counts = _count_active_users(with_country(users, register))
    return with_window_bounds(counts, window).select(WAU.column_names)


def dau(login: DataFrame, register: DataFrame, as_of: date) -> DataFrame:
    """Count active users on the day before ``as_of``."""
    counts = count_active_users_in_window(login, register, ONE_DAY.before(as_of))
    return counts.withColumnRenamed("login_end_date", "login_date").select(
        DAU.column_names
    )


def dau_series(login: DataFrame, register: DataFrame) -> DataFrame:
    """Count active users for each day."""
    return count_daily(build_user_calendars(login, register))


def wau(login: DataFrame, register: DataFrame, as_of: date) -> DataFrame:
    """Count active users in the seven days before ``as_of``."""
    return count_active_users_in_window(login, register, SEVEN_DAYS.before(as_of))


def wau_series(login: DataFrame, register: DataFrame) -> DataFrame:
    """Count active users per rolling seven-day window, ending up to six days after the last login."""
    return count_weekly(build_user_calendars(login, register))


def mau(login: DataFrame, register: DataFrame, as_of: date) -> DataFrame:
    """Count active users in the last full calendar month before ``as_of``."""
    return count_active_users_in_window(login, register, MONTH.before(as_of))


def mau_series(login: DataFrame, register: DataFrame) -> DataFrame:
    """Count active users for each calendar month."""
    return count_monthly(build_user_calendars(login, register))


def nru(register: DataFrame, as_of: date) -> DataFrame:
    """Count users who registered on the day before ``as_of``."""
    return nru_series(filter_by_window(register, ONE_DAY.before(as_of)))


def nru_series(register: DataFrame) -> DataFrame:
    """Count users who registered each day, including re-registrations. Null countries stay null."""
    group_cols = [*GAME_KEYS, "country_code", col("day").alias("register_date")]
    return count_distinct_users(drop_null_days(register), group_cols, "register_count")


def retention(login: DataFrame, register: DataFrame, as_of: date) -> DataFrame:
    """Count registrations whose player logged in the day before ``as_of``, by registration date."""
    return retention_series(
        filter_by_window(login, ONE_DAY.before(as_of)), before(register, as_of)
    )


def retention_series(login: DataFrame, register: DataFrame) -> DataFrame:
    """Compute retention for each registration date and login date, including day 0.

    Logins match across environments; results are reported under the registration's environment.
    """
    return count_retained(join_cohorts(build_cohorts(register), login))


@dataclass(frozen=True)
class Metric:
    """Definition used by jobs to compute and publish a metric.

    Attributes:
        table: The published table, partitioned by window end date.
        period: Resolves an as-of date to a window.
        inputs: Input log tables, in argument order. The window applies to the first.
        for_date: Computes a single window from the logs and an as-of date.
        series: Computes all windows from the logs.
    """

    table: TableSpec
    period: Period
    inputs: tuple[TableSpec, ...]
    for_date: Callable[..., DataFrame]
    series: Callable[..., DataFrame]


METRICS = {
    "dau": Metric(DAU, ONE_DAY, (LOGIN, REGISTER), dau, dau_series),
    "wau": Metric(WAU, SEVEN_DAYS, (LOGIN, REGISTER), wau, wau_series),
    "mau": Metric(MAU, MONTH, (LOGIN, REGISTER), mau, mau_series),
    "nru": Metric(NRU, ONE_DAY, (REGISTER,), nru, nru_series),
    "retention": Metric(
        RETENTION, ONE_DAY, (LOGIN, REGISTER), retention, retention_series
    ),
}


def get_metric(name: str) -> Metric:
    """Look up a metric by its exact job name."""
    if name not in METRICS:
        raise ValueError(f"unknown job {name!r}: expected one of {', '.join(METRICS)}")
    return METRICS[name]


def build_covering_windows(day: Column, job_names: Sequence[str]) -> Column:
    """Build an array with the ``metric`` and bounds of each job window that contains ``day``."""
    windows = [
        struct(lit(name), *bounds)
        for name in job_names
        for bounds in METRICS[name].period.bounds_covering(day)
    ]
    window_schema = columns(metric=STRING, login_start_date=DATE, login_end_date=DATE)
    return array([window.cast(window_schema) for window in windows])
