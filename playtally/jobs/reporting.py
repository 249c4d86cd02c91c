"""Registry of reports and predictions for a scheduler. Each run writes a dated snapshot."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_add, last_day, lit, to_date

from playtally.functions.dates import ONE_DAY, DateWindow, TrailingDays
from playtally.models.churn import predict_churn
from playtally.models.engagement import project_engagement
from playtally.models.first_week import predict_return
from playtally.models.forecast import forecast_dau
from playtally.models.markets import infer_markets
from playtally.models.recommendation import explode_recommendations, recommend_games
from playtally.models.return_curve import fit_return_curve
from playtally.models.segments import segment_accounts
from playtally.plans import (
    abuse,
    audience,
    crossplay,
    geography,
    lifecycle,
    profiles,
    quality,
    reconciliation,
    schedule,
    sessions,
    sketches,
    trends,
)
from playtally.schemas import (
    COUNTRIES,
    DAU,
    JOB_RUNS,
    LOGIN,
    LOGOUT,
    MAU,
    REGISTER,
    WAU,
    TableSpec,
)
from playtally.sources.parquet import Folder
from playtally.sources.stores import Source

logger = logging.getLogger(__name__)

# Default dashboard date range, used when no start date is given.
DASHBOARD_PERIOD = TrailingDays(90)


@dataclass(frozen=True)
class ReportInputs:
    """Lazily loaded report inputs. Only the tables that a report accesses need to exist.

    ``first`` is the report's start date. The logs are always read with their full history.
    """

    source: Source
    as_of: date
    first: date | None = None

    @property
    def login(self) -> DataFrame:
        return self.source.read(LOGIN)

    @property
    def register(self) -> DataFrame:
        return self.source.read(REGISTER)

    @property
    def logs(self) -> tuple[DataFrame, DataFrame]:
        return self.login, self.register

    @property
    def countries(self) -> DataFrame:
        return self.source.read(COUNTRIES)

    @property
    def job_runs(self) -> DataFrame:
        return self.source.read(JOB_RUNS)

    @property
    def active_users(self) -> list[DataFrame]:
        return [self.source.read(spec) for spec in (DAU, WAU, MAU)]

    @property
    def dashboard_days(self) -> DateWindow:
        default_window = DASHBOARD_PERIOD.before(self.as_of)
        return DateWindow(self.first or default_window.start, default_window.end)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    # Activity
    "user_day_activity": lambda ctx: audience.user_day_activity(*ctx.logs),
    "active_user_cube": lambda ctx: audience.active_user_cube(*ctx.logs),
    "stickiness": lambda ctx: audience.stickiness(ctx.login),
    "dau_by_tenure": lambda ctx: audience.dau_by_tenure(*ctx.logs),
    "os_overlap": lambda ctx: audience.os_overlap(ctx.login),
    "peak_hours": lambda ctx: audience.peak_hours(ctx.login),
    "rolling_active_users": lambda ctx: trends.rolling_active_users(
        ctx.login, ctx.as_of
    ),
    "daily_kpi_report": lambda ctx: trends.daily_kpi_report(
        *ctx.logs, ctx.dashboard_days
    ),
    "dau_anomalies": lambda ctx: trends.dau_anomalies(ctx.login, ctx.as_of),
    "growth_accounting": lambda ctx: trends.growth_accounting(ctx.login, ctx.as_of),
    "top_countries": lambda ctx: geography.top_countries(*ctx.logs),
    "dau_country_as_of": lambda ctx: geography.dau_country_as_of(*ctx.logs),
    "dau_local_day": lambda ctx: geography.dau_local_day(*ctx.logs, ctx.countries),
    "game_overlap": lambda ctx: crossplay.game_overlap(ctx.login),
    "cross_game_flow": lambda ctx: crossplay.cross_game_flow(*ctx.logs),
    "login_sessions": lambda ctx: sessions.login_sessions(ctx.login),
    "daily_sessions": lambda ctx: sessions.daily_sessions(ctx.login),
    "daily_playtime": lambda ctx: sessions.daily_playtime(
        ctx.login, ctx.source.read(LOGOUT)
    ),
    "peak_concurrency": lambda ctx: sessions.peak_concurrency(ctx.login),
    # Cohorts and accounts
    "retention_rates": lambda ctx: lifecycle.retention_rates(*ctx.logs, ctx.as_of),
    "retention_by_country": lambda ctx: lifecycle.retention_by_country(
        *ctx.logs, ctx.as_of
    ),
    "weekly_cohort_retention": lambda ctx: lifecycle.weekly_cohort_retention(*ctx.logs),
    "activation_funnel": lambda ctx: lifecycle.activation_funnel(*ctx.logs),
    "lifetime_survival": lambda ctx: lifecycle.lifetime_survival(ctx.login, ctx.as_of),
    "account_profile": lambda ctx: profiles.account_profile(*ctx.logs, ctx.as_of),
    "login_streaks": lambda ctx: profiles.login_streaks(ctx.login, ctx.as_of),
    # Audits
    "window_bounds": lambda ctx: schedule.window_bounds(ctx.job_runs),
    "target_count": lambda ctx: schedule.target_counts(*ctx.logs, ctx.job_runs),
    "log_quality_report": lambda ctx: quality.check_logs(
        *ctx.logs, ctx.countries, ctx.as_of
    ),
    "registration_conflicts": lambda ctx: quality.registration_conflicts(ctx.register),
    "unknown_country_causes": lambda ctx: quality.unknown_country_causes(*ctx.logs),
    "late_load_profile": lambda ctx: quality.late_load_profile(ctx.login, ctx.as_of),
    "reconciliation": lambda ctx: reconciliation.reconcile_active_users(
        *ctx.active_users
    ),
    "suspect_accounts": lambda ctx: abuse.suspect_accounts(*ctx.logs),
    # Sketches and approximations
    "daily_user_sketches": lambda ctx: sketches.daily_user_sketches(ctx.login),
    "weekly_user_sketches": lambda ctx: sketches.weekly_user_sketches(ctx.login),
    "approx_login_gaps": lambda ctx: sketches.approx_login_gaps(ctx.login),
    "heavy_login_users": lambda ctx: sketches.heavy_login_users(ctx.login),
    # Predictions, excluding label columns whose values are not yet known
    "engagement_projection": lambda ctx: project_engagement(ctx.login, ctx.as_of),
    "retention_curve_fit": lambda ctx: fit_return_curve(ctx.login, ctx.as_of),
    "player_segments": lambda ctx: segment_accounts(ctx.login, ctx.as_of),
    "churn_prediction": lambda ctx: predict_churn(*ctx.logs, ctx.as_of).drop("churned"),
    "new_user_return_prediction": lambda ctx: (
        predict_return(*ctx.logs, ONE_DAY.before(ctx.as_of)).drop("came_back")
    ),
    "dau_forecast": lambda ctx: forecast_dau(ctx.login, ctx.as_of).drop("actual_users"),
    "market_inference": lambda ctx: infer_markets(*ctx.logs, ctx.countries, ctx.as_of),
    "next_game_recommendation": lambda ctx: explode_recommendations(
        recommend_games(ctx.login, ctx.as_of)
    ),
}


def _filter_from_day(name: str, df: DataFrame, start_date: date) -> DataFrame:
    """Keep report rows whose day, week, month or session ends on or after ``start_date``."""
    date_columns = (
        "login_date",
        "report_date",
        "local_date",
        "reg_date",
        "login_end_date",
        "day",
        "as_of",
    )
    period_ends = {
        **{column: col(column) for column in date_columns},
        **{
            column: date_add(column, 6)
            for column in ("week_start", "week", "cohort_week")
        },
        "month_start": last_day("month_start"),
        "ended_at": to_date("ended_at"),
    }
    for column in df.columns:
        if column in period_ends:
            return df.filter(period_ends[column] >= start_date)
    raise ValueError(
        f"{name} sums up the whole history and cannot start on a first day"
    )


def publish_report(name: str, inputs: ReportInputs, target: Folder) -> DataFrame:
    """Write a report to table ``name``, with its as-of date as the ``snapshot_date`` partition.

    A rerun overwrites that snapshot, even if the new result is empty, and preserves all others.

    Returns:
        The snapshot, read back from the table.
    """
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}")
    snapshot = REPORTS[name](inputs).withColumn("snapshot_date", lit(inputs.as_of))
    if inputs.first:
        snapshot = _filter_from_day(name, snapshot, inputs.first)
    table = target.table(TableSpec(name, snapshot.schema, stored_by="snapshot_date"))
    write_stats = table.replace(snapshot, count("*").alias("rows"))
    if not write_stats["rows"]:
        table.clear([inputs.as_of])
    logger.info("%s: wrote %d rows for %s", name, write_stats["rows"], inputs.as_of)
    return table.read([inputs.as_of])
