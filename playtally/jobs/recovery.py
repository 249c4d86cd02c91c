"""Recover from interrupted or missed runs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql.functions import col

from playtally.functions.dates import ONE_DAY, DateWindow, days_in_windows, is_date_in
from playtally.jobs.publishing import read_inputs
from playtally.operators.selection import filter_by_days
from playtally.plans.metrics import (
    ACTIVE_USER_COUNTS,
    Metric,
    get_metric,
    build_user_calendars,
)
from playtally.plans.schedule import find_missed_days, collect_successful_windows
from playtally.schemas import JOB_RUNS, LOGIN, REGISTER
from playtally.session import cached
from playtally.sources.files import MarkerStore
from playtally.sources.parquet import Folder
from playtally.sources.stores import Source, Target

logger = logging.getLogger(__name__)


def _get_daily_metric(job_name: str) -> Metric:
    metric = get_metric(job_name)
    if metric.period != ONE_DAY:
        raise ValueError(f"{job_name} is not a daily job")
    return metric


def publish_days(
    job_name: str,
    window: DateWindow,
    source: Source,
    target: Target,
    state_folder: Folder,
    after_write: Callable[[date], None] | None = None,
    days_per_batch: int = 7,
) -> list[date]:
    """Publish a daily metric one day at a time, resuming where a previous call stopped.

    A day is marked complete only after its rows are written. A day that was written but not
    marked is republished, which is safe because the write is idempotent.

    Args:
        state_folder: Folder that holds the completion markers.
        after_write: Validation or notification callback, called with each written day before it
            is marked complete. If it raises, the run stops and the day stays pending.
        days_per_batch: Number of days that share one scan of the registrations. Larger batches
            are cheaper, but lose more work on failure.

    Returns:
        The days completed by this call.
    """
    metric = _get_daily_metric(job_name)
    events, *other_inputs = read_inputs(metric, source, window)
    markers = MarkerStore(
        state_folder.spark, state_folder.path(f"{job_name}_finished_days")
    )
    completed = markers.names()
    pending = [day for day in window.days() if day.isoformat() not in completed]
    logger.info("%s: %d days of %s are not finished", job_name, len(pending), window)

    for start in range(0, len(pending), days_per_batch):
        batch = pending[start : start + days_per_batch]
        with cached(
            metric.series(filter_by_days(events, batch), *other_inputs)
        ) as result:
            for day in batch:
                target.publish(
                    metric.table, result.filter(col(metric.table.stored_by) == day)
                )
                if after_write is not None:
                    after_write(day)
                markers.add(day.isoformat())
    return pending


def catch_up(
    job_name: str, window: DateWindow, source: Source, target: Target
) -> list[date]:
    """Publish, in one pass, the days in ``window`` that no successful run covered.

    Returns:
        The missed days, according to the source's run history.
    """
    metric = _get_daily_metric(job_name)
    gaps = find_missed_days(source.read(JOB_RUNS), job_name, window)
    missed = sorted(row.day for row in gaps.collect())
    logger.info("%s: missed days: %s", job_name, ", ".join(map(str, missed)) or "none")
    if missed:
        events, *other_inputs = read_inputs(
            metric, source, DateWindow(missed[0], missed[-1])
        )
        target.publish(
            metric.table, metric.series(filter_by_days(events, missed), *other_inputs)
        )
    return missed


def restore_active_users(source: Source, target: Target) -> None:
    """Republish, in one pass, the DAU, WAU and MAU windows covered by successful runs."""
    job_runs = source.read(JOB_RUNS)
    windows = {
        name: collect_successful_windows(job_runs, name) for name in ACTIVE_USER_COUNTS
    }
    login = filter_by_days(
        source.read(LOGIN), days_in_windows(set().union(*windows.values()))
    )
    with cached(build_user_calendars(login, source.read(REGISTER))) as calendars:
        for name, count_users in ACTIVE_USER_COUNTS.items():
            spec, end_days = get_metric(name).table, [
                window.end for window in windows[name]
            ]
            target.publish(
                spec,
                count_users(calendars).filter(is_date_in(spec.stored_by, end_days)),
            )
