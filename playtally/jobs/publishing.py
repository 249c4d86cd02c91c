"""Publish metrics, either as a scheduled run for one date or as a backfill of a date range."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playtally.functions.dates import ALL_DAYS, ONE_DAY, DateWindow, parse_date
from playtally.operators.selection import build_key_filter, filter_by_window
from playtally.plans.metrics import (
    ACTIVE_USER_COUNTS,
    METRICS,
    Metric,
    get_metric,
    build_user_calendars,
)
from playtally.schemas import LOGIN, PLAYER_KEYS, REGISTER, RETENTION, TableSpec
from playtally.session import cached
from playtally.sources.stores import Source, Target, WriteStats

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Input and output statistics for one run of a metric job.

    Attributes:
        source_rows: Log rows in the window: registrations for new users, otherwise logins.
        count_total: Sum of the counts written; for retention, the retained registrations.
    """

    job_name: str
    window_start: date
    window_end: date
    source_rows: int
    rows_written: int
    count_total: int


def run_metrics(
    job_names: Sequence[str],
    as_of: date | str,
    source: Source,
    target: Target,
    preview_rows: int = 0,
) -> list[RunReport]:
    """Run the named jobs for ``as_of`` and publish each job's window to its table.

    A job with no output succeeds without modifying the target. If ``preview_rows`` is set,
    that many rows of each result are printed.

    Raises:
        ValueError: If a job is unknown, the date is malformed, or a source is missing a column.
            Raised before any write.
    """
    metrics = [get_metric(name) for name in job_names]
    as_of = parse_date(str(as_of))
    inputs = [
        read_inputs(metric, source, metric.period.before(as_of)) for metric in metrics
    ]
    return [
        _run_metric(*job, as_of, target, preview_rows) for job in zip(metrics, inputs)
    ]


def _run_metric(
    metric: Metric,
    inputs: Sequence[DataFrame],
    as_of: date,
    target: Target,
    preview_rows: int,
) -> RunReport:
    name = metric.table.name
    window = metric.period.before(as_of)
    events, *other_inputs = inputs
    source_rows = filter_by_window(events, window).count()
    logger.info("%s: %d source rows in %s", name, source_rows, window)

    write_stats = WriteStats()
    if source_rows:
        # The player key filter is selective for a single day, but not for a whole month.
        if other_inputs and metric.period == ONE_DAY:
            other_inputs = map(
                build_key_filter(
                    filter_by_window(events, window), PLAYER_KEYS, source_rows
                ),
                other_inputs,
            )
        result = metric.for_date(events, *other_inputs, as_of)
        write_stats = _publish_result(metric.table, result, target, preview_rows)
    logger.info("%s: wrote %d rows whose counts total %d", name, *write_stats)
    return RunReport(name, window.start, window.end, source_rows, *write_stats)


def _publish_result(
    spec: TableSpec, result: DataFrame, target: Target, preview_rows: int
) -> WriteStats:
    # Only retention can produce an empty result from a window that has source rows.
    if spec != RETENTION and not preview_rows:
        return target.publish(spec, result)
    with cached(result):
        if preview_rows:
            result.show(preview_rows)
        return WriteStats() if result.isEmpty() else target.publish(spec, result)


def read_inputs(
    metric: Metric, source: Source, window: DateWindow = ALL_DAYS
) -> list[DataFrame]:
    """Read the metric's input logs. ``window`` is the date range needed from the first one."""
    events_spec, *other_specs = metric.inputs
    return [source.read(events_spec, window), *map(source.read, other_specs)]


def backfill(
    job_name: str,
    source: Source,
    target: Target,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Publish, in one pass, every non-empty window ending from ``first`` through ``last``.

    An omitted bound leaves that end of the range open. Other dates in the table are preserved.
    """
    metric = get_metric(job_name)
    end_days = DateWindow(first or date.min, last or date.max)
    input_window = _get_input_window([metric], end_days)
    events, *other_inputs = read_inputs(metric, source, input_window)
    result = metric.series(filter_by_window(events, input_window), *other_inputs)
    _publish_range(metric, result, target, end_days)


def backfill_active_users(
    source: Source, target: Target, first: date | None = None, last: date | None = None
) -> None:
    """Backfill DAU, WAU and MAU like :func:`backfill`, sharing one scan and join of the logs."""
    metrics = [METRICS[name] for name in ACTIVE_USER_COUNTS]
    end_days = DateWindow(first or date.min, last or date.max)
    input_window = _get_input_window(metrics, end_days)
    login = filter_by_window(source.read(LOGIN, input_window), input_window)
    with cached(build_user_calendars(login, source.read(REGISTER))) as calendars:
        for name, count_users in ACTIVE_USER_COUNTS.items():
            _publish_range(METRICS[name], count_users(calendars), target, end_days)


def _get_input_window(metrics: Sequence[Metric], end_days: DateWindow) -> DateWindow:
    """Return the date range covering every metric window that ends in ``end_days``."""
    start = min(metric.period.covering(end_days.start)[0].start for metric in metrics)
    return DateWindow(start, end_days.end)


def _publish_range(
    metric: Metric, df: DataFrame, target: Target, end_days: DateWindow
) -> None:
    with_end_day = df.withColumn("day", col(metric.table.stored_by))
    write_stats = target.publish(
        metric.table, filter_by_window(with_end_day, end_days).drop("day")
    )
    logger.info("%s: rebuilt %d rows", metric.table.name, write_stats.rows)
