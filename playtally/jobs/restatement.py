"""Restate published metrics after their source logs change.

Both jobs are idempotent: they recompute the affected rows and diff them against the published
ones, so a rerun makes no further changes.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from playtally.functions.dates import (
    DateWindow,
    days_in_windows,
    is_date_in,
    group_consecutive_days,
)
from playtally.jobs.merging import (
    apply_changes,
    get_latest_changes,
    get_replaced_rows,
    get_upsert_rows,
    reconcile_changes,
    get_applied_changes_table,
)
from playtally.operators.changes import find_changed_counts
from playtally.operators.selection import (
    between,
    collect_distinct_days,
    filter_by_days,
    with_day,
    filter_by_windows,
)
from playtally.operators.skew import find_busy
from playtally.plans.metrics import (
    ACTIVE_USER_COUNTS,
    METRICS,
    retention_series,
    build_user_calendars,
)
from playtally.schemas import ACCOUNT_KEYS, REGISTER, RETENTION, WAU, TableSpec
from playtally.session import cached, materialize
from playtally.sources.parquet import Folder


def _apply_corrections(
    spec: TableSpec, published: DataFrame, fresh: DataFrame, target: Folder
) -> DataFrame:
    """Update the ``published`` rows of a metric table to match ``fresh`` and return the diff."""
    changes = materialize(
        find_changed_counts(published, fresh, spec.key, spec.count_column)
    )
    corrections = changes.withColumnRenamed("new_count", spec.count_column)
    target.table(spec).merge(corrections, is_delete=isnull(spec.count_column))
    return changes


def _windows_to_restate(
    job_name: str, days: Collection[date], as_of: date
) -> set[DateWindow]:
    period = METRICS[job_name].period
    return {
        window for day in days for window in period.covering(day) if window.end < as_of
    }


def _restate_windows(
    job_name: str, windows: Collection[DateWindow], calendars: DataFrame, target: Folder
) -> DataFrame:
    spec = METRICS[job_name].table
    end_days = [window.end for window in windows]
    counts = ACTIVE_USER_COUNTS[job_name](calendars)
    recomputed = counts.filter(is_date_in(spec.stored_by, end_days))
    changes = _apply_corrections(
        spec, target.table(spec).read(end_days), recomputed, target
    )
    if "login_date" in changes.columns:
        day = col("login_date")
        changes = changes.withColumns({"login_start_date": day, "login_end_date": day})
    return changes.select(
        lit(job_name).alias("metric"), *WAU.key, "old_count", "new_count"
    )


def restate_active_users(
    login: DataFrame,
    register: DataFrame,
    late_logins: DataFrame,
    as_of: date,
    target: Folder,
) -> DataFrame:
    """Restate the DAU, WAU and MAU windows that end before ``as_of`` and contain a late login.

    ``login`` may or may not already include the late logins. Only the days in those windows are
    read, once for all three metrics, and only windows with a changed count are rewritten.

    Returns:
        The changed rows, labelled by ``metric``. ``old_count`` is null for a new row.
    """
    late_days = collect_distinct_days(late_logins)
    windows = {
        name: _windows_to_restate(name, late_days, as_of) for name in ACTIVE_USER_COUNTS
    }
    columns = [*ACCOUNT_KEYS, "os_code", "day"]
    logins = (
        with_day(login)
        .select(columns)
        .unionByName(with_day(late_logins).select(columns))
    )
    window_logins = filter_by_days(
        logins, days_in_windows(set().union(*windows.values()))
    )
    with cached(build_user_calendars(window_logins, register)) as calendars:
        changes = [
            _restate_windows(name, windows[name], calendars, target) for name in windows
        ]
    return reduce(DataFrame.unionByName, changes)


def restate_retention(
    login: DataFrame,
    register: DataFrame,
    changes: DataFrame,
    target: Folder,
    backfilled: DateWindow | None = None,
) -> DataFrame:
    """Restate the published days of the retention table after registration changes.

    ``register`` is the log before these ``changes``, with or without earlier batches merged in.
    Only registration days that lose or gain a row are recomputed, and published rows whose count
    drops to 0 are deleted. Days that were never published are not added.

    Args:
        backfilled: Days to treat as published even if they have no rows, e.g. after a backfill.

    Returns:
        The changed rows. ``old_count`` is 0 for new rows and ``new_count`` is 0 for deleted rows.
    """
    latest_changes = reconcile_changes(changes, target)
    is_hot_key = find_busy(register, ["id"])
    applied_changes = get_applied_changes_table(target).read()
    replaced = get_replaced_rows(register, latest_changes, is_hot_key).select(
        REGISTER.column_names
    )
    upsert_history = get_upsert_rows(
        applied_changes.join(latest_changes.select("id"), "id", "semi")
    )
    reg_days = collect_distinct_days(replaced.unionByName(upsert_history))
    corrected = apply_changes(
        filter_by_days(register, reg_days),
        get_latest_changes(applied_changes),
        is_hot_key,
    )

    table = target.table(RETENTION)
    published_windows = group_consecutive_days(table.stored_days()) + (
        [backfilled] if backfilled else []
    )
    logins = filter_by_windows(
        between(login, min(reg_days, default=date.max)), published_windows
    )
    differences = _apply_corrections(
        RETENTION,
        published=table.read().filter(is_date_in("reg_date", reg_days)),
        fresh=retention_series(logins, filter_by_days(corrected, reg_days)),
        target=target,
    )
    return differences.fillna({"old_count": 0, "new_count": 0})
