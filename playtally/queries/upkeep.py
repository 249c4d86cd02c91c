"""Maintenance of the logs and metric tables: loads, merges, recovery, restatement and export.

Delivery is at-least-once, so loads and merges must be idempotent. They receive the same input
``num_deliveries`` times, and only the first delivery may change anything.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.functions.dates import ALL_DAYS, DateWindow, add_days
from playtally.jobs import (
    erasure,
    expiry,
    exporting,
    history,
    incremental,
    loading,
    merging,
    recovery,
    restatement,
)
from playtally.jobs.compaction import compact_small_files
from playtally.jobs.publishing import backfill, backfill_active_users
from playtally.plans import reconciliation
from playtally.plans.metrics import mau
from playtally.queries.defaults import (
    DAY_AFTER_SEASON,
    SEASON_WINDOW,
    resolve_output_folder,
    read_logs,
)
from playtally.schemas import (
    DAU,
    ERASURE_REQUESTS,
    LATE_LOGIN,
    LOGIN_BY_DAY,
    LOGIN_LINES,
    MAU,
    NRU,
    REGISTER,
    REGISTER_BY_DAY,
    REGISTER_CHANGES,
    REGISTER_LINES,
    RETENTION,
    WAU,
    TableSpec,
)
from playtally.session import new_work_dir
from playtally.sources.parquet import Folder, ParquetTable
from playtally.sources.staged import restore_files
from playtally.streaming.replay import split_by_id


class _SimulatedFailure(Exception):
    """Raised to abort the first run of a failure recovery simulation."""


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DateWindow(date(2024, 3, 25), SEASON_WINDOW.end),
    failure_date: date = date(2024, 3, 28),
    out_dir: str | None = None,
) -> DataFrame:
    """Publish retention for ``window``, simulate a failure, resume, and return the table.

    The failure is the worst case: ``failure_date`` is written but not yet recorded as complete.
    """

    def inject_failure(day: date) -> None:
        if day == failure_date:
            raise _SimulatedFailure

    target = resolve_output_folder(spark, out_dir)
    publish_args = (
        "retention",
        window,
        Folder(spark, data_dir),
        target,
        target.subfolder("state"),
    )
    with suppress(_SimulatedFailure):
        recovery.publish_days(*publish_args, after_write=inject_failure)
    recovery.publish_days(*publish_args)
    return target.table(RETENTION).read()


def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = SEASON_WINDOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill and return DAU for the days in ``window`` that have no successful run."""
    target = resolve_output_folder(spark, out_dir)
    missed_days = recovery.catch_up("dau", window, Folder(spark, data_dir), target)
    return target.table(DAU).read(missed_days)


def bookmark_incremental_mau(
    spark: SparkSession, data_dir: str, num_batches: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Build the MAU table incrementally, adding one batch of logins to the input on each run.

    A final run on the full log confirms that no rows remain past the bookmark.
    """
    login_df, register_df = read_logs(spark, data_dir)
    target = resolve_output_folder(spark, out_dir)
    for cumulative_df in accumulate(
        split_by_id(login_df, num_batches), DataFrame.unionByName
    ):
        incremental.update_mau(cumulative_df, register_df, target)
    incremental.update_mau(login_df, register_df, target)
    return target.table(MAU).read()


def load_login_files(
    spark: SparkSession,
    data_dir: str,
    num_deliveries: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Restore the archived login files and load them into a date-partitioned log."""
    target = resolve_output_folder(spark, out_dir)
    staging_dir = new_work_dir(spark)
    restore_files(Folder(spark, data_dir).read(LOGIN_LINES), staging_dir)
    for _ in range(num_deliveries):
        loading.load_files(staging_dir, LOGIN_BY_DAY, target)
    return target.table(LOGIN_BY_DAY).read()


def nru_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived registration files and publish the NRU table from them."""
    target = resolve_output_folder(spark, out_dir)
    staging_dir = new_work_dir(spark)
    restore_files(Folder(spark, data_dir).read(REGISTER_LINES), staging_dir)
    loading.publish_nru_from_files(staging_dir, target)
    return target.table(NRU).read()


def unload_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write malformed archived lines to a quarantine table, with the rejection reason."""
    source = Folder(spark, data_dir)
    malformed_df = loading.find_malformed_lines(
        source.read(LOGIN_LINES), source.read(REGISTER_LINES)
    )
    return resolve_output_folder(spark, out_dir).save("unload_quarantine", malformed_df)


def _get_or_create_log_table(
    source: Folder, spec: TableSpec, target: Folder
) -> ParquetTable:
    """Return the target log table, copying it from the source if it does not exist."""
    if not target.table(spec).exists():
        merging.write_partitioned_log(source.read(spec.without_day()), spec, target)
    return target.table(spec)


def merge_late_logins(
    spark: SparkSession,
    data_dir: str,
    num_deliveries: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge late-arriving logins into a date-partitioned copy of the log and summarize each day."""
    source = Folder(spark, data_dir)
    target = resolve_output_folder(spark, out_dir)
    log_table = _get_or_create_log_table(source, LOGIN_BY_DAY, target)
    late_login_df = source.read(LATE_LOGIN)
    merge_results = [
        merging.merge_late_logins(late_login_df, target) for _ in range(num_deliveries)
    ]
    inserted_df = reduce(DataFrame.unionByName, merge_results)
    return merging.describe_merge(log_table.read(), inserted_df)


def compact_login_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving logins, compact the resulting small files, and return the log."""
    source = Folder(spark, data_dir)
    target = resolve_output_folder(spark, out_dir)
    log_table = _get_or_create_log_table(source, LOGIN_BY_DAY, target)
    merging.merge_late_logins(source.read(LATE_LOGIN), target)
    compact_small_files(log_table)
    return log_table.read()


def merge_register_changes(
    spark: SparkSession,
    data_dir: str,
    num_deliveries: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply change records to a date-partitioned copy of the registration log and return it."""
    source = Folder(spark, data_dir)
    target = resolve_output_folder(spark, out_dir)
    log_table = _get_or_create_log_table(source, REGISTER_BY_DAY, target)
    changes_df = source.read(REGISTER_CHANGES)
    for _ in range(num_deliveries):
        merging.merge_register_changes(changes_df, target)
    return log_table.read().select(REGISTER.column_names)


def restate_active_users(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DAY_AFTER_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill active users, restate them for late-arriving logins, and return the differences."""
    source = Folder(spark, data_dir)
    target = resolve_output_folder(spark, out_dir)
    backfill_active_users(source, target, last=add_days(as_of, -1))
    login_df, register_df = read_logs(spark, data_dir)
    return restatement.restate_active_users(
        login_df, register_df, source.read(LATE_LOGIN), as_of, target
    )


def restate_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill retention, restate it for registration changes, and return the differences."""
    source = Folder(spark, data_dir)
    target = resolve_output_folder(spark, out_dir)
    backfill("retention", source, target)
    logs = read_logs(spark, data_dir)
    changes_df = source.read(REGISTER_CHANGES)
    return restatement.restate_retention(*logs, changes_df, target, backfilled=ALL_DAYS)


def reconcile_active_users(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Reconcile published WAU and MAU against published DAU, which has gaps for missed runs.

    The tables in ``published_dir`` are not modified. If it is omitted, the tables are first
    rebuilt from the successful runs in the scheduler's history.
    """
    published_folder = resolve_output_folder(spark, published_dir)
    if published_dir is None:
        recovery.restore_active_users(Folder(spark, data_dir), published_folder)
    metric_dfs = [published_folder.table(spec).read() for spec in (DAU, WAU, MAU)]
    return reconciliation.reconcile_active_users(*metric_dfs)


def erase_users(
    spark: SparkSession,
    data_dir: str,
    num_deliveries: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply user erasure requests to copies of both logs and return a summary per log and day."""
    source = Folder(spark, data_dir)
    target = resolve_output_folder(spark, out_dir)
    requests_df = source.read(ERASURE_REQUESTS)

    def erase_from_log(log_name: str, spec: TableSpec) -> DataFrame:
        log_table = _get_or_create_log_table(source, spec, target)
        erasure_results = [
            erasure.erase_users(requests_df, log_table) for _ in range(num_deliveries)
        ]
        summary_df = erasure.describe_erasure(
            log_table, reduce(DataFrame.unionByName, erasure_results)
        )
        return summary_df.select(lit(log_name).alias("log_name"), "*")

    return erase_from_log("login", LOGIN_BY_DAY).unionByName(
        erase_from_log("register", REGISTER_BY_DAY)
    )


def expire_old_logins(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DAY_AFTER_SEASON,
    keep_days: int = 90,
    num_runs: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive expired partitions from a copy of the login log and summarize by game and month."""
    target = resolve_output_folder(spark, out_dir)
    log_table = _get_or_create_log_table(Folder(spark, data_dir), LOGIN_BY_DAY, target)
    for _ in range(num_runs):
        expiry.expire_logins(target, as_of, keep_days)
    return expiry.describe_expiry(log_table, target.table(expiry.LOGIN_ARCHIVE))


def register_history(
    spark: SparkSession, data_dir: str, num_batches: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 registration history, with a validity period for each version.

    Changes are applied in ``num_batches`` batches in delivery order; the last is applied twice.
    """
    source = Folder(spark, data_dir)
    target = resolve_output_folder(spark, out_dir)
    history_table = target.table(history.REGISTER_HISTORY)
    if not history_table.exists():
        history.initialize_history(source.read(REGISTER), target)
    batches = split_by_id(source.read(REGISTER_CHANGES), num_batches, "change_id")
    for batch_df in [*batches, batches[-1]]:
        history.record_changes(batch_df, target)
    return history_table.read().drop(history_table.spec.stored_by)


def export_metric_files(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 2, 10),
    out_dir: str | None = None,
) -> DataFrame:
    """Export the previous month's MAU as delimited text and return the rows read back from it."""
    staging_dir = resolve_output_folder(spark, out_dir).path(f"mau_{as_of}")
    return exporting.export_delimited(
        mau(*read_logs(spark, data_dir), as_of), staging_dir
    )
