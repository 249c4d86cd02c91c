"""Merge late-arriving logins and registration changes into the stored logs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    struct,
    to_date,
)

from playtally.operators.changes import find_missing_rows, null_safe_join, diff_rows
from playtally.operators.selection import build_key_filter
from playtally.operators.skew import find_busy, salted_join
from playtally.schemas import (
    LOGIN_BY_DAY,
    REGISTER,
    REGISTER_BY_DAY,
    REGISTER_CHANGES,
    TableSpec,
)
from playtally.session import materialize
from playtally.sources.parquet import Folder, ParquetTable

logger = logging.getLogger(__name__)

INVALID_CHANGES = REGISTER_CHANGES.extended("register_changes_quarantine")
APPLIED_CHANGES = REGISTER_CHANGES.extended("settled_register_changes")


def _with_partition_date(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.withColumn(spec.stored_by, to_date("created_dt")).select(
        spec.column_names
    )


def write_partitioned_log(df: DataFrame, spec: TableSpec, target: Folder) -> None:
    """Create a log table partitioned by day. Rows with a null date get their own partition."""
    target.table(spec).create(_with_partition_date(df, spec))


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct incoming rows not yet stored, without shuffling stored rows of other ids."""
    min_id, max_id = incoming.agg(F.min("id"), F.max("id")).first()
    in_range = existing.filter(col("id").between(min_id, max_id) | col("id").isNull())
    return find_missing_rows(
        incoming, in_range.transform(build_key_filter(incoming, ["id"]))
    )


def merge_late_logins(late_logins: DataFrame, target: Folder) -> DataFrame:
    """Deduplicate late logins, insert those missing from the log, and return the inserted rows.

    A login is a duplicate only if a stored row matches it on every column. Only the partitions
    present in the batch are read, and no existing file is rewritten.
    """
    table = target.table(LOGIN_BY_DAY)
    incoming = _with_partition_date(late_logins, LOGIN_BY_DAY)
    inserted = materialize(
        find_new_rows(incoming, table.read(table.partitions_of(incoming)))
    )
    if count := inserted.count():
        table.append(inserted)
    logger.info("inserted %d late logins", count)
    return inserted


def describe_merge(merged: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return row counts before and after the merge, and distinct users, per ``login_date``."""
    merged_counts = merged.groupBy("login_date").agg(
        F.count("*").alias("rows_after"), count_distinct("uid").alias("users_after")
    )
    inserted_counts = inserted.groupBy("login_date").agg(
        F.count("*").alias("rows_inserted")
    )
    return (
        null_safe_join(merged_counts, inserted_counts, ["login_date"], "left")
        .fillna({"rows_inserted": 0})
        .withColumn("rows_before", col("rows_after") - col("rows_inserted"))
        .select(
            "login_date", "rows_before", "rows_inserted", "rows_after", "users_after"
        )
    )


def is_valid_change() -> Column:
    """Return whether a change has a timestamp and is an insert, update or delete."""
    is_known_type = coalesce(col("change_type").isin("I", "U", "D"), lit(False))
    return is_known_type & col("changed_at").isNotNull()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per id, ordered by ``changed_at`` and then ``change_id``."""
    change = struct(*REGISTER_CHANGES.column_names)
    return (
        changes.filter(is_valid_change())
        .groupBy("id")
        .agg(max_by(change, struct("changed_at", "change_id")).alias("last"))
        .select("last.*")
    )


def get_applied_changes_table(target: Folder) -> ParquetTable:
    """Return the state table of changes that were the latest for their id after any batch."""
    return target.subfolder("state").table(APPLIED_CHANGES)


def reconcile_changes(changes: DataFrame, target: Folder) -> DataFrame:
    """Return the latest change for each incoming id, across this and all previous batches.

    The latest changes are persisted in ``target``, so an older change that arrives late cannot
    overwrite a newer one or restore a deleted row.
    """
    history = get_applied_changes_table(target)
    previous = history.read().join(changes.select("id").distinct(), "id", "semi")
    latest_changes = materialize(
        get_latest_changes(changes.select(previous.columns).unionByName(previous))
    )
    history.append(latest_changes.join(previous, "change_id", "anti"))
    return latest_changes


def get_replaced_rows(
    register: DataFrame, latest_changes: DataFrame, is_hot_key: Column
) -> DataFrame:
    """Return the rows that the changes replace or delete. ``is_hot_key`` flags skewed ids."""
    return salted_join(
        register, latest_changes.select("id"), ["id"], "semi", is_hot_key
    )


def get_upsert_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the registration rows to upsert. Inserts and updates are treated alike."""
    return latest_changes.filter(col("change_type") != "D").select(
        REGISTER.column_names
    )


def apply_changes(
    register: DataFrame, latest_changes: DataFrame, is_hot_key: Column
) -> DataFrame:
    """Apply the changes to the log, leaving one row per upserted id and none per deleted id."""
    unchanged = salted_join(
        register, latest_changes.select("id"), ["id"], "anti", is_hot_key
    )
    return unchanged.select(REGISTER.column_names).unionByName(
        get_upsert_rows(latest_changes)
    )


def merge_register_changes(changes: DataFrame, target: Folder) -> set[date | None]:
    """Apply inserts, updates and deletes to the stored registration log.

    Row order in ``changes`` does not matter. Invalid changes are deduplicated and quarantined.

    Returns:
        The dates of the partitions that changed. No other partition is rewritten.
    """
    quarantine = target.table(INVALID_CHANGES)
    quarantine.append(
        find_missing_rows(changes.filter(~is_valid_change()), quarantine.read())
    )

    table = target.table(REGISTER_BY_DAY)
    latest_changes = reconcile_changes(changes, target)
    upserts = _with_partition_date(get_upsert_rows(latest_changes), REGISTER_BY_DAY)
    is_hot_key = find_busy(table.read(), ["id"])
    replaced = get_replaced_rows(table.read(), latest_changes, is_hot_key)
    days = table.partitions_of(diff_rows(replaced, upserts))
    table.rewrite(
        days,
        _with_partition_date(
            apply_changes(table.read(days), latest_changes, is_hot_key), REGISTER_BY_DAY
        ),
    )
    logger.info("registration changes rewrote %d days", len(days))
    return days
