"""SCD Type 2 history of registrations, used to reproduce past metrics."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, to_date

from playtally.jobs.merging import is_valid_change, write_partitioned_log
from playtally.operators.changes import find_missing_rows, diff_rows
from playtally.operators.selection import build_key_filter
from playtally.operators.skew import find_busy, salted_join
from playtally.operators.timelines import with_next_row
from playtally.schemas import BIGINT, DATE, REGISTER, REGISTER_CHANGES, UTC_TIME
from playtally.session import materialize
from playtally.sources.parquet import Folder

logger = logging.getLogger(__name__)

# ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded.
_VERSION_TYPES = {"change_id": BIGINT, "valid_from": UTC_TIME, "valid_to": UTC_TIME}
REGISTER_HISTORY = REGISTER.extended(
    "register_history", stored_by="register_date", **_VERSION_TYPES, register_date=DATE
)
# Deletes produce no version row, so the change log is retained to sequence late-arriving changes.
_HISTORY_CHANGES = REGISTER_CHANGES.extended("register_history_changes")


def initialize_history(register_df: DataFrame, target: Folder) -> None:
    """Write every registration, including duplicates, as a version with unbounded validity."""
    null_version_cols = {
        name: lit(None).cast(data_type) for name, data_type in _VERSION_TYPES.items()
    }
    write_partitioned_log(
        register_df.withColumns(null_version_cols), REGISTER_HISTORY, target
    )


def record_changes(changes_df: DataFrame, target: Folder) -> set[date | None]:
    """Merge a CDC batch into the history. Order, batching and replays do not affect the result.

    Inserts and updates add a version, and every change closes the previous one. For changes with
    the same id and timestamp, the highest ``change_id`` is used. Invalid changes are ignored.

    Returns:
        The registration dates whose versions changed. Only these partitions are rewritten.
    """
    history_table = target.table(REGISTER_HISTORY)
    change_log = target.subfolder("state").table(_HISTORY_CHANGES)
    valid_df = changes_df.filter(is_valid_change()).select(
        REGISTER_CHANGES.column_names
    )
    key_filter = build_key_filter(valid_df, ["id"])
    change_log.append(find_missing_rows(valid_df, key_filter(change_log.read())))

    periods_df = _build_validity_periods(key_filter(change_log.read()))
    periods_df = materialize(
        salted_join(periods_df, valid_df.select("id").distinct(), ["id"])
    )
    first_changes_df = periods_df.groupBy("id").agg(
        F.min("changed_at").alias("first_change")
    )
    is_hot_key = find_busy(history_table.read(), ["id"])
    existing_df = materialize(
        salted_join(
            key_filter(history_table.read()),
            first_changes_df,
            ["id"],
            is_busy=is_hot_key,
        )
    )

    initial_versions_df = existing_df.filter(isnull("change_id")).withColumn(
        "valid_to", col("first_change")
    )
    change_versions_df = periods_df.filter(col("change_type") != "D").withColumns(
        {"valid_from": col("changed_at"), "register_date": to_date("created_dt")}
    )
    history_cols = REGISTER_HISTORY.column_names
    updated_df = initial_versions_df.select(history_cols).union(
        change_versions_df.select(history_cols)
    )
    changed_days = history_table.partitions_of(diff_rows(existing_df, updated_df))
    unchanged_df = salted_join(
        history_table.read(changed_days), first_changes_df, ["id"], "anti", is_hot_key
    )
    history_table.rewrite(changed_days, unchanged_df.unionByName(updated_df))
    logger.info(
        "registration changes rewrote %d days of the history", len(changed_days)
    )
    return changed_days


def registrations_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot at ``as_of`` (UTC) that any plan can use as the registration log."""
    as_of_ts = lit(as_of.isoformat()).cast(UTC_TIME)
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    has_not_ended = isnull("valid_to") | (col("valid_to") > as_of_ts)
    return history_df.filter(has_started & has_not_ended).select(REGISTER.column_names)


def _build_validity_periods(changes_df: DataFrame) -> DataFrame:
    """Deduplicate changes by id and timestamp, and set ``valid_to`` from the id's next change."""
    deduped_df = (
        changes_df.groupBy("id", "changed_at")
        .agg(max_by(struct(*changes_df.columns), "change_id").alias("change"))
        .select("change.*")
    )
    valid_to = col("next.changed_at").alias("valid_to")
    return with_next_row(deduped_df, ["id"], "changed_at").select(
        *changes_df.columns, valid_to
    )
