"""Rollup of logins older than the data retention period into a daily archive.

The archive has one row per account, OS and day, which is sufficient for all published metrics:
any plan that aggregates by day accepts it in place of the raw log.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    input_file_name,
    isnull,
    lit,
    map_from_arrays,
    substring_index,
    when,
)

from playtally.functions.dates import add_days, date_literal, is_date_in, month_start
from playtally.schemas import (
    ACCOUNT_KEYS,
    ACCOUNT_KEY_TYPES,
    BIGINT,
    DATE,
    GAME_KEYS,
    LOGIN_BY_DAY,
    STRING,
    TableSpec,
    columns,
)
from playtally.sources.parquet import Folder, ParquetTable

logger = logging.getLogger(__name__)

# ``last_added`` is the portion of ``logins`` added by the partition's latest expiry run, and
# ``last_source`` is one of that run's input files. Together they distinguish an interrupted run
# from late-arriving logins.
LOGIN_ARCHIVE = TableSpec(
    "login_archive",
    columns(
        **ACCOUNT_KEY_TYPES,
        os_code=STRING,
        logins=BIGINT,
        last_added=BIGINT,
        last_source=STRING,
        login_date=DATE,
    ),
    key=(*ACCOUNT_KEYS, "os_code", "login_date"),
    stored_by="login_date",
)


def expire_logins(target: Folder, as_of: date, keep_days: int) -> set[date]:
    """Archive and remove login partitions dated more than ``keep_days`` days before ``as_of``.

    Newer partitions and logins with a null date are unaffected. Late-arriving logins are merged
    into previously archived days. An interrupted run is completed by the next run, which must
    happen before any compaction or user erasure on the affected partitions.

    Returns:
        The partition dates removed from the log.

    Raises:
        RuntimeError: If archived counts do not match the log. Raised before anything is deleted.
    """
    if keep_days < 0:
        raise ValueError("the keeping period cannot be negative")
    log_table = target.table(LOGIN_BY_DAY)
    archive_table = target.table(LOGIN_ARCHIVE)
    expired_days = {
        day for day in log_table.stored_days() if day < add_days(as_of, -keep_days)
    }
    files_df = log_table.read(expired_days).withColumn(
        "file", substring_index(input_file_name(), "/", -1)
    )
    files_df = files_df.groupBy("login_date", "file").count()
    partition_stats = (
        files_df.groupBy("login_date").agg(F.sum("count"), F.min("file")).collect()
    )
    if not partition_stats:
        return set()
    login_counts = {day: count for day, count, _ in partition_stats}

    sources_df = archive_table.read(login_counts).select(
        "login_date", col("last_source").alias("file")
    )
    retry_days = archive_table.partitions_of(
        sources_df.distinct().join(files_df, ["login_date", "file"])
    )
    date_literals = map(date_literal, login_counts)
    first_files = [file for _, _, file in partition_stats]
    source_by_day = map_from_arrays(array(*date_literals), lit(first_files))
    merged_df = _merge_archive_rows(
        log_table.read(login_counts), archive_table.read(login_counts), retry_days
    )
    archive_table.replace(
        merged_df.withColumn("last_source", source_by_day[col("login_date")])
    )

    archived_counts = dict(
        archive_table.read(login_counts)
        .groupBy("login_date")
        .sum("last_added")
        .collect()
    )
    if archived_counts != login_counts:
        raise RuntimeError(
            f"{archive_table.spec.name} does not account for all expired logins"
        )
    log_table.clear(login_counts)
    logger.info(
        "archived %d logins of %d days", sum(login_counts.values()), len(login_counts)
    )
    return set(login_counts)


def _merge_archive_rows(
    expired_df: DataFrame, archive_df: DataFrame, retry_days: Collection[date]
) -> DataFrame:
    """Add expired logins to the archive counts, replacing the last increment on ``retry_days``."""
    already_counted = when(
        is_date_in("login_date", retry_days), col("last_added")
    ).otherwise(0)
    baseline_df = archive_df.select(
        *LOGIN_ARCHIVE.key, col("logins") - already_counted, lit(0)
    )
    return (
        expired_df.select(
            *LOGIN_ARCHIVE.key, lit(1).alias("logins"), lit(1).alias("last_added")
        )
        .union(baseline_df)
        .groupBy(*LOGIN_ARCHIVE.key)
        .agg(F.sum("logins").alias("logins"), F.sum("last_added").alias("last_added"))
    )


def describe_expiry(log_table: ParquetTable, archive_table: ParquetTable) -> DataFrame:
    """Return log and archive row counts, and distinct users across both, per game and month."""
    combined_df = log_table.read().unionByName(
        archive_table.read(), allowMissingColumns=True
    )
    return combined_df.groupBy(
        *GAME_KEYS, month_start("login_date").alias("month_start")
    ).agg(
        count_if(isnull("logins")).alias("kept_rows"),
        F.count("logins").alias("archive_rows"),
        coalesce(F.sum("logins"), lit(0)).alias("expired_rows"),
        count_distinct("uid").alias("login_count"),
    )
