"""Deletion of user data from the log tables in response to erasure requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from playtally.operators.selection import build_key_filter, filter_not_null
from playtally.operators.skew import salted_join
from playtally.session import materialize
from playtally.sources.parquet import ParquetTable

logger = logging.getLogger(__name__)


def erase_users(requests_df: DataFrame, table: ParquetTable) -> DataFrame:
    """Delete the requesting users' rows from all partitions of a date-partitioned log table.

    Only partitions with matching rows are rewritten, and their old files are deleted. A partition
    left empty retains only a zero-row file. Null, unknown and duplicate requests have no effect.

    Returns:
        An audit summary without user identifiers: ``rows_erased`` and ``users_erased`` for each
        rewritten ``log_date``.
    """
    users_df = filter_not_null(requests_df, "uid").select("uid").distinct()
    audit_df = materialize(
        table.read()
        .transform(build_key_filter(users_df, ["uid"]))
        .groupBy("uid", col(table.spec.stored_by).alias("log_date"))
        .count()
        .join(users_df, "uid")
        .groupBy("log_date")
        .agg(F.sum("count").alias("rows_erased"), count("uid").alias("users_erased"))
    )
    erased_counts = {row.log_date: row.rows_erased for row in audit_df.collect()}
    if days := erased_counts.keys():
        merged_schema_table = table.with_all_columns_of(days)
        merged_schema_table.rewrite(
            days, salted_join(merged_schema_table.read(days), users_df, ["uid"], "anti")
        )
    logger.info(
        "%s: erased %d rows on %d days",
        table.spec.name,
        sum(erased_counts.values()),
        len(days),
    )
    return audit_df


def describe_erasure(table: ParquetTable, audit_df: DataFrame) -> DataFrame:
    """Return erased and remaining counts for each ``log_date`` that had rows before the erasure."""
    remaining_df = (
        table.read()
        .groupBy(col(table.spec.stored_by).alias("log_date"))
        .agg(count("*").alias("rows_after"), count_distinct("uid").alias("users_after"))
    )
    count_cols = ["rows_erased", "rows_after", "users_erased", "users_after"]
    return (
        remaining_df.unionByName(audit_df, allowMissingColumns=True)
        .fillna(0, count_cols)
        .groupBy("log_date")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "log_date",
            (col("rows_erased") + col("rows_after")).alias("rows_before"),
            *count_cols,
            (col("rows_erased") > 0).alias("rewritten"),
        )
    )
