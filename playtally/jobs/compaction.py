"""Compaction of the small files that streams, loads and merges append to a table."""

from __future__ import annotations

import logging

from pyspark.sql.functions import col

from playtally.sources.parquet import ParquetTable, PartitionValue

logger = logging.getLogger(__name__)

SMALL_FILE_BYTES = 4 * 2**20


def compact_small_files(
    table: ParquetTable, small_bytes: int = SMALL_FILE_BYTES
) -> set[PartitionValue]:
    """Compact partitions that have more than one file smaller than ``small_bytes``.

    Partitions are selected from the file listing alone, even if they also contain large files. Each
    is fully overwritten, preserving all rows and every column present in any of its files.

    Returns:
        The partitions that were rewritten.
    """
    partition_col = table.spec.stored_by
    small_file_counts_df = (
        table.file_sizes()
        .filter(col("bytes") < small_bytes)
        .groupBy(partition_col)
        .count()
    )
    file_counts = dict(small_file_counts_df.filter(col("count") > 1).collect())
    if file_counts:
        merged_schema_table = table.with_all_columns_of(file_counts.keys())
        merged_schema_table.replace(merged_schema_table.read(file_counts.keys()))
    logger.info(
        "%s: gathered %d small files", table.spec.name, sum(file_counts.values())
    )
    return set(file_counts)
