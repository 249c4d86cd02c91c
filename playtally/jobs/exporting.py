"""Table exports for downstream systems."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from playtally.operators.projection import count_non_nulls, drop_all_null_columns
from playtally.schemas import BIGINT, BOOLEAN, STRING, columns
from playtally.session import cached
from playtally.sources.delimited import read_delimited, write_delimited
from playtally.sources.literals import create_literal_df
from playtally.sources.parquet import Folder

logger = logging.getLogger(__name__)

_COLUMN_REPORT_SCHEMA = columns(
    log_name=STRING, column_name=STRING, non_null_rows=BIGINT, kept=BOOLEAN
)


class ExportError(RuntimeError):
    """Raised when the exported files fail read-back validation."""


def export_delimited(df: DataFrame, staging_dir: str) -> DataFrame:
    """Write ``df`` as delimited text to a new folder and return the data read back from it.

    Raises:
        ExportError: If the row count read back differs from the row count written.
    """
    with cached(df):
        write_delimited(df, staging_dir)
        written_count = df.count()
    exported_df = read_delimited(df.sparkSession, staging_dir, df.schema)
    if (read_count := exported_df.count()) != written_count:
        raise ExportError(
            f"wrote {written_count} rows to {staging_dir}, but read back {read_count}"
        )
    logger.info("exported %d rows to %s", written_count, staging_dir)
    return exported_df


def save_without_null_columns(
    log_dfs: Mapping[str, DataFrame], target: Folder
) -> DataFrame:
    """Write each log to a new table of the same name, dropping all-null columns.

    Logs with no non-null values are not written.

    Returns:
        One row per log and column, with its ``non_null_rows`` and whether it was ``kept``.
    """
    report_rows = []
    for name, df in log_dfs.items():
        non_null_counts = count_non_nulls(df)
        if any(non_null_counts.values()):
            target.save(name, drop_all_null_columns(df, non_null_counts))
        null_cols = [column for column, count in non_null_counts.items() if not count]
        logger.info("%s: columns left out: %s", name, ", ".join(null_cols) or "none")
        report_rows += [
            (name, column, count, count > 0)
            for column, count in non_null_counts.items()
        ]
    return create_literal_df(target.spark, report_rows, _COLUMN_REPORT_SCHEMA)
