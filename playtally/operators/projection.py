"""Adding, converting and removing columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, to_date

from playtally.functions.dates import DateWindow
from playtally.schemas import TableSpec


def project_to_dates(log: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns of a log, with ``created_dt`` cut to its date."""
    return log.select(spec.column_names).withColumn("created_dt", to_date("created_dt"))


def with_window_bounds(rows: DataFrame, window: DateWindow) -> DataFrame:
    """Label every row with the first and last day of the window that it describes."""
    return rows.withColumns(
        {"login_start_date": lit(window.start), "login_end_date": lit(window.end)}
    )


def count_non_nulls(rows: DataFrame) -> dict[str, int]:
    """Count the non-null values of every column in one pass. This runs a job."""
    return (
        rows.agg(*(count(name).alias(name) for name in rows.columns)).first().asDict()
    )


def drop_all_null_columns(
    rows: DataFrame, value_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Remove the columns that hold no value, counting the values unless that was done already."""
    if value_counts is None:
        value_counts = count_non_nulls(rows)
    return rows.select([name for name in rows.columns if value_counts[name]])
