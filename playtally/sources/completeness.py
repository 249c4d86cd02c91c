"""Detect Parquet files that lack a column, which the reader would silently fill with nulls.

Each column gets a sentinel default that does not occur in real data, and the reader substitutes it
when a file lacks the column. For valid files, filtering on the sentinels reads only the footers, as
column statistics rule them out. TIMESTAMP_NTZ columns must be scanned, as Spark ignores their stats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, struct, when
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from playtally.operators.selection import any_of
from playtally.schemas import BIGINT, DATE, STRING, UTC_TIME
from playtally.sources.stores import SchemaError

# A SQL literal per data type that is greater than any real value.
_MISSING_SENTINELS = {
    BIGINT: "9223372036854770001L",
    DATE: "DATE '+270000-01-01'",
    STRING: "'\U0010ffff missing'",
    UTC_TIME: "TIMESTAMP_NTZ '+270000-01-01 00:00:00'",
}


def _get_sentinel(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return f"{10**data_type.precision - 3}BD"
    return _MISSING_SENTINELS[data_type]


def _is_missing(field: StructField) -> Column:
    return col(field.name) == expr(_get_sentinel(field.dataType))


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema that fills missing columns with sentinel values."""
    sentinel_schema = StructType()
    for field in schema:
        defaults = dict.fromkeys(
            ["EXISTS_DEFAULT", "CURRENT_DEFAULT"], _get_sentinel(field.dataType)
        )
        sentinel_schema.add(field.name, field.dataType, metadata=defaults)
    return sentinel_schema


def validate_required_columns(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> None:
    """Raise :class:`SchemaError` if any input file lacks one of ``columns``.

    ``df`` must have been read with sentinel defaults. Triggers a Spark job.
    """

    def find_violations(check_timestamps: bool) -> DataFrame:
        fields = (df.schema[name] for name in columns)
        missing = {
            f.name: _is_missing(f)
            for f in fields
            if (f.dataType == UTC_TIME) == check_timestamps
        }
        name = coalesce(
            *(when(is_missing, name) for name, is_missing in missing.items()), lit("")
        )
        # A low-precision decimal may match its sentinel by chance, but a missing column matches in
        # every row, so check only the first row of each file.
        first_rows_df = df.filter(col("_metadata.row_index") == 0)
        return first_rows_df.filter(any_of(list(missing.values()))).select(
            "_metadata.file_path", name
        )

    if (
        violation := find_violations(False)
        .union(find_violations(True))
        .agg(F.min(struct("*")))
        .first()[0]
    ):
        raise SchemaError(
            f"{table_name}: column {violation[1]} is missing in {violation[0]}"
        )


def with_missing_column_checks(df: DataFrame, table_name: str) -> DataFrame:
    """Add lazy checks that fail a job when it uses a column missing from an input file.

    ``df`` must have been read with sentinel defaults.
    """

    def raise_if_missing(field: StructField) -> Column:
        error = raise_error(f"{table_name}: column {field.name} is missing in a file")
        return (
            when(_is_missing(field), error).otherwise(col(field.name)).alias(field.name)
        )

    return df.select([raise_if_missing(field) for field in df.schema])
