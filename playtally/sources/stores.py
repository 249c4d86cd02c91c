"""Source and target protocols for the metric jobs, and source schema validation."""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from playtally.functions.dates import ALL_DAYS, DateWindow
from playtally.functions.times import to_utc_wall_time
from playtally.schemas import BIGINT, DATE, DATE_PARTITION_COLUMNS, UTC_TIME, TableSpec


class SchemaError(ValueError):
    """A source table or declared column is missing, or a column has an incompatible type."""


class Source(Protocol):
    """Interface for reading input tables."""

    def read(self, spec: TableSpec, window: DateWindow = ALL_DAYS) -> DataFrame:
        """Return the whole table with its declared schema, or raise :class:`SchemaError`.

        The caller uses only the dates in ``window``, so a source need not validate other dates.
        """


class WriteStats(NamedTuple):
    """The number of rows published and the sum of their count column."""

    rows: int = 0
    count_total: int = 0

    @staticmethod
    def measures(spec: TableSpec) -> tuple[Column, Column]:
        """Return the aggregate expressions for a metric table's ``rows`` and ``count_total``."""
        count_total = coalesce(F.sum(spec.count_column), lit(0))
        return count("*").alias("rows"), count_total.alias("count_total")


class Target(Protocol):
    """Interface for writing metric tables."""

    def publish(self, spec: TableSpec, df: DataFrame) -> WriteStats:
        """Overwrite only the dates present in ``df``. An empty DataFrame writes nothing."""


def _is_readable_as(actual: DataType, expected: DataType) -> bool:
    if expected == BIGINT:
        is_integral_decimal = isinstance(actual, DecimalType) and actual.scale == 0
        return isinstance(actual, IntegralType) or is_integral_decimal
    return actual == expected or (expected == UTC_TIME and actual == TimestampType())


def validate_schema(source_schema: StructType, spec: TableSpec) -> StructType:
    """Validate ``source_schema`` against ``spec`` and return the target schema to convert it to.

    Column names are matched case-insensitively. Extra columns are ignored, except for a log's
    date partition column.
    """
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    errors = []
    for field in spec.schema:
        if field.name not in source_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_readable_as(source_types[field.name], field.dataType):
            actual = source_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{spec.name}: {'; '.join(errors)}")
    partition_fields = [
        StructField(name, DATE)
        for name in DATE_PARTITION_COLUMNS
        if source_types.get(name) == DATE and name not in spec.column_names
    ]
    return StructType([*spec.schema, *partition_fields])


def build_read_schema(
    source_schema: StructType, target_schema: StructType
) -> StructType:
    """Return the closest schema to ``target_schema`` that the Parquet reader can apply directly.

    The reader widens integers and drops time zones, but decimals must be cast after reading.
    """
    decimal_fields = {
        f.name.lower(): f for f in source_schema if isinstance(f.dataType, DecimalType)
    }
    return StructType(
        [decimal_fields.get(field.name, field) for field in target_schema]
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate the schema of ``df`` and convert it to the declared column order and types."""
    tz_aware_columns = {
        field.name.lower() for field in df.schema if field.dataType == TimestampType()
    }
    cast_columns = []
    for field in validate_schema(df.schema, spec):
        value = (
            to_utc_wall_time(col(field.name))
            if field.name in tz_aware_columns
            else col(field.name)
        )
        cast_columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(cast_columns)
