"""Build small DataFrames from literal values, for example for a job's run report.

Unlike ``createDataFrame``, these start no Python workers and give the optimizer a known size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def _to_typed_literals(values: Sequence[object], schema: StructType) -> list[Column]:
    fields = zip(values, schema, strict=True)
    return [
        lit(value).cast(field.dataType).alias(field.name) for value, field in fields
    ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    return (
        spark.range(0)
        .select(_to_typed_literals([None] * len(schema), schema))
        .filter(lit(False))
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from ``rows``, whose values must follow the field order of ``schema``."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = array(*(struct(*_to_typed_literals(row, schema)) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(structs))
