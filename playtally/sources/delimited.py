r"""Read and write delimited text for warehouse bulk loads.

Uses the SQL ``COPY`` text format: ``|`` as the delimiter, ``\N`` for null, and octal escapes in
strings. Each row is exactly one line, so large files are splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType

from playtally.functions.text import (
    NULL_MARKER,
    SEPARATOR,
    escape,
    split_fields,
    unescape,
)
from playtally.schemas import STRING


def write_delimited(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as delimited text files to ``folder``, which must not already exist."""

    def serialize_field(field: StructField) -> Column:
        value = col(field.name)
        text = escape(value) if field.dataType == STRING else value.cast("string")
        return coalesce(text, lit(NULL_MARKER))

    rows.select(concat_ws(SEPARATOR, *map(serialize_field, rows.schema))).write.text(
        folder
    )


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_delimited`. A field count mismatch fails the job."""

    def deserialize_field(index: int, field: StructField) -> Column:
        text = nullif(get("fields", index), lit(NULL_MARKER))
        value = (
            unescape(text) if field.dataType == STRING else text.cast(field.dataType)
        )
        return value.alias(field.name)

    field_count_check = when(size("fields") == len(schema), True).otherwise(
        raise_error(f"a line in {folder} does not have {len(schema)} fields")
    )
    return (
        spark.read.text(folder, lineSep="\n")
        .select(split_fields(col("value")).alias("fields"))
        .filter(field_count_check)
        .select([deserialize_field(index, field) for index, field in enumerate(schema)])
    )
