"""Staged text files: one log row per line, pipe-delimited, without quoting or escaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get, greatest, lit, size, when
from pyspark.sql.types import DataType

from playtally.functions.text import NULL_MARKER, parse_field, split_fields
from playtally.schemas import BIGINT, UTC_TIME, TableSpec
from playtally.sources import files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _read_staged(
    spark: SparkSession, folder: str, file_format: str, schema_ddl: str
) -> DataFrame:
    """Read staged files, with each file's path as ``file_name``.

    Files written by :func:`restore_files` keep their original ``file_name``.
    """
    if not files.exists(spark, folder):
        raise ValueError(f"there are no staged files at {folder}")
    reader = spark.read.format(file_format).option("lineSep", "\n")
    if any(name.startswith("file_name=") for name in files.list_folder(spark, folder)):
        return (
            reader.schema(f"{schema_ddl}, file_name string")
            .load(folder)
            .fillna({"file_name": ""})
        )
    df = reader.schema(schema_ddl).option("recursiveFileLookup", "true").load(folder)
    return df.withColumn("file_name", col("_metadata.file_path"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every text file under ``folder``, without opening any files."""
    return (
        _read_staged(spark, folder, "binaryFile", _BINARY_FILE_SCHEMA)
        .select("file_name")
        .distinct()
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the text files under ``folder`` as ``file_name`` and ``raw_line``.

    Filters on ``file_name`` are pushed down, so non-matching files are not opened.
    """
    lines_df = _read_staged(spark, folder, "text", "value string")
    return lines_df.select("file_name", col("value").alias("raw_line"))


def restore_files(lines_df: DataFrame, folder: str) -> None:
    """Write archived lines back out as text to a new folder, partitioned by ``file_name``."""
    rebalanced_df = lines_df.select("raw_line", "file_name").hint(
        "rebalance", "file_name"
    )
    # The reader strips a byte order mark (BOM) at the start of a file, so sort BOM-prefixed lines last.
    has_bom = col("raw_line").startswith("\N{BYTE ORDER MARK}")
    rebalanced_df.sortWithinPartitions("file_name", has_bom).write.partitionBy(
        "file_name"
    ).text(folder)


def parse_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add a rejection ``reason``, null for valid lines.

    The reason is the first failed check among ``field_count``, ``missing_id``, ``bad_number`` and
    ``bad_time``. All fields except ``id`` are nullable.
    """
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(spec.column_names)
    }

    def any_malformed(data_type: DataType) -> Column:
        malformed = [
            col(field.name).isNull() & (raw_fields[field.name] != NULL_MARKER)
            for field in spec.schema
            if field.dataType == data_type
        ]
        return greatest(lit(False), *malformed)

    reason = (
        when(size("fields") != len(raw_fields), "field_count")
        .when(raw_fields["id"] == NULL_MARKER, "missing_id")
        .when(any_malformed(BIGINT), "bad_number")
        .when(any_malformed(UTC_TIME), "bad_time")
    )
    parsed_fields = {
        field.name: parse_field(raw_fields[field.name], field.dataType)
        for field in spec.schema
    }
    # Exploding a one-element array stops Spark from inlining the split into every filter predicate.
    fields = explode(array(split_fields(col("raw_line"))))
    return (
        lines_df.withColumn("fields", fields)
        .withColumns(parsed_fields)
        .withColumn("reason", reason)
        .drop("fields")
    )
