"""Ingestion of staged text files, with malformed lines quarantined for repair."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, to_date

from playtally.operators.changes import null_safe_join
from playtally.operators.selection import filter_not_null
from playtally.plans.metrics import nru_series
from playtally.schemas import LOGIN, NRU, REGISTER, STRING, TableSpec, columns
from playtally.session import cached
from playtally.sources.parquet import Folder, ParquetTable
from playtally.sources.staged import list_files, parse_lines, read_lines

logger = logging.getLogger(__name__)


def get_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the quarantine table that stores a log's raw malformed lines."""
    schema = columns(file_name=STRING, raw_line=STRING, reason=STRING)
    return TableSpec(f"{spec.name}_quarantine", schema)


def load_files(staging_dir: str, spec: TableSpec, target: Folder) -> None:
    """Append valid lines under ``staging_dir`` to the date-partitioned log defined by ``spec``.

    A manifest tracks fully loaded files, which later runs skip without opening. Loaded rows and
    quarantined lines also record their ``file_name``, so a load interrupted before the manifest
    update resumes without creating duplicates. Duplicate lines within a load are preserved.
    """
    table = target.table(spec.extended(spec.name, spec.stored_by, file_name=STRING))
    manifest = target.subfolder("state").table(
        TableSpec(f"{spec.name}_loaded_files", columns(file_name=STRING))
    )
    pending_files_df = list_files(target.spark, staging_dir).join(
        manifest.read(), "file_name", "anti"
    )
    lines_df = read_lines(target.spark, staging_dir).filter(
        _is_from_files(pending_files_df)
    )
    with cached(parse_lines(lines_df, spec.without_day())) as parsed_df:
        total_count, malformed_count = parsed_df.agg(
            count("*"), count("reason")
        ).first()
        logger.info(
            "%s: %d new lines, %d of them damaged",
            spec.name,
            total_count,
            malformed_count,
        )
        if not total_count:
            return
        _quarantine_malformed_lines(parsed_df, target.table(get_quarantine_spec(spec)))
        valid_df = _filter_valid_lines(parsed_df).withColumn(
            spec.stored_by, to_date("created_dt")
        )
        table.append(
            _exclude_loaded_rows(valid_df, table, manifest)
            if table.exists()
            else valid_df
        )
        manifest.append(parsed_df.select("file_name").distinct())


def publish_nru_from_files(staging_dir: str, target: Folder) -> None:
    """Publish new user counts from staged registration files, which must contain complete days."""
    with cached(
        parse_lines(read_lines(target.spark, staging_dir), REGISTER)
    ) as parsed_df:
        _quarantine_malformed_lines(
            parsed_df, target.table(get_quarantine_spec(REGISTER))
        )
        target.publish(NRU, nru_series(_filter_valid_lines(parsed_df)))


def find_malformed_lines(
    login_lines_df: DataFrame, register_lines_df: DataFrame
) -> DataFrame:
    """Return archived lines from both logs that fail schema validation, each with the reason."""

    def select_malformed(
        log_name: str, lines_df: DataFrame, spec: TableSpec
    ) -> DataFrame:
        malformed_df = parse_lines(lines_df, spec).filter(col("reason").isNotNull())
        return malformed_df.select(
            lit(log_name).alias("log_name"), *lines_df.columns, "reason"
        )

    return select_malformed("login", login_lines_df, LOGIN).unionByName(
        select_malformed("register", register_lines_df, REGISTER)
    )


def _filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull())


def _exclude_loaded_rows(
    df: DataFrame, table: ParquetTable, manifest: ParquetTable
) -> DataFrame:
    """Exclude rows written by an interrupted load. Usually there are none, so no join is needed."""
    join_keys = ["file_name", table.spec.stored_by]
    loaded_df = (
        filter_not_null(table.read(table.partitions_of(df)), "file_name")
        .select(join_keys)
        .distinct()
    )
    uncommitted_df = loaded_df.join(manifest.read(), "file_name", "anti")
    return (
        df
        if uncommitted_df.isEmpty()
        else null_safe_join(df, uncommitted_df, join_keys, "anti")
    )


def _quarantine_malformed_lines(parsed_df: DataFrame, table: ParquetTable) -> None:
    malformed_df = parsed_df.filter(col("reason").isNotNull())
    quarantined_files_df = table.read().select("file_name").distinct()
    reprocessed_files_df = quarantined_files_df.join(
        malformed_df.select("file_name").distinct(), "file_name"
    )
    table.append(malformed_df.filter(~_is_from_files(reprocessed_files_df)))


def _is_from_files(files_df: DataFrame) -> Column:
    """Match lines from the given files. A join would shuffle each file's lines to a single task."""
    return col("file_name").isin([row.file_name for row in files_df.collect()])
