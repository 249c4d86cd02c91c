"""Parquet tables with dynamic partition overwrite, so a rerun replaces only its own partitions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit
from pyspark.sql.types import StructType

from playtally.functions.dates import ALL_DAYS, DateWindow, date_literal
from playtally.operators.changes import null_safe_join
from playtally.schemas import BIGINT, DATE_PARTITION_COLUMNS, TableSpec, columns
from playtally.session import cached, overridden
from playtally.sources import files
from playtally.sources.completeness import (
    validate_required_columns,
    with_sentinel_defaults,
)
from playtally.sources.literals import create_empty_df
from playtally.sources.stores import (
    SchemaError,
    WriteStats,
    validate_schema,
    build_read_schema,
)

PartitionValue = date | int | None

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The rebalance hint requires adaptive query execution (AQE). Per-file overhead dominates when
# writing many small partitions, so they must not be coalesced into a single task.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
}


def _format_partition_value(partition: PartitionValue) -> str:
    """Format a partition value as it appears in the partition folder name."""
    return _NULL_PARTITION if partition is None else str(partition)


def _is_partition_in_window(folder: str, window: DateWindow) -> bool:
    return str(window.start) <= folder.partition("=")[2] <= str(window.end)


def prune_partitions(df: DataFrame, window: DateWindow) -> DataFrame:
    """Filter ``df`` to ``window`` if it is partitioned by date; otherwise return it unchanged."""
    for name in set(df.columns).intersection(DATE_PARTITION_COLUMNS):
        if window != ALL_DAYS:
            return df.filter(
                col(name).between(date_literal(window.start), date_literal(window.end))
            )
    return df


def _get_data_columns(df: DataFrame, folders: Collection[str]) -> list[str]:
    """Return the names of the non-partition columns."""
    partition_columns = {folder.partition("=")[0] for folder in folders}
    return [name for name in df.columns if name not in partition_columns]


def read_partitions(
    spark: SparkSession, path: str, folders: Collection[str], schema: StructType
) -> DataFrame:
    """Read the given partition folders of the table at ``path`` without listing the others."""
    if not folders:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in sorted(folders))).select(
        schema.names
    )


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table maintained by the jobs. It assumes a single writer and is initially empty."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read ``partitions``, or the whole table if None, with the declared schema."""
        schema = self.spec.schema
        if partitions is None and self.exists():
            return (
                self.spark.read.schema(schema).parquet(self.path).select(schema.names)
            )
        return read_partitions(
            self.spark, self.path, self._stored_folders(partitions or ()), schema
        )

    def stored_days(self) -> set[date]:
        """Return the partition dates of a date-partitioned table, including empty partitions."""
        folders = [
            name for name in files.list_folder(self.spark, self.path) if "=" in name
        ]
        values = {name.partition("=")[2] for name in folders} - {_NULL_PARTITION}
        return set(map(date.fromisoformat, values))

    def partitions_of(self, df: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values in ``df``. Triggers a Spark job."""
        return {row[0] for row in df.select(self.spec.stored_by).distinct().collect()}

    def file_sizes(self) -> DataFrame:
        """Return each data file's partition and size in ``bytes``, without opening any files."""
        partition_field = self.spec.schema[self.spec.stored_by]
        if not any("=" in name for name in files.list_folder(self.spark, self.path)):
            return create_empty_df(
                self.spark, StructType([partition_field, *columns(bytes=BIGINT)])
            )
        files_df = self.spark.read.format("binaryFile").load(self.path)
        return files_df.select(
            col(partition_field.name).cast(partition_field.dataType),
            col("length").alias("bytes"),
        )

    def with_all_columns_of(
        self, partitions: Collection[PartitionValue]
    ) -> ParquetTable:
        """Return this table with its spec extended by any extra columns found in ``partitions``."""
        folders = [f"{self.path}/{name}" for name in self._stored_folders(partitions)]
        merged_schema = self.spark.read.parquet(*folders, mergeSchema=True).schema
        extra_columns = {
            f.name: f.dataType
            for f in merged_schema
            if f.name not in self.spec.column_names
        }
        spec = self.spec.extended(self.spec.name, self.spec.stored_by, **extra_columns)
        return ParquetTable(self.spark, self.path, spec)

    def create(self, df: DataFrame) -> None:
        """Write a new table, failing if it already exists."""
        self._write(self._laid_out(df), "errorifexists")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self._write(self._laid_out(df), "append")

    def replace(self, df: DataFrame, *metrics: Column) -> dict[str, int]:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        Returns:
            The values of the aggregate ``metrics``, by name. They are observed in the write
            tasks, which Spark counts only once each, regardless of retries.
        """
        if self.spec.stored_by is None:
            raise ValueError(f"{self.spec.name} has no partitions to replace")
        df = self._laid_out(df)
        observation = Observation()
        self._write(df.observe(observation, *metrics) if metrics else df, "overwrite")
        return observation.get if metrics else {}

    def rewrite(self, partitions: Collection[PartitionValue], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, truncating any for which it has no rows.

        Rows in other partitions are ignored.
        """
        if not partitions:
            return
        value = coalesce(col(self.spec.stored_by).cast("string"), lit(_NULL_PARTITION))
        partition_filter = value.isin(
            [_format_partition_value(partition) for partition in partitions]
        )
        with cached(
            df.filter(partition_filter).select(self.spec.column_names)
        ) as output_df:
            empty_partitions = set(partitions) - self.partitions_of(output_df)
            self.replace(output_df)
        self.clear(empty_partitions)

    def clear(self, partitions: Collection[PartitionValue]) -> None:
        """Truncate the existing ``partitions`` by overwriting each with a zero-row file."""
        empty_df = create_empty_df(self.spark, self.spec.without_day().schema)

        def truncate_partition(folder: str) -> None:
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{folder}")

        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(truncate_partition, self._stored_folders(partitions)))

    def merge(self, changes_df: DataFrame, is_delete: Column | None = None) -> None:
        """Upsert rows by key, deleting the keys of rows that match ``is_delete``.

        Only the affected partitions are rewritten. ``changes_df`` is evaluated several times,
        so it should be cached or materialized.
        """
        is_upsert = lit(True) if is_delete is None else ~is_delete
        has_upserts = dict(
            changes_df.groupBy(self.spec.stored_by).agg(bool_or(is_upsert)).collect()
        )
        if not has_upserts:
            return
        key = self.spec.key
        unchanged_df = null_safe_join(
            self.read(has_upserts.keys()), changes_df.select(*key), key, "anti"
        )
        merged_df = unchanged_df.unionByName(
            changes_df.filter(is_upsert).select(self.spec.column_names)
        )
        if all(has_upserts.values()):
            self.replace(merged_df)
        else:
            self.rewrite(has_upserts.keys(), merged_df)

    def _stored_folders(self, partitions: Collection[PartitionValue]) -> set[str]:
        requested = {
            f"{self.spec.stored_by}={_format_partition_value(partition)}"
            for partition in partitions
        }
        return (
            requested & files.list_folder(self.spark, self.path)
            if requested
            else requested
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = df.select(self.spec.column_names)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return df.hint("rebalance", self.spec.stored_by) if self.spec.stored_by else df

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        with overridden(
            df.sparkSession, _WRITE_SETTINGS if self.spec.stored_by else {}
        ):
            writer.parquet(self.path, partitionBy=self.spec.stored_by)


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet tables, each at ``NAME`` or ``NAME.parquet``.

    ``table_names`` maps default table names to those used in this folder.
    """

    spark: SparkSession
    root: str
    table_names: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Resolve the path of table ``name``, which need not exist yet."""
        base_path = f"{self.root.rstrip('/')}/{self.table_names.get(name, name)}"
        return (
            f"{base_path}.parquet"
            if files.exists(self.spark, f"{base_path}.parquet")
            else base_path
        )

    def subfolder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root.rstrip('/')}/{name}")

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, self.path(spec.name), spec)

    def read(self, spec: TableSpec, window: DateWindow = ALL_DAYS) -> DataFrame:
        """Read an input table with its declared schema.

        Types are inferred from one sample file. Every file that may contain dates in ``window``
        must have all columns, because the Parquet reader would fill a missing one with nulls.
        """
        path = self.path(spec.name)
        schema_reader = self.spark.read
        entries = files.list_folder(self.spark, path)
        if partitions := [name for name in entries if "=" in name]:
            sample = min(
                partitions,
                key=lambda name: (not _is_partition_in_window(name, window), name),
            )
            source_schema = (
                schema_reader.option("basePath", path)
                .parquet(f"{path}/{sample}")
                .schema
            )
        elif files.exists(self.spark, path):
            source_schema = schema_reader.parquet(path).schema
        else:
            raise SchemaError(f"{spec.name}: there is no table at {path}")
        target_schema = validate_schema(source_schema, spec)
        read_schema = build_read_schema(source_schema, target_schema)
        df = self.spark.read.schema(
            with_sentinel_defaults(read_schema) if entries else read_schema
        ).parquet(path)
        if entries:
            validate_required_columns(
                prune_partitions(df, window),
                spec.name,
                _get_data_columns(df, partitions),
            )
            df = df.select([col(name).alias(name, metadata={}) for name in df.columns])
        return df if read_schema == target_schema else df.to(target_schema)

    def publish(self, spec: TableSpec, df: DataFrame) -> WriteStats:
        """Overwrite the date partitions present in ``df``."""
        return WriteStats(**self.table(spec).replace(df, *WriteStats.measures(spec)))

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a new table and read it back."""
        table = self.table(TableSpec(name, df.schema, stored_by=partition_by))
        table.create(df)
        return table.read()
