"""Input tables registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.functions.dates import ALL_DAYS, DateWindow
from playtally.schemas import TableSpec
from playtally.sources.completeness import (
    validate_required_columns,
    with_sentinel_defaults,
)
from playtally.sources.parquet import prune_partitions
from playtally.sources.stores import SchemaError, conform_to_schema, build_read_schema


@dataclass(frozen=True)
class CatalogDatabase:
    """A catalog database; ``table_names`` maps default table names to their catalog names."""

    spark: SparkSession
    database: str
    table_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, spec: TableSpec, window: DateWindow = ALL_DAYS) -> DataFrame:
        """Read an input table with its declared schema.

        For Parquet tables, every file that may contain rows in ``window`` must have all
        non-partition columns, regardless of the catalog schema.
        """
        qualified_name = f"{self.database}.{self.table_names.get(spec.name, spec.name)}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise SchemaError(f"{spec.name}: there is no table {qualified_name}")
        raw_df = self.spark.read.table(qualified_name)
        df = conform_to_schema(raw_df, spec)
        if self._is_parquet(qualified_name):
            partition_columns = {
                c.name.lower()
                for c in self.spark.catalog.listColumns(qualified_name)
                if c.isPartition
            }
            data_schema = StructType(
                [column for column in df.schema if column.name not in partition_columns]
            )
            read_schema = build_read_schema(raw_df.schema, data_schema)
            self._check_files(prune_partitions(df, window), spec.name, read_schema)
        return df

    def _is_parquet(self, name: str) -> bool:
        details_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
        )
        return any(
            key in ("Provider", "Serde Library") and "parquet" in value.lower()
            for key, value, _ in details_df.collect()
        )

    def _check_files(self, df: DataFrame, table_name: str, schema: StructType) -> None:
        # Partitions can have custom locations, so take the file list from the scan and disable
        # partition discovery to avoid inferring columns from directory names.
        if uris := df.inputFiles():
            reader = self.spark.read.schema(with_sentinel_defaults(schema)).option(
                "recursiveFileLookup", True
            )
            validate_required_columns(
                reader.parquet(*map(unquote, uris)), table_name, schema.names
            )
