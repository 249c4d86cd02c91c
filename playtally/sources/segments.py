"""Log-structured tables in which each batch of an incremental job appends only its own rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from playtally.operators.sizing import estimate_partitions, partitioned
from playtally.schemas import BIGINT, BOOLEAN, TableSpec, columns
from playtally.sources import files
from playtally.sources.literals import create_empty_df

# Number of same-level segments that are compacted into one segment at the next level.
FAN_IN = 8

_MARKER_PREFIX = "_batches-"


@dataclass(frozen=True, order=True)
class _Segment:
    first: int
    last: int
    level: int
    folder: str
    partitions: frozenset[str]


@dataclass(frozen=True)
class SegmentStore:
    """Parquet segments, each a folder of rows from a range of batches, tagged with ``batch_id``.

    Tiered compaction keeps the segment count and write amplification logarithmic in the number of
    batches. A segment is live from when a commit marker records its batch range until a compacted
    segment supersedes it; its folder is then reused. A failure at any point therefore neither loses
    nor duplicates rows, and a retried batch overwrites its own segment.

    Attributes:
        schema: The stored columns, including ``batch_id``.
        laid_out: Sorts rows before writing and adds the ``partition_by`` column, if any.
        condensed: Drops superseded rows during compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType
    laid_out: Callable[[DataFrame], DataFrame]
    partition_by: str | None = None
    condensed: Callable[[DataFrame], DataFrame] = lambda df: df

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write the latest batch as a segment, compacting earlier segments first if needed."""
        live_segments = self._live()
        if live_segments and live_segments[-1].first == batch_id:
            folder = live_segments[-1].folder
        else:
            while (
                len(live_segments) >= FAN_IN
                and live_segments[-FAN_IN].level == live_segments[-1].level
            ):
                to_compact = live_segments[-FAN_IN:]
                compacted_df = self.condensed(self._rows_of(to_compact)).hint(
                    "rebalance"
                )
                marker_fields = (
                    to_compact[0].first,
                    to_compact[-1].last,
                    to_compact[0].level + 1,
                )
                self._write(
                    compacted_df, self._free_folder(live_segments), *marker_fields
                )
                live_segments = self._live()
            folder = self._free_folder(live_segments)
        df = df.withColumn("batch_id", lit(batch_id).cast(BIGINT))
        self._write(df, folder, batch_id, batch_id, level=0)

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the rows with the given ``partition_by`` values, or all rows if None."""
        return self._rows_of(self._live(), partitions)

    def _live(self) -> list[_Segment]:
        committed = []
        for name in files.list_folder(self.spark, self.path):
            if "=" in name:
                raise ValueError(
                    f"{self.path} holds a table of another layout; use a new folder"
                )
            entries = files.list_folder(self.spark, f"{self.path}/{name}")
            partitions = frozenset(entry for entry in entries if "=" in entry)
            for marker in (
                entry for entry in entries if entry.startswith(_MARKER_PREFIX)
            ):
                marker_fields = map(int, marker.removeprefix(_MARKER_PREFIX).split("-"))
                committed.append(
                    _Segment(*marker_fields, f"{self.path}/{name}", partitions)
                )
        return sorted(
            segment
            for segment in committed
            if not any(
                other.level > segment.level
                and other.first <= segment.first <= other.last
                for other in committed
            )
        )

    def _free_folder(self, live_segments: Sequence[_Segment]) -> str:
        in_use = {segment.folder for segment in live_segments}
        return next(
            folder
            for n in count()
            if (folder := f"{self.path}/segment-{n}") not in in_use
        )

    def _rows_of(
        self, segments: Sequence[_Segment], partitions: Collection[object] | None = None
    ) -> DataFrame:
        folders = [segment.folder for segment in segments]
        if self.partition_by:
            requested = {f"{self.partition_by}={value}" for value in partitions or ()}
            folders = [
                f"{segment.folder}/{name}"
                for segment in segments
                for name in segment.partitions
                if partitions is None or name in requested
            ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(
        self, df: DataFrame, folder: str, first: int, last: int, level: int
    ) -> None:
        writer = self.laid_out(df.select(self.schema.names)).write
        writer.option("partitionOverwriteMode", "static")
        writer.parquet(folder, mode="overwrite", partitionBy=self.partition_by)
        files.MarkerStore(self.spark, folder).add(
            f"{_MARKER_PREFIX}{first}-{last}-{level}"
        )


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table: batches write only changed rows, and reads take the latest per key.

    Files are sorted by ``spec.stored_by``, which must be part of the key, so that filters on that
    column can skip files.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Upsert rows by key. A row with ``is_deleted`` true is a tombstone that deletes its key."""
        if "is_deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("is_deleted", lit(False))
        self._segments().add(batch_id, changes_df)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. ``prefilter`` may first filter versions by key or ``batch_id``.

        Triggers a Spark job to count the versions.
        """
        latest_df = self._latest(prefilter(self._segments().read()))
        return latest_df.filter(~col("is_deleted")).select(self.spec.column_names)

    def _segments(self) -> SegmentStore:
        return SegmentStore(
            self.spark,
            self.path,
            StructType(
                [*self.spec.schema, *columns(is_deleted=BOOLEAN, batch_id=BIGINT)]
            ),
            laid_out=lambda df: df.sortWithinPartitions(self.spec.stored_by),
            condensed=self._latest,
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in versions_df.columns if name not in self.spec.key
        ]
        latest_values = (max_by(name, "batch_id").alias(name) for name in value_columns)
        # Each key has few versions, so partial aggregation before the shuffle would only waste memory.
        partitioned_df = partitioned(
            versions_df, self.spec.key, estimate_partitions(versions_df)
        )
        return partitioned_df.groupBy(*self.spec.key).agg(*latest_values)
