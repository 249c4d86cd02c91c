"""Persistent state from the previous batches of an incremental job."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, unix_date
from pyspark.sql.types import StructType

from playtally.functions.dates import UNIX_EPOCH, add_days, month_start
from playtally.operators.selection import filter_by_days
from playtally.schemas import BIGINT, DATE, columns
from playtally.sources.segments import SegmentStore


@dataclass(frozen=True)
class Journal:
    """A log of entries with the ``schema`` columns, ``day`` and the ``batch_id`` that wrote them.

    Writes are idempotent: a retried batch overwrites its own entries instead of duplicating them.
    Data is partitioned by month, so reads scan only the requested months, and sorted by day.
    Partitioning by day would create a small file for each late-arriving login.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def record(self, batch_id: int, df: DataFrame) -> list[date]:
        """Write the entries of a batch and return their distinct days in ascending order."""
        observation = Observation()
        days = collect_set(unix_date("day")).alias("days")
        self._segments().add(batch_id, df.observe(observation, days))
        return sorted(
            add_days(UNIX_EPOCH, epoch_day) for epoch_day in observation.get["days"]
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the entries for ``days``, or all entries if ``days`` is None."""
        if days is None:
            return self._segments().read()
        return filter_by_days(
            self._segments().read({day.replace(day=1) for day in days}), days
        )

    def _segments(self) -> SegmentStore:
        storage_schema = StructType([*self.schema, *columns(day=DATE, batch_id=BIGINT)])
        return SegmentStore(
            self.spark,
            self.path,
            storage_schema,
            _with_month_partition,
            partition_by="month",
        )


def _with_month_partition(entries: DataFrame) -> DataFrame:
    return entries.withColumn("month", month_start("day")).sortWithinPartitions(
        "month", "day"
    )


def get_new_entries(batch_id: int, entries: DataFrame) -> DataFrame:
    """Return the distinct rows of ``entries`` whose earliest occurrence is in batch ``batch_id``."""
    return (
        entries.groupBy([name for name in entries.columns if name != "batch_id"])
        .agg(F.min("batch_id").alias("batch_id"))
        .filter(col("batch_id") == batch_id)
        .drop("batch_id")
    )
