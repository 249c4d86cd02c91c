"""Base class and helpers for streaming jobs: landing file sources, checkpointing and startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from playtally.schemas import TableSpec, columns
from playtally.session import overridden, create_isolated_session
from playtally.sources import files
from playtally.sources.completeness import (
    with_missing_column_checks,
    with_sentinel_defaults,
)
from playtally.sources.journal import Journal
from playtally.sources.parquet import Folder, ParquetTable
from playtally.sources.segments import VersionedTable
from playtally.sources.stores import SchemaError

# Each batch reprocesses the days it affects, so a backlog is cheapest in a few large batches.
BATCH_BYTES = 4 * 2**40

# Default to on-disk state with changelog checkpointing, so a batch uploads only its changes.
# Session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark disables AQE in stateful streams, but foreachBatch runs a regular batch job, which needs
# AQE to size its tasks and files. The Java 8 datetime API lets date filters be pushed down to the
# files unchanged, however old the dates are.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.datetime.java8API.enabled": "true",
}


def read_landing_stream(
    landing: Folder, spec: TableSpec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a log's landing folder, about ``batch_bytes`` per micro-batch.

    Raises:
        SchemaError: If the folder does not exist or an existing file is missing a column. A
            file that arrives later with a missing column fails the stream.
    """
    spark = landing.spark
    path = landing.path(spec.name)
    if not files.is_folder(spark, path):
        raise SchemaError(
            f"{spec.name}: {path} is not a folder in which files can land"
        )
    if any(not name.startswith(("_", ".")) for name in files.list_folder(spark, path)):
        landing.read(spec)
    reader = spark.readStream.schema(with_sentinel_defaults(spec.schema))
    stream = reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
    return with_missing_column_checks(stream.select(spec.column_names), spec.name)


class StreamJob(ABC):
    """Base class for jobs that incrementally update a ``result`` table from ``inputs`` streams.

    All state is stored under ``state/`` in the target folder, so a restarted job resumes where it
    stopped, even in another process. Each job uses an isolated session so that concurrent jobs
    do not change each other's settings.
    """

    inputs: ClassVar[tuple[TableSpec, ...]]
    result: ClassVar[TableSpec]
    storage: ClassVar[type[ParquetTable | VersionedTable]] = ParquetTable

    def __init__(self, target: Folder) -> None:
        spark = create_isolated_session(target.spark, _BATCH_SETTINGS)
        self.table = self.storage(spark, target.path(self.result.name), self.result)
        self.state = replace(target, spark=spark).subfolder(f"state/{self.result.name}")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from one stream per input."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of prepared rows to the table. Must be idempotent."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``5 minutes``) or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", self.state.path("checkpoint"))
            .trigger(**trigger)
        )
        spark = streams[0].sparkSession
        with overridden(
            spark,
            {
                key: spark.conf.get(key, _STATE_STORE_SETTINGS[key])
                for key in _STATE_STORE_SETTINGS
            },
        ):
            return writer.start()

    def run(self, landing: Folder, interval: str | None = None) -> None:
        """Start the job on the files in ``landing`` and block until it terminates."""
        landing = replace(landing, spark=self.state.spark)
        streams = [read_landing_stream(landing, spec) for spec in self.inputs]
        self.start(*streams, interval=interval).awaitTermination()

    def journal(self, name: str, **column_types: DataType) -> Journal:
        """Return a journal with the given columns, stored in the job's state folder."""
        return Journal(self.state.spark, self.state.path(name), columns(**column_types))

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with overridden(batch_df.sparkSession, _BATCH_SETTINGS):
            self.apply(batch_df, batch_id)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines
    them map-side. The batch timestamp is checkpointed, so a retried batch emits the same rows.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(stream.columns)
    )


def union_log_streams(login: DataFrame, register: DataFrame) -> DataFrame:
    """Union both streams with an ``is_login`` flag so that they share one checkpoint."""
    return login.withColumn("is_login", lit(True)).unionByName(
        register.withColumn("is_login", lit(False))
    )
