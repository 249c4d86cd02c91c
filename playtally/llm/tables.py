"""Column expressions and intermediate table helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from playtally.operators.sieve import MAX_SIEVE_KEYS, BloomFilter
from playtally.session import new_work_dir

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
# About 120 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def valid_text() -> Column:
    """Return the document text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_bytes() -> Column:
    """Return :func:`valid_text` cast to binary."""
    return valid_text().cast("binary").alias("text")


def row_key() -> Column:
    """Return a non-null key that distinguishes rows with the same id but different text.

    The key sorts by id, with null ids last.
    """
    parts = coalesce(doc_id(), lit(LONG_MAX)), xxhash64(doc_id(), valid_text())
    return struct(parts[0].alias("id"), parts[1].alias("variant")).alias("row_key")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared work directory and read it back.

    Unlike a checkpoint, this allows column pruning and gives the optimizer accurate size
    statistics. Small row groups limit reader memory for rows with long arrays.
    """
    path = new_work_dir(df.sparkSession)
    df.write.option("parquet.block.size", 4 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed so grouping or joining by ``key`` avoids a shuffle.

    Spark only buckets catalog tables. The catalog entry is dropped once the table is resolved.
    """
    spark = df.sparkSession
    name = f"playtally_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(get_shuffle_partitions(df), key)
    writer.saveAsTable(name, path=new_work_dir(spark), compression="zstd")
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed


class RowKeys:
    """Materialized :func:`row_key` values for exact semi and anti joins with minimal shuffling.

    Construction runs a job to count the keys. Small key sets are broadcast. Larger ones use a Bloom
    filter so only candidate rows are shuffled. Above the filter's capacity, all rows are shuffled.
    """

    def __init__(self, keyed_df: DataFrame) -> None:
        self._keys = keyed_df.select("row_key")
        self._sieve = None
        self.count = self._keys.count()
        if self.count <= MAX_BROADCAST_KEYS:
            self._keys = broadcast(self._keys)
        elif self.count <= MAX_SIEVE_KEYS:
            self._sieve = BloomFilter.of(self._keys, ["row_key"], self.count)

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``row_key`` is in this set (semi join)."""
        candidates = self._sieve.passed(df) if self._sieve else df
        return candidates.join(self._keys, "row_key", "semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``row_key`` is not in this set (anti join)."""
        if not self._sieve:
            return df.join(self._keys, "row_key", "anti")
        false_positives = self._sieve.passed(df).join(self._keys, "row_key", "anti")
        return false_positives.unionByName(self._sieve.rejected(df))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal in a single JVM call, regardless of its length."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<long>"
    )
