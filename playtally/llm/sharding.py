"""Size-balanced sharding using a fixed set of virtual slots.

Each record is hashed to one of a few thousand virtual slots, and a persisted map assigns slots to
shards. Rebalancing updates that map and saves it as a new version, so only records in reassigned
slots change shards. All record-level processing uses DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from playtally.llm.tables import doc_id, long_array, materialize, valid_text
from playtally.sources import files


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment.

    Attributes:
        shard_of: The shard of each virtual slot.
        spread_texts: Hashes of texts whose duplicates would overflow a shard, so their rows are
            hashed by id instead. There are fewer such texts than shards.
    """

    version: int
    shard_of: tuple[int, ...]
    spread_texts: tuple[int, ...]


@dataclass(frozen=True)
class SlotMapStore:
    """Versioned slot map storage, with one small, immutable Parquet table per version."""

    spark: SparkSession
    folder: str

    def read(self, version: int) -> SlotMap:
        slots = sorted(self.spark.read.parquet(self._path(version)).collect())
        return SlotMap(
            version, tuple(slot.shard for slot in slots), tuple(slots[0].spread_texts)
        )

    def latest(self) -> SlotMap | None:
        """Return the latest committed version, or None if there is none."""
        for version in sorted(self._begun(), reverse=True):
            if files.exists(self.spark, f"{self._path(version)}/_SUCCESS"):
                return self.read(version)
        return None

    def add(self, slot_map: SlotMap) -> SlotMap:
        """Save ``slot_map`` as the next version."""
        version = max(self._begun(), default=0) + 1
        slots = self.spark.range(1, numPartitions=1).select(
            posexplode(long_array(slot_map.shard_of)).alias("virtual_slot", "shard"),
            long_array(slot_map.spread_texts).alias("spread_texts"),
        )
        slots.write.parquet(self._path(version))
        return replace(slot_map, version=version)

    def _begun(self) -> list[int]:
        names = files.list_folder(self.spark, self.folder)
        return [
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        ]

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"


def assign_shards(
    docs: DataFrame,
    map_dir: str,
    num_shards: int,
    record: Column | None = None,
    virtual_slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each row to a shard, creating or rebalancing the slot map in ``map_dir``.

    A row's size is the UTF-8 byte length of its text plus 1. Identical texts share a shard unless
    they alone would overflow it. Rows with null or duplicate ids are assigned like any other.

    Args:
        record: Payload column to pass through. Defaults to a struct of all input columns.
        virtual_slots: Number of slots for a new map. Ignored if a map already exists.
        tolerance: Allowed size difference between shards, as a fraction of their mean size.

    Returns:
        ``doc_id``, ``size``, ``virtual_slot``, ``shard``, the ``position`` in the shard (contiguous
        from 0), ``map_version`` and ``record``.
    """
    store = SlotMapStore(docs.sparkSession, map_dir)
    previous = store.latest()
    num_slots = len(previous.shard_of) if previous else virtual_slots
    if not 1 <= num_shards <= num_slots:
        raise ValueError(f"there must be between 1 and {num_slots} shards")
    df = docs.select(
        doc_id(),
        (octet_length(valid_text()).cast("long") + 1).alias("size"),
        xxhash64(valid_text()).alias("text_hash"),
        (struct("*") if record is None else record).alias("record"),
    )
    sizes = materialize(df.drop("record"))
    oversized_hashes = _find_oversized_texts(sizes, num_shards)
    slot_col = _virtual_slot(num_slots, oversized_hashes)
    sizes = sizes.select("*", slot_col)
    df = df.select("*", slot_col)

    slot_bytes = [0] * num_slots
    slot_rows = [0] * num_slots
    totals = sizes.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    for slot, size, count in totals.collect():
        slot_bytes[slot], slot_rows[slot] = size, count
    shard_of = rebalance_slots(
        previous.shard_of if previous else None, slot_bytes, num_shards, tolerance
    )
    current = SlotMap(previous.version if previous else 0, shard_of, oversized_hashes)
    if current != previous:
        current = store.add(current)

    return _assign_positions(df, sizes, shard_of, slot_rows).select(
        "doc_id",
        "size",
        "virtual_slot",
        "shard",
        "position",
        lit(current.version).alias("map_version"),
        "record",
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards`, partitioned by shard and sorted by position."""
    sort_cols = ["shard", "position"]
    sorted_df = assigned.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df.write.parquet(path, partitionBy="shard")


def rebalance_slots(
    previous: tuple[int, ...] | None,
    slot_bytes: list[int],
    num_shards: int,
    tolerance: float,
) -> tuple[int, ...]:
    """Return each slot's shard, moving only as many slots as needed to balance the shards.

    Unassigned slots go to the least loaded shard, largest first. That shard then repeatedly takes,
    from the most loaded shard with a movable slot, the slot closest to half their size difference.
    """
    shard_of = list(previous or [num_shards] * len(slot_bytes))
    slots_by_shard: list[list[int]] = [[] for _ in range(num_shards)]
    loads = [0] * num_shards

    def assign_slot(slot: int, shard: int) -> None:
        shard_of[slot] = shard
        slots_by_shard[shard].append(slot)
        loads[shard] += slot_bytes[slot]

    for slot in sorted(
        range(len(shard_of)), key=lambda s: (shard_of[s] >= num_shards, -slot_bytes[s])
    ):
        fallback_shard = (
            loads.index(min(loads)) if slot_bytes[slot] else slot % num_shards
        )
        assign_slot(
            slot, shard_of[slot] if shard_of[slot] < num_shards else fallback_shard
        )

    allowed_gap = tolerance * sum(loads) / num_shards
    while True:
        target, *sources = sorted(range(num_shards), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            movable = [
                slot for slot in slots_by_shard[source] if 0 < slot_bytes[slot] < gap
            ]
            if movable and gap > allowed_gap:
                break
        else:
            return tuple(shard_of)
        _, best_slot = min((abs(2 * slot_bytes[slot] - gap), slot) for slot in movable)
        slots_by_shard[source].remove(best_slot)
        loads[source] -= slot_bytes[best_slot]
        assign_slot(best_slot, target)


def _find_oversized_texts(sizes: DataFrame, num_shards: int) -> tuple[int, ...]:
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    bytes_per_text = sizes.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    oversized = bytes_per_text.filter(
        col("bytes") > total_bytes // num_shards
    ).collect()
    return tuple(sorted(row.text_hash for row in oversized))


def _virtual_slot(num_slots: int, oversized_hashes: tuple[int, ...]) -> Column:
    is_oversized = array_contains(long_array(oversized_hashes), col("text_hash"))
    key = when(is_oversized, xxhash64("doc_id")).otherwise(col("text_hash"))
    return pmod(key, lit(num_slots)).cast("int").alias("virtual_slot")


def _assign_positions(
    df: DataFrame, sizes: DataFrame, shard_of: tuple[int, ...], slot_rows: list[int]
) -> DataFrame:
    """Number each shard's rows without sorting a whole shard or a skewed slot in one task.

    Each slot is split into buckets (``lane``) of at most about twice the average rows per slot.
    There are only slightly more buckets than slots, so their offsets can be broadcast.
    """
    bucket_size = 2 * sum(slot_rows) // len(slot_rows) + 1
    num_buckets = long_array(count // bucket_size + 1 for count in slot_rows)[
        col("virtual_slot")
    ]
    bucket = pmod(F.hash("doc_id", "text_hash"), num_buckets).alias("lane")
    bucket_key = ["virtual_slot", "lane"]
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(*bucket_key)
    )
    offsets = (
        sizes.groupBy("virtual_slot", bucket)
        .count()
        .withColumn("shard", long_array(shard_of)[col("virtual_slot")].cast("int"))
        .select(*bucket_key, "shard", (running_count - col("count")).alias("offset"))
    )
    row_index = (
        row_number().over(
            Window.partitionBy(*bucket_key).orderBy("doc_id", "text_hash")
        )
        - 1
    )
    return (
        df.select("*", bucket)
        .withColumn("in_lane", row_index)
        .join(broadcast(offsets), bucket_key)
        .withColumn("position", col("offset") + col("in_lane"))
    )
