"""Exact deduplication using counting quotient filters and byte-for-byte verification.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and
the filters are then merged by shard. A text whose fingerprint occurs once is unique. Only the
remaining candidates are grouped by full text, so hash collisions never cause false matches.

Texts are duplicates if they are identical after lower-casing A-Z. The row with the largest id in
each group is kept. Null ids sort lowest, and exactly one copy of a repeated row is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    conv,
    explode,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    translate,
)

from playtally.llm.quotient_filter import QuotientFilter
from playtally.llm.tables import (
    RowKeys,
    doc_id,
    row_key,
    get_shuffle_partitions,
    materialize,
    text_bytes,
    valid_text,
)
from playtally.llm.tasks import make_text_udf
from playtally.operators.skew import salted_join

# Memory limits: rows per merged filter, and Arrow batches per partial filter.
_ROWS_PER_PART = 1 << 20
_BATCHES_PER_FILTER = 256


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 60) -> DataFrame:
    """Return a deduplication report with one row per row of ``docs``, including dropped rows.

    Args:
        fingerprint_bits: 1 to 60. Fewer bits mean more candidates to verify, but the same result.

    Returns:
        ``doc_id``, the ``keep_id`` of the retained row, ``group_size``, ``kept``, and the
        ``text_sha256`` of the lower-cased text.
    """
    digests = _compute_digests(docs)
    candidate_keys = _find_candidate_keys(digests, fingerprint_bits)
    unique = candidate_keys.unlisted(digests).select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
    candidates = candidate_keys.listed(docs.select(row_key(), doc_id(), "text"))
    return unique.unionByName(
        _verify_duplicates(candidates.select("doc_id", _normalize_text().alias("text")))
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 60) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that :func:`find_exact_duplicates` marks as kept."""
    candidate_keys = _find_candidate_keys(_compute_digests(docs), fingerprint_bits)
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    unique = candidate_keys.unlisted(keyed_docs).select("row.*")
    candidates = candidate_keys.listed(keyed_docs).select("row.*")
    max_id_row = max_by(struct("*"), struct(doc_id(), row_key())).alias("row")
    return unique.union(
        candidates.groupBy(_normalize_text()).agg(max_id_row).select("row.*")
    )


def _normalize_text() -> Column:
    return translate(valid_text(), ascii_uppercase, ascii_lowercase)


def _compute_digests(docs: DataFrame) -> DataFrame:
    def hash_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.lower()).digest() for text in texts], pa.binary()
        )

    digest = make_text_udf(docs.sparkSession, hash_texts, "binary")(text_bytes())
    return materialize(docs.select(row_key(), doc_id(), digest.alias("digest")))


def _find_candidate_keys(digests: DataFrame, bits: int) -> RowKeys:
    """Return the keys of rows whose fingerprint occurs more than once in the merged filters."""
    if not 1 <= bits <= 60:
        raise ValueError("fingerprints have 1 to 60 bits")
    prefix = conv(substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    fingerprints = digests.select(
        "row_key", shiftright(prefix, 60 - bits).alias("fingerprint")
    )
    num_shards = max(
        get_shuffle_partitions(digests), digests.count() // _ROWS_PER_PART + 1
    )
    repeated = (
        fingerprints.select("fingerprint")
        .mapInArrow(
            partial(_build_filters, parts=num_shards, bits=bits),
            "part long, filter binary",
        )
        .groupBy("part")
        .applyInArrow(
            lambda filters: _find_repeated_fingerprints(filters, bits),
            "fingerprint long",
        )
    )
    candidate_keys = salted_join(
        fingerprints, repeated, ["fingerprint"], "semi"
    ).select("row_key")
    return RowKeys(materialize(candidate_keys))


def _build_filters(
    batches: Iterator[pa.RecordBatch], parts: int, bits: int
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_FILTER):
        fingerprints = np.concatenate(
            [batch["fingerprint"].to_numpy() for batch in batch_group]
        )
        fingerprints = fingerprints[np.argsort(fingerprints % parts)]
        shard_ids, starts = np.unique(fingerprints % parts, return_index=True)
        filters = [
            QuotientFilter.of(shard, bits).to_bytes()
            for shard in np.split(fingerprints.view(np.uint64), starts[1:])
        ]
        yield pa.record_batch(
            {"part": shard_ids, "filter": pa.array(filters, pa.binary())}
        )


def _find_repeated_fingerprints(filters: pa.Table, bits: int) -> pa.Table:
    partial_filters = map(QuotientFilter.from_bytes, filters["filter"].to_pylist())
    fingerprints, counts = QuotientFilter.merged(partial_filters, bits).items()
    return pa.table({"fingerprint": fingerprints[counts > 1].astype(np.int64)})


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Verify duplicates by grouping on the full text.

    Each task shuffles a text only once, and ids are collected per task rather than per group.
    """
    partial_groups = candidates.groupBy("text", spark_partition_id().alias("task")).agg(
        sort_array(collect_list(struct("doc_id")), asc=False)["doc_id"].alias("ids")
    )
    partial_groups = materialize(
        partial_groups.withColumn("cell", monotonically_increasing_id())
    )
    groups = (
        partial_groups.groupBy("text")
        .agg(
            F.max(struct(col("ids")[0].alias("id"), "cell")).alias("last"),
            F.sum(size("ids")).alias("group_size"),
            collect_list("cell").alias("cells"),
        )
        .withColumn("text_sha256", sha2("text", 256))
        .select("last", "group_size", "text_sha256", explode("cells").alias("cell"))
    )
    return (
        partial_groups.drop("text")
        .join(groups, "cell")
        .select("*", posexplode("ids").alias("place", "doc_id"))
        .select(
            "doc_id",
            col("last.id").alias("keep_id"),
            "group_size",
            ((col("cell") == col("last.cell")) & (col("place") == 0)).alias("kept"),
            "text_sha256",
        )
    )
