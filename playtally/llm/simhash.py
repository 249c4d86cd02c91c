"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Texts are lowercased (A-Z only) and split on ASCII whitespace. Each shingle of ``shingle_words``
words is joined with spaces and hashed with XXH64; a shorter text is one shingle. A fingerprint bit
is set if it is set in more than half of the shingle hashes. A text with no words has fingerprint 0,
which is matched like any other.

Exact duplicates share a fingerprint, so they collapse into one node of the similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, isnull, lit, lower, lpad, struct
from xxhash import xxh64_intdigest

from playtally.llm.components import find_connected_components
from playtally.llm.hamming import MAX_DISTANCE, find_similarity_edges
from playtally.llm.tables import RowKeys, doc_id, row_key, materialize, text_bytes
from playtally.llm.tasks import iter_text_chunks, make_text_udf
from playtally.operators.skew import salted_join

SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    The component id is the smallest ``doc_id`` reachable over edges of Hamming distance at most
    ``max_distance``. Rows with null or duplicate ids are matched on their own text; a component
    with only null ids has a null id. ``bucket_size`` limits memory use without affecting results.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components, roots = _classes(fingerprints, max_distance, bucket_size)
    members = salted_join(components.select("fingerprint", "root"), roots, ["root"])
    labels = members.select("fingerprint", col("first.doc_id").alias("component_id"))
    return salted_join(fingerprints.drop("row_key"), labels, ["fingerprint"]).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = 1024,
) -> DataFrame:
    """Deduplicate to exactly one row per connected component, keeping one with the smallest id."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    _, roots = _classes(fingerprints, max_distance, bucket_size)
    # Most rows are unaffected, so join only against the keys to drop or deduplicate.
    duplicate_keys = materialize(
        fingerprints.groupBy("row_key")
        .count()
        .join(
            roots.select("first.row_key", lit(True).alias("stays")), "row_key", "left"
        )
        .filter(isnull("stays") | (col("count") > 1))
    )
    keyed_df = docs.select(row_key(), struct("*").alias("row"))
    deduped = RowKeys(duplicate_keys).unlisted(keyed_df)
    tied_keys = RowKeys(duplicate_keys.filter("stays"))
    if tied_keys.count:
        deduped = deduped.union(
            tied_keys.listed(keyed_df).groupBy("row_key").agg(first("row"))
        )
    return deduped.select("row.*")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    majority = np.packbits(2 * bit_counts > num_shingles, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def _shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    words, num_words = [], 0
    for (chunk,) in iter_text_chunks([text]):
        chunk_words = chunk.lower().split()
        words = words[max(len(words) - width + 1, 0) :] + chunk_words
        num_words += len(chunk_words)
        shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    if 0 < num_words < width:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], "<u8")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def hash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )

    simhash = make_text_udf(docs.sparkSession, hash_batch, "long")(text_bytes())
    return materialize(docs.select(row_key(), doc_id(), simhash.alias("fingerprint")))


def _classes(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct ``fingerprint`` with its ``root``, and each root's ``first`` row."""
    first_row = F.min(struct("row_key", "doc_id")).alias("first")
    nodes = fingerprints.groupBy("fingerprint").agg(first_row)
    edges = find_similarity_edges(
        nodes.select("fingerprint"), max_distance, bucket_size
    )
    connected_nodes = find_connected_components(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    components = nodes.join(connected_nodes, "fingerprint", "left")
    components = materialize(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    return components, components.groupBy("root").agg(F.min("first").alias("first"))
