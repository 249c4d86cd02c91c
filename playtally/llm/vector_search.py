"""Exact top-k search by inner product over a forest of M-trees.

Rows are hash-partitioned by id into trees of bounded size, so even a vector shared by a third of
the rows causes no skew. Queries are partitioned into blocks of bounded size, each task searches one
tree for one block, and the per-tree top ``k`` are merged. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from playtally.llm.metric_tree import Page, BestFirstSearch, build_pages
from playtally.llm.tables import materialize
from playtally.llm.tasks import ship_package

_PAGE_SCHEMA = (
    "tree long, page long, is_leaf boolean, sphere double, targets array<long>,"
    " vectors array<long>, radii array<double>, parent_distances array<double>"
)
_QUERY_BATCH_SIZE = 512


def quantize(
    embeddings: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` per component ``x``.

    Drops rows with a null id, a null vector, or a null or non-finite component. Deduplicates by
    id, keeping the greatest vector.
    """
    components = col(column).cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform(components, lambda x: floor(x * scale))
    return materialize(
        embeddings.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
    )


def build_index(
    vectors: DataFrame, tree_rows: int = 1 << 14, page_size: int = 64
) -> DataFrame:
    """Index ``vectors`` as one row per tree page. The result can be stored and reused."""
    if page_size < 2:
        raise ValueError("a page holds at least two entries")
    ship_package(vectors.sparkSession)

    def build_tree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        pages = build_pages(
            rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), page_size
        )
        tree_id = rows["tree"][0].as_py()
        return pa.Table.from_pylist(
            [
                {
                    "tree": tree_id,
                    "page": page_id,
                    **vars(page),
                    "vectors": page.vectors.ravel(),
                }
                for page_id, page in enumerate(pages)
            ]
        )

    partitioned = vectors.withColumn(
        "tree", _hash_partition_id(vectors.count() // tree_rows + 1)
    )
    return materialize(
        partitioned.groupBy("tree").applyInArrow(build_tree, _PAGE_SCHEMA)
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 1 << 14
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Ties go to the smaller id, and a query never matches the row with its own id. It has fewer than
    ``k`` results only if there are no more rows. Shorter vectors are treated as zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(index.sparkSession)
    n_trees = (index.agg(F.max("tree")).first()[0] or 0) + 1
    n_blocks = queries.count() // block_rows + 1
    pages = index.withColumn("block", _explode_partition_ids(n_blocks))
    query_blocks = queries.select(
        "vec_id", "vector", _hash_partition_id(n_blocks).alias("block")
    )
    query_blocks = query_blocks.withColumn("tree", _explode_partition_ids(n_trees))
    hits = (
        pages.groupBy("tree", "block")
        .cogroup(query_blocks.groupBy("tree", "block"))
        .applyInArrow(
            lambda tree, block: _search_tree(tree, block, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(parts - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the longest)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _deserialize_pages(tree: pa.Table) -> list[Page]:
    tree, pages = tree.sort_by("page"), []
    for row in range(len(tree)):
        targets, vectors, radii, parent_distances = (
            tree[name][row].values.to_numpy()
            for name in ("targets", "vectors", "radii", "parent_distances")
        )
        is_leaf = tree["is_leaf"][row].as_py()
        sphere = tree["sphere"][row].as_py()
        vectors = vectors.reshape(len(targets), -1)
        pages.append(Page(is_leaf, sphere, targets, vectors, radii, parent_distances))
    return pages


def _search_tree(tree: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(tree) and len(query_block):
        pages = _deserialize_pages(tree)
        ids = query_block["vec_id"].to_numpy()
        queries = _to_matrix(query_block["vector"], pages[0].vectors.shape[1])
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            search = BestFirstSearch(pages, ids[batch], queries[batch], k)
            query_ids = np.repeat(ids[batch], search.found.sum(axis=1))
            results.append(
                [query_ids, search.ids[search.found], search.scores[search.found]]
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
