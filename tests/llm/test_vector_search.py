"""Test M-tree search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from playtally.llm import queries
from playtally.llm.metric_tree import BestFirstSearch, build_pages
from playtally.llm.vector_search import build_index, quantize, top_k
from tests.compare import assert_matches_sql, assert_rows_equal


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(int(a) * int(b) for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        clamped = {
            vec_id: min(max(score, -(2**63)), 2**63 - 1)
            for vec_id, score in scores.items()
        }
        top_ids = sorted(clamped, key=lambda vec_id: (-clamped[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, clamped[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def run_search(matrix, query_ids, k, page_size):
    query_ids, pages = np.array(query_ids), build_pages(
        np.arange(len(matrix)), matrix, page_size
    )
    search = BestFirstSearch(pages, query_ids, matrix[query_ids], k)
    rows = [
        (
            query_ids[query],
            rank + 1,
            search.ids[query, rank],
            search.scores[query, rank],
        )
        for query, rank in np.argwhere(search.found)
    ]
    assert rows == list(brute_force_top_k(dict(enumerate(matrix)), query_ids, k))
    return search


@settings(max_examples=300, deadline=None)
@given(
    st.data(), st.sampled_from([1, 3, 300, 2**40]), st.integers(1, 6), st.integers(2, 8)
)
def test_tree_search_matches_brute_force_including_ties(data, limit, k, page_size):
    shape = st.tuples(st.integers(1, 60), st.integers(1, 4))
    matrix = data.draw(arrays(np.int64, shape, elements=st.integers(-limit, limit)))
    run_search(matrix, range(len(matrix)), k, page_size)
    run_search(matrix, [0], k, page_size)


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(50, 16))
    centers *= 1000 / np.linalg.norm(centers, axis=1, keepdims=True)
    matrix = (
        centers[rng.integers(50, size=5000)] + rng.normal(0, 10, (5000, 16))
    ).astype(int)
    assert run_search(matrix, range(20), 5, 32).products < 0.25 * 20 * 5000


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.selectExpr(
        "*", "'extra' AS vector", "'extra' AS tree", "'extra' AS score"
    )


def test_edge_case_vectors_across_multiple_trees_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid = dict(enumerate((rng.integers(-8, 8, (120, 3)) / 16).tolist()))
    valid |= {vec_id: [0.5, 0.25, -0.125] for vec_id in range(120, 180)}
    valid |= {-1: [], -2: [0.0, 0.0, 0.0], -3: [-1 / 1024], -4: [1.0, 1.0, 1.0, 1.0]}
    invalid = [None, [0.5, None, 0.5], [math.nan, 0.0, 0.0], [math.inf], [-math.inf]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 500),
        (None, [1.0]),
        (7, valid[7]),
        (8, [-9.0]),
    ]
    vectors = quantize(create_embeddings_df(spark, rows))
    result_df = top_k(
        build_index(vectors, tree_rows=50, page_size=4), vectors, 3, block_rows=70
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    assert_rows_equal(result_df, list(brute_force_top_k(quantized, quantized, 3)))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_vectors(spark, count):
    vectors = quantize(
        create_embeddings_df(spark, [(vec_id, [1.0]) for vec_id in range(count)])
    )
    expected = brute_force_top_k(dict.fromkeys(range(count), [256]), range(count), 5)
    assert_rows_equal(top_k(build_index(vectors), vectors, 5), list(expected))


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, sample_dir)
