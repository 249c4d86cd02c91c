"""Utilities for fitting a text model on a bounded sample of labelled documents.

Sampling, term extraction and ranking run in Spark. Only the selected terms of the sampled documents
are collected to the driver, so training uses at most ``max_examples`` times ``max_terms`` values.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, xxhash64

from playtally.llm.tables import doc_id, materialize, text_bytes
from playtally.llm.tasks import make_text_udf
from playtally.llm.terms import (
    HASH_BITS,
    Extractor,
    SparseRows,
    restrict_to_vocabulary,
    compute_term_frequencies,
)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    extractor: Extractor,
    max_examples: int,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash and extract their terms.

    Null labels and null ids are ignored. If an id has several labels, the highest is used.
    Examples are deduplicated by text and label so that a heavily duplicated text cannot dominate
    the sample.

    Returns:
        One row per ``example``, with its ``label`` and its ``entries`` of ``term`` and ``share``.
    """

    def extract_terms(texts: list[bytes]) -> pa.Array:
        freqs = compute_term_frequencies(texts, extractor)
        entries = pa.StructArray.from_arrays(
            [freqs.columns, freqs.values], ["term", "share"]
        )
        offsets = np.searchsorted(freqs.rows, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, entries)

    terms_udf = make_text_udf(
        docs.sparkSession, extract_terms, "array<struct<term: long, share: double>>"
    )
    sampled_labels = (
        labels.select(doc_id(), col(label_col).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", text_bytes())
        .distinct()
    )
    example_id = xxhash64("label", "text").alias("example")
    return materialize(
        examples.select(example_id, "label", terms_udf("text").alias("entries"))
    )


def count_labels(examples: DataFrame) -> dict[float, int]:
    """Return the number of examples per label."""
    return dict(examples.groupBy("label").count().collect())


def group_by_term(examples: DataFrame) -> GroupedData:
    """Explode examples into (``label``, ``term``) rows and group them by ``term``."""
    return examples.select("label", explode("entries.term").alias("term")).groupBy(
        "term"
    )


def select_top_terms(scored_terms: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the ``max_terms`` terms with the highest ``merit``."""
    top_terms = (
        scored_terms.orderBy(desc("merit"), "term").limit(max_terms).select("term")
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def collect_examples(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the term frequencies over ``vocabulary`` and the labels, in deterministic order."""
    table = (
        examples.withColumn("entries", filter_to_vocabulary(vocabulary))
        .toArrow()
        .sort_by("example")
    )
    entries = table["entries"].combine_chunks()
    terms, freqs = (field.to_numpy() for field in entries.flatten().flatten())
    rows = entries.value_parent_indices().to_numpy()
    matrix = SparseRows(rows, terms, freqs, (len(table), 1 << HASH_BITS))
    return restrict_to_vocabulary(matrix, vocabulary), table["label"].to_numpy()


def filter_to_vocabulary(vocabulary: np.ndarray) -> Column:
    """Build an expression that filters ``entries`` to the terms in ``vocabulary``."""
    term_literals = ", ".join(f"{term}L" for term in [-1, *vocabulary])
    return expr(f"filter(entries, entry -> entry.term IN ({term_literals}))")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Find a local minimum with L-BFGS. ``objective`` must return the loss and its gradient."""
    x, history = x0, deque(maxlen=10)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            step = step_size * direction
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-6 * max(loss, 1):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``gradient`` by the inverse Hessian estimate using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ result) / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - (grad_delta @ result) / (step @ grad_delta)) * step
    return result
