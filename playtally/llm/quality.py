"""Quality grading with an ordinal cumulative-link regression on hashed text features.

All grades share one weight per term, which gives each text a single latent score. Ordered
thresholds separate the grades: the probability of exceeding a grade is the sigmoid of the score
minus that grade's threshold. These probabilities are monotonic and determine the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from playtally.llm import learning
from playtally.llm.tables import doc_id, text_bytes
from playtally.llm.tasks import make_text_udf
from playtally.llm.terms import SparseRows, style_terms, compute_term_frequencies

_REGULARIZATION = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with a weight per ``vocabulary`` term and thresholds between ``grades``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return P(grade >= g) for each text and grade g, plus a trailing column of zeros."""
        scores = _sqrt_normalize(
            compute_term_frequencies(texts, style_terms, self.vocabulary)
        ).dot(self.weights)
        return learning.sigmoid(scores[:, None] - _pad_thresholds(self.thresholds))


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    rating_col: str = "quality",
    max_examples: int = 10_000,
    max_terms: int = 2048,
) -> QualityModel:
    """Train a quality model on the documents that have a row in ``ratings``.

    Each distinct rating is a grade, and only their order affects the fit. With a single grade,
    the model predicts it with probability 1. With no training examples, that grade is 0.

    Args:
        max_examples: Maximum number of rated documents to sample for training.
        max_terms: Maximum vocabulary size. Terms with the highest document frequency are kept.
    """
    examples = learning.sample_examples(
        docs, ratings, rating_col, style_terms, max_examples
    )
    doc_frequencies = learning.group_by_term(examples).agg(count("*").alias("merit"))
    vocabulary = learning.select_top_terms(doc_frequencies, max_terms)
    term_frequencies, labels = learning.collect_examples(examples, vocabulary)
    grades, levels = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        single_grade = grades if len(grades) else np.zeros(1)
        return QualityModel(vocabulary[:0], np.zeros(0), single_grade, np.zeros(0))
    weights, thresholds = _fit(_sqrt_normalize(term_frequencies), levels, len(grades))
    return QualityModel(vocabulary, weights, grades, thresholds)


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row.

    The tail probability is P(grade >= ``min_grade``), by default covering the upper half of the
    grades. A row is kept if this is at least ``min_probability``. Rows are graded independently,
    even with null or duplicate ids. The grade of an empty text depends only on the thresholds.
    """
    graded = docs.select(
        doc_id(), _grade_column(docs.sparkSession, model, min_grade).alias("grade")
    )
    is_kept = col("grade.tail_probability") >= min_probability
    return graded.select("doc_id", "grade.*", is_kept.alias("kept"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that :func:`grade_quality` marks as kept, without a shuffle."""
    grade = _grade_column(docs.sparkSession, model, min_grade)
    return docs.filter(grade["tail_probability"] >= min_probability)


def _grade_column(
    spark: SparkSession, model: QualityModel, min_grade: float | None
) -> Column:
    grades = model.grades
    level = (
        len(grades) // 2 if min_grade is None else np.searchsorted(grades, min_grade)
    )

    def grade_batch(texts: list[bytes]) -> pa.Array:
        tails = model.tail_probabilities(texts)
        fields = {
            "expected_grade": -np.diff(tails) @ grades,
            "tail_probability": tails[:, level],
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    result_type = "expected_grade double, tail_probability double"
    return make_text_udf(spark, grade_batch, result_type)(text_bytes())


def _sqrt_normalize(term_frequencies: SparseRows) -> SparseRows:
    """Take square roots of relative term frequencies so the L2 norm is independent of length."""
    return replace(term_frequencies, values=np.sqrt(term_frequencies.values))


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _fit(
    features: SparseRows, levels: np.ndarray, num_grades: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds, encoding the latter as a start and log gaps to enforce order."""
    num_terms = features.shape[1]

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[num_terms], *np.exp(params[num_terms + 1 :])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features.dot(params[:num_terms])
        cutpoints = _pad_thresholds(unpack_thresholds(params))
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        # The probability of a grade is sigmoid(upper) * sigmoid(-lower) * width.
        width = -np.expm1(lower - upper)
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)).sum()
        grad_lower = learning.sigmoid(lower) + (1 / width - 1)
        grad_upper = -learning.sigmoid(-upper) - (1 / width - 1)
        grad_cutpoints = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_cutpoints[::-1])[::-1] * [
            1,
            *np.exp(params[num_terms + 1 :]),
        ]
        gradient = np.concatenate(
            [features.transposed_dot(-grad_lower - grad_upper), grad_gaps]
        )
        return (
            loss + 0.5 * _REGULARIZATION * params @ params,
            gradient + _REGULARIZATION * params,
        )

    best_params = learning.minimize(objective, np.zeros(num_terms + num_grades - 1))
    return best_params[:num_terms], unpack_thresholds(best_params)
