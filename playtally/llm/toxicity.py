"""Toxicity scores from a factorization machine over hashed terms.

Every term has a weight and a short vector of latent factors, and each pair of terms in a text adds
the dot product of their vectors to the score. The model can therefore learn that an insult and a
group name are toxic together but harmless separately, which a linear model cannot express. Features
are binary (term presence), so surrounding clean text does not dilute a toxic remark.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, log1p, when

from playtally.llm import learning
from playtally.llm.tables import doc_id, materialize, text_bytes
from playtally.llm.tasks import make_text_udf
from playtally.llm.terms import SparseRows, compute_term_frequencies, word_terms

THRESHOLD = 0.7

_WEIGHT_PENALTY, _FACTOR_PENALTY = 1.0, 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A bias, plus a weight and a column of factors for each term in the sorted ``vocabulary``."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, features: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's log-odds and the sum of each factor over the row's terms."""
        factor_sums = [features.dot(factor) for factor in self.factors]
        linear = features.dot(self.weights - 0.5 * (self.factors**2).sum(axis=0))
        return (
            self.bias + linear + 0.5 * sum(total**2 for total in factor_sums),
            factor_sums,
        )

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        features = _binarize(
            compute_term_frequencies(texts, word_terms, self.vocabulary)
        )
        return learning.sigmoid(self.log_odds(features)[0])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    rank: int = 4,
    pos_weight: float = 4.0,
    max_examples: int = 20_000,
    max_terms: int = 8192,
) -> ToxicityModel:
    """Fit a model to the documents that have a row in ``labels``; a positive label means toxic.

    With no training examples, the model scores every text 0.5.

    Args:
        rank: Number of factors per term; 0 gives a plain logistic regression.
        pos_weight: Loss weight of a toxic example relative to a clean one.
        max_examples: Maximum number of labelled documents sampled for training.
        max_terms: Maximum vocabulary size.
    """
    labels = labels.select("doc_id", (col(label_col).cast("double") > 0).alias("toxic"))
    examples = learning.sample_examples(docs, labels, "toxic", word_terms, max_examples)
    vocabulary = _select_informative_terms(examples, max_terms)
    term_freqs, is_toxic = learning.collect_examples(examples, vocabulary)
    return _fit(vocabulary, _binarize(term_freqs), is_toxic, rank, pos_weight)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above ``threshold``) for every row.

    Rows are scored independently, including those with null or duplicate ids. An empty text gets
    the same score as any text with no vocabulary terms.
    """
    scored = docs.select(
        doc_id(), _score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, without a shuffle."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    return make_text_udf(spark, lambda texts: pa.array(model.score(texts)), "double")(
        text_bytes()
    )


def _binarize(term_freqs: SparseRows) -> SparseRows:
    return replace(term_freqs, values=np.ones(len(term_freqs.values)))


def _compute_term_stats(examples: DataFrame) -> DataFrame:
    """Compute each term's ``toxic_share``, whether it is above average, and its significance.

    A ``merit`` of 1 corresponds to a likelihood ratio as large as the number of examples. The
    threshold thus grows with the sample, as does the number of terms that could pass by chance.
    """
    label_counts = learning.count_labels(examples)
    n_toxic = lit(label_counts.get(1.0, 0))
    n_examples = lit(sum(label_counts.values()))
    toxic, total = F.sum("label"), count("*")

    def log_likelihood(pos: Column, size: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / size)).otherwise(0.0) for n in (pos, size - pos)
        )

    split_loglik = log_likelihood(toxic, total) + log_likelihood(
        n_toxic - toxic, n_examples - total
    )
    return learning.group_by_term(examples).agg(
        (
            (split_loglik - log_likelihood(n_toxic, n_examples)) / log1p(n_examples)
        ).alias("merit"),
        (toxic / total).alias("toxic_share"),
        (toxic * n_examples > n_toxic * total).alias("raises"),
    )


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select toxicity cues and the context terms that disambiguate them.

    A context term need not be predictive on its own. Candidates come from examples that contain an
    ambiguous cue (one also common in clean texts) and no decisive cue.
    """
    is_cue = col("raises") & (col("merit") >= 1)
    is_significant = col("merit") >= 2
    cues = materialize(_compute_term_stats(examples).filter(is_cue))

    def has_cue(condition: Column) -> Column:
        terms = learning.select_top_terms(
            cues.filter(is_significant & condition), max_terms
        )
        return F.size(learning.filter_to_vocabulary(terms)) > 0

    is_decisive = col("toxic_share") >= 0.75
    ambiguous = materialize(
        examples.filter(has_cue(~is_decisive) & ~has_cue(is_decisive))
    )
    # Context terms tend to be common words. With fewer than ten toxic examples per term, the model
    # would use them to overfit label noise.
    limit = min(learning.count_labels(ambiguous).get(1.0, 0) // 10, max_terms // 2)
    context = learning.select_top_terms(
        _compute_term_stats(ambiguous).filter(is_significant), limit
    )
    return np.union1d(learning.select_top_terms(cues, max_terms // 2), context)


def _prior_weights(features: SparseRows, is_toxic: np.ndarray) -> np.ndarray:
    """Compute prior weights of up to half of each term's standalone log-odds contribution.

    Insults often co-occur, so regularizing towards 0 splits their joint effect among them.
    Regularizing towards these weights keeps each one predictive on its own. A toxic example's
    credit is divided among its terms, so harmless words in a heavily duplicated one get little.
    """
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    toxic = features.transposed_dot(is_toxic)
    clean = features.transposed_dot(1 - is_toxic)
    terms_per_row = np.bincount(features.rows, minlength=len(is_toxic))
    credit = features.transposed_dot(is_toxic / np.maximum(terms_per_row, 1))
    confidence = credit**2 / (credit**2 + 0.25)
    return (
        0.5
        * confidence
        * np.log((toxic / base_rate + 1) / (clean / (1 - base_rate) + 1))
    )


def _fit(
    vocabulary: np.ndarray,
    features: SparseRows,
    is_toxic: np.ndarray,
    rank: int,
    pos_weight: float,
) -> ToxicityModel:
    n_terms = len(vocabulary)
    sample_weights = np.where(is_toxic, pos_weight, 1)
    prior = np.concatenate(
        [[0], _prior_weights(features, is_toxic), np.zeros(rank * n_terms)]
    )
    penalties = np.repeat(
        [_WEIGHT_PENALTY, _FACTOR_PENALTY], [1 + n_terms, rank * n_terms]
    )

    def to_model(params: np.ndarray) -> ToxicityModel:
        factors = params[1 + n_terms :].reshape(rank, n_terms)
        return ToxicityModel(
            vocabulary, float(params[0]), params[1 : 1 + n_terms], factors
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = to_model(params)
        penalty_grad = penalties * (params - prior)
        log_odds, factor_sums = model.log_odds(features)
        errors = sample_weights * (learning.sigmoid(log_odds) - is_toxic)
        weight_grad = features.transposed_dot(errors)
        factor_grads = [
            features.transposed_dot(errors * total) - factor * weight_grad
            for factor, total in zip(model.factors, factor_sums)
        ]
        loss = sample_weights @ (np.logaddexp(0, log_odds) - is_toxic * log_odds)
        gradient = np.concatenate([[errors.sum()], weight_grad, *factor_grads])
        return loss + 0.5 * penalty_grad @ (params - prior), gradient + penalty_grad

    factors = np.random.default_rng(0).normal(0, 0.05, rank * n_terms)
    return to_model(
        learning.minimize(objective, np.concatenate([prior[: 1 + n_terms], factors]))
    )
