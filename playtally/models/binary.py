"""Training and evaluation of binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, floor, get, lit, pmod

from playtally.session import cached

# L2 regularization strength, expressed in rows so that it decreases as the training set grows.
_REGULARIZATION_ROWS = 10
_CATEGORY_BUCKETS = 512
_SCORE_BINS = 10_000


def predict_probability(
    training: DataFrame,
    scoring: DataFrame,
    outcome: str,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
) -> DataFrame:
    """Fit the boolean ``outcome`` on ``training`` and add its ``probability`` to ``scoring``.

    Uses logistic regression. Categorical features are hashed, so no vocabulary is collected.
    If either class is missing from the training data, every row gets the smoothed base rate.
    """
    with cached(_build_examples(training, outcome, numbers, categories)) as examples:
        total, positives = examples.agg(count("*"), count_if(col("label") == 1)).first()
        if positives in (0, total):
            return scoring.withColumn("probability", lit((positives + 1) / (total + 2)))
        estimator = LogisticRegression(
            regParam=_REGULARIZATION_ROWS / total, standardization=False
        )
        model = estimator.setTol(1e-4).fit(examples)

    # Score with a column expression. ``model.transform`` would send the training summary and its
    # session to the tasks, which Spark 4.1 cannot do once that session has observed a write.
    weights = iter(model.coefficients.toArray().tolist())
    terms = [col(name) * next(weights) for name in numbers]
    for name in categories:
        terms.append(
            get(lit(list(islice(weights, _CATEGORY_BUCKETS))), _hash_bucket(name))
        )
    return scoring.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def _hash_bucket(category_col: str) -> Column:
    return pmod(F.hash(category_col), _CATEGORY_BUCKETS)


def _build_examples(
    df: DataFrame, outcome: str, numbers: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Build ``label`` and ``features``: numeric columns, then one-hot encoded category buckets."""
    # Declaring the bucket count in the metadata saves the encoder a pass over the data.
    nominal = {"ml_attr": {"type": "nominal", "num_vals": _CATEGORY_BUCKETS}}
    buckets = [_hash_bucket(name).alias(name, metadata=nominal) for name in categories]
    df = df.select(col(outcome).cast("double").alias("label"), *numbers, *buckets)
    onehot_cols = [f"{name}_flags" for name in categories]
    if categories:
        encoder = OneHotEncoder(
            inputCols=list(categories), outputCols=onehot_cols, dropLast=False
        )
        df = encoder.fit(df).transform(df)
    assembler = VectorAssembler(
        inputCols=[*numbers, *onehot_cols], outputCol="features"
    )
    return assembler.transform(df).select("features", "label")


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for predicted probabilities, which are None unless both classes occur.

    Attributes:
        roc_area: Area under the ROC curve (AUC); 0.5 is chance.
        error_ratio: Brier score relative to the best constant prediction; below 1 is better.
    """

    rows: int
    roc_area: float | None = None
    error_ratio: float | None = None


def evaluate_predictions(
    scored: DataFrame, score_col: str, outcome: str
) -> ClassificationMetrics:
    """Compute classification metrics from a fixed-size histogram of predicted probabilities."""
    score, label = col(score_col), col(outcome)
    histogram = scored.groupBy(floor(score * _SCORE_BINS).alias("bin")).agg(
        count_if(label).alias("positives"),
        count_if(~label).alias("negatives"),
        F.sum((score - label.cast("double")) ** 2).alias("squared_error"),
    )
    positives = negatives = concordant_pairs = squared_error = 0
    for score_bin in sorted(histogram.collect()):
        concordant_pairs += score_bin.positives * (negatives + score_bin.negatives / 2)
        positives += score_bin.positives
        negatives += score_bin.negatives
        squared_error += score_bin.squared_error
    rows = positives + negatives
    pairs = positives * negatives
    if not pairs:
        return ClassificationMetrics(rows)
    return ClassificationMetrics(
        rows, concordant_pairs / pairs, squared_error * rows / pairs
    )
