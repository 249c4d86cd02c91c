"""Segment accounts by login frequency, volume and recency."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
)

from playtally.operators.accounts import summarize_login_history
from playtally.schemas import ACCOUNT_KEYS
from playtally.session import materialize

MEASURES = ("active_days", "login_times", "idle_days")


def segment_accounts(
    login: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster accounts with k-means on log-transformed, standardised activity measures.

    Segments are numbered in ascending order of their centroids' active days.
    """
    accounts = materialize(
        summarize_login_history(login, as_of).select(*ACCOUNT_KEYS, *MEASURES)
    )
    log_cols = [log1p(measure) for measure in MEASURES]
    stats = accounts.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(stddev for _, stddev in stats):
        return accounts.withColumn("segment", lit(0))
    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    features = array_to_vector(array(scaled_cols))

    # Fit on weighted distinct points: the measures are integers, so many accounts share a point.
    weighted_points = accounts.groupBy(*MEASURES).agg(count("*").alias("accounts"))
    kmeans = KMeans(
        k=num_segments, weightCol="accounts", maxIter=100, tol=1e-3, seed=seed
    )
    model = kmeans.fit(weighted_points.select(features.alias("features"), "accounts"))

    centroids = model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = array_position(lit(cluster_order), F.col("prediction")) - 1
    clustered = model.transform(accounts.withColumn("features", features))
    return clustered.select(*accounts.columns, segment.cast("int").alias("segment"))
