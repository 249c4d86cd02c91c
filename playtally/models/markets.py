"""Infer a user's market from their UTC login hours and operating systems."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    get,
    lit,
    pmod,
)

from playtally.functions.bits import bitset_agg
from playtally.operators.selection import drop_null_days, filter_not_null
from playtally.operators.skew import lookup_join
from playtally.session import materialize

_OS_HASH_BUCKETS = 16


def get_known_markets(register: DataFrame, countries: DataFrame) -> DataFrame:
    """Return ``known_market`` for each ``uid`` whose registrations map to exactly one market."""
    return (
        lookup_join(
            filter_not_null(register, "uid"),
            filter_not_null(countries, "market"),
            ["country_code"],
        )
        .groupBy("uid")
        .agg(F.min("market").alias("known_market"), F.max("market").alias("other"))
        .filter(col("known_market") == col("other"))
        .drop("other")
    )


def infer_markets(
    login: DataFrame, register: DataFrame, countries: DataFrame, holdout_start: date
) -> DataFrame:
    """Return ``predicted_market`` for every user with a login, using naive Bayes on login features.

    Users first seen on or after ``holdout_start`` are flagged as ``held_out`` and excluded from
    training.
    """
    users = materialize(
        _build_login_features(login)
        .join(get_known_markets(register, countries), "uid", "left")
        .withColumn("held_out", col("first_day") >= holdout_start)
    ).withColumn("features", array_to_vector(col("habits")))
    output_cols = ["uid", "known_market", "held_out"]

    training = filter_not_null(users, "known_market").filter(~col("held_out"))
    indexer = StringIndexer(inputCol="known_market", outputCol="label").fit(training)
    markets = indexer.labels
    if len(markets) < 2:
        default_market = lit(markets[0] if markets else None).cast("string")
        return users.select(*output_cols, default_market.alias("predicted_market"))
    model = NaiveBayes().fit(indexer.transform(training))
    predicted_market = get(lit(markets), col("prediction").cast("int"))
    return model.transform(users).select(
        *output_cols, predicted_market.alias("predicted_market")
    )


def _build_login_features(login: DataFrame) -> DataFrame:
    """Build each user's ``habits`` array: active days per hour of day, then hashed OS flags."""
    days_by_hour = [F.sum(bit_get("hours", lit(hour))) for hour in range(24)]
    os_flags = [
        bit_get(bit_or("systems"), lit(bucket)) for bucket in range(_OS_HASH_BUCKETS)
    ]
    return (
        filter_not_null(drop_null_days(login), "uid")
        .groupBy("uid", "day")
        .agg(
            bitset_agg(F.hour("created_dt")).alias("hours"),
            bitset_agg(pmod(F.hash("os_code"), _OS_HASH_BUCKETS)).alias("systems"),
        )
        .groupBy("uid")
        .agg(
            F.min("day").alias("first_day"),
            array(*days_by_hour, *os_flags).alias("habits"),
        )
    )


@dataclass(frozen=True)
class Accuracy:
    """Accuracy counts for held-out users with a known market, with a majority-class baseline."""

    users: int
    correct: int
    in_commonest_market: int


def held_out_accuracy(predictions: DataFrame) -> Accuracy:
    """Evaluate the output of :func:`infer_markets` on the holdout set."""
    is_correct = col("predicted_market") == col("known_market")
    totals = (
        filter_not_null(predictions, "known_market")
        .filter("held_out")
        .groupBy("known_market")
        .agg(count("*").alias("users"), count_if(is_correct).alias("correct"))
        .agg(F.sum("users"), F.sum("correct"), F.max("users"))
    )
    return Accuracy(*totals.fillna(0).first())
