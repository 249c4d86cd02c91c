"""Approximate metrics from mergeable, bounded-size sketches, and deterministic user sampling.

These are for exploration. The published metrics are always exact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from playtally.functions.dates import month_start, week_start
from playtally.operators.selection import (
    filter_valid_account_rows,
    drop_null_days,
    filter_not_null,
)
from playtally.operators.skew import find_frequent_values
from playtally.operators.timelines import compute_time_gaps
from playtally.plans.metrics import build_covering_windows
from playtally.schemas import ACCOUNT_SHUFFLE_KEYS, GAME_KEYS

# Sketches keep 2**14 registers or hashes, for a standard error below 1%.
SKETCH_LG_K = 14


def daily_user_sketches(login: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of users per game and ``day``, each up to about 16 KiB."""
    sketch = hll_sketch_agg("uid", SKETCH_LG_K).alias("sketch")
    return filter_valid_account_rows(login).groupBy(*GAME_KEYS, "day").agg(sketch)


def approx_active_users(sketches: DataFrame, as_of: date) -> DataFrame:
    """Estimate DAU, WAU and MAU using only the output of :func:`daily_user_sketches`."""
    windows = build_covering_windows(col("day"), ["dau", "wau", "mau"])
    return (
        sketches.select(*GAME_KEYS, "sketch", inline(windows))
        .filter(col("login_end_date") < as_of)
        .groupBy("metric", *GAME_KEYS, "login_start_date", "login_end_date")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"))
    )


def weekly_user_sketches(login: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of users per game and ``week``. Theta sketches support intersection."""
    sketch = theta_sketch_agg("uid", SKETCH_LG_K).alias("sketch")
    return (
        filter_valid_account_rows(login)
        .groupBy(*GAME_KEYS, week_start("day").alias("week"))
        .agg(sketch)
    )


def approx_retention(sketches: DataFrame) -> DataFrame:
    """Estimate each week's account overlap with each later week from :func:`weekly_user_sketches`.

    The self-join yields only the output rows, so its size depends on the number of weeks, not users.
    """
    base_weeks = sketches.withColumnsRenamed(
        {"week": "base_week", "sketch": "base_users"}
    )
    later_weeks = sketches.withColumnsRenamed(
        {"week": "later_week", "sketch": "later_users"}
    )
    overlap = theta_sketch_estimate(theta_intersection("base_users", "later_users"))
    return (
        base_weeks.join(later_weeks, list(GAME_KEYS))
        .filter(col("base_week") < col("later_week"))
        .select(
            *GAME_KEYS, "base_week", "later_week", overlap.alias("approx_shared_users")
        )
    )


def approx_login_gaps(login: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds between an account's logins, within 0.1% rank error."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "gap_seconds", [p / 100 for p in percentiles], accuracy=1000
    )
    return (
        compute_time_gaps(filter_valid_account_rows(login), ACCOUNT_SHUFFLE_KEYS)
        .groupBy(*GAME_KEYS)
        .agg(
            count("*").alias("gap_count"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_login_users(login: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all users with at least ``min_share`` of a month's logins, and none below half that share."""
    logins = filter_not_null(drop_null_days(login), "uid")
    heavy_hitters = find_frequent_values(
        logins, col("uid"), min_share, group=month_start("day")
    )
    return heavy_hitters.toDF("month_start", "uid", "approx_logins", "month_rows")


def sample_by_user(log: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Sample users with probability ``rate`` by hashing ``uid``, and return all of their rows.

    The same seed selects the same users in every log and on every run.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), "uid"), 11) / 2.0**53
    )
    return filter_not_null(log, "uid").filter(normalized_hash < rate)


def count_rows_per_user(login: DataFrame, register: DataFrame) -> DataFrame:
    """Count ``login_rows`` and ``register_rows`` for each user."""
    is_login = col("is_login")
    return (
        login.select("uid", lit(True).alias("is_login"))
        .unionByName(register.select("uid", lit(False).alias("is_login")))
        .groupBy("uid")
        .agg(
            count_if(is_login).alias("login_rows"),
            count_if(~is_login).alias("register_rows"),
        )
    )
