"""Two-week churn prediction for recently active accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
)

from playtally.functions.dates import add_days
from playtally.models.binary import predict_probability
from playtally.operators.accounts import (
    build_account_calendars,
    get_first_registration_times,
)
from playtally.operators.calendars import count_days, earliest_day, latest_day
from playtally.operators.selection import before
from playtally.schemas import ACCOUNT_KEYS, ACCOUNT_SHUFFLE_KEYS
from playtally.session import materialize

HORIZON_DAYS = 14
# Lookback windows, in days before a cutoff, over which an account's active days are counted.
RECENT_SPANS = (7, 14, 28)


def predict_churn(
    login: DataFrame, register: DataFrame, cutoff: date, training_periods: int = 3
) -> DataFrame:
    """Predict ``churn_probability`` for each account active in the horizon before ``cutoff``.

    ``churned`` is true if the account has no recorded login in the horizon starting at ``cutoff``.

    Args:
        training_periods: Number of earlier cutoffs, one horizon apart, whose known outcomes are
            used as training examples. Features always cover the full history.
    """
    if training_periods < 1:
        raise ValueError("there must be at least one training period")
    cutoffs = [add_days(cutoff, -HORIZON_DAYS * n) for n in range(training_periods + 1)]
    features = _build_features()
    snapshots = materialize(_build_snapshots(login, register, cutoffs)).withColumns(
        features
    )
    is_current = col("cutoff") == cutoff
    scored = predict_probability(
        snapshots.filter(~is_current),
        snapshots.filter(is_current),
        "churned",
        list(features),
    )
    return scored.select(
        *ACCOUNT_KEYS, col("probability").alias("churn_probability"), "churned"
    )


def _build_snapshots(
    login: DataFrame, register: DataFrame, cutoffs: list[date]
) -> DataFrame:
    """Build point-in-time activity stats and churn labels per cutoff and recently active account."""
    cutoff = col("cutoff")
    return (
        build_account_calendars(before(login, add_days(max(cutoffs), HORIZON_DAYS)))
        .join(
            get_first_registration_times(before(register, max(cutoffs))),
            ACCOUNT_SHUFFLE_KEYS,
            "left",
        )
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("days_registered", greatest(datediff(cutoff, "reg_date"), lit(0)))
        .groupBy(*ACCOUNT_KEYS, cutoff, "days_registered")
        .agg(
            datediff(cutoff, F.max(latest_day(before=cutoff))).alias("days_since_last"),
            datediff(cutoff, F.min(earliest_day())).alias("days_since_first"),
            F.sum(count_days(before=cutoff)).alias("active_days"),
            *(
                F.sum(count_days(date_sub(cutoff, span), cutoff)).alias(
                    f"active_days_{span}"
                )
                for span in RECENT_SPANS
            ),
            (F.sum(count_days(cutoff, date_add(cutoff, HORIZON_DAYS))) == 0).alias(
                "churned"
            ),
        )
        .filter(col("days_since_last") <= HORIZON_DAYS)
    )


def _build_features() -> dict[str, Column]:
    count_cols = [
        "days_registered",
        "days_since_last",
        "days_since_first",
        "active_days",
    ]
    count_cols += [f"active_days_{span}" for span in RECENT_SPANS]
    # Inactivity is a stronger churn signal for accounts that used to log in frequently.
    login_rate = col("active_days") / (
        col("days_since_first") - col("days_since_last") + 3
    )
    return {
        **{f"log_{name}": log1p(name) for name in count_cols},
        "habit": login_rate,
        "log_missed_days": log1p(login_rate * (col("days_since_last") - 1)),
    }
