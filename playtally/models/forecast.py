"""Seven-day forecast of each game's daily active accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    get,
    lit,
    sequence,
    try_divide,
)

from playtally.functions.dates import add_days
from playtally.operators.selection import between
from playtally.plans.trends import daily_active_accounts
from playtally.schemas import GAME_KEYS
from playtally.session import materialize

HISTORY_DAYS = 28
HORIZON_DAYS = 7


def forecast_dau(login: DataFrame, cutoff: date, decay: float = 0.8) -> DataFrame:
    """Return daily ``forecast_users`` and ``actual_users`` for the week starting at ``cutoff``.

    The forecast is a game's level times a day-of-week seasonal factor. The factors are pooled
    across games to reduce noise for small ones. The level is an exponentially weighted mean of
    recent deseasonalised counts, with each day weighted ``decay`` times as much as the next.
    """
    horizon_end = add_days(cutoff, HORIZON_DAYS - 1)
    recent_logins = between(login, add_days(cutoff, -HISTORY_DAYS), horizon_end)
    dau = materialize(daily_active_accounts(recent_logins))
    history = dau.filter(col("day") < cutoff)

    users_by_weekday = dict(
        history.groupBy(F.weekday("day")).sum("active_users").collect()
    )
    totals = [users_by_weekday.get(weekday, 0) + 1 for weekday in range(7)]
    seasonal_factor = get(
        lit([7 * total / sum(totals) for total in totals]), F.weekday("day")
    )

    # Days without logins have no row, but their weights still count in the denominator.
    weight = F.pow(decay, datediff(lit(cutoff), "day"))
    total_weight = sum(decay**days_ago for days_ago in range(1, HISTORY_DAYS + 1))
    level = F.sum(weight * col("active_users") / seasonal_factor) / total_weight
    return (
        history.groupBy(*GAME_KEYS)
        .agg(level.alias("level"))
        .withColumn("day", explode(sequence(lit(cutoff), lit(horizon_end))))
        .join(dau, [*GAME_KEYS, "day"], "left")
        .select(
            *GAME_KEYS,
            col("day").alias("forecast_date"),
            (col("level") * seasonal_factor).alias("forecast_users"),
            coalesce("active_users", lit(0)).alias("actual_users"),
        )
    )


def relative_error(forecast: DataFrame) -> float | None:
    """Return total absolute error over total actual users (WAPE), or None if there are no users."""
    total_abs_error = F.sum(F.abs(col("forecast_users") - col("actual_users")))
    return forecast.agg(try_divide(total_abs_error, F.sum("actual_users"))).first()[0]
