"""Fit a power-law curve to each game's daily return rates."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    lit,
    log,
    sequence,
    sort_array,
    struct,
    when,
)

from playtally.operators.accounts import build_account_calendars
from playtally.operators.calendars import each_day, earliest_day
from playtally.operators.counting import sum_if
from playtally.operators.selection import before
from playtally.schemas import ACCOUNT_SHUFFLE_KEYS, GAME_KEYS

FITTED_DAYS = 30
EXTENDED_DAYS = 90
MIN_COHORT_USERS = 30

# Upper bound for bisection. No 64-bit counts can produce a larger exponent.
_MAX_EXPONENT = 128.0
_BISECTION_STEPS = 64


def count_daily_returns(login: DataFrame, as_of: date) -> DataFrame:
    """Count ``exposed`` and ``returned`` accounts per game and day ``n`` after the first login.

    An account is exposed if its day ``n`` falls before ``as_of``.
    """
    first_day = F.min(earliest_day()).over(Window.partitionBy(ACCOUNT_SHUFFLE_KEYS))
    counts_by_age = (
        build_account_calendars(before(login, as_of))
        .withColumn("first_day", first_day)
        .transform(each_day)
        .withColumn("age", datediff("day", "first_day"))
        .filter((col("age") <= FITTED_DAYS) & (date_add("first_day", 1) < as_of))
        .groupBy(*GAME_KEYS, "first_day", "age")
        .agg(count("*").alias("users"))
    )
    is_first_day = col("age") == 0
    observed_days = least(datediff(lit(as_of), "first_day") - 1, lit(FITTED_DAYS))
    day_offsets = when(is_first_day, sequence(lit(1), observed_days)).otherwise(
        array("age")
    )
    return (
        counts_by_age.withColumn("n", explode(day_offsets))
        .groupBy(*GAME_KEYS, "n")
        .agg(
            sum_if(is_first_day, "users").alias("exposed"),
            sum_if(~is_first_day, "users").alias("returned"),
        )
    )


def fit_return_curve(login: DataFrame, as_of: date) -> DataFrame:
    """Fit ``a * n ** -b`` with ``b >= 0`` to each game's returns by Poisson maximum likelihood.

    At the maximum, fitted and observed returns have the same total, which gives ``a``, and the
    same mean of ``ln n``. The fitted mean is decreasing in ``b``, so ``b`` is found by bisection.
    Games with too few accounts, or with returns on fewer than two days, are excluded.
    """
    game_stats = (
        count_daily_returns(login, as_of)
        .groupBy(*GAME_KEYS)
        .agg(
            F.max("exposed").alias("cohort_users"),
            count_if(col("returned") > 0).alias("days_with_returns"),
            F.sum("returned").alias("returns"),
            F.sum(col("returned") * log("n")).alias("log_day_sum"),
            sort_array(collect_list(struct("n", "exposed"))).alias("days"),
        )
        .filter(
            (col("cohort_users") >= MIN_COHORT_USERS) & (col("days_with_returns") >= 2)
        )
    )

    def bisect_exponent(lower_bound: Column, step: Column) -> Column:
        midpoint = lower_bound + _MAX_EXPONENT / F.pow(2, step)
        observed_mean = col("log_day_sum") / col("returns")
        residual = _array_sum(
            "days",
            lambda day: day.exposed * day.n**-midpoint * (log(day.n) - observed_mean),
        )
        return when(residual > 0, midpoint).otherwise(lower_bound)

    a, b = col("a"), col("b")
    return (
        game_stats.withColumn(
            "b", aggregate(_sequence_to(_BISECTION_STEPS), lit(0.0), bisect_exponent)
        )
        .withColumn(
            "a",
            col("returns") / _array_sum("days", lambda day: day.exposed * day.n**-b),
        )
        .select(
            *GAME_KEYS,
            "cohort_users",
            a.alias("fitted_day_1"),
            (a * FITTED_DAYS**-b).alias(f"fitted_day_{FITTED_DAYS}"),
            (a * _array_sum(_sequence_to(EXTENDED_DAYS), lambda n: n**-b)).alias(
                f"expected_days_{EXTENDED_DAYS}"
            ),
        )
    )


def _sequence_to(stop: int) -> Column:
    return sequence(lit(1), lit(stop))


def _array_sum(array_col: Column | str, term_fn: Callable[[Column], Column]) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + term_fn(x))
