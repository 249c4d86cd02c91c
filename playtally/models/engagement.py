"""Project each game's idle, light and core account counts with a weekly Markov chain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    element_at,
    explode,
    greatest,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
    when,
)

from playtally.functions.dates import add_days, week_start, weeks_between
from playtally.operators.accounts import get_account_weeks
from playtally.operators.selection import before
from playtally.schemas import ACCOUNT_SHUFFLE_KEYS, GAME_KEYS

LEVELS = ("idle", "light", "core")
IDLE, LIGHT, CORE = _ALL_LEVELS = range(len(LEVELS))
# Minimum active days in a week for an account to be classified as core.
CORE_DAYS = 3


def project_engagement(login: DataFrame, as_of: date, weeks: int = 12) -> DataFrame:
    """Project ``expected_users`` per game and engagement level up to ``weeks`` weeks ahead.

    The projection starts from the last week before ``as_of`` and applies each game's observed
    transition probabilities. A level with no observed outgoing or self-transitions is treated
    as an absorbing state.
    """

    def transition_prob(source: int, target: int) -> Column:
        counts = col("moves")[source]
        observed = try_divide(
            counts[target], sum(counts[level] for level in _ALL_LEVELS)
        )
        return coalesce(observed, lit(float(source == target)))

    def append_next_week(acc: Column, _week: Column) -> Column:
        state = element_at(acc, -1)
        next_state = [
            sum(state[i] * col("chances")[i][j] for i in _ALL_LEVELS)
            for j in _ALL_LEVELS
        ]
        return concat(acc, array(array(next_state)))

    transition_matrix = array(
        [array([transition_prob(i, j) for j in _ALL_LEVELS]) for i in _ALL_LEVELS]
    )
    initial_state = array("last_week").cast("array<array<double>>")
    projection = aggregate(array_repeat(lit(0), weeks), initial_state, append_next_week)
    return (
        _count_transitions(login, as_of)
        .withColumn("chances", transition_matrix)
        .select(*GAME_KEYS, posexplode(projection).alias("weeks_ahead", "users"))
        .select(
            *GAME_KEYS,
            "weeks_ahead",
            explode(map_from_arrays(lit(list(LEVELS)), "users")).alias(
                "engagement", "expected_users"
            ),
        )
    )


def _count_transitions(login: DataFrame, as_of: date) -> DataFrame:
    """Count each game's level transitions (``moves``) and accounts per level in the ``last_week``.

    Only active weeks have rows. Idle weeks are inferred from the gap to the account's next
    active week, or to the end of the observation period.
    """
    account_window = Window.partitionBy(ACCOUNT_SHUFFLE_KEYS).orderBy("week_start")
    end_week_exclusive = date_add(week_start(lit(add_days(as_of, -1))), 7)
    next_week = coalesce(lead("week_start").over(account_window), end_week_exclusive)
    active_weeks = (
        get_account_weeks(before(login, as_of))
        .withColumn(
            "level", when(col("active_days") >= CORE_DAYS, CORE).otherwise(LIGHT)
        )
        .withColumn("next_level", lead("level").over(account_window))
        .withColumn("idle_weeks", weeks_between("week_start", next_week) - 1)
    )
    level = col("level")
    next_level = col("next_level")
    idle_weeks = col("idle_weeks")
    # The level in the week before the next active one, or in the last week if there is none.
    source_level = when(idle_weeks > 0, IDLE).otherwise(level)

    def transition_count(source: int, target: int) -> Column:
        if target != IDLE:
            return count_if((source_level == source) & (next_level == target))
        if source != IDLE:
            return count_if((level == source) & (idle_weeks > 0))
        return F.sum(greatest(idle_weeks - 1, lit(0)))

    last_week_counts = [
        count_if(next_level.isNull() & (source_level == i)) for i in _ALL_LEVELS
    ]
    return active_weeks.groupBy(*GAME_KEYS).agg(
        array(
            [array([transition_count(i, j) for j in _ALL_LEVELS]) for i in _ALL_LEVELS]
        ).alias("moves"),
        array(last_week_counts).alias("last_week"),
    )
