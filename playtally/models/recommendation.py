"""Recommend unplayed games to each user based on game co-occurrence."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from playtally.functions.dates import DateWindow, add_days
from playtally.operators.libraries import (
    count_users_by_game_set,
    count_shared_users,
    collect_user_games,
)
from playtally.operators.selection import before, filter_not_null, filter_by_window
from playtally.operators.skew import lookup_join, salted_join
from playtally.schemas import PLAYER_KEYS
from playtally.session import materialize

# A player counts as new to a game for this many days after their first login.
NEWCOMER_DAYS = 28
# Smoothing term added to player counts to down-weight games with few players.
SMOOTHING_USERS = 5


def recommend_games(login: DataFrame, cutoff: date, top_k: int = 3) -> DataFrame:
    """Return the played ``games`` and ``recommended`` games of each ``uid`` seen before ``cutoff``.

    A candidate's score sums, over the user's games, the share of players who also play the
    candidate. The sum is weighted by the candidate's momentum (its share of new players), which
    boosts recent launches and penalises discontinued games. ``most_played`` is a popularity
    baseline that ranks candidates by player count.
    """
    plays = materialize(
        filter_not_null(before(login, cutoff), *PLAYER_KEYS)
        .groupBy(*PLAYER_KEYS)
        .agg((F.min("day") >= add_days(cutoff, -NEWCOMER_DAYS)).alias("is_newcomer"))
    )
    user_games = materialize(collect_user_games(plays))
    game_sets = materialize(count_users_by_game_set(user_games))
    catalogue = materialize(_build_catalogue(plays))

    # Take the top ``size(games) + top_k`` games so enough remain after excluding played ones.
    size_rank = explode(sequence(lit(0), size("games") + top_k - 1)).alias("size_rank")
    max_set_size = game_sets.agg(F.max(size("games"))).first()[0] or 0
    top_games = _get_top_games(catalogue, max_set_size + top_k).withColumn(
        "score", lit(0.0)
    )
    fallbacks = lookup_join(
        game_sets.select("games", size_rank), top_games, ["size_rank"]
    )
    played_games = game_sets.select("games", explode("games").alias("played"))
    candidates = salted_join(
        played_games, _compute_affinities(game_sets, catalogue), ["played"]
    ).drop("played")

    def collect_top_k(*sort_cols: Column) -> Column:
        ranked = sort_array(collect_list(struct(*sort_cols, "game_id")))
        return F.slice(ranked, 1, top_k)["game_id"]

    recommendations = (
        candidates.unionByName(fallbacks.drop("size_rank"))
        .filter(~array_contains("games", col("game_id")))
        .groupBy("games", "game_id", "audience")
        .agg(F.round(F.sum("score"), 12).alias("score"))
        .groupBy("games")
        .agg(
            collect_top_k(-col("score"), -col("audience")).alias("recommended"),
            collect_top_k(-col("audience")).alias("most_played"),
        )
    )
    return salted_join(user_games, materialize(recommendations), ["games"])


def _build_catalogue(plays: DataFrame) -> DataFrame:
    """Compute each game's player count (``audience``) and new-player share (``momentum``)."""
    momentum = (count_if("is_newcomer") + 1) / (count("*") + SMOOTHING_USERS)
    return plays.groupBy("game_id").agg(
        count("*").alias("audience"), momentum.alias("momentum")
    )


def _get_top_games(catalogue: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` games by player count, with a zero-based ``size_rank``.

    Limiting first keeps the unpartitioned window small, even with many invalid game IDs.
    """
    sort_cols = desc("audience"), "game_id"
    size_rank = (row_number().over(Window.orderBy(*sort_cols)) - 1).alias("size_rank")
    return (
        catalogue.orderBy(*sort_cols)
        .limit(limit)
        .select(size_rank, "game_id", "audience")
    )


def _compute_affinities(game_sets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the affinity ``score`` from each ``played`` game to each candidate ``game_id``."""
    directed_pairs = array(
        struct(col("game_a").alias("played"), col("game_b").alias("game_id")),
        struct(col("game_b").alias("played"), col("game_a").alias("game_id")),
    )
    player_counts = catalogue.select(
        col("game_id").alias("played"), col("audience").alias("players")
    )
    overlap = col("shared_users") / (col("players") + SMOOTHING_USERS)
    return (
        count_shared_users(game_sets)
        .filter(col("game_a") != col("game_b"))
        .select("shared_users", inline(directed_pairs))
        .join(player_counts, "played")
        .join(catalogue, "game_id")
        .select(
            "played", "game_id", "audience", (overlap * col("momentum")).alias("score")
        )
    )


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return one row per ``uid`` and recommended ``game_id``, with its 1-based rank as ``place``."""
    exploded = recommendations.select(
        "uid", posexplode("recommended").alias("place", "game_id")
    )
    return exploded.withColumn("place", col("place") + 1)


@dataclass(frozen=True)
class HitCounts:
    """Number of users who later played a candidate game, and how many had a hit in each list."""

    test_users: int
    recommended: int
    most_played: int


def count_hits(
    recommendations: DataFrame, login: DataFrame, period: DateWindow
) -> HitCounts:
    """Evaluate recommendations made at the start of ``period`` against that period's logins."""
    known_games = before(login, period.start).select("game_id").distinct()
    new_plays = (
        lookup_join(
            filter_by_window(login, period).select(*PLAYER_KEYS).distinct(),
            known_games,
            ["game_id"],
        )
        .join(recommendations, "uid")
        .filter(~array_contains("games", col("game_id")))
    )
    ranking_cols = ("recommended", "most_played")
    hits = [
        bool_or(array_contains(name, col("game_id"))).alias(name)
        for name in ranking_cols
    ]
    return HitCounts(
        *new_plays.groupBy("uid")
        .agg(*hits)
        .agg(count("*"), *map(count_if, ranking_cols))
        .first()
    )
