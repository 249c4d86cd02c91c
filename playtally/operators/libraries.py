"""Game co-occurrence counts.

A user's library is the set of games they played, so its size is bounded by the catalogue. Users
are aggregated by game set before pairs are generated, so pair generation scales with the number
of distinct sets rather than the number of users or logins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)


def collect_user_games(plays: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Collect a sorted array of distinct ``games`` per ``uid`` and group."""
    return plays.groupBy("uid", *group_cols).agg(
        sort_array(collect_set("game_id")).alias("games")
    )


def count_users_by_game_set(
    user_games: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``users`` per group and distinct set of ``games``."""
    return user_games.groupBy(*group_cols, "games").agg(count("*").alias("users"))


def count_shared_users(
    game_set_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``shared_users`` per pair ``game_a`` <= ``game_b``; self-pairs give a game's total."""
    paired_games = F.slice("games", col("place") + 1, size("games"))
    return (
        game_set_counts.select("*", posexplode("games").alias("place", "game_a"))
        .withColumn("game_b", explode(paired_games))
        .groupBy(*group_cols, "game_a", "game_b")
        .agg(F.sum("users").alias("shared_users"))
    )
