"""Tests for models against brute-force reference results and held-out outcomes."""

from __future__ import annotations

import numpy as np
import pytest

from playtally.functions.dates import DateWindow, add_days
from playtally.models.churn import predict_churn
from playtally.models.first_week import predict_return
from playtally.models.forecast import forecast_dau, relative_error
from playtally.models.markets import held_out_accuracy
from playtally.models.recommendation import (
    explode_recommendations,
    count_hits,
    recommend_games,
)
from playtally.operators.selection import before
from playtally.queries import predictions
from playtally.queries.defaults import read_login, read_logs
from playtally.schemas import ACCOUNT_KEYS, LOGIN
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.tables import create_df, login, on, make_registration

LOGIN_DAYS_BY_GAME_SQL = """
    WITH accounts AS (
        SELECT env_code, game_id, uid, list(DISTINCT DATE '2024-03-31' - day) AS ages
        FROM account_logins WHERE day <= '2024-03-31' GROUP BY ALL
    )
    SELECT env_code, game_id, list(ages) FROM accounts GROUP BY ALL
"""
CHURN_LABELS_SQL = """
    SELECT env_code, game_id, uid, NOT bool_or(day BETWEEN '2024-03-18' AND '2024-03-31')
    FROM account_logins GROUP BY ALL HAVING bool_or(day BETWEEN '2024-03-04' AND '2024-03-17')
"""
RETENTION_LABELS_SQL = """
    WITH starts AS (
        SELECT env_code, game_id, uid, min(created_dt)::DATE AS reg_date FROM log_register
        WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL GROUP BY ALL
    )
    SELECT env_code, game_id, uid, reg_date, count(*) FILTER (day - reg_date BETWEEN 1 AND 7) > 0
    FROM starts LEFT JOIN account_logins USING (env_code, game_id, uid)
    WHERE reg_date BETWEEN '2024-03-01' AND '2024-03-24' GROUP BY 1, 2, 3, 4
"""
ACTUAL_DAU_SQL = """
    SELECT env_code, game_id, DATE '2024-03-25' + n::INT AS forecast_date,
           count(DISTINCT uid) FILTER (day = DATE '2024-03-25' + n::INT)
    FROM account_logins, range(7) AS week(n)
    GROUP BY 1, 2, 3 HAVING bool_or(day BETWEEN '2024-02-26' AND '2024-03-24')
"""
ENGAGEMENT_METRICS_SQL = """
    SELECT env_code, game_id, uid, count(DISTINCT day), count(DISTINCT created_dt),
           DATE '2024-03-31' - max(day)
    FROM account_logins WHERE day < '2024-04-01' GROUP BY ALL
"""
KNOWN_MARKETS_SQL = """
    WITH known AS (
        SELECT uid, min(market) AS market FROM log_register JOIN countries USING (country_code)
        GROUP BY uid HAVING count(DISTINCT market) = 1
    )
    SELECT uid, market, min(created_dt) >= '2024-03-01' FROM log_login LEFT JOIN known USING (uid)
    WHERE uid IS NOT NULL AND created_dt IS NOT NULL GROUP BY ALL
"""
GAMES_PLAYED_SQL = """
    SELECT uid, list(DISTINCT game_id) FILTER (created_dt < '2024-03-01') AS history,
           list(DISTINCT game_id)
    FROM log_login WHERE uid IS NOT NULL AND game_id IS NOT NULL AND created_dt < '2024-04-01'
    GROUP BY uid HAVING history IS NOT NULL
"""
ML_QUERIES = (
    predictions.churn_prediction,
    predictions.dau_forecast,
    predictions.engagement_projection,
    predictions.market_inference,
    predictions.new_user_return_prediction,
    predictions.next_game_recommendation,
    predictions.player_segments,
    predictions.retention_curve_fit,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_login_day_offsets_by_game(data_dir: str) -> dict[tuple, list[list[int]]]:
    """Return each account's login dates as days before 2024-03-31, by environment and game."""
    return {row[:2]: row[2] for row in run_sql(LOGIN_DAYS_BY_GAME_SQL, data_dir)}


def compute_roc_auc(scored_df) -> float:
    scores, labels = map(np.array, zip(*collect_rows(scored_df)))
    negative_scores = np.sort(scores[~labels])
    positive_ranks = [
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    return float(np.mean(positive_ranks) / len(negative_scores))


@pytest.mark.parametrize("query", ML_QUERIES)
def test_models_handle_insufficient_training_data(spark, source_with, empty_dir, query):
    single_user_source = source_with(
        log_login=[login(1, "2024-02-01"), login(1, "2024-03-10")],
        log_register=[make_registration(1, "2024-03-09")],
    )
    assert query(spark, empty_dir).collect() == []
    assert all(
        value == value
        for row in collect_rows(query(spark, single_user_source.root))
        for value in row
    )


def test_segments_are_compact_and_ordered_by_activity(spark, sample_dir):
    rows = np.array(
        collect_rows(predictions.player_segments(spark, sample_dir).drop(*ACCOUNT_KEYS))
    )
    log_features = np.log1p(rows[:, :3])
    segments = rows[:, 3]
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.98
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.27 * (
        scaled_features**2
    ).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_return_prediction_outperforms_random_baseline(spark, large_dir):
    scored_df = predictions.new_user_return_prediction(spark, large_dir)
    assert compute_roc_auc(scored_df.select("return_probability", "came_back")) >= 0.58


def test_forecast_relative_error_is_within_tolerance(spark, large_dir):
    assert relative_error(predictions.dau_forecast(spark, large_dir)) <= 0.2


def test_market_inference_outperforms_majority_class_baseline(spark, large_dir):
    accuracy = held_out_accuracy(predictions.market_inference(spark, large_dir))
    assert accuracy.correct - accuracy.in_commonest_market >= 0.05 * accuracy.users > 0


def test_recommends_most_played_games_to_users_of_rare_game_ids(spark):
    user_counts = {"g1": 2, "g2": 4, "g3": 3, "g4": 2} | {
        f"stray{n}": 1 for n in range(50)
    }
    games = [game for game, num_users in user_counts.items() for _ in range(num_users)]
    logins = [login(uid, "2024-03-01", game_id=game) for uid, game in enumerate(games)]
    recommendations_df = recommend_games(
        create_df(spark, LOGIN, logins), on("2024-03-02")
    )
    top_unplayed = (
        [game for game in ("g2", "g3", "g1", "g4") if game != played_game][:3]
        for played_game in games
    )
    expected = [
        (uid, top_games, top_games) for uid, top_games in enumerate(top_unplayed)
    ]
    assert_rows_equal(
        recommendations_df.select("uid", "recommended", "most_played"), expected
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    login_df = read_login(spark, large_dir)
    holdout_window = predictions.LAST_MONTH
    recommendations_df = recommend_games(login_df, holdout_window.start)
    hits = count_hits(recommendations_df, login_df, holdout_window)
    assert hits.recommended - hits.most_played >= 0.03 * hits.test_users > 0

    games_by_user = {
        uid: games for uid, _, games in run_sql(GAMES_PLAYED_SQL, large_dir)
    }
    recommendation_rows = collect_rows(explode_recommendations(recommendations_df))
    assert hits.recommended == len(
        {uid for uid, _, game in recommendation_rows if game in games_by_user[uid]}
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda login_df, register_df, cutoff: predict_churn(
            login_df, register_df, cutoff
        ).drop("churned"),
        lambda login_df, register_df, cutoff: predict_return(
            login_df,
            register_df,
            DateWindow(add_days(cutoff, -3), add_days(cutoff, -1)),
        ).drop("came_back"),
        lambda login_df, _, cutoff: forecast_dau(login_df, cutoff).drop("actual_users"),
        lambda login_df, _, cutoff: explode_recommendations(
            recommend_games(login_df, cutoff)
        ),
    ],
    ids=["churn", "return", "forecast", "recommendation"],
)
def test_future_data_does_not_leak_into_predictions(spark, sample_dir, predict):
    logs = read_logs(spark, sample_dir)
    cutoff = on("2024-03-04")
    logs_before_cutoff = [before(df, cutoff) for df in logs]
    assert_rows_equal(
        predict(*logs, cutoff), collect_rows(predict(*logs_before_cutoff, cutoff))
    )


def test_churn_prediction_respects_training_periods(spark, source_with):
    days = ["2023-12-01", "2024-03-10"]
    source = source_with(
        log_login=[login(uid, day) for uid in range(20) for day in days]
    )

    def get_churn_probability(training_periods: int) -> float:
        scored_df = predictions.churn_prediction(
            spark, source.root, training_periods=training_periods
        )
        return scored_df.first().churn_probability

    assert get_churn_probability(10) > get_churn_probability(3)
