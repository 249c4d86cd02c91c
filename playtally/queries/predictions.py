"""Projections and predictions. Queries with a cutoff log evaluation metrics on the data after it."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import DateWindow
from playtally.models.binary import evaluate_predictions
from playtally.models.churn import predict_churn
from playtally.models.engagement import project_engagement
from playtally.models.first_week import predict_return
from playtally.models.forecast import forecast_dau, relative_error
from playtally.models.markets import held_out_accuracy, infer_markets
from playtally.models.recommendation import (
    explode_recommendations,
    count_hits,
    recommend_games,
)
from playtally.models.return_curve import fit_return_curve
from playtally.models.segments import segment_accounts
from playtally.queries.defaults import (
    DAY_AFTER_SEASON,
    SEASON_WINDOW,
    read_login,
    read_logs,
)
from playtally.schemas import COUNTRIES
from playtally.sources.parquet import Folder

logger = logging.getLogger(__name__)

LAST_MONTH = DateWindow(SEASON_WINDOW.end.replace(day=1), SEASON_WINDOW.end)


def engagement_projection(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON, weeks: int = 12
) -> DataFrame:
    """Project each game's idle, light and core account counts over the coming weeks."""
    return project_engagement(read_login(spark, data_dir), as_of, weeks)


def retention_curve_fit(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Fit a retention curve per game and estimate active days in an account's first 90 days."""
    return fit_return_curve(read_login(spark, data_dir), as_of)


def player_segments(
    spark: SparkSession, data_dir: str, as_of: date = DAY_AFTER_SEASON
) -> DataFrame:
    """Assign each account to one of five activity segments."""
    return segment_accounts(read_login(spark, data_dir), as_of)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 3, 18),
    training_periods: int = 3,
) -> DataFrame:
    """Predict each recently active account's probability of two inactive weeks from ``cutoff``.

    The model is trained on the preceding ``training_periods`` two-week periods.
    """
    predictions_df = predict_churn(
        *read_logs(spark, data_dir), cutoff, training_periods
    )
    metrics = evaluate_predictions(predictions_df, "churn_probability", "churned")
    logger.info("churn from %s: %s", cutoff, metrics)
    return predictions_df


def new_user_return_prediction(
    spark: SparkSession,
    data_dir: str,
    cohorts: DateWindow = DateWindow(LAST_MONTH.start, date(2024, 3, 24)),
) -> DataFrame:
    """Predict the probability that each account registered in ``cohorts`` returns within a week."""
    predictions_df = predict_return(*read_logs(spark, data_dir), cohorts)
    metrics = evaluate_predictions(predictions_df, "return_probability", "came_back")
    logger.info("returns of the cohorts %s: %s", cohorts, metrics)
    return predictions_df


def dau_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 25)
) -> DataFrame:
    """Return forecast and actual DAU per game for the week starting at ``cutoff``."""
    forecast_df = forecast_dau(read_login(spark, data_dir), cutoff)
    logger.info(
        "forecast from %s: relative error %s", cutoff, relative_error(forecast_df)
    )
    return forecast_df


def market_inference(
    spark: SparkSession, data_dir: str, hold_out_from: date = LAST_MONTH.start
) -> DataFrame:
    """Infer each user's market from their logins, and include the registered market if known."""
    countries_df = Folder(spark, data_dir).read(COUNTRIES)
    predictions_df = infer_markets(
        *read_logs(spark, data_dir), countries_df, hold_out_from
    )
    logger.info(
        "markets of users new since %s: %s",
        hold_out_from,
        held_out_accuracy(predictions_df),
    )
    return predictions_df


def next_game_recommendation(
    spark: SparkSession, data_dir: str, test_period: DateWindow = LAST_MONTH
) -> DataFrame:
    """Recommend three new games per user, training on the logins before ``test_period``."""
    login_df = read_login(spark, data_dir)
    recommendations_df = recommend_games(login_df, test_period.start)
    hits = count_hits(recommendations_df, login_df, test_period)
    logger.info("recommendations for %s: %s", test_period, hits)
    return explode_recommendations(recommendations_df)
