"""Low-cost approximate metrics from persisted sketches and a sampled user panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import sketches
from playtally.queries.defaults import (
    DAY_AFTER_SEASON,
    resolve_output_folder,
    read_login,
    read_logs,
)


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DAY_AFTER_SEASON,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a sketch per game and day, then estimate DAU, WAU and MAU from the sketches."""
    daily_sketches_df = sketches.daily_user_sketches(read_login(spark, data_dir))
    saved_df = resolve_output_folder(spark, out_dir).save(
        "daily_user_sketches", daily_sketches_df
    )
    return sketches.approx_active_users(saved_df, as_of)


def approx_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per game and week, then estimate the user overlap for each pair of weeks."""
    weekly_sketches_df = sketches.weekly_user_sketches(read_login(spark, data_dir))
    saved_df = resolve_output_folder(spark, out_dir).save(
        "weekly_user_sketches", weekly_sketches_df
    )
    return sketches.approx_retention(saved_df)


def approx_login_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between an account's logins, per game."""
    return sketches.approx_login_gaps(read_login(spark, data_dir))


def heavy_login_users(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: users who account for at least ``min_share`` of a month's logins."""
    return sketches.heavy_login_users(read_login(spark, data_dir), min_share)


def user_panel_sample(
    spark: SparkSession,
    data_dir: str,
    sample_rate: float = 0.1,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the full history of a deterministic user sample and return row counts per user."""
    login_df, register_df = read_logs(spark, data_dir)
    target = resolve_output_folder(spark, out_dir)
    return sketches.count_rows_per_user(
        target.save("panel_login", sketches.sample_by_user(login_df, sample_rate)),
        target.save(
            "panel_register", sketches.sample_by_user(register_df, sample_rate)
        ),
    )
