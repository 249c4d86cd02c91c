"""Tests for sketch-based estimates and user sampling against exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit, when

from playtally.plans import sketches
from playtally.schemas import LOGIN
from tests.compare import collect_rows
from tests.tables import create_df, on

ACTIVE_USERS_SQL = """
    WITH windows AS (
        SELECT 'dau' AS metric, env_code, game_id, uid, day AS first_day, day AS end_day
        FROM account_logins
        UNION ALL
        SELECT 'wau', env_code, game_id, uid, day + n::INT - 6, day + n::INT
        FROM account_logins, range(7) AS later(n)
        UNION ALL
        SELECT 'mau', env_code, game_id, uid, date_trunc('month', day)::DATE, last_day(day)
        FROM account_logins
    )
    SELECT metric, env_code, game_id, first_day, end_day, count(DISTINCT uid)
    FROM windows WHERE end_day <= '2024-03-31' GROUP BY ALL
"""
SHARED_USERS_SQL = """
    WITH weeks AS (
        SELECT env_code, game_id, date_trunc('week', day)::DATE AS week, list(DISTINCT uid) AS users
        FROM account_logins GROUP BY ALL
    )
    SELECT env_code, game_id, a.week, b.week, len(list_intersect(a.users, b.users))
    FROM weeks a JOIN weeks b USING (env_code, game_id) WHERE a.week < b.week
"""
LOGIN_GAPS_SQL = """
    WITH gaps AS (
        SELECT env_code, game_id, epoch_us(created_dt) - lag(epoch_us(created_dt))
            OVER (PARTITION BY env_code, game_id, uid ORDER BY created_dt) AS micros
        FROM account_logins
    )
    SELECT env_code, game_id, list(micros / 1e6 ORDER BY micros)
    FROM gaps WHERE micros > 0 GROUP BY ALL
"""
MONTHLY_LOGINS_SQL = """
    SELECT date_trunc('month', created_dt)::DATE AS month_start, uid, count(*),
           sum(count(*)) OVER (PARTITION BY month_start)
    FROM log_login WHERE uid IS NOT NULL AND created_dt IS NOT NULL GROUP BY 1, 2
"""
ROWS_PER_USER_SQL = """
    SELECT uid, sum(is_login), sum(1 - is_login)
    FROM (SELECT uid, 1 AS is_login FROM log_login UNION ALL SELECT uid, 0 FROM log_register)
    WHERE uid IS NOT NULL GROUP BY uid
"""


@pytest.fixture(params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_values_by_key(estimated_df, exact_rows) -> list[tuple]:
    """Pair the last-column values of rows keyed by all other columns, asserting the keys match."""
    actual = sorted(collect_rows(estimated_df))
    expected = sorted(exact_rows)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    return [
        (actual_row[-1], expected_row[-1])
        for actual_row, expected_row in zip(actual, expected)
    ]


def test_sketches_are_compact_and_accurate_at_high_cardinality(spark):
    """Check sketch size and error for two weeks of 200,000 users each, with 50% overlap."""
    is_second_week = col("id") >= 200_000
    login_df = spark.range(400_000).select(
        lit("prd").alias("env_code"),
        lit("g1").alias("game_id"),
        when(is_second_week, col("id") - 100_000).otherwise(col("id")).alias("uid"),
        when(is_second_week, on("2024-03-11")).otherwise(on("2024-03-04")).alias("day"),
    )
    daily_df = sketches.daily_user_sketches(login_df)
    weekly_df = sketches.weekly_user_sketches(login_df)
    num_entries = 2**sketches.SKETCH_LG_K
    header_bytes = 40
    assert all(
        len(row.sketch) <= header_bytes + num_entries for row in daily_df.collect()
    )
    assert all(
        len(row.sketch) <= header_bytes + 8 * num_entries for row in weekly_df.collect()
    )
    mau_row = (
        sketches.approx_active_users(daily_df, on("2024-04-01"))
        .filter("metric = 'mau'")
        .first()
    )
    assert mau_row.approx_users == pytest.approx(300_000, rel=0.03)
    retention_row = sketches.approx_retention(weekly_df).first()
    assert retention_row.approx_shared_users == pytest.approx(100_000, rel=0.05)


def test_user_sample_is_stable_when_users_are_added(spark):
    def sample_uids(num_users: int) -> set[int]:
        sampled_df = sketches.sample_by_user(
            spark.range(num_users).toDF("uid"), rate=0.1
        )
        return {row.uid for row in sampled_df.collect()}

    assert sample_uids(1000) == {uid for uid in sample_uids(5000) if uid < 1000}


def test_sample_by_user_rejects_out_of_range_rate(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sketches.sample_by_user(create_df(spark, LOGIN, []), 10)
