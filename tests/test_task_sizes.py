"""Logs too large for the session's shuffle partitions use more tasks and give the same results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import greatest, lit

from playtally.operators import sizing, skew
from playtally.queries import accounts, activity, audits, get_expected_sql, streams
from playtally.session import overridden
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.tables import login, make_registration, write_tables
from tests.work import measured_work

ROWS_PER_TASK = 1000
# AQE would otherwise coalesce partitions this small into one.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def long_logs(tmp_path_factory):
    """Write logins for 25 tasks: 600 typical accounts and one hot key that nearly fills a task."""
    uids = range(601)
    hours = [f"2024-03-0{day} {hour}" for day in range(1, 5) for hour in range(10, 20)]
    logins = [login(uid, f"{hour}:00") for uid in uids for hour in hours]
    logins += [
        login(0, f"{hour}:00:{second}") for hour in hours for second in range(10, 26)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        log_login=[{**row, "id": row_id} for row_id, row in enumerate(logins)],
        log_logout=[login(uid, f"{hour}:20") for uid in uids for hour in hours[::4]],
        log_register=[
            make_registration(uid, "2024-03-01 09:00", id=uid) for uid in uids
        ],
    )


def assert_correct_with_bounded_tasks(spark, query, data_dir):
    with measured_work(spark) as metrics:
        assert_matches_sql(
            query(spark, data_dir), get_expected_sql(query.__name__), data_dir
        )
    assert 0 < metrics.most_rows_to_a_task < 2.5 * ROWS_PER_TASK


def test_partition_count_scales_with_row_count(spark):
    row_counts = [0, 1000, 1001, 50_000, 500_001]
    assert [
        sizing.estimate_partitions_for_count(spark, count) for count in row_counts
    ] == [1, 1, 8, 50, 501]


def test_skew_threshold_decreases_with_more_tasks(spark):
    df = spark.range(9000).select(greatest("id", lit(179)).alias("uid"))
    assert skew.split_skewed_keys(df, ["uid"])[1].isEmpty()
    assert_rows_equal(
        skew.split_skewed_keys(df, ["uid"], tasks=50)[1].groupBy("uid").count(),
        [(179, 180)],
    )


def test_daily_sessions(spark, long_logs):
    assert_correct_with_bounded_tasks(spark, activity.daily_sessions, long_logs)


def test_peak_concurrency(spark, long_logs):
    assert_correct_with_bounded_tasks(spark, activity.peak_concurrency, long_logs)


def test_login_sessions(spark, long_logs):
    assert_correct_with_bounded_tasks(spark, accounts.login_sessions, long_logs)


def test_daily_playtime(spark, long_logs):
    assert_correct_with_bounded_tasks(spark, activity.daily_playtime, long_logs)


def test_activation_funnel(spark, long_logs):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_correct_with_bounded_tasks(spark, accounts.activation_funnel, long_logs)


def test_cube_partition_count_accounts_for_eightfold_row_expansion(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, log_login=[login(uid, "2024-03-01") for uid in range(3000)]
    )
    cube_df = activity.active_user_cube(spark, data_dir)
    user_shuffle_pattern = (
        r"hashpartitioning\(month_start#\d+, env_code#\d+, uid#\d+L, (\d+)\)"
    )
    num_partitions = int(re.search(user_shuffle_pattern, get_physical_plan(cube_df))[1])
    assert num_partitions == pytest.approx(8 * 3000 / ROWS_PER_TASK, rel=0.2)
    assert_matches_sql(cube_df, get_expected_sql("active_user_cube"), data_dir)


def test_dau_country_as_of(spark, long_logs):
    assert_correct_with_bounded_tasks(spark, activity.dau_country_as_of, long_logs)


def test_stream_wau(spark, long_logs):
    with overridden(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "1"}):
        with measured_work(spark) as metrics:
            actual_df = streams.stream_wau(spark, long_logs)
    assert 0 < metrics.most_rows_to_a_task < ROWS_PER_TASK
    assert_matches_sql(actual_df, get_expected_sql("stream_wau"), long_logs)


def test_log_quality_report(spark, long_logs):
    assert_correct_with_bounded_tasks(spark, audits.log_quality_report, long_logs)
