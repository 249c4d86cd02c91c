"""Tests for reporting windows and timezone-naive timestamp arithmetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, lit

from playtally.functions.dates import (
    MONTH,
    ONE_DAY,
    SEVEN_DAYS,
    DateWindow,
    add_days,
    parse_date,
)
from playtally.functions.times import (
    HOUR,
    hour_number,
    seconds_between,
    tumbling_window_start,
)
from playtally.schemas import LOGIN
from tests.compare import assert_rows_equal
from tests.tables import parse_timestamp, create_df, login, on

PERIODS = (ONE_DAY, SEVEN_DAYS, MONTH)


@pytest.mark.parametrize(
    ("period", "as_of", "window"),
    [
        (ONE_DAY, "2024-01-01", "2023-12-31..2023-12-31"),
        (ONE_DAY, "2024-03-01", "2024-02-29..2024-02-29"),
        (SEVEN_DAYS, "2024-01-03", "2023-12-27..2024-01-02"),
        (MONTH, "2024-01-01", "2023-12-01..2023-12-31"),
        (MONTH, "2024-01-10", "2023-12-01..2023-12-31"),
        (MONTH, "2024-03-01", "2024-02-01..2024-02-29"),
        (MONTH, "2023-03-01", "2023-02-01..2023-02-28"),
        (MONTH, "2024-05-31", "2024-04-01..2024-04-30"),
    ],
)
def test_window_before_as_of_date(period, as_of, window):
    assert str(period.before(on(as_of))) == window


@settings(database=None, deadline=None)
@given(st.sampled_from(PERIODS), st.dates(date(2, 1, 1), date(9998, 1, 1)))
def test_covering_window_matches_window_of_next_run(period, day):
    for window in period.covering(day):
        assert day in window.days()
        assert period.before(add_days(window.end, 1)) == window


@pytest.mark.parametrize("period", PERIODS)
def test_spark_window_bounds_match_python_windows(spark, period):
    as_of = date_add(lit(on("2022-12-01")), col("id").cast("int"))
    for day, start, end in (
        spark.range(800).select(as_of, *period.bounds_before(as_of)).collect()
    ):
        assert DateWindow(start, end) == period.before(day)


@pytest.mark.parametrize(
    "text", ["", "20240316", "2024-3-16", "2024-02-30", "2024-03-16 "]
)
def test_parse_date_rejects_malformed_input(text):
    with pytest.raises(ValueError, match="malformed date"):
        parse_date(text)


def test_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before it starts"):
        DateWindow(on("2024-03-02"), on("2024-03-01"))


def test_add_days_clamps_to_min_and_max_date():
    assert (add_days(date.min, -7), add_days(date.max, 7)) == (date.min, date.max)


@pytest.mark.parametrize(
    "time",
    [
        "2024-03-10 01:30:00",
        "2024-03-10 02:30:00",
        "2023-11-05 01:00",
        "1969-12-31 23:59",
    ],
)
def test_timestamp_arithmetic_ignores_session_timezone_dst(spark, time):
    start = col("created_dt")
    end = start + lit(timedelta(hours=2, microseconds=1))
    result_df = create_df(spark, LOGIN, [login(1, time)]).select(
        tumbling_window_start(start, HOUR).alias("hour"),
        seconds_between(start, end).alias("seconds"),
        (hour_number(end) - hour_number(start)).alias("hours"),
    )
    assert_rows_equal(
        result_df, [(parse_timestamp(time).replace(minute=0), 7200.000001, 2)]
    )
