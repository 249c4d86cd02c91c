"""Tests for operators against brute-force reference results, using data near boundary values."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_sub, expr, lit, when

from playtally.functions.dates import add_days, month_start
from playtally.operators import calendars, skew, timelines
from playtally.operators.changes import find_missing_rows, diff_rows
from playtally.operators.counting import count_rolling_users
from playtally.operators.ordering import exact_median
from playtally.operators.projection import drop_all_null_columns
from playtally.schemas import LOGIN
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import parse_timestamp, create_df, login, on


def generate_dense_logins(seed: int, count: int) -> list[dict]:
    """Generate logins clustered around midnight, many sharing a minute or an exact timestamp."""
    rng = Random(seed)

    def make_row() -> dict:
        offset = timedelta(
            seconds=20 * rng.randrange(-90, 90), microseconds=rng.randrange(2)
        )
        uid = rng.choice([1, 1, 1, 2, 3, 4, 5])
        return login(
            uid, str(parse_timestamp("2024-03-10") + offset), id=rng.randrange(50)
        )

    return [make_row() for _ in range(count)]


def generate_sparse_logins(seed: int) -> list[dict]:
    """Generate logins on random days from December 2023 to March 2024."""
    rng = Random(seed)
    days = (add_days(on("2023-12-01"), rng.randrange(122)) for _ in range(300))
    return [
        login(rng.choice([1, 1, 1, 2, rng.randrange(40)]), str(day)) for day in days
    ]


def group_timestamps_by_user(rows: list[dict]) -> dict[int, list]:
    times_by_user = defaultdict(set)
    for row in rows:
        times_by_user[row["uid"]].add(row["created_dt"])
    return {uid: sorted(times) for uid, times in times_by_user.items()}


@pytest.fixture(params=["false", "uid < 3", "true"])
def any_route(request, monkeypatch):
    """Treat no, some or all users as skewed keys; results must be identical in each case."""
    monkeypatch.setattr(skew, "find_busy", lambda df, keys: expr(request.param))


@pytest.mark.usefixtures("any_route")
def test_sessionize(spark):
    rows = generate_dense_logins(1, 400)
    max_gap = timedelta(seconds=80)
    expected = []
    for uid, times in group_timestamps_by_user(rows).items():
        sessions = [[times[0]]]
        for previous, current in pairwise(times):
            if current - previous > max_gap:
                sessions.append([])
            sessions[-1].append(current)
        expected += [
            (uid, n, session[0], session[-1], len(session))
            for n, session in enumerate(sessions, start=1)
        ]
    assert_rows_equal(
        timelines.sessionize(create_df(spark, LOGIN, rows), ["uid"], max_gap), expected
    )


@pytest.mark.usefixtures("any_route")
def test_compute_time_gaps(spark):
    rows = generate_dense_logins(2, 400)
    expected = [
        (uid, (current - previous).total_seconds())
        for uid, times in group_timestamps_by_user(rows).items()
        for previous, current in pairwise(times)
    ]
    gaps_df = timelines.compute_time_gaps(create_df(spark, LOGIN, rows), ["uid"])
    assert sorted(collect_rows(gaps_df)) == sorted(expected)


@pytest.mark.usefixtures("any_route")
def test_as_of_join(spark):
    probes = generate_dense_logins(3, 300)
    changes = generate_dense_logins(4, 200)

    def get_expected_state(probe: dict) -> int | None:
        user_changes = [
            (row["created_dt"], row["id"])
            for row in changes
            if row["uid"] == probe["uid"]
        ]
        prior_changes = [
            change for change in user_changes if change[0] <= probe["created_dt"]
        ]
        return max(prior_changes)[1] if prior_changes else None

    joined_df = timelines.join_state_as_of(
        create_df(spark, LOGIN, probes).select("uid", "id", "created_dt"),
        create_df(spark, LOGIN, changes).select(
            "uid", "created_dt", col("id").alias("state")
        ),
        ["uid"],
    )
    expected = {
        (row["uid"], row["id"], row["created_dt"].date(), get_expected_state(row))
        for row in probes
    }
    assert set(collect_rows(joined_df.select("uid", "id", "day", "state"))) == expected


@pytest.mark.usefixtures("any_route")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    login_df = create_df(
        spark, LOGIN, [*generate_dense_logins(5, 200), login(None, None)]
    ).select("uid", "id")
    lookup_df = create_df(
        spark, LOGIN, [login(1, None), login(1, None, "IOS"), login(4, None)]
    )
    lookup_df = lookup_df.select("uid", "os_code")
    expected_df = login_df.join(lookup_df, "uid", how)
    assert_rows_equal(
        skew.salted_join(login_df, lookup_df, ["uid"], how), collect_rows(expected_df)
    )


@pytest.mark.usefixtures("any_route")
def test_aggregation_per_key(spark):
    rows = [*generate_dense_logins(9, 300), login(9, "2024-03-01")]
    login_df = create_df(spark, LOGIN, rows).select("uid", "created_dt")
    counts_df = skew.aggregate_per_key(
        login_df, ["uid"], lambda df: df.distinct().groupBy("uid").count()
    )
    assert_rows_equal(
        counts_df,
        [(uid, len(times)) for uid, times in group_timestamps_by_user(rows).items()],
    )


def test_finds_next_event_within_lookahead_window(spark):
    probes = generate_dense_logins(6, 200)
    events = generate_dense_logins(7, 200)
    lookahead = timedelta(minutes=2)
    event_times = group_timestamps_by_user(events)
    expected = [
        (
            uid,
            time,
            min(
                (t for t in event_times[uid] if time <= t < time + lookahead),
                default=None,
            ),
        )
        for uid, times in group_timestamps_by_user(probes).items()
        for time in times
    ]
    input_dfs = create_df(spark, LOGIN, probes), create_df(spark, LOGIN, events)
    assert_rows_equal(
        timelines.find_next_event_within(*input_dfs, ["uid"], lookahead), expected
    )


def test_only_high_frequency_keys_are_treated_as_skewed(spark):
    uid = when(col("id") < 3000, 0).when(col("id") >= 5000, col("id"))
    non_skewed_df, skewed_df = skew.split_skewed_keys(
        spark.range(9000).select(uid.alias("uid")), ["uid"]
    )
    assert_rows_equal(skewed_df.groupBy("uid").count(), [(0, 3000), (None, 2000)])
    assert non_skewed_df.count() == 4000


def test_calendars_unpack_to_distinct_days(spark):
    rows = [
        *generate_sparse_logins(1),
        login(None, "0001-01-01"),
        login(1, "9999-12-31"),
    ]
    calendars_df = calendars.to_calendars(
        create_df(spark, LOGIN, [*rows, login(1, None)]), ["uid"]
    )
    expected = {(row["uid"], row["created_dt"].date()) for row in rows}
    assert_rows_equal(
        calendars.each_day(calendars_df).select("uid", "day"), list(expected)
    )


@pytest.mark.parametrize(
    "limit", ["2023-11-01", "2024-01-31", "2024-03-01", "2024-06-01"]
)
def test_calendars_aggregate_without_unpacking(spark, limit):
    rows, limit = generate_sparse_logins(2), on(limit)
    start_date = add_days(limit, -40)
    result_df = (
        calendars.to_calendars(create_df(spark, LOGIN, rows), ["uid"])
        .groupBy("uid")
        .agg(
            F.sum(calendars.count_days(lit(start_date), lit(limit))),
            bool_or(calendars.has_day(lit(limit))),
            F.min(calendars.earliest_day()),
            F.max(calendars.latest_day(before=lit(limit))),
        )
    )
    expected = []
    for uid, times in group_timestamps_by_user(rows).items():
        days = [time.date() for time in times]
        prior_days = [day for day in days if day < limit]
        recent_day_count = sum(day >= start_date for day in prior_days)
        expected.append(
            (
                uid,
                recent_day_count,
                limit in days,
                days[0],
                max(prior_days, default=None),
            )
        )
    assert_rows_equal(result_df, expected)


def test_sliding_windows_across_months(spark):
    rows = generate_sparse_logins(3)

    def count_users(start, end) -> int:
        return len(
            {row["uid"] for row in rows if start <= row["created_dt"].date() <= end}
        )

    window_ends = {
        add_days(row["created_dt"].date(), n) for row in rows for n in range(45)
    }
    expected = [
        (
            end,
            count_users(add_days(end, -44), end),
            count_users(end.replace(day=1), end),
        )
        for end in window_ends
    ]
    window_starts = {
        "trailing": date_sub("end_day", 44),
        "month": month_start("end_day"),
    }
    calendars_df = calendars.to_calendars(create_df(spark, LOGIN, rows), ["uid"])
    assert_rows_equal(
        count_rolling_users(calendars_df, [], window_starts, longest=45), expected
    )


def test_exact_median(spark):
    rows = [
        *generate_dense_logins(8, 101),
        login(8, None, id=3),
        login(9, None, id=None),
    ]
    values_df = create_df(spark, LOGIN, rows).select(
        "uid", (col("id") / 4).alias("value")
    )
    expected = [
        (uid, statistics.median(row["id"] / 4 for row in rows if row["uid"] == uid))
        for uid in {row["uid"] for row in rows} - {9}
    ]
    assert_rows_equal(exact_median(values_df, ["uid"], "value", "median"), expected)


def test_row_comparison_is_null_safe(spark):
    old_uids = [1, 1, 2, None]
    new_uids = [1, 3, 3, None]
    old_df, new_df = (
        create_df(spark, LOGIN, [login(uid, None) for uid in uids]).select("uid")
        for uids in (old_uids, new_uids)
    )
    count_deltas = Counter(new_uids)
    count_deltas.subtract(old_uids)
    assert_rows_equal(find_missing_rows(new_df, old_df), [(3,)])
    assert_rows_equal(
        diff_rows(old_df, new_df), [item for item in count_deltas.items() if item[1]]
    )


def test_drops_only_all_null_columns(spark):
    login_df = create_df(
        spark, LOGIN, [login(None, None, "", item_id=None), login(None, None, None)]
    )
    assert drop_all_null_columns(login_df).columns == [
        "id",
        "item_id",
        "env_code",
        "game_id",
        "os_code",
    ]
