"""Test abuse detection on suspect accounts mixed with normal players. All accounts are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from playtally.plans.abuse import suspect_accounts, count_users_excluding_suspects
from playtally.schemas import LOGIN, REGISTER
from tests.compare import assert_rows_equal
from tests.tables import parse_timestamp, create_df, login, make_registration

WEEK_SECONDS = 7 * 24 * 3600
PLAYERS, FARM = range(300), range(2000, 2030)
SLOW_TIMER, FAST_TIMER, GUEST, RECONNECTING = range(1000, 1004)
EXPECTED_SIGNALS = {
    SLOW_TIMER: ["clockwork"],
    FAST_TIMER: ["clockwork", "sleepless"],
    GUEST: ["sleepless"],
    **{uid: ["farmed"] for uid in FARM},
}


def timestamp_after(seconds: float) -> str:
    return str(parse_timestamp("2024-03-04") + timedelta(seconds=seconds))


@pytest.fixture(scope="module")
def planted():
    rng = Random(0)
    login_offsets = {
        **{uid: rng.sample(range(WEEK_SECONDS), 1 + uid // 10) for uid in PLAYERS},
        **{uid: [90_000] for uid in FARM},
        SLOW_TIMER: [4 * 3600 * i + rng.uniform(0, 4) for i in range(40)],
        FAST_TIMER: [600 * i for i in range(500)],
        GUEST: rng.sample(range(WEEK_SECONDS), 5000),
        RECONNECTING: [20 * attempt for attempt in range(200)],
    }
    logins = [
        login(uid, timestamp_after(offset))
        for uid in login_offsets
        for offset in login_offsets[uid]
    ]
    registrations = [
        make_registration(uid, timestamp_after(rng.randrange(WEEK_SECONDS)))
        for uid in PLAYERS
    ]
    registrations += [
        make_registration(uid, timestamp_after(80_000 + uid), "VN") for uid in FARM
    ]
    return logins, registrations


@pytest.fixture(scope="module")
def logs(spark, planted):
    logins, registrations = planted
    incomplete = [login(None, timestamp_after(600 * i)) for i in range(500)] + [
        login(1, None)
    ]
    return create_df(spark, LOGIN, 2 * logins + incomplete), create_df(
        spark, REGISTER, 2 * registrations
    )


def test_flags_exactly_the_injected_suspect_accounts(logs):
    assert_rows_equal(
        suspect_accounts(*logs).select("uid", "signals"), list(EXPECTED_SIGNALS.items())
    )


def test_clean_counts_exclude_suspect_accounts(planted, logs):
    counts = []
    for rows in planted:
        user_days = {(row["uid"], row["created_dt"].date()) for row in rows}
        counts.append(Counter(day for _, day in user_days))
        counts.append(
            Counter(day for uid, day in user_days if uid not in EXPECTED_SIGNALS)
        )
    expected = [
        ("prd", "g1", day, *(count[day] for count in counts)) for day in counts[0]
    ]
    assert_rows_equal(
        count_users_excluding_suspects(suspect_accounts(*logs), *logs), expected
    )


def test_launch_traffic_is_not_flagged_as_account_farming(spark):
    registrations = [
        make_registration(uid, timestamp_after(60 * uid)) for uid in range(3 * 24 * 60)
    ]
    assert suspect_accounts(
        create_df(spark, LOGIN, []), create_df(spark, REGISTER, registrations)
    ).isEmpty()
