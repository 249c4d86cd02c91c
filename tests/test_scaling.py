"""Query plan properties that keep jobs fast on large logs."""

from __future__ import annotations

import pytest
from playtally.jobs.merging import write_partitioned_log
from playtally.plans.sessions import login_sessions
from playtally.schemas import COUNTRIES, LOGIN, REGISTER
from playtally.streaming.replay import split_by_id
from tests.compare import get_physical_plan
from tests.tables import create_df, login, on

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("hashpartitioning")


def test_login_sessions_use_one_shuffle_without_skew(spark):
    logins = create_df(spark, LOGIN, [login(uid, "2024-03-01") for uid in range(100)])
    assert count_shuffles(login_sessions(logins)) == 1


def test_replay_batches_stay_balanced_with_outlier_id(spark):
    ids = [*range(3000), 2**62, None]
    logins = create_df(spark, LOGIN, [login(1, None, id=row_id) for row_id in ids])
    sizes = [batch_df.count() for batch_df in split_by_id(logins, 3)]
    assert sum(sizes) == len(ids) and min(sizes) > 950
