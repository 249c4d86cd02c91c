"""Streaming output is independent of row arrival order and of when the job is stopped."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from playtally.queries import get_expected_sql
from playtally.schemas import LATE_LOGIN, LOGIN, REGISTER
from playtally.sources.parquet import Folder
from playtally.sources.stores import SchemaError
from playtally.streaming.accounts import Sessions
from playtally.streaming.intake import RegistrationBursts
from playtally.streaming.job import deduplicate_stream, read_landing_stream
from playtally.streaming.metrics import (
    DailyActiveUsers,
    NewUsers,
    Retention,
    SlidingWeeklyUsers,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    parse_timestamp,
    login,
    on,
    make_registration,
    write_file,
    write_tables,
)

# Some tables use these columns for storage layout; they are not part of the result.
STORAGE_COLUMNS = ("day", "start_date", "end_date")

NULL_TIMESTAMP_LOGINS_SQL = "SELECT * FROM log_login WHERE created_dt IS NULL"
LATE_LOGINS_SQL = (
    "SELECT * FROM login_late WHERE arrived_at::DATE - created_dt::DATE > 3"
)


@pytest.fixture
def landing(spark, tmp_path):
    for spec in (LOGIN, REGISTER, LATE_LOGIN):
        (tmp_path / "landing" / spec.name).mkdir(parents=True)
    return Folder(spark, str(tmp_path / "landing"))


def write_landing_file(landing, spec, rows):
    """Write a landing file atomically, renaming it to its final name only once it is complete."""
    table_dir = Path(landing.path(spec.name))
    write_file(table_dir / "_incoming", spec, rows)
    (table_dir / "_incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def test_running_stream_picks_up_new_registrations(landing, target):
    write_landing_file(landing, REGISTER, [])
    job = DailyActiveUsers(target, registrations=landing)
    query = job.start(read_landing_stream(landing, LOGIN), interval="100 milliseconds")
    try:
        write_landing_file(landing, REGISTER, [make_registration(1, "2024-03-01")])
        write_landing_file(landing, LOGIN, [login(1, "2024-03-01")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.table.read(), [("prd", "g1", on("2024-03-01"), "KR", "AOS", 1)]
    )


def test_late_login_merges_two_stored_sessions(landing, target):
    job = Sessions(target)
    write_landing_file(
        landing, LOGIN, [login(1, "2024-03-01 23:30"), login(1, "2024-03-02 00:30")]
    )
    job.run(landing)
    assert job.table.read().count() == 2

    write_landing_file(
        landing, LOGIN, [login(1, "2024-03-02 00:00"), login(1, "2024-03-02 00:30")]
    )
    job.run(landing)
    sessions = job.table.read().select("started_at", "ended_at", "login_times")
    assert_rows_equal(
        sessions,
        [(parse_timestamp("2024-03-01 23:30"), parse_timestamp("2024-03-02 00:30"), 3)],
    )


def test_late_login_counts_account_once_per_window(tmp_path, landing, target):
    batches = [
        ["2024-02-03", "9999-12-24"],
        ["2024-01-28", "0001-01-07"],
        ["2024-01-31"],
    ]
    job, rows = SlidingWeeklyUsers(target), []
    for days in batches:
        rows += [login(1, day) for day in days]
        write_landing_file(landing, LOGIN, rows[-len(days) :])
        job.run(landing)
    data_dir = write_tables(tmp_path / "data", log_login=rows)
    assert_matches_sql(job.table.read(), get_expected_sql("stream_wau"), data_dir)


def test_weekly_users_job_rejects_stateful_checkpoint(landing, target):
    class StatefulWeeklyUsers(SlidingWeeklyUsers):
        def prepare(self, login):
            return deduplicate_stream(super().prepare(login))

    write_landing_file(landing, LOGIN, [login(1, "2024-03-01")])
    StatefulWeeklyUsers(target).run(landing)
    write_landing_file(landing, LOGIN, [login(1, "2024-03-02")])
    with pytest.raises(StreamingQueryException, match="STATEFUL_OPERATOR_NOT_MATCH"):
        SlidingWeeklyUsers(target).run(landing)


def test_late_registrations_retract_burst_alert(landing, target):
    job = RegistrationBursts(target)
    write_landing_file(
        landing,
        REGISTER,
        [make_registration(uid, "2024-03-02 05:10") for uid in range(5)],
    )
    job.run(landing)
    assert_rows_equal(
        job.table.read().select("hour_start", "new_users"),
        [(parse_timestamp("2024-03-02 05:00"), 5)],
    )

    write_landing_file(
        landing,
        REGISTER,
        [make_registration(9, f"2024-03-01 {hour}:00") for hour in range(10, 21)],
    )
    job.run(landing)
    assert job.table.read().isEmpty()


def test_retention_handles_login_arriving_before_registration(landing, target):
    job = Retention(target)
    write_landing_file(landing, LOGIN, [login(1, "2024-02-29"), login(1, "2024-03-05")])
    job.run(landing)
    write_landing_file(landing, REGISTER, 2 * [make_registration(1, "2024-03-01")])
    job.run(landing)
    assert_rows_equal(
        job.table.read(), [("g1", "prd", on("2024-03-01"), 2, on("2024-03-05"))]
    )


def test_stream_handles_sentinel_dates(landing, target):
    job = NewUsers(target)
    days = ["0001-01-01", "1582-10-10", "2024-03-01", "9999-12-31"]
    write_landing_file(landing, REGISTER, [make_registration(1, day) for day in days])
    job.run(landing)
    assert_rows_equal(
        job.table.read().select("register_date"), [(on(day),) for day in days]
    )


def test_landing_file_with_missing_column_raises_schema_error(landing, target):
    write_file(
        Path(landing.path(REGISTER.name), "1.parquet"), LOGIN, [login(1, "2024-03-01")]
    )
    with pytest.raises(SchemaError, match="country_code is missing"):
        NewUsers(target).run(landing)


def test_file_with_missing_column_fails_running_stream(landing, target):
    job = NewUsers(target)
    query = job.start(
        read_landing_stream(landing, REGISTER), interval="100 milliseconds"
    )
    temp_file = Path(landing.path(REGISTER.name), "_incoming")
    write_file(temp_file, LOGIN, [login(1, "2024-03-01")])
    temp_file.rename(temp_file.with_name("1.parquet"))
    with pytest.raises(StreamingQueryException, match="country_code is missing"):
        query.awaitTermination(60)
    assert not job.table.exists()


def test_micro_batch_does_not_modify_caller_session_conf(spark, landing, target):
    captured_confs = []

    class ConfCapturingNewUsers(NewUsers):
        def apply(self, batch, batch_id):
            captured_confs.append(spark.conf.getAll)
            super().apply(batch, batch_id)

    write_landing_file(landing, REGISTER, [make_registration(1, "2024-03-01")])
    ConfCapturingNewUsers(target).run(landing)
    assert captured_confs == [spark.conf.getAll]
