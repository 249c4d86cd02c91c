"""Test every CLI command end to end, from argument parsing to output tables."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from playtally import cli
from playtally.jobs.expiry import LOGIN_ARCHIVE
from playtally.jobs.history import REGISTER_HISTORY
from playtally.schemas import DAU, LOGIN, MAU, NRU, REGISTER, RETENTION, WAU
from tests.compare import assert_rows_equal, list_data_files, get_rewritten_partitions
from tests.tables import (
    parse_timestamp,
    make_change,
    login,
    make_registration,
    write_file,
)


@pytest.fixture
def source(source_with):
    return source_with(
        log_login=[login(1, "2024-02-29 10:00")],
        log_register=[make_registration(1, "2024-02-29 09:00")],
        login_late=[
            login(2, "2024-02-29 11:00", arrived_at=parse_timestamp("2024-04-01"))
        ],
        register_changes=[make_change(1, "D", "2024-04-01", {"id": 1})],
        erasure_requests=[{"request_id": 1, "uid": 2}],
    )


@pytest.fixture
def playtally(spark, source, target, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(
        command: str, source_path: object = source.root, target_path: str = target.root
    ) -> str:
        cli.main(
            [*command.split(), "--source", str(source_path), "--target", target_path]
        )
        return capsys.readouterr().out

    return run


def assert_counts(target, spec, *counts):
    assert_rows_equal(
        target.table(spec).read().select(spec.count_column), [(n,) for n in counts]
    )


def test_backfill_and_restate_active_users(playtally, target):
    playtally("backfill active-users --last 2024-02-29")
    assert playtally("restate active-users --as-of 2024-03-01") == "3 rows changed\n"
    for spec in (DAU, WAU, MAU):
        counts = target.table(spec).read().select("country_code", "login_count")
        assert_rows_equal(counts, [("KR", 1), ("XX", 1)])


def test_resume_and_restate_retention(playtally, target, tmp_path):
    playtally(
        f"resume retention --first 2024-02-28 --last 2024-02-29 --state {tmp_path}"
    )
    assert_counts(target, RETENTION, 1)
    assert playtally("restate retention") == "1 rows changed\n"
    assert_counts(target, RETENTION)


def test_catch_up_lists_the_missed_days(playtally, target):
    stdout = playtally("catch-up nru --first 2024-02-28 --last 2024-02-29")
    assert stdout.split() == ["2024-02-28", "2024-02-29"]
    assert_counts(target, NRU, 1)


def test_update_mau(playtally, target):
    playtally("update-mau")
    assert_counts(target, MAU, 1)


def test_load_merge_and_compact(playtally, target, tmp_path):
    staged_file = tmp_path / "logins.txt"
    staged_file.write_text("5|0|prd|g1|AOS|3|2024-02-29 12:00:00\n")
    playtally("load login", source_path=staged_file)
    playtally("merge login")
    cli.main(["compact", "login", "--target", target.root])
    assert len(list_data_files(target.path(LOGIN.name))) == 1
    assert_rows_equal(target.read(LOGIN).select("uid"), [(2,), (3,)])


def test_erase_expire_and_history(playtally, target):
    playtally("merge login")
    assert playtally("erase") == "login: 1 days rewritten\nregister: 0 days rewritten\n"
    assert target.read(LOGIN).isEmpty()

    playtally("merge login")
    assert playtally("history") == "1 days rewritten\n"
    assert_rows_equal(
        target.read(REGISTER_HISTORY).select("valid_to"),
        [(parse_timestamp("2024-04-01"),)],
    )

    cli.main(
        ["expire", "--keep-days", "1", "--as-of", "2024-03-02", "--target", target.root]
    )
    assert_rows_equal(target.read(LOGIN_ARCHIVE).select("uid", "logins"), [(2, 1)])


def test_erase_deletes_archived_logins(playtally, target):
    playtally("merge login")
    cli.main(
        ["expire", "--keep-days", "1", "--as-of", "2024-03-02", "--target", target.root]
    )
    assert playtally("erase").endswith("archive: 1 days rewritten\n")
    assert target.read(LOGIN_ARCHIVE).isEmpty()


def test_export(playtally, target):
    playtally("export nru --as-of 2024-03-01")
    part_files = Path(target.path("nru_2024-03-01")).glob("part-*")
    assert (
        "".join(path.read_text() for path in part_files) == "prd|g1|KR|2024-02-29|1\n"
    )


def test_stream(playtally, target, tmp_path):
    landing_dir = tmp_path / "landing"
    write_file(landing_dir / LOGIN.name / "1.parquet", LOGIN, [login(1, "2024-02-29")])
    write_file(landing_dir / REGISTER.name / "1.parquet", REGISTER, [])
    playtally("stream dau", source_path=landing_dir)
    assert_counts(target, DAU, 1)


def test_report_keeps_one_snapshot_per_date(playtally, spark, target):
    for as_of in ("2024-03-01", "2024-03-02", "2024-03-02"):
        stdout = playtally(f"report stickiness --as-of {as_of} --preview 1")
    assert "monthly_users" in stdout
    assert get_rewritten_partitions(target.path("stickiness"), set()) == {
        "2024-03-01",
        "2024-03-02",
    }
    assert spark.read.parquet(target.path("stickiness")).count() == 2


def test_empty_report_overwrites_existing_snapshot(
    playtally, spark, source_with, target
):
    conflicting_source = source_with(
        log_register=[make_registration(1, "2024-03-01", c) for c in ("KR", "US")]
    )
    command = "report registration_conflicts --as-of 2024-03-02"
    playtally(command, source_path=conflicting_source.root)
    assert spark.read.parquet(target.path("registration_conflicts")).count() == 1
    playtally(command)
    assert spark.read.parquet(target.path("registration_conflicts")).isEmpty()


def test_start_date_limits_report_output_but_not_lookback(
    playtally, spark, source_with, target
):
    logins = [login(1, "2024-02-24"), login(1, "2024-03-02"), login(2, "2024-03-02")]
    command = "report daily_kpi_report growth_accounting --first 2024-03-02 --as-of 2024-03-04"
    playtally(command, source_path=source_with(log_login=logins).root)
    daily_df = spark.read.parquet(target.path("daily_kpi_report"))
    assert_rows_equal(
        daily_df.filter("report_date <= '2024-03-02'").select("week_change"), [(1.0,)]
    )
    weekly_df = spark.read.parquet(target.path("growth_accounting"))
    assert_rows_equal(weekly_df.select("new_users", "retained_users"), [(1, 1)])


@pytest.mark.parametrize(
    "line",
    [
        "run DAU",
        "run dau --as-of 2024-02-30",
        "run dau --table dau",
        "catch-up mau --first 2024-03-01 --last 2024-03-02",
        "catch-up dau --first 2024-03-02 --last 2024-03-01",
        "backfill dau --first 2024-03-02 --last 2024-03-01",
        "run dau --table log_login=log_register",
        "run dau --table log_login=absent",
        "stream nru",
        "report lifetime_survival --first 2024-03-01",
    ],
)
def test_invalid_command_exits_with_status_2_and_writes_nothing(
    playtally, target, line
):
    with pytest.raises(SystemExit, match="^2$"):
        playtally(line)
    assert not Path(target.root).exists()
