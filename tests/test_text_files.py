"""Loading staged text files and exporting delimited files. All test data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from playtally.jobs import exporting, loading, merging
from playtally.schemas import (
    LOGIN,
    NRU,
    REGISTER,
    REGISTER_BY_DAY,
    REGISTER_CHANGES,
    REGISTER_LINES,
)
from playtally.sources.delimited import read_delimited
from playtally.sources.parquet import ParquetTable
from playtally.sources.staged import read_lines, restore_files
from tests.compare import assert_rows_equal, list_data_files, collect_rows
from tests.failures import InjectedFailure
from tests.tables import make_change, create_df, login, on
from tests.work import measured_work

VALID_LINES = [
    "1|0|prd|g1|KR|7|2024-04-02 10:00:00",
    "1|0|prd|g1|KR|7|2024-04-02 10:00:00",
    "2|0|prd|g1||8|2024-04-02 23:59:59.999999",
    r"3|\N|prd|g1|\N|9|\N",
]
MALFORMED_LINES = {
    "": "field_count",
    "4|0|prd|g1|KR|7|2024-04-02 10:00:00|": "field_count",
    r"\N|0|prd|g1|KR|x|2024-04-02 10:00:00": "missing_id",
    "5|0|prd|g1|KR| 7|2024-02-30 10:00:00": "bad_number",
    "6|0|prd|g1|KR|7|2024-02-30 10:00:00": "bad_time",
}


@pytest.fixture
def staging(tmp_path):
    staging_dir = tmp_path / "staging"
    (staging_dir / "2024-04-03").mkdir(parents=True)
    (staging_dir / "2024-04-03" / "a.txt").write_text(
        "\n".join([*VALID_LINES, *MALFORMED_LINES]) + "\n"
    )
    return staging_dir


def get_loaded_ids(target) -> list[int]:
    return sorted(row.id for row in target.table(REGISTER_BY_DAY).read().collect())


def assert_quarantined_once(target):
    quarantine_df = target.table(loading.get_quarantine_spec(REGISTER)).read()
    assert_rows_equal(
        quarantine_df.select("raw_line", "reason"), list(MALFORMED_LINES.items())
    )
    assert all(
        row.file_name.endswith("2024-04-03/a.txt") for row in quarantine_df.collect()
    )


def test_each_file_is_loaded_once(staging, target):
    loading.load_files(str(staging), REGISTER_BY_DAY, target)
    files_after_first_load = list_data_files(target.root)
    loading.load_files(str(staging), REGISTER_BY_DAY, target)
    assert list_data_files(target.root) == files_after_first_load

    (staging / "b.txt").write_text(VALID_LINES[0])
    loading.load_files(str(staging), REGISTER_BY_DAY, target)
    assert get_loaded_ids(target) == [1, 1, 1, 2, 3]
    assert_quarantined_once(target)


@pytest.mark.parametrize("folder", ["2024-04-04", "file_name=2024-04-04"])
def test_loaded_files_are_not_reread(spark, tmp_path, target, folder):
    def stage_and_load(suffix: str, num_lines: int) -> None:
        (tmp_path / "staging" / f"{folder}{suffix}").mkdir(parents=True)
        (tmp_path / "staging" / f"{folder}{suffix}" / "a b.txt").write_text(
            "1|0\n" * num_lines
        )
        loading.load_files(str(tmp_path / "staging"), REGISTER_BY_DAY, target)

    stage_and_load("a", 5000)
    with measured_work(spark) as metrics:
        loading.load_files(str(tmp_path / "staging"), REGISTER_BY_DAY, target)
    assert metrics.rows_read < 10
    stage_and_load("b", 1)
    assert target.table(loading.get_quarantine_spec(REGISTER)).read().count() == 5001


@pytest.mark.parametrize("unreachable", ["log_register", "log_register_loaded_files"])
def test_retry_completes_failed_load_without_duplicating_rows(
    staging, target, monkeypatch, unreachable
):
    original_append = ParquetTable.append

    def append_or_fail(table, df):
        if table.spec.name == unreachable:
            raise InjectedFailure
        original_append(table, df)

    with monkeypatch.context() as patcher, pytest.raises(InjectedFailure):
        patcher.setattr(ParquetTable, "append", append_or_fail)
        loading.load_files(str(staging), REGISTER_BY_DAY, target)
    loading.load_files(str(staging), REGISTER_BY_DAY, target)
    assert get_loaded_ids(target) == [1, 1, 2, 3]
    assert_quarantined_once(target)


def test_reload_does_not_restore_deleted_rows(spark, staging, target):
    loading.load_files(str(staging), REGISTER_BY_DAY, target)
    deletes_df = create_df(
        spark, REGISTER_CHANGES, [make_change(1, "D", "2024-04-05", {"id": 1})]
    )
    merging.merge_register_changes(deletes_df, target)
    loading.load_files(str(staging), REGISTER_BY_DAY, target)
    assert get_loaded_ids(target) == [2, 3]


def test_load_rejects_missing_staging_dir(tmp_path, target):
    with pytest.raises(ValueError, match="no staged files"):
        loading.load_files(str(tmp_path / "absent"), REGISTER_BY_DAY, target)


def test_publishes_nru_directly_from_staged_files(staging, target):
    loading.publish_nru_from_files(str(staging), target)
    expected = [("prd", "g1", country, on("2024-04-02"), 1) for country in ("KR", "")]
    assert_rows_equal(target.table(NRU).read(), expected)
    assert_quarantined_once(target)


def test_restored_files_preserve_raw_lines(spark, tmp_path):
    texts = ["\N{BYTE ORDER MARK}1|0", "", " a\r", "게임", "게임"]
    lines = [(name, text) for name in ("_a b/%=.gz", "007", "") for text in texts]
    archive_rows = [{"file_name": name, "raw_line": text} for name, text in lines]
    restore_files(
        create_df(spark, REGISTER_LINES, archive_rows), str(tmp_path / "restored")
    )
    assert_rows_equal(read_lines(spark, str(tmp_path / "restored")), lines)


def test_export_round_trip_is_lossless(spark, tmp_path):
    os_codes = [None, "", "null", r"\N", " ", "a|b", '"', "\\", r"\174"]
    os_codes += ["\r\n", "\N{BYTE ORDER MARK}a", "\0", "게임"]
    df = create_df(
        spark, LOGIN, [login(1, "2024-03-10 02:30:00.25", code) for code in os_codes]
    )
    df = df.select("os_code", "uid", "created_dt").repartition(len(os_codes))
    assert_rows_equal(
        exporting.export_delimited(df, str(tmp_path / "export")), collect_rows(df)
    )


def test_export_does_not_overwrite_existing_path(spark, staging):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        exporting.export_delimited(create_df(spark, LOGIN, []), str(staging))


def test_export_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_write = exporting.write_delimited
    monkeypatch.setattr(
        exporting, "write_delimited", lambda df, path: original_write(df.limit(1), path)
    )
    logins = create_df(spark, LOGIN, [login(1, None), login(2, None)])
    with pytest.raises(exporting.ExportError, match="read back 1"):
        exporting.export_delimited(logins, str(tmp_path / "export"))


def test_read_rejects_truncated_export(spark, tmp_path):
    Path(tmp_path, "part.txt").write_text("prd|g1|KR\n")
    with pytest.raises(PySparkException, match="does not have 5 fields"):
        read_delimited(spark, str(tmp_path), NRU.schema).count()
