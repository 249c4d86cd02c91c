"""Journals and versioned tables across many batches, with compaction and injected failures."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from playtally.schemas import BIGINT, TableSpec, columns
from playtally.sources import segments
from playtally.sources.files import MarkerStore
from playtally.sources.journal import Journal
from playtally.sources.segments import SegmentStore, VersionedTable
from tests.compare import assert_rows_equal
from tests.failures import InjectedFailure, inject_failure
from tests.tables import on


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    monkeypatch.setattr(segments, "FAN_IN", 2)


def test_journal_records_exactly_once_and_compacts_segments(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), columns(id=BIGINT))
    days = [on("2024-02-29"), on("2024-03-01")]
    for batch_id in range(11):
        batch_df = spark.range(batch_id, batch_id + 1).withColumn(
            "day", lit(days[batch_id % 2])
        )
        failures = inject_failure(MarkerStore, "add"), inject_failure(
            SegmentStore, "_write", afterwards=True
        )
        for failure in failures if batch_id in (3, 4) else ():
            with failure, pytest.raises(InjectedFailure):
                journal.record(batch_id, batch_df)
        assert journal.record(batch_id, batch_df) == [days[batch_id % 2]]
    assert_rows_equal(journal.read(), [(i, days[i % 2], i) for i in range(11)])
    assert_rows_equal(
        journal.read(days[1:]).select("id"), [(i,) for i in range(1, 11, 2)]
    )
    assert len(list(tmp_path.iterdir())) <= 5


def test_versioned_table_reads_latest_record_per_key(spark, tmp_path):
    spec = TableSpec(
        "scores", columns(id=BIGINT, score=BIGINT), key=("id",), stored_by="id"
    )
    table = VersionedTable(spark, str(tmp_path), spec)
    changes = [
        (1, 10, False),
        (2, 20, False),
        (1, None, True),
        (3, 30, False),
        (2, None, False),
    ]
    for batch_id, row in enumerate(changes):
        batch_df = spark.createDataFrame(
            [row], "id long, score long, is_deleted boolean"
        )
        table.upsert(2 * batch_id, batch_df)
    assert_rows_equal(table.read(), [(2, None), (3, 30)])


def test_journal_rejects_incompatible_directory_layout(spark, tmp_path):
    Path(tmp_path, "month=2024-03-01").mkdir()
    with pytest.raises(ValueError, match="another layout"):
        Journal(spark, str(tmp_path), columns(id=BIGINT)).read()
