"""Test filtering documents by a key set that is too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.llm import tables
from playtally.llm.tables import RowKeys, row_key, materialize
from playtally.operators import sieve
from playtally.session import overridden
from tests.compare import assert_rows_equal
from tests.work import measured_work

DOCS, EVERY = 20_000, 100


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
    docs = spark.range(DOCS).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield docs.select(row_key(), "doc_id")


def assert_exact_split(df):
    keys = RowKeys(materialize(df.filter(col("doc_id") % EVERY == 0)))
    assert_rows_equal(
        keys.listed(df).select("doc_id"), [(n,) for n in range(0, DOCS, EVERY)]
    )
    assert_rows_equal(
        keys.unlisted(df).select("doc_id"), [(n,) for n in range(DOCS) if n % EVERY]
    )


def test_most_unmatched_documents_skip_the_shuffle(spark, rows):
    with measured_work(spark) as metrics:
        assert_exact_split(rows)
    assert metrics.rows_shuffled < DOCS / 15


def test_saturated_bloom_filter_false_positives_stay_unmatched(rows, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    assert_exact_split(rows)
