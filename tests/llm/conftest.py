"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from playtally.llm import tables
from playtally.session import overridden


@pytest.fixture(params=["broadcast", "sieve", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run a test with each join strategy, lowering key limits to simulate larger corpora."""
    settings = {}
    if request.param == "shuffle":
        monkeypatch.setattr(tables, "MAX_SIEVE_KEYS", 0)
    if request.param != "broadcast":
        monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    with overridden(spark, settings):
        yield
