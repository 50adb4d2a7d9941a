from __future__ import annotations

import pytest


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcasts and reduce the slice size so that joins use their large-corpus code paths."""
    monkeypatch.setattr("indexmill.llm.joins.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("indexmill.llm.joins.SLICE_ROWS", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
