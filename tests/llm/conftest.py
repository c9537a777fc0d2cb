"""Fixtures that exercise the large-table code paths on small test data."""

from __future__ import annotations

import pytest

from pledgecast.operators import ordering
from pledgecast.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Disable broadcast joins, single-task ranking and partition coalescing, and use small Arrow batches."""
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(ordering, "ROWS_FOR_ONE_TASK", 0)
