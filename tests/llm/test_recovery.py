"""Tests that corpus queries return the same rows after losing shuffle outputs, as on executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from pledgecast.llm import queries
from tests.support import collect_sorted_rows


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister the first map output of each new shuffle once, and yield the set of affected shuffle IDs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_outputs() -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                # Spark may concurrently clean up a shuffle that is no longer needed.
                with suppress(Py4JJavaError, PySparkException):
                    if tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
                        affected_ids.add(shuffle_id)

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = threading.Event()
    drop_thread = threading.Thread(target=drop_outputs)
    drop_thread.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        drop_thread.join()


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.source_mix, queries.token_files]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    """These queries number or rank rows, so a nondeterministic retry would change their results."""
    expected = collect_sorted_rows(query(spark, small_dir))
    with losing_shuffle_outputs(spark) as affected_ids:
        actual = collect_sorted_rows(query(spark, small_dir))
    assert affected_ids and actual == expected
