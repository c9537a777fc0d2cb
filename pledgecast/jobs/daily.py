"""Load the cleaned feed into a table partitioned by arrival day."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pledgecast.operators.cleaning import clean_campaigns
from pledgecast.schemas import DATE, PREPARED_COLUMNS, PREPARED_MESSAGES, build_schema
from pledgecast.sources import storage
from pledgecast.sources.tables import read_parquet

log = logging.getLogger(__name__)

PARTITION_COLUMN = "received_day"
DAYS_PER_WRITE = 31
_TABLE_SCHEMA = build_schema(*PREPARED_MESSAGES, received_day=DATE)
# Each partition has an empty marker file whose name records the feed's row count and max id for that day.
_LOAD_MARKER_PREFIX = "_loaded-"


class DailyTable:
    """A plain Parquet table of cleaned messages whose daily partitions can be added, reloaded or backfilled.

    Duplicates of a message share its arrival time, so each partition can be loaded independently.
    Partitions are written to a staging directory and then moved into place. Replaced data is archived
    under `_replaced`, which readers skip.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def load(
        self,
        feed: DataFrame,
        first_day: date | None = None,
        last_day: date | None = None,
        resume: bool = False,
        days_per_write: int = DAYS_PER_WRITE,
    ) -> list[date]:
        """Overwrite the partitions from `first_day` to `last_day`, inclusive, and return the days overwritten.

        Omitted bounds default to the feed's first or last day. An existing partition in the range is cleared
        if the feed has no rows for it. With `resume`, a day is skipped if its row count and max id in the feed
        are unchanged since it was loaded. An interruption loses at most one write batch.
        """
        daily_stats = (
            _filter_by_received_day(feed, first_day, last_day)
            .groupBy(PARTITION_COLUMN)
            .agg(count("*"), F.max("feed_id"))
            .collect()
        )
        incoming = {
            day: f"{_LOAD_MARKER_PREFIX}{n_rows}-rows-to-id-{max_id}"
            for day, n_rows, max_id in daily_stats
        }
        first_day, last_day = first_day or min(
            incoming, default=date.max
        ), last_day or max(incoming, default=date.min)
        existing = {
            day: marker
            for day, marker in self._receipts().items()
            if first_day <= day <= last_day
        }
        days = sorted(
            day
            for day in incoming | existing
            if not resume or incoming.get(day) != existing.get(day)
        )
        for start in range(0, len(days), days_per_write):
            self._write(feed, days[start : start + days_per_write], incoming)
        return days

    def complete_days(self) -> set[date]:
        """Return the days whose partitions are fully loaded."""
        return set(self._receipts())

    def read(self) -> DataFrame:
        """Read the stored messages. Filtering on `received_day` prunes partitions."""
        paths = [self.path] if self._receipts() else []
        return read_parquet(self.spark, _TABLE_SCHEMA, *paths).select(
            "feed_id", PARTITION_COLUMN, *PREPARED_COLUMNS
        )

    def _receipts(self) -> dict[date, str]:
        markers = storage.find_in_subfolders(
            self.spark, self.path, f"{PARTITION_COLUMN}=", f"{_LOAD_MARKER_PREFIX}*"
        )
        return {
            date.fromisoformat(folder.removeprefix(f"{PARTITION_COLUMN}=")): marker
            for folder, marker in markers
        }

    def _write(
        self, feed: DataFrame, days: Sequence[date], markers: Mapping[date, str]
    ) -> None:
        messages = _filter_by_received_day(feed, days[0], days[-1]).filter(
            col(PARTITION_COLUMN).isin(*days)
        )
        with storage.draft_in(self.spark, self.path) as staging_dir:
            (
                clean_campaigns(messages)
                .select(*_TABLE_SCHEMA.names)
                .dropDuplicates(["feed_id"])
                # Rebalance to write few files for small partitions and split large ones across tasks.
                .hint("rebalance", PARTITION_COLUMN)
                .write.parquet(staging_dir, partitionBy=PARTITION_COLUMN)
            )
            for day in days:
                staged, target = (
                    storage.child(root, f"{PARTITION_COLUMN}={day}")
                    for root in (staging_dir, self.path)
                )
                if day in markers:
                    storage.create_small_file(
                        self.spark, storage.child(staged, markers[day]), ""
                    )
                storage.archive_existing_output(self.spark, target)
                if day in markers:
                    storage.rename(self.spark, staged, target)
        log.info("loaded %d days from %s to %s", len(days), days[0], days[-1])


def _filter_by_received_day(
    feed: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter to a date range and add `received_day`. Filtering on `received_at` enables Parquet predicate pushdown."""
    if first_day:
        feed = feed.filter(f"received_at >= TIMESTAMP_NTZ '{first_day.isoformat()}'")
    if last_day:
        feed = feed.filter(
            f"received_at < TIMESTAMP_NTZ '{last_day.isoformat()}' + INTERVAL 1 DAY"
        )
    return feed.withColumn(PARTITION_COLUMN, col("received_at").cast("date"))
