"""Tests for jobs that persist state on disk: reruns, interruptions and restarts."""

from __future__ import annotations
from dataclasses import replace
from datetime import date, datetime

import pytest
from pledgecast.jobs.daily import DailyTable
from pledgecast.plans import models
from pledgecast.schemas import CAMPAIGN_FEED, LABEL, PREPARED_CAMPAIGNS, SchemaError
from pledgecast.sources.tables import load
from tests.odd_rows import make_feed_message
from tests.support import connect_duckdb, create_dataframe, collect_sorted_rows


def test_resume_completes_partially_loaded_daily_partition(spark, tmp_path):
    arrival_times = [
        datetime(2024, 1, 1, 23),
        datetime(2024, 1, 2, 9),
        datetime(2024, 1, 2, 15),
    ]
    feed_df = create_dataframe(
        spark,
        [make_feed_message(n, None, ts) for n, ts in enumerate(arrival_times)],
        CAMPAIGN_FEED,
    )
    table = DailyTable(spark, tmp_path)
    table.load(feed_df.filter("feed_id < 2"))
    assert (
        table.load(feed_df, resume=True) == [date(2024, 1, 2)]
        and table.load(feed_df, resume=True) == []
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).select("feed_id")) == [
        (0,),
        (1,),
        (2,),
    ]
