"""Tests for streaming jobs with out-of-order input, interruptions and restarts."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pledgecast.models.definition import ModelDefinition
from pledgecast.models.scoring import margins
from pledgecast.plans import models
from pledgecast.schemas import KEY, LABEL
from pledgecast.sources.scratch import get_checkpoint_dir
from pledgecast.sources.tables import TABLES, load
from pledgecast.streaming.learning import OnlineModel
from tests import brute_force
from tests.support import create_dataframe, collect_records

N_FILES = 4
SECOND_BATCH = "version=0000000001"


def test_online_model_size_stays_bounded_as_new_terms_arrive(spark, tmp_path):
    job = OnlineModel(spark, tmp_path, ModelDefinition(vocabulary_size=50))
    sizes = []
    for batch_id in range(3):
        rows = [
            {"text": f"word{batch_id}x{n}", "country": f"{batch_id}x{n}", LABEL: n % 2}
            for n in range(600)
        ]
        job.process(
            create_dataframe(spark, rows, TABLES["prepared_campaigns"]), batch_id
        )
        sizes.append(job.result().count())
    # Besides terms and countries, the model has one currency, three numeric features and the intercept.
    assert sizes == [50 + 50 + 5] * 3


def test_online_model_learns_from_small_batches(spark, medium_dir, tmp_path):
    job = OnlineModel(spark, tmp_path, models.load_base_definition(spark, medium_dir))
    train_df, test_df = models.split_campaigns(spark, medium_dir)
    for batch_id in range(20):
        job.process(train_df.filter(f"pmod(hash({KEY}), 20) = {batch_id}"), batch_id)
    scored = collect_records(job.model().score(test_df, [KEY, LABEL]))
    assert (
        brute_force.auc(
            [row["probability"] for row in scored], brute_force.labels(scored)
        )
        > 0.72
    )


def test_online_model_is_stable_after_single_class_batch(spark, odd_dir, tmp_path):
    job = OnlineModel(spark, tmp_path, ModelDefinition())
    train_df, test_df = models.split_campaigns(spark, odd_dir)
    job.process(train_df, 0)
    model_before = job.model()
    job.process(train_df.filter(col(KEY) == train_df.first()[KEY]), 1)
    job.process(train_df.limit(0), 2)
    assert job.n_learned == train_df.count() + 1
    for row in margins(
        test_df, [KEY], {"before": model_before, "after": job.model()}
    ).collect():
        assert row.after == pytest.approx(row.before, abs=0.05)
