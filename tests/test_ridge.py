"""Check that a high-dimensional ridge fit reaches MLlib's optimum without collecting gradients to the driver."""

from __future__ import annotations

import pickle
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, when

from pledgecast.functions.text import Tokenizer
from pledgecast.models import training
from pledgecast.models.definition import ModelDefinition
from pledgecast.models.training import Trial, open_workbench
from pledgecast.schemas import KEY
from tests.test_wide_vocabularies import create_campaigns_with_unique_words

RIDGE_DEFINITION = ModelDefinition(Tokenizer(())).converged(0.1)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"standardise": False, "fit_intercept": False},
        {"feature_groups": ["text"], "penalty": 0.01},
    ],
)
def test_distributed_fit_matches_mllib_and_cleans_up(
    spark, configure, monkeypatch, settings
):
    """The input includes null texts, duplicate rows and goals too large for single precision."""
    campaigns_df = create_campaigns_with_unique_words(spark, 60, 2).withColumns(
        {
            "text": when(col("goal") != 0, col("text")),
            "goal": expr("if(goal = 3, 20000001, goal * 5000000)"),
        }
    )
    campaigns_df = campaigns_df.union(
        campaigns_df.filter(col(KEY).endswith("1"))
    ).repartition(3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    monkeypatch.setattr(training, "MIN_ROWS_PER_TASK", 20)
    monkeypatch.setattr(training, "MAX_IDLE_SLOTS", 0)
    monkeypatch.setattr("pledgecast.models.ridge.MAX_SLOTS_PER_SLICE", 60)

    def list_checkpoints_and_cached_rdds():
        checkpoint_dir = Path(
            spark.sparkContext.getCheckpointDir().removeprefix("file:")
        )
        return {
            *checkpoint_dir.glob("rdd-*"),
            *spark.sparkContext._jsc.getPersistentRDDs(),
        }

    trial = Trial(replace(RIDGE_DEFINITION, tolerance=1e-12, **settings))
    with open_workbench(campaigns_df, [trial]) as workbench:
        expected = workbench.fit(trial)
        resources_before = list_checkpoints_and_cached_rdds()
        monkeypatch.setattr(training, "MAX_COLLECTED_SLOTS", 0)
        actual = workbench.fit(trial)
        assert (
            workbench._tasks(trial) > 1
            and list_checkpoints_and_cached_rdds() <= resources_before
        )
    assert actual.objective == pytest.approx(expected.objective, rel=1e-10)
    assert [*actual.weights, actual.intercept] == pytest.approx(
        [*expected.weights, expected.intercept], abs=1e-5
    )
    assert list(actual.weights == 0) == list(expected.weights == 0)
