"""Tests that vector tables and exported models work with MLlib alone."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pledgecast.models import mllib
from pledgecast.plans import features, models
from pledgecast.schemas import KEY, LABEL
from pledgecast.sources.tables import load
from tests import brute_force
from tests.support import assert_matches_sql, collect_records


def test_exported_models_match_original_scores(spark, data_dir):
    scored_df = models.model_export(spark, data_dir)
    saved_scores_df = scored_df.selectExpr(
        KEY, "saved_margin AS margin", "saved_prediction AS prediction"
    )
    assert_matches_sql(
        saved_scores_df,
        f"SELECT {KEY}, margin, prediction FROM ({models.MODEL_LOAD_SCORE_SQL})",
        data_dir,
    )
    for row in collect_records(scored_df):
        assert row["probability"] == pytest.approx(
            row["direct_probability"], abs=1e-9, rel=0
        )
        assert row["prediction"] == (row["probability"] > 0.3)


def test_exported_model_exceeds_minimum_auc_on_test_set(spark, medium_dir):
    _, test_rows = brute_force.split(
        collect_records(models.model_export(spark, medium_dir))
    )
    assert (
        brute_force.auc(
            [row["probability"] for row in test_rows], brute_force.labels(test_rows)
        )
        > 0.62
    )


def test_export_overwrites_only_previous_exports(spark, odd_dir, tmp_path):
    model = models.saved_model(spark, odd_dir)
    for threshold in (0.3, 1.0):
        definition = replace(model.definition, threshold=threshold)
        mllib.export_model(replace(model, definition=definition), tmp_path / "export")
    scored_df = PipelineModel.load(str(tmp_path / "export")).transform(
        load(spark, odd_dir, "prepared_campaigns")
    )
    assert scored_df.filter("prediction = 1").count() == 0 and list(
        tmp_path.glob("_replaced/*/export/stages")
    )

    with pytest.raises(FileExistsError):
        mllib.export_model(model, tmp_path)
    with pytest.raises(ValueError, match="hashed"):
        mllib.to_pipeline(replace(model, hash_slots=8))
