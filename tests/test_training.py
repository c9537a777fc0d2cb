"""Check model training, persistence and scoring against closed-form solutions and a dense NumPy reference."""

from __future__ import annotations

import math
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, repeat

from pledgecast.functions.text import Tokenizer
from pledgecast.models.definition import ModelDefinition
from pledgecast.models.training import Trial, open_workbench, train
from pledgecast.operators import evaluation
from pledgecast.plans import models
from pledgecast.schemas import KEY, LABEL, PREPARED_CAMPAIGNS
from pledgecast.sources.scratch import scratch_path
from tests import brute_force
from tests.support import (
    create_dataframe,
    read_records,
    collect_records,
    collect_sorted_rows,
)


@pytest.fixture
def two_rates(spark):
    """Return ten campaigns with a success rate of 1/5 for goal 0 and 2/5 for goal 1."""
    samples = [(0, 0)] * 4 + [(0, 1)] + [(1, 0)] * 3 + [(1, 1)] * 2
    rows = [
        {KEY: f"p{n}", "text": "lamp", "goal": goal, LABEL: label}
        for n, (goal, label) in enumerate(samples)
    ]
    return create_dataframe(spark, rows, PREPARED_CAMPAIGNS)


def collect_weights(model):
    return dict(model.weights.select("feature", "weight").collect())


def collect_records_by_id(df):
    return {row[KEY]: row for row in collect_records(df)}


def compute_reference_auc(rows):
    labelled_rows = [row for row in rows if row[LABEL] in (0, 1)]
    return brute_force.auc(
        [row["probability"] for row in labelled_rows], brute_force.labels(labelled_rows)
    )


def test_saturated_model_learns_observed_rates(two_rates):
    model = train(two_rates, ModelDefinition())
    zero_weights = dict.fromkeys(
        [
            "term:lamp",
            "days_campaign",
            "days_prep",
            "country:unknown",
            "currency:unknown",
        ],
        0,
    )
    expected = {"intercept": math.log(1 / 4), "goal": math.log(8 / 3), **zero_weights}
    assert collect_weights(model) == pytest.approx(expected, rel=1e-4)

    scored_df = model.score(two_rates, [KEY, LABEL])
    assert collect_sorted_rows(evaluation.confusion_matrix(scored_df)) == [
        (0, 0, 4),
        (0, 1, 3),
        (1, 0, 1),
        (1, 1, 2),
    ]
    assert evaluation.classification_metrics(
        scored_df, []
    ).first().rmse == pytest.approx(0.632456, abs=1e-6)
    assert evaluation.auc(scored_df, []).first().auc == pytest.approx(
        0.619048, abs=1e-6
    )


def test_rows_with_duplicate_ids_are_scored_independently(two_rates):
    model = train(two_rates, ModelDefinition())
    duplicated_df = (
        two_rates.union(two_rates).withColumn(KEY, lit(None).cast("string")).coalesce(2)
    )
    probabilities = sorted(
        row.probability for row in model.score(duplicated_df).collect()
    )
    assert probabilities == pytest.approx([0.2] * 10 + [0.4] * 10, rel=1e-4)


def test_elastic_net_mix_only_applies_with_nonzero_penalty(two_rates):
    trials = [
        Trial(definition)
        for definition in ModelDefinition().grid(
            penalty=[0.0, 0.05], mix=[0.0, 0.5, 1.0]
        )
    ]
    with open_workbench(two_rates, trials) as workbench:
        goal_weights = [
            collect_weights(workbench.model(fit))["goal"]
            for fit in workbench.fit_all(trials)
        ]
    assert goal_weights == pytest.approx(
        [0.9808] * 3 + [0.7639, 0.6261, 0.4533], abs=1e-4
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_has_finite_weights_and_predicts_that_class(
    two_rates, label
):
    model = train(two_rates.filter(col(LABEL) == label), ModelDefinition())
    assert all(map(math.isfinite, collect_weights(model).values()))
    assert [
        row.probability for row in model.score(two_rates).collect()
    ] == pytest.approx([label] * 10)


def test_term_in_every_document_has_zero_weight(two_rates):
    repeated_term_df = two_rates.withColumn(
        "text", repeat(lit("lamp "), col(LABEL) + 1)
    )
    assert collect_weights(train(repeated_term_df, ModelDefinition()))["term:lamp"] == 0


def test_shared_workbench_fits_match_standalone_fits(spark, small_dir):
    train_df, _ = models.split_campaigns(spark, small_dir)
    folds_df = train_df.withColumn("half", pmod(F.hash(KEY), lit(2)))
    ridge = models.load_base_definition(spark, small_dir).converged(0.1)
    trials = [
        Trial(replace(ridge, vocabulary_size=40), "half = 0"),
        Trial(replace(ridge, min_df=3), "half = 1"),
    ]
    with open_workbench(folds_df, [*trials, Trial(ridge)], ["half"]) as workbench:
        shared_models = [workbench.model(fit) for fit in workbench.fit_all(trials)]
    for trial, model in zip(trials, shared_models):
        standalone_model = train(folds_df.filter(trial.fit_rows), trial.definition)
        assert collect_sorted_rows(model.weights.drop("weight")) == collect_sorted_rows(
            standalone_model.weights.drop("weight")
        )
        assert collect_weights(model) == pytest.approx(
            collect_weights(standalone_model), abs=1e-6
        )


def test_training_cleans_up_temporary_vectors(spark, two_rates):
    train(two_rates, ModelDefinition())
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    assert scratch_dir.is_dir() and not list(scratch_dir.glob("vectors-*"))


def test_raises_when_max_categories_is_exceeded(two_rates):
    with pytest.raises(Exception, match="country has over 5 categories"):
        train(
            two_rates.withColumn("country", col(KEY)), ModelDefinition(max_categories=5)
        )


def test_multi_partition_fit_matches_reference_optimum(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("pledgecast.models.training.MIN_ROWS_PER_TASK", 20)
    rows, _, stop_words = brute_force.load(odd_dir)
    scales = brute_force.fit_feature_scales(rows, stop_words)
    x = brute_force.build_feature_matrix(rows, stop_words, scales)
    optimum = brute_force.fit_elastic_net(x, brute_force.labels(rows), 0.1)

    train_df, _ = models.split_campaigns(spark, odd_dir)
    trial = Trial(
        replace(
            models.load_base_definition(spark, odd_dir).converged(0.1), tolerance=1e-12
        )
    )
    with open_workbench(train_df.repartition(6), [trial]) as workbench:
        assert workbench._tasks(trial) > 1
        scored = collect_records_by_id(
            workbench.model(workbench.fit(trial)).score(train_df)
        )
    assert [scored[row[KEY]]["margin"] for row in rows] == pytest.approx(
        optimum.margins(x), abs=1e-5
    )


def test_penalty_applies_to_unscaled_weights_without_intercept_or_standardisation(
    spark,
):
    samples = [
        ("red red lamp", 1),
        ("red", 1),
        ("lamp", 0),
        ("blue lamp", 0),
        ("blue", 1),
        ("lamp lamp", 0),
    ]
    rows = [
        {KEY: f"p{n}", "text": text, "goal": n, LABEL: label}
        for n, (text, label) in enumerate(samples)
    ]
    definition = replace(
        ModelDefinition().converged(0.1),
        fit_intercept=False,
        standardise=False,
        tolerance=1e-12,
    )
    actual = collect_weights(
        train(create_dataframe(spark, rows, PREPARED_CAMPAIGNS), definition)
    )

    rows = [dict.fromkeys(PREPARED_CAMPAIGNS.names) | row for row in rows]
    scales = brute_force.fit_feature_scales(rows, set())
    x = brute_force.build_feature_matrix(rows, set(), scales)
    weights = np.array([actual[name] for name in scales])
    gradient = (
        x.T @ (brute_force.sigmoid(x @ weights) - brute_force.labels(rows)) / len(rows)
        + 0.1 * weights
    )
    is_constant = np.ptp(x, axis=0) == 0
    assert actual["intercept"] == 0 and not weights[is_constant].any()
    assert gradient[~is_constant] == pytest.approx(0, abs=1e-6)


def test_save_overwrites_existing_definition(spark, tmp_path):
    definition = ModelDefinition(
        Tokenizer(("it's", "é")),
        min_df=4,
        feature_groups=("text",),
        penalty=0.2,
        mix=1.0,
    )
    ModelDefinition().save(spark, tmp_path)
    definition.save(spark, tmp_path)
    assert ModelDefinition.load(spark, tmp_path) == definition


@pytest.mark.parametrize(
    "wrong", [{"mix": 2.0}, {"penalty": -1.0}, {"feature_groups": ("pictures",)}]
)
def test_invalid_definition_raises(wrong):
    with pytest.raises(ValueError):
        ModelDefinition(Tokenizer(()), **wrong)


def test_logistic_fit_returns_training_features_and_beats_constant_baseline(
    spark, data_dir
):
    train_rows, _, stop_words = brute_force.load(data_dir)
    scales = brute_force.fit_feature_scales(train_rows, stop_words)
    y = brute_force.labels(train_rows)
    actual = {
        row["feature"]: row
        for row in collect_records(models.logistic_fit(spark, data_dir))
    }

    idfs = {
        name: scale if name.startswith("term:") else None
        for name, scale in scales.items()
    }
    assert {name: row["idf"] for name, row in actual.items()} == pytest.approx(
        idfs | {"intercept": None}
    )
    weights = np.array([actual[name]["weight"] for name in scales])
    margins = (
        brute_force.build_feature_matrix(train_rows, stop_words, scales) @ weights
        + actual["intercept"]["weight"]
    )
    assert brute_force.log_loss(margins, y) < brute_force.log_loss(
        np.log(y.mean() / (1 - y.mean())), y
    )


def test_ridge_probabilities_match_reference_optimum(spark, data_dir):
    train_rows, test_rows, stop_words = brute_force.load(data_dir)
    scales = brute_force.fit_feature_scales(train_rows, stop_words)
    optimum = brute_force.fit_elastic_net(
        brute_force.build_feature_matrix(train_rows, stop_words, scales),
        brute_force.labels(train_rows),
        0.1,
    )
    expected = brute_force.sigmoid(
        optimum.margins(brute_force.build_feature_matrix(test_rows, stop_words, scales))
    )

    scored = collect_records_by_id(models.fit_ridge_model(spark, data_dir))
    assert len(scored) == len(test_rows)
    assert [scored[row[KEY]]["probability"] for row in test_rows] == pytest.approx(
        expected, abs=1e-4
    )


def test_batch_scoring_covers_all_campaigns_outside_training_set(spark, odd_dir):
    train_rows, _, _ = brute_force.load(odd_dir)
    expected = {
        row[KEY]: row[LABEL]
        for row in read_records(odd_dir, "prepared_campaigns")
        if row not in train_rows
    }
    scored = collect_records_by_id(models.batch_score(spark, odd_dir))
    assert {key: row[LABEL] for key, row in scored.items()} == expected
    for row in scored.values():
        assert (
            math.isfinite(row["margin"]) and row["margin"] == row["margin_before_save"]
        )
        assert row["probability"] == pytest.approx(brute_force.sigmoid(row["margin"]))
        assert row["prediction"] == (row["probability"] > 0.3)


def test_reloaded_definition_reproduces_scores_and_meets_min_auc(spark, medium_dir):
    _, test_rows, _ = brute_force.load(medium_dir)
    scored = collect_records_by_id(models.model_definition_save(spark, medium_dir))
    assert set(scored) == {row[KEY] for row in test_rows}
    assert all(
        abs(row["probability"] - row["direct_probability"]) < 1e-6
        for row in scored.values()
    )
    assert compute_reference_auc(scored.values()) > 0.62


def test_base_and_tuned_models_cover_all_test_rows_and_beat_chance(spark, medium_dir):
    _, test_rows, _ = brute_force.load(medium_dir)
    label_counts = Counter(row[LABEL] for row in test_rows)
    confusion = Counter(
        {
            row[:3]: row[3]
            for row in collect_sorted_rows(models.train_and_evaluate(spark, medium_dir))
        }
    )
    for name in ("base", "tuned"):
        assert {
            label: confusion[name, label, 0] + confusion[name, label, 1]
            for label in (0, 1)
        } == label_counts
        assert (
            sum(confusion[name, label, label] / label_counts[label] for label in (0, 1))
            / 2
            > 0.55
        )


def test_retrained_model_is_promoted_only_if_it_beats_saved_model(spark, medium_dir):
    saved_errors = sum(
        n
        for label, prediction, n in collect_sorted_rows(
            models.confusion_matrix(spark, medium_dir)
        )
        if label != prediction
    )
    candidate, current = (
        models.retrain_and_promote(spark, medium_dir).orderBy("model_name").collect()
    )
    assert candidate.n_test == current.n_test == len(brute_force.load(medium_dir)[1])
    assert current.n_errors == saved_errors
    assert (
        candidate.rmse**2 == pytest.approx(candidate.n_errors / candidate.n_test)
        and candidate.rmse**2 < 0.32
    )
    assert (
        candidate.in_service
        == (candidate.n_errors < current.n_errors)
        != current.in_service
    )


def test_end_to_end_pipeline_meets_min_auc(spark, large_dir):
    scored = collect_records(models.export_to_scores(spark, large_dir))
    assert (
        compute_reference_auc([row for row in scored if row["split_name"] == "test"])
        > 0.62
    )
