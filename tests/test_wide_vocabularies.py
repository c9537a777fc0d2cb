"""Tests for pruning inactive features, since each training iteration sends one value per feature to the driver."""

from __future__ import annotations

import calendar
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression

from pledgecast.functions.text import Tokenizer
from pledgecast.models import training
from pledgecast.models.definition import ModelDefinition
from pledgecast.models.training import Trial, open_workbench
from pledgecast.schemas import KEY, LABEL, PREPARED_CAMPAIGNS, RAW_CAMPAIGNS
from pledgecast.sources.scratch import scratch_path
from tests.support import create_dataframe

SHORT_FIT_DEFINITION = ModelDefinition(Tokenizer(()), penalty=0.1, max_iterations=2)
# Three numeric features, one country and one currency.
N_OTHER_FEATURES = 5


@pytest.fixture
def widths(monkeypatch):
    """Record the feature vector size of each MLlib fit."""
    original_fit = LogisticRegression.fit
    feature_counts = []

    def fit_spy(estimator, df):
        model = original_fit(estimator, df)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    return feature_counts


def generate_unique_words(campaign_index, n_words):
    """Return space-separated synthetic words unique to the given campaign."""
    return " ".join(f"w{campaign_index}x{word_index}" for word_index in range(n_words))


def create_campaigns_with_unique_words(spark, n_campaigns, n_words):
    """Create campaigns with unique words. Every third one also contains 'lamp' and is more likely to succeed."""
    rows = [
        {
            KEY: f"p{n}",
            "text": "lamp " * (n % 3 == 0) + generate_unique_words(n, n_words),
            "goal": n % 5 - 1,
            LABEL: label,
        }
        for n in range(n_campaigns)
        for label in [int((n % 3 == 0) != (n % 7 == 0))]
    ]
    return create_dataframe(spark, rows, PREPARED_CAMPAIGNS)


def test_pruning_inactive_features_preserves_models_and_cleans_up_scratch_files(
    spark, monkeypatch, widths
):
    settings = [
        {},
        {"standardise": False},
        {"feature_groups": ["numbers"]},
        {"feature_groups": []},
    ]
    trials = [
        Trial(replace(SHORT_FIT_DEFINITION, max_iterations=5, **overrides), "goal < 2")
        for overrides in settings
    ]
    with open_workbench(
        create_campaigns_with_unique_words(spark, 60, 2),
        [*trials, Trial(SHORT_FIT_DEFINITION)],
        ["goal"],
    ) as workbench:
        unpruned_models = workbench.fit_all(trials)
        monkeypatch.setattr(training, "MAX_IDLE_SLOTS", 0)
        pruned_models = workbench.fit_all(trials)
    assert sorted(widths[len(trials) :]) == [
        3,
        73 + N_OTHER_FEATURES,
        73 + N_OTHER_FEATURES,
        widths[0],
    ]
    for actual, expected in zip(pruned_models, unpruned_models):
        assert actual.weights == pytest.approx(expected.weights, abs=1e-9)
        assert (actual.intercept, actual.objective) == pytest.approx(
            (expected.intercept, expected.objective), abs=1e-9
        )
    assert not list(
        Path(scratch_path(spark, "probe").removeprefix("file:")).parent.glob(
            "vectors-*"
        )
    )


@pytest.mark.parametrize(
    "settings", [{}, {"fit_intercept": False}, {"standardise": False}]
)
def test_l1_screening_excludes_rare_terms_from_fit_but_keeps_them_in_model(
    spark, monkeypatch, widths, settings
):
    """Without standardisation, low document frequency does not bound a term's gradient, so no terms are pruned."""
    trial = Trial(
        replace(
            SHORT_FIT_DEFINITION.converged(0.12, mix=0.5), tolerance=1e-12, **settings
        )
    )
    with open_workbench(
        create_campaigns_with_unique_words(spark, 1500, 1), [trial]
    ) as workbench:
        expected = workbench.fit(trial)
        monkeypatch.setattr(training, "MAX_IDLE_SLOTS", 0)
        actual = workbench.fit(trial)
    assert widths == [
        1501 + N_OTHER_FEATURES,
        (1 if trial.definition.standardise else 1501) + N_OTHER_FEATURES,
    ]
    assert actual.n_features == expected.n_features and expected.weights.any()
    assert actual.weights == pytest.approx(expected.weights, abs=1e-6)
    assert actual.objective == pytest.approx(expected.objective, abs=1e-10)
