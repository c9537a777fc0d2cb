"""Check reports against hand-computed values on small datasets."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from pledgecast.functions.text import Tokenizer
from pledgecast.models.definition import ModelDefinition
from pledgecast.models.scoring import Model
from pledgecast.operators import cleaning, evaluation, monitoring, terms
from pledgecast.schemas import (
    LABEL,
    MODEL_WEIGHTS,
    PREPARED_CAMPAIGNS,
    RAW_CAMPAIGNS,
    SCORE_LOG,
)
from pledgecast.sources.tables import create_small_dataframe
from tests.odd_rows import make_raw_campaign
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_records,
    collect_sorted_rows,
)


@pytest.fixture
def five_scores(spark):
    rows = [(0.95, 1), (0.9, 0), (0.4, 1), (0.4, 0), (0.1, 0)]
    return create_dataframe(
        spark,
        [{"probability": score, LABEL: label} for score, label in rows],
        SCORE_LOG,
    )


def test_lift(five_scores):
    """Each row spans two deciles, the tied scores both fall in decile 5, and the base success rate is 2/5."""
    expected = [(1, 0.95, 1, 1, 0.5, 2.5), (3, 0.9, 1, 0, 0.5, 0.0)]
    expected += [(5, 0.4, 2, 1, 1.0, 1.25), (9, 0.1, 1, 0, 1.0, 0.0)]
    assert_same_rows(collect_sorted_rows(evaluation.lift(five_scores, [])), expected)


def test_threshold_sweep(five_scores):
    """A score equal to the threshold predicts failure, so 90% is the lowest threshold with a single error."""
    sweep_df = evaluation.threshold_sweep(five_scores, []).filter(
        "is_best OR threshold_percent IN (9, 10, 40, 95)"
    )
    confusion_rows = [
        (9, 2, 3, 0, 0),
        (10, 2, 2, 0, 1),
        (40, 1, 1, 1, 2),
        (90, 1, 0, 1, 3),
        (95, 0, 0, 2, 3),
    ]
    error_counts = [3, 2, 2, 1, 2]
    assert_same_rows(
        collect_sorted_rows(sweep_df),
        [
            (*row, math.sqrt(n_errors / 5), n_errors == 1)
            for row, n_errors in zip(confusion_rows, error_counts)
        ],
    )


def test_calibration(five_scores):
    expected = [
        (1, 1, 0, 0.1, 0.0, 0.01),
        (4, 2, 1, 0.4, 0.5, 0.26),
        (9, 2, 1, 0.925, 0.5, 0.40625),
    ]
    assert_same_rows(
        collect_sorted_rows(evaluation.calibration(five_scores, [])), expected
    )


def test_score_drift(spark):
    """With add-one smoothing, bin counts are 11, 1 and 8 x 1 of 20 per month, and 11, 11 and 8 x 1 of 30 overall."""
    scores = [(datetime(2024, 1, 31, 23), 0.05), (datetime(2024, 2, 1), 0.95)] * 10 + [
        (datetime(2024, 3, 1), 1.5)
    ]
    log_df = create_dataframe(
        spark,
        [{"model_name": "m", "scored_at": ts, "probability": p} for ts, p in scores],
        SCORE_LOG,
    )
    psi = (
        11 / 60 * math.log(3 / 2)
        + 19 / 60 * math.log(22 / 3)
        + 8 / 60 * math.log(3 / 2)
    )
    expected = [("m", "2024-01", 10, 0.05, psi), ("m", "2024-02", 10, 0.95, psi)]
    assert_same_rows(
        collect_sorted_rows(monitoring.compute_score_drift(log_df)), expected
    )


@pytest.fixture
def four_campaigns(spark):
    rows = [
        ("red red lamp the", 10, 1),
        ("red lamp the", 0, 1),
        ("lamp the", 30, 0),
        ("rare the", None, 0),
    ]
    return create_dataframe(
        spark,
        [dict(zip(("text", "goal", LABEL), row)) for row in rows],
        PREPARED_CAMPAIGNS,
    )


def test_term_success_rates(four_campaigns):
    """Chi-square is n (ad - bc)^2 divided by the product of the marginal totals: 4 x 16 / 16 and 4 x 4 / 12."""
    actual_df = terms.term_success_rates(four_campaigns, Tokenizer(("the",)))
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [("red", 2, 2, 1.0, 4.0), ("lamp", 3, 2, 2 / 3, 4 / 3)],
    )


def test_feature_influence(spark, four_campaigns):
    """'red' contributes 2 x 3 x 0.5 and 3 x 0.5; the goals 10, 30 and -1 contribute -1, -3 and 0.1."""
    weights = [
        ("intercept", 9.0, None),
        ("term:red", 0.5, 3.0),
        ("goal", -0.1, None),
        ("term:unused", 7.0, 1.0),
    ]
    actual_df = Model(
        create_small_dataframe(spark, weights, MODEL_WEIGHTS), ModelDefinition()
    ).influence(four_campaigns)
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [("term:red", 2, 2.25, 4.5), ("goal", 3, -1.3, 4.1)],
    )


def test_realigns_row_with_two_commas_in_description(spark):
    valid_row = make_raw_campaign(description="small, light, bright")
    fields = ",".join(valid_row.values()).split(",")
    actual = collect_records(
        cleaning.realign_shifted(
            create_dataframe(
                spark, [valid_row, dict(zip(valid_row, fields))], RAW_CAMPAIGNS
            )
        )
    )
    assert actual == [
        valid_row | {"shift_by": 0},
        valid_row | {"backers_count": None, LABEL: None, "shift_by": 2},
    ]
