"""Check regressions on numeric features against MLlib's generalised linear model and a dense NumPy reference."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pledgecast.models import small_models
from pledgecast.operators.cleaning import fill_numbers
from pledgecast.operators.joins import BROADCAST_LIMIT_SETTING
from pledgecast.operators.splitting import labelled
from pledgecast.plans import evaluation, models
from pledgecast.schemas import (
    DOUBLE,
    INT,
    LABEL,
    NUMERIC_FEATURES,
    STRING,
    build_schema,
)
from pledgecast.sources.tables import load, create_small_dataframe
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_records,
    collect_records,
    collect_sorted_rows,
)

POINTS_SCHEMA = build_schema(x=INT, final_status=INT)


def test_weights_and_std_errors_match_mllib(spark, data_dir):
    df = fill_numbers(labelled(load(spark, data_dir, "prepared_campaigns")))
    vectors_df = VectorAssembler(
        inputCols=list(NUMERIC_FEATURES), outputCol="features"
    ).transform(df)
    glm = GeneralizedLinearRegression(family="binomial", labelCol=LABEL, tol=1e-12).fit(
        vectors_df
    )
    names = [*NUMERIC_FEATURES, "intercept"]

    actual = {
        row.feature: row for row in models.fit_numeric_model(spark, data_dir).collect()
    }
    assert [actual[name].weight for name in names] == pytest.approx(
        [*glm.coefficients, glm.intercept], rel=1e-8
    )
    assert [actual[name].std_error for name in names] == pytest.approx(
        glm.summary.coefficientStandardErrors
    )


def test_per_country_fits_match_reference_optimum(spark, data_dir):
    train_rows, test_rows, _ = brute_force.load(data_dir)
    rows_by_country = defaultdict(list)
    for row in train_rows + test_rows:
        rows_by_country["unknown" if row["country"] is None else row["country"]].append(
            row
        )

    fits = {
        row[0]: row[1:]
        for row in collect_sorted_rows(models.fit_per_country(spark, data_dir))
    }
    assert set(fits) == {
        country
        for country, rows in rows_by_country.items()
        if len(set(brute_force.labels(rows))) == 2
    }
    for country, actual in fits.items():
        x = brute_force.build_feature_matrix(
            rows_by_country[country], set(), dict.fromkeys(NUMERIC_FEATURES, 1.0)
        )
        optimum = brute_force.fit_elastic_net(
            x, brute_force.labels(rows_by_country[country]), 0.1
        )
        assert actual == pytest.approx(
            (len(x), optimum.intercept, *optimum.weights), rel=1e-7, abs=1e-14
        )


def test_per_group_fits_match_with_and_without_broadcast(spark, configure):
    df = spark.range(3000).selectExpr(
        "id % 7 AS market", "id % 11 AS x", f"int(pmod(hash(id), 15) < x) AS {LABEL}"
    )

    def fit_slopes():
        return collect_sorted_rows(
            small_models.fit_per_group(df, "market", ["x"]).selectExpr(
                "market", "weights[1]"
            )
        )

    broadcast_slopes = fit_slopes()
    configure(BROADCAST_LIMIT_SETTING, -1)
    assert len(broadcast_slopes) == 7
    assert_same_rows(fit_slopes(), broadcast_slopes)


def test_fits_many_groups_without_collecting_to_driver(spark, monkeypatch):
    """Every group has a success rate of 1/3 at x = 0 and 2/3 at x = 1."""
    exprs = [
        "id DIV 6 AS g",
        "id % 6 DIV 3 AS x",
        "5 AS constant",
        f"int(id % 3 <= x) AS {LABEL}",
    ]
    df = spark.range(6 * 120_000).selectExpr(*exprs)
    with monkeypatch.context() as patch:
        for collect_method in ("collect", "toArrow", "toPandas"):
            patch.setattr(type(df), collect_method, None)
        fits_df = small_models.fit_per_group(df, "g", ["x", "constant"])
    actual_df = fits_df.groupBy(
        *(F.round(col("weights")[i], 9) for i in range(3))
    ).count()
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [(round(-math.log(2), 9), round(math.log(4), 9), 0.0, 120_000)],
    )


def test_collinear_features_return_null_weights(spark):
    df = create_small_dataframe(
        spark, [(0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (3, 1), (3, 0)], POINTS_SCHEMA
    )
    actual_df = small_models.fit_with_std_errors(
        df.selectExpr("*", "3 * x + 1 AS y"), ["x", "y"]
    )
    assert collect_sorted_rows(actual_df) == [
        ("intercept", None, None),
        ("x", None, None),
        ("y", None, None),
    ]


def test_backtracks_when_first_step_overshoots(spark):
    df = create_small_dataframe(
        spark, [(0, 0)] * 2000 + [(0, 1)] + [(1, 0), (1, 1)] * 2, POINTS_SCHEMA
    )
    actual = dict(
        small_models.fit_with_std_errors(df, ["x"])
        .select("feature", "weight")
        .collect()
    )
    assert actual == pytest.approx({"intercept": -math.log(2000), "x": math.log(2000)})


@pytest.mark.parametrize(
    "points", [[(0, 0), (1, 0), (2, 1), (3, 1)], [(0, 0), (1, 0), (1, 1), (2, 1)]]
)
def test_separable_labels_return_null_weights_unless_regularised(spark, points):
    df = create_small_dataframe(spark, points, POINTS_SCHEMA)
    assert collect_sorted_rows(small_models.fit_with_std_errors(df, ["x"])) == [
        ("intercept", None, None),
        ("x", None, None),
    ]
    assert (
        0
        < small_models.fit_per_group(df.selectExpr("*", "0 AS g"), "g", ["x"], 0.1)
        .first()
        .weights[1]
        < 5
    )


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_raises_convergence_error_after_max_iterations(spark, penalty):
    df = create_small_dataframe(
        spark, [(0, 0)] * 20 + [(0, 1), (1, 0), (1, 1)], POINTS_SCHEMA
    ).selectExpr("*", "0 AS g")
    with pytest.raises(
        small_models.ConvergenceError, match="1 fits did not converge in 2 iterations"
    ):
        small_models.fit_per_group(df, "g", ["x"], penalty, max_iterations=2)


def test_recalibration_matches_reference_optimum_for_each_model(spark, medium_dir):
    score_log = [
        row for row in read_records(medium_dir, "score_log") if row[LABEL] in (0, 1)
    ]
    fits = collect_records(evaluation.recalibration_fit(spark, medium_dir))
    assert {"base", "tuned"} <= {row["model_name"] for row in fits}
    for fit in fits:
        model_rows = [
            row
            for row in score_log
            if row["model_name"] == fit["model_name"]
            and 0 < (row["probability"] or 0) < 1
        ]
        log_odds = np.array(
            [
                [math.log(row["probability"] / (1 - row["probability"]))]
                for row in model_rows
            ]
        )
        optimum = brute_force.fit_elastic_net(
            log_odds, brute_force.labels(model_rows), penalty=0.0
        )
        expected = (len(model_rows), optimum.intercept, *optimum.weights)
        assert (fit["n_rows"], fit["intercept"], fit["slope"]) == pytest.approx(
            expected
        )


def test_recalibration_halves_log_odds_of_overconfident_model(spark):
    scores = (
        [(0.9, 1)] * 3 + [(0.9, 0), (0.1, 1)] + [(0.1, 0)] * 3 + [(0.0, 1), (1.0, 0)]
    )
    rows = [("bold", *score) for score in scores] + [("one label", 0.5, 1)]
    scored_df = create_small_dataframe(
        spark, rows, build_schema(model=STRING, probability=DOUBLE, final_status=INT)
    )
    (fit,) = small_models.fit_recalibration(scored_df, "model").collect()
    assert (fit.n_rows, fit.intercept, fit.slope) == pytest.approx((8, 0, 0.5))
