"""Tests for hyperparameter tuning and model studies against independent fits and a dense NumPy reference."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pledgecast.plans import models, sql
from pledgecast.schemas import KEY, LABEL
from tests import brute_force
from tests.support import connect_duckdb, collect_records


def get_single_best_row(report):
    (best,) = [row for row in report if row["is_best"]]
    return best


def test_grid_search_selects_fewest_errors_and_breaks_ties_by_penalty_and_mix(
    spark, medium_dir
):
    train_rows, validation_rows = brute_force.split(
        brute_force.load(medium_dir)[0], seed=43
    )
    report = collect_records(models.grid_search(spark, medium_dir))
    assert [(row["penalty"], row["mix"]) for row in report] == [
        (p, m) for p in (0, 0.01) for m in (0, 0.5, 1)
    ]
    assert {(row["n_fit"], row["n_validation"]) for row in report} == {
        (len(train_rows), len(validation_rows))
    }
    assert len({row["n_errors"] for row in report[:3]}) == 1
    assert get_single_best_row(report) == min(
        report, key=lambda row: (row["n_errors"], row["penalty"], row["mix"])
    )
    assert get_single_best_row(report)["rmse"] < 0.57


def test_tune_min_df_counts_terms_in_training_split_only(spark, medium_dir):
    train_validation_rows, _, stop_words = brute_force.load(medium_dir)
    train_rows, _ = brute_force.split(train_validation_rows, seed=43)
    report = collect_records(models.tune_min_df(spark, medium_dir))
    assert [row["min_df"] for row in report] == [50, 70, 90, 95]
    for row in report:
        scales = brute_force.fit_feature_scales(train_rows, stop_words, row["min_df"])
        assert row["n_terms"] == sum(name.startswith("term:") for name in scales)
    assert get_single_best_row(report) == min(
        report, key=lambda row: (row["rmse"], row["min_df"])
    )
    assert get_single_best_row(report)["rmse"] < 0.57


def test_tune_supplied_grid_selects_by_auc_and_reports_test_auc_for_best_model_only(
    spark, medium_dir
):
    report = collect_records(models.tune_supplied_grid(spark, medium_dir))
    assert [(row["min_df"], row["mix"]) for row in report] == [
        (n, m) for n in (50, 70, 90, 95) for m in (0, 0.5, 1)
    ]
    assert (
        get_single_best_row(report) == max(report, key=lambda row: row["auc"])
        and get_single_best_row(report)["test_auc"] > 0.72
    )
    assert all(
        row["auc"] > 0.72
        and 0 < row["rmse"] < 1
        and row["is_best"] == bool(row["test_auc"])
        for row in report
    )


def test_saved_model_reproduces_tuned_model_margins(spark, odd_dir):
    _, test_rows, stop_words = brute_force.load(odd_dir)
    saved_model = {
        row["feature"]: row
        for row in collect_records(models.model_save(spark, odd_dir))
    }
    weights = {
        name: row["weight"] * (1 if row["idf"] is None else row["idf"])
        for name, row in saved_model.items()
    }
    expected = (
        brute_force.build_feature_matrix(test_rows, stop_words, weights).sum(axis=1)
        + weights["intercept"]
    )
    margins = dict(
        models.train_validation_split(spark, odd_dir).select(KEY, "margin").collect()
    )
    assert margins == pytest.approx(
        {row[KEY]: margin for row, margin in zip(test_rows, expected)}
    )


def test_cross_validation_flags_highest_mean_auc_as_best(spark, medium_dir):
    fold_sizes = Counter(
        brute_force.bucket(row, seed=43, buckets=5)
        for row in brute_force.load(medium_dir)[0]
    )
    report = collect_records(models.cross_validate(spark, medium_dir))
    assert [(row["mix"], row["fold"]) for row in report] == [
        (mix, fold) for mix in (0, 0.5, 1) for fold in range(5)
    ]
    best_mean_auc = max(row["mean_auc"] for row in report)
    for row in report:
        assert row["n_validation"] == fold_sizes[row["fold"]]
        assert row["mean_auc"] == pytest.approx(
            np.mean([r["auc"] for r in report if r["mix"] == row["mix"]])
        )
        assert row["is_best"] == (row["mean_auc"] == best_mean_auc)
    assert best_mean_auc > 0.72


def assert_study_row(row, train_rows, test_rows, stop_words, scales):
    objective, auc = brute_force.evaluate_ridge(
        train_rows, test_rows, stop_words, scales
    )
    assert row["objective"] == pytest.approx(objective, rel=1e-8)
    assert row["auc"] == pytest.approx(auc, abs=0.003)


def test_elastic_net_path_converges_to_optimum_for_each_penalty(spark, data_dir):
    train_rows, _, stop_words = brute_force.load(data_dir)
    x = brute_force.build_feature_matrix(
        train_rows, stop_words, brute_force.fit_feature_scales(train_rows, stop_words)
    )
    y = brute_force.labels(train_rows)
    report = collect_records(models.elastic_net_path(spark, data_dir))
    assert [row["penalty"] for row in report] == [0.1, 0.03, 0.01]
    for row in report:
        optimum = brute_force.fit_elastic_net(x, y, row["penalty"], mix=0.5)
        assert row["n_features"] == x.shape[1]
        assert row["n_nonzero"] == pytest.approx(
            np.count_nonzero(optimum.weights), abs=2
        )
        assert row["objective"] == pytest.approx(optimum.objective, rel=1e-8)
        assert row["log_loss"] == pytest.approx(
            brute_force.log_loss(optimum.margins(x), y), abs=1e-5
        )


def test_ablation_excludes_one_feature_group_at_a_time(spark, data_dir):
    train_rows, test_rows, stop_words = brute_force.load(data_dir)
    scales = brute_force.fit_feature_scales(train_rows, stop_words)
    prefixes = {
        "nothing": (),
        "text": ("term:",),
        "numbers": brute_force.NUMERIC_FEATURES,
        "categories": brute_force.CATEGORICAL_FEATURES,
    }
    report = collect_records(models.feature_group_ablation(spark, data_dir))
    assert [row["left_out"] for row in report] == list(prefixes)
    for row in report:
        remaining = {
            name: scale
            for name, scale in scales.items()
            if not name.startswith(prefixes[row["left_out"]])
        }
        assert row["n_features"] == len(remaining)
        assert_study_row(row, train_rows, test_rows, stop_words, remaining)


def test_learning_curve_fits_features_on_each_training_subset(spark, data_dir):
    train_rows, test_rows, stop_words = brute_force.load(data_dir)
    report = collect_records(models.learning_curve(spark, data_dir))
    assert [row["train_percent"] for row in report] == [10, 20, 40, 80]
    for row in report:
        train_subset = [
            r for r in train_rows if brute_force.bucket(r) < row["train_percent"]
        ]
        scales = brute_force.fit_feature_scales(train_subset, stop_words)
        assert (row["n_train"], row["n_features"]) == (len(train_subset), len(scales))
        assert_study_row(row, train_subset, test_rows, stop_words, scales)


def test_backtest_trains_only_on_campaigns_ended_before_test_year(spark, data_dir):
    _, _, stop_words = brute_force.load(data_dir)
    query = f"""
        FROM (SELECT year({sql.as_time("launched_at")}) AS launched, year({sql.as_time("deadline")}) AS ended,
                     {sql.CLEANED_COLUMNS} FROM raw_campaigns)
        WHERE final_status IN (0, 1) AND launched + ended IS NOT NULL"""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        rows = [dict(zip(result.columns, values)) for values in result.fetchall()]
    years = {row["launched"] for row in rows}
    history = {
        year: [row for row in rows if row["launched"] < year and row["ended"] < year]
        for year in years
    }

    report = collect_records(models.backtest_by_year(spark, data_dir))
    assert report and [row["launch_year"] for row in report] == sorted(
        y for y in history if len(history[y]) >= 100
    )
    for row in report:
        train_rows = history[row["launch_year"]]
        test_rows = [r for r in rows if r["launched"] == row["launch_year"]]
        assert (row["n_train"], row["n_test"]) == (len(train_rows), len(test_rows))
        assert_study_row(
            row,
            train_rows,
            test_rows,
            stop_words,
            brute_force.fit_feature_scales(train_rows, stop_words),
        )
