"""Tests for sketch and bootstrap estimates against exact results."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pledgecast.functions.draws import uniform, uniform_to_poisson
from pledgecast.operators import sketches
from pledgecast.plans import evaluation, features, outcomes, profiles, words
from tests import brute_force
from tests.support import read_records, collect_records, collect_sorted_rows


@pytest.fixture(scope="module", params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_labeled_scores(data_dir):
    rows = read_records(data_dir, "score_log")
    valid_rows = [
        row
        for row in rows
        if row["probability"] is not None and 0 <= row["probability"] <= 1
    ]
    return [row for row in valid_rows if row["final_status"] in (0, 1)]


def about(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_distinct_values_per_column(spark, data_dir):
    raw_rows = read_records(data_dir, "raw_campaigns")
    values_by_column = {
        name: [row[name] for row in raw_rows if row[name] is not None]
        for name in raw_rows[0]
    }
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(profiles.approx_column_distinct(spark, data_dir))
    }
    assert actual == {
        name: (len(values), about(len(set(values))))
        for name, values in values_by_column.items()
    }


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    df = spark.range(3).selectExpr("'' AS blank", "string(null) AS void")
    assert collect_sorted_rows(sketches.estimate_distinct_counts(df)) == [
        ("blank", 3, 1),
        ("void", 0, 0),
    ]


def test_vocabulary_sizes(spark, data_dir):
    _, _, stop_words = brute_force.load(data_dir)
    campaign_counts = Counter()
    term_counts = defaultdict(Counter)
    for row in read_records(data_dir, "prepared_campaigns"):
        terms = {
            name: n
            for name, n in brute_force.raw_feature_values(row, stop_words).items()
            if name.startswith("term:")
        }
        for group in (
            (True, "all"),
            (False, "unknown" if row["country"] is None else row["country"]),
        ):
            campaign_counts[group] += 1
            term_counts[group].update(terms)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(features.approx_vocabulary_size(spark, data_dir))
    }
    assert actual == {
        group: (n, term_counts[group].total(), about(len(term_counts[group])))
        for group, n in campaign_counts.items()
    }


def test_frequent_words(spark, data_dir):
    exact_counts = Counter(
        word
        for row in read_records(data_dir, "story_lines")
        for word in row["value"].lower().split(" ")
    )
    total = exact_counts.total()
    actual = collect_records(words.approx_frequent_words(spark, data_dir))
    assert {row["word"] for row in actual} >= {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    }
    for row in actual:
        assert row["n_total"] == total and exact_counts[row["word"]] >= 0.0005 * total
        assert abs(row["n_uses"] - exact_counts[row["word"]]) <= 0.00025 * total


def assert_rank_is_close(sorted_values, percentile, estimate):
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    target_rank = len(sorted_values) * percentile / 100
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_quantiles_per_outcome(spark, data_dir):
    train_rows, test_rows, _ = brute_force.load(data_dir)
    actual = collect_sorted_rows(outcomes.approx_quantiles(spark, data_dir))
    assert len(actual) == 30
    for name, label, percentile, n_values, estimate in actual:
        values = sorted(
            r[name]
            for r in train_rows + test_rows
            if r["final_status"] == label and r[name] not in (None, -1)
        )
        assert n_values == len(values)
        assert_rank_is_close(values, percentile, estimate)


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    values_df = spark.range(3_000_000, numPartitions=300)
    for percentile, _, estimate in collect_sorted_rows(
        sketches.estimate_quantiles(values_df, [], "id", [1, 25, 50, 75, 99])
    ):
        assert_rank_is_close(range(3_000_000), percentile, estimate)


def test_auc_per_year(spark, data_dir):
    groups = defaultdict(list)
    for row in read_labeled_scores(data_dir):
        groups[row["model_name"], row["scored_at"].year].append(row)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(evaluation.approx_auc(spark, data_dir))
    }
    assert set(actual) == set(groups)
    for group, rows in groups.items():
        y = brute_force.labels(rows)
        exact_auc = brute_force.auc([row["probability"] for row in rows], y)
        assert actual[group] == (
            y.sum(),
            len(y) - y.sum(),
            pytest.approx(exact_auc, abs=0.002),
        )


def test_auc_with_scores_concentrated_near_zero_and_one(spark):
    scored_df = spark.range(500_000, numPartitions=20).selectExpr(
        "CASE id % 3 WHEN 0 THEN id * 1e-200 WHEN 1 THEN 1 - (500000 - id) * 1e-15 ELSE 1D END AS probability",
        "int(pmod(hash(id), 700000) < id + id % 3 * 100000) AS final_status",
    )
    exact_auc = brute_force.auc(
        *(column.to_numpy() for column in scored_df.toArrow().columns)
    )
    assert sketches.auc(scored_df, []).first().auc == pytest.approx(
        exact_auc, abs=0.002
    )


@pytest.mark.parametrize("mean", [1, 4, 101, 400])
def test_poisson_draws_match_reference_distribution(spark, mean):
    sums_df = (
        spark.range(50_000 * mean)
        .groupBy(expr(f"id DIV {mean}"))
        .agg(F.sum(uniform_to_poisson(uniform(col("id")))))
    )
    draws = np.sort(sums_df.toArrow()[1].to_numpy())
    expected = np.sort(np.random.default_rng(0).poisson(mean, 500_000))
    points = mean + math.sqrt(mean) * np.linspace(-3, 3, 25)
    empirical_cdfs = [
        np.searchsorted(sample, points, "right") / len(sample)
        for sample in (draws, expected)
    ]
    assert empirical_cdfs[0] == pytest.approx(empirical_cdfs[1], abs=0.01)


def test_bootstrap_interval_approximates_standard_resampling(spark, data_dir):
    counts_by_model = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    for row in read_labeled_scores(data_dir):
        counts_by_model[row["model_name"]][row["project_id"]] += (
            1,
            (row["probability"] > 0.3) != row["final_status"],
        )

    actual = collect_records(evaluation.error_rate_bootstrap(spark, data_dir))
    assert sorted(row["model_name"] for row in actual) == sorted(counts_by_model)
    rng = np.random.default_rng(0)
    for row in actual:
        row_counts, error_counts = np.array(
            list(counts_by_model[row["model_name"]].values())
        ).T
        assert (row["n_rows"], row["n_campaigns"]) == (
            row_counts.sum(),
            len(row_counts),
        )
        assert row["error_rate"] == pytest.approx(error_counts.sum() / row_counts.sum())
        assert 0 <= row["lower_bound"] <= row["upper_bound"] <= 1
        if len(row_counts) >= 200:
            resamples = (
                rng.integers(len(row_counts), size=len(row_counts)) for _ in range(2000)
            )
            low, high = np.quantile(
                [error_counts[idx].sum() / row_counts[idx].sum() for idx in resamples],
                [0.025, 0.975],
            )
            assert (row["lower_bound"], row["upper_bound"]) == pytest.approx(
                (low, high), abs=(high - low) / 4
            )
