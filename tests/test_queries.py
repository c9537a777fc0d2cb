"""Check each built-in query against its reference SQL and verify its physical plan."""

from __future__ import annotations

import re

import pytest

from pledgecast.operators import ordering, terms
from pledgecast.operators.joins import BROADCAST_LIMIT_SETTING
from pledgecast.plans import discover_queries, get_query_sql
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan

QUERIES = discover_queries()
WITH_SQL = sorted(name for name, query in QUERIES.items() if get_query_sql(query))

# Reports that list every column, candidate or coefficient even when there is no data.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_distinct": 14,
    "approx_vocabulary_size": 1,
    "cast_failure_report": 7,
    "column_profile": 14,
    "cross_validate": 15,
    "describe_numeric": 3,
    "elastic_net_path": 3,
    "feature_group_ablation": 4,
    "fit_numeric_model": 4,
    "grid_search": 6,
    "leakage_screen": 6,
    "learning_curve": 4,
    "logistic_fit": 4,
    "model_save": 4,
    "retrain_and_promote": 2,
    "table_shape": 1,
    "tune_min_df": 4,
    "tune_supplied_grid": 12,
}

# Queries that use a lookup join, or range-partitioned ranking or cumulative sums.
SIZE_DEPENDENT_QUERIES = [
    "assemble_features",
    "evaluate_auc",
    "explain_scores",
    "goal_quantiles",
    "leakage_screen",
    "metrics_by_country",
    "model_load_score",
    "one_hot",
    "roc_curve",
    "story_top_terms",
    "story_words_by_outcome",
    "tf_idf",
    "vocabulary_coverage",
    "vocabulary_fit",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_result_matches_sql_and_plan_avoids_slow_operators(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, get_query_sql(QUERIES[name]), data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(result)
    )


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-table code paths and disable AQE partition coalescing."""
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(ordering, "ROWS_FOR_ONE_TASK", 0)
    monkeypatch.setattr(terms, "MAX_COMMON_TERMS", 15)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_result_matches_sql_on_large_table_code_paths(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), get_query_sql(QUERIES[name]), odd_dir
    )


@pytest.mark.parametrize(
    "name", ["metrics_by_country", "model_load_score", "roc_curve", "vocabulary_fit"]
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, odd_dir, as_if_large, name
):
    """Recomputed map outputs must be consistent with the remaining ones, as after an executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_shuffle_ids = get_shuffle_ids()
    result = QUERIES[name](spark, odd_dir)
    expected = result.collect()
    query_shuffle_ids = get_shuffle_ids() - existing_shuffle_ids
    assert query_shuffle_ids
    for shuffle_id in query_shuffle_ids:
        if tracker.getNumAvailableOutputs(shuffle_id):
            tracker.unregisterMapOutput(
                shuffle_id, 0, spark_env.blockManager().shuffleServerId()
            )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("name", ["cast_failure_report", "column_profile"])
def test_result_matches_sql_without_ansi_mode(spark, odd_dir, configure, name):
    configure("spark.sql.ansi.enabled", False)
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), get_query_sql(QUERIES[name]), odd_dir
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_expected_row_count(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("campaign_durations", 0),
        ("realign_shifted_rows", 0),
        ("tokenize_text", 0),
        ("term_counts_fixed", 0),
        ("tf_idf", 0),
        ("assemble_features", 0),
        ("one_hot", 0),
        ("preview_rows", 0),
        ("word_count", 1),
        ("success_by_country", 1),
        ("explain_scores", 1),
    ],
)
def test_final_plan_has_expected_shuffle_count(spark, small_dir, name, shuffles):
    assert (
        len(
            re.findall(
                r"\bExchange ", get_physical_plan(QUERIES[name](spark, small_dir))
            )
        )
        == shuffles
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    by_country_plan = get_physical_plan(QUERIES["success_by_country"](spark, small_dir))
    assert (
        "ReadSchema: struct<country:string,currency:string,final_status:string>"
        in by_country_plan
    )
    filters = re.search(
        r"PushedFilters: \[(.*?)\]",
        get_physical_plan(QUERIES["evaluate_auc"](spark, small_dir)),
    )[1]
    assert (
        "LessThanOrEqual(final_status,1)" in filters
        and "LessThanOrEqual(probability,1.0)" in filters
    )


@pytest.mark.parametrize("name", ["value_counts", "story_top_terms", "explain_scores"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](spark, small_dir)),
    )
