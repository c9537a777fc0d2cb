"""Tests for near-duplicate groups and connected components, checked against an all-pairs comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, concat, expr

from pledgecast.llm import near_duplicates, queries
from pledgecast.llm.components import connected_components
from pledgecast.llm.minhash import TensoredBanding
from pledgecast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from pledgecast.operators.joins import LookupTable
from tests.llm import corpus
from tests.llm.corpus import documents, random_text
from tests.support import sort_rows, collect_sorted_rows


def make_overlapping_texts():
    """Generate mutated and exact copies, texts sharing a passage, and pairs at and below the similarity threshold."""
    rng = random.Random(5)
    variants = [random_text("ancestor", 80).split()]
    for i in range(120):
        variant = list(rng.choice(variants))
        for _ in range(rng.choice([1, 1, 2, 3, 4])):
            variant[rng.randrange(80)] = f"new{i}"
        variants.append(variant)
    shared_prefix_texts = [
        f"{random_text('passage', 70)} {random_text(i, rng.randint(4, 30))}"
        for i in range(60)
    ]
    borderline_texts = [
        random_text(seed, n_words)
        for seed, prefix_len in (("at", 34), ("below", 33))
        for n_words in (44, prefix_len)
    ]
    texts = [
        *map(" ".join, variants),
        *shared_prefix_texts,
        *borderline_texts,
        *[random_text("copied", 30)] * 90,
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def expected_rows(rows, min_percent=75, width=5):
    groups = corpus.near_duplicate_groups(rows, min_percent, width)
    return sort_rows(
        (n, len(corpus.build_shingles(text, width)), groups[n], groups[n] == n)
        for n, text in rows
    )


@pytest.mark.parametrize(
    "banding",
    [
        TensoredBanding(),
        TensoredBanding(first_partners=0),
        TensoredBanding(shingle_words=3, min_percent=90, first_partners=1),
    ],
)
def test_groups_match_all_pairs_comparison(spark, banding):
    rows = make_overlapping_texts()
    result_df = find_near_duplicates(documents(spark, rows), banding)
    assert collect_sorted_rows(result_df) == expected_rows(
        rows, banding.min_percent, banding.shingle_words
    )


def test_groups_are_unchanged_on_large_table_code_paths(spark, as_if_large):
    rows = make_overlapping_texts()
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows))
    ) == expected_rows(rows)


def test_query_matches_sql(spark, medium_dir):
    result_df = queries.near_duplicates(spark, medium_dir)
    corpus.assert_matches_corpus_sql(result_df, queries.NEAR_DUPLICATES_SQL, medium_dir)


LONG_TEXT = random_text("long", 150_000)
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \t\n"), (4, "")],
    *[(5, "Two Words"), (6, "two\n\nWORDS "), (7, "words two"), (8, "É"), (9, "é")],
    *[
        (10, LONG_TEXT),
        (11, f"{LONG_TEXT} and more"),
        (12, f"{LONG_TEXT[: len(LONG_TEXT) // 2]} {random_text('other end', 70_000)}"),
    ],
    *[(13, "said twice"), (13, "said twice"), (14, "one text"), (14, "another text")],
    *[(None, "two words"), (None, "all alone")],
]


def test_handles_edge_case_rows(spark):
    result_df = find_near_duplicates(
        corpus.with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    components = [1, 2, 3, 4, 5, 5, 7, 8, 9, 10, 10, 12, 13, 13, 14, 14, 5, None]
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, len(corpus.build_shingles(text)), component, doc_id == component)
        for (doc_id, text), component in zip(EDGE_CASE_ROWS, components)
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = corpus.with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (*row, "my row")
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in (5, 10, 13, 16)
    ]
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "text", "row")
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_shared_passage_and_large_component_produce_no_candidate_pairs(spark):
    """All sets share 80 shingles. Half form one component, and the rest each have 20 unique shingles."""
    unique_shingles = expr(
        "sequence(1000 + id * 20, 1000 + id * 20 + if(id < 1000, 9, 19))"
    )
    shingle_sets_df = spark.range(2000).select(
        col("id").alias("node"),
        expr("if(id < 1000, 0, id) AS component"),
        expr("if(id < 1000, 1000, 1) AS weight"),
        concat(expr("sequence(1L, 80L)"), unique_shingles).alias("shingles"),
    )
    assert near_duplicates._find_cross_component_pairs(shingle_sets_df, 75).count() == 0


def test_component_lookup_is_not_repeated_per_shared_bucket(spark, monkeypatch):
    """Two groups of 50 nodes each collide in 200 buckets. Only node 49 is not yet connected to its group."""
    buckets_df = spark.range(100 * 200).selectExpr(
        "id DIV 50 AS bucket",
        "id % 100 AS node",
        "id % 100 DIV 50 * 50 AS pivot",
        "50 AS size",
    )
    components_df = (
        spark.range(100)
        .filter("id != 49")
        .selectExpr("id AS node", "id DIV 50 * 50 AS component")
    )
    original_join, join_results = LookupTable.join, []

    def join_spy(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(LookupTable, "join", join_spy)
    unresolved = near_duplicates._find_unresolved_nodes(
        buckets_df, LookupTable.stored(components_df, "node")
    )
    assert collect_sorted_rows(
        unresolved.table.select("node", "component", "weight")
    ) == sort_rows([*((node, 0, 49) for node in range(49)), (49, 49, 1)])
    assert max(df.count() for df in join_results) <= 100


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
        (5, 5),
    ]
    result_df = connected_components(
        corpus.table(spark, edges, "one long, other long"), links_per_task=100
    )
    nodes = {node for edge in edges for node in edge}
    assert collect_sorted_rows(result_df) == sort_rows(
        corpus.find_connected_components(nodes, edges).items()
    )
