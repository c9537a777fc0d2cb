"""Tests for mix targets, Sainte-Laguë quotas and block selection, checked against sequential allocation."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from pledgecast.llm import queries
from pledgecast.llm.mixing import MixConfig, plan_mix, allocate_sainte_lague
from tests.llm import corpus
from tests.llm.corpus import documents, random_text, split_words
from tests.support import (
    get_physical_plan,
    read_records,
    collect_records,
    collect_sorted_rows,
)


def capped_targets(sizes, weights, total, max_epochs=3):
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            s: (total - sum(capped.values())) * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def assert_follows_default_recipe(report, rows, block_tokens):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = capped_targets(
        sizes,
        {source: 1 + n % 3 for n, source in enumerate(sorted_sources)},
        sizes.total(),
    )
    assert Counter((row["doc_id"], row["size"]) for row in report) == Counter(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    for row in report:
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    assert sampled_tokens == pytest.approx(targets, abs=2 * block_tokens)


def make_skewed_rows():
    rng = random.Random(2)
    sources = (
        ["huge"] * 200 + ["b"] * 60 + ["Z", "é", "🎸", "ｚ", "", None] * 5 + ["tiny"]
    )
    return [
        (n, random_text(n, rng.randint(1, 120)), source)
        for n, source in enumerate(sources)
    ]


def test_query_meets_targets_within_tolerance_without_python_udfs(spark, medium_dir):
    report_df = queries.source_mix(spark, medium_dir)
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_records(medium_dir, "documents")
    ]
    assert_follows_default_recipe(collect_records(report_df), rows, block_tokens=20)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(report_df)
    )


def test_quotas_match_sequential_allocation(spark, as_if_large):
    sources = [(0, 53_000.0, 10**6), (1, 24_000.0, 10**6), (2, 24_000.0, 10**6)]
    sources += [(3, 90_000.0, 50), (4, 1.0, 9), (5, 0.0, 9)]
    allocated, expected = Counter(), defaultdict(list)
    for step in range(10_000):
        source = min(
            (-votes / (2 * allocated[n] + 1), n)
            for n, votes, capacity in sources
            if allocated[n] < capacity
        )[1]
        expected[step // 7, source].append(allocated[source])
        allocated[source] += 1
    quotas_df = allocate_sainte_lague(
        corpus.table(spark, sources, "source_no int, votes double, capacity long"),
        10_000,
        7,
    )
    assert set(collect_sorted_rows(quotas_df)) == {
        (*key, blocks[0], len(blocks)) for key, blocks in expected.items()
    }


def test_shards_match_quotas_and_seed_only_affects_document_selection(spark):
    rows = make_skewed_rows()
    config = MixConfig(block_tokens=16, blocks_per_shard=100)
    mix = plan_mix(documents(spark, rows), config)
    report = collect_records(mix.report())
    assert_follows_default_recipe(report, rows, block_tokens=16)
    assert (
        max(
            Counter(
                row["source"] for row in report if row["taken"] % row["size"]
            ).values()
        )
        == 1
    )
    shard_tokens_df = mix.spans.groupBy("shard", "source_no").sum("tokens")
    quota_tokens_df = mix.quotas.join(mix.sources, "source_no").selectExpr(
        "shard",
        "source_no",
        "least(blocks * 16, bigint(round(target)) - first_block * 16)",
    )
    assert collect_sorted_rows(shard_tokens_df) == collect_sorted_rows(quota_tokens_df)
    assert [
        math.ceil(tokens / 16) for *_, tokens in collect_sorted_rows(shard_tokens_df)
    ] == [blocks for *_, blocks in collect_sorted_rows(mix.quotas)]

    reseeded = plan_mix(
        documents(spark, rows), MixConfig(block_tokens=16, blocks_per_shard=100, seed=1)
    )
    assert collect_sorted_rows(reseeded.quotas) == collect_sorted_rows(
        mix.quotas
    ) and collect_sorted_rows(reseeded.report()) != collect_sorted_rows(mix.report())


def test_rare_sources_meet_targets_despite_skew(spark):
    rows = [(n, random_text(n, 1_000), "huge") for n in range(50)]
    rows += [
        (size, random_text(size, size), f"rare{size}") for size in (100, 200, 300, 500)
    ]
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, MixConfig(block_tokens=512))
    sampled_tokens = dict(mix.report().groupBy("source").sum("taken").collect())
    assert sampled_tokens == {
        "huge": 47_800,
        "rare100": 300,
        "rare200": 600,
        "rare300": 900,
        "rare500": 1_500,
    }
    rare_df = (
        mix.apply(docs_df).where("source != 'huge'").select("doc_id", "text", "source")
    )
    assert Counter(collect_sorted_rows(rare_df)) == dict.fromkeys(rows[50:], 3)


@pytest.mark.parametrize("block_tokens", [7, 512])
def test_meets_rounded_targets_regardless_of_block_size(spark, block_tokens):
    rows = [(n, random_text(n, 100), source) for n, source in enumerate("abcd")]
    config = MixConfig(
        {"a": 149.6, "b": 50.3, "c": 0.1}, budget=0.5, block_tokens=block_tokens
    )
    report_df = plan_mix(documents(spark, rows), config).report()
    assert dict(report_df.groupBy("source").sum("taken").collect()) == {
        "a": 150,
        "b": 50,
        "c": 1,
        "d": 0,
    }


def test_mix_is_deterministic_regardless_of_partitioning(spark, request):
    docs_df = documents(spark, make_skewed_rows())
    baseline = collect_sorted_rows(plan_mix(docs_df).report())
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(plan_mix(docs_df.repartition(5)).report()) == baseline


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, random_text(n, 10), source)
        for n, source in enumerate(["a", "b", None] * 10)
    ]
    report_df = plan_mix(
        documents(spark, rows),
        MixConfig({"a": 0.75, None: 0.25, "absent": 9}, budget=0.4),
    ).report()
    assert dict(report_df.groupBy("source").sum("taken").collect()) == {
        "a": 90,
        "b": 0,
        None: 30,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "blank"),
        (3, random_text("long", 100_000).replace("a ", "a\n\t"), "a"),
    ]
    rows += [
        (4, "said twice", "c"),
        (4, "said twice", "c"),
        (4, "said twice", None),
        (None, " no\xa0id here ", "c"),
    ]
    docs_df = corpus.with_clashing_columns(documents(spark, rows))
    mix = plan_mix(docs_df, MixConfig(block_tokens=2))
    report = collect_records(mix.report())
    assert_follows_default_recipe(report, rows, block_tokens=2)

    mixed_df = mix.apply(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    mixed_rows = collect_records(mixed_df.select("doc_id", "text", "source", "n_chars"))
    copy_counts = Counter((row["doc_id"], row["source"]) for row in mixed_rows)
    assert copy_counts == {(3, "a"): 1, (4, "c"): 6, (4, None): 3, (None, "c"): 3}
    assert sum(len(split_words(row["text"])) for row in mixed_rows) == sum(
        row["taken"] for row in report
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed_rows)
    assert rows[2][1].startswith(
        next(row["text"] for row in mixed_rows if row["doc_id"] == 3)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(documents(spark, rows))
    assert collect_sorted_rows(mix.report()) == [
        (doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows
    ]
    assert mix.apply(documents(spark, rows)).count() == 0


@pytest.mark.parametrize(
    "settings",
    [{"weights": []}, {"weights": {"a": -1}}, {"block_tokens": 0}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
