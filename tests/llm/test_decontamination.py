"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from pledgecast.llm import queries
from pledgecast.llm.decontamination import (
    ContaminationRule,
    WindowBloomFilter,
    drop_contaminated,
    find_contamination,
)
from pledgecast.llm.templates import Slot, Templates
from tests.llm import corpus
from tests.llm.corpus import documents, random_text
from tests.support import sort_rows, read_records, collect_records, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the mill with {b} and then {m} {unit} back. Later {c} rests while {d} walks "
    "{k} {unit} more with {her} dog. In all, how far did {e} walk?"
)


def make_question(**overrides):
    values = {
        "a": "Alice",
        "b": "Bob",
        "n": 12,
        "m": 3.5,
        "unit": "miles",
        "her": "her",
    } | overrides
    repeated_slots = {
        "c": values["a"],
        "d": values["b"],
        "e": values["a"],
        "k": values["n"],
    }
    return QUESTION_TEMPLATE.format_map(repeated_slots | values)


MULTIWORD_QUESTION = make_question(
    a="Mary Ann Evans", b="Jean-Luc", n="twenty-five", m="two hundred", unit="km"
)
PASSAGE = random_text("passage", 60)
BENCHMARK = [
    (1, make_question()),
    (2, PASSAGE),
    (3, "Which river flows through the capital?"),
    (4, "Yes, it does."),
]
# Each case is (text, expected item ID, whether the match is re-parameterised with different slot values).
CASES = [
    (make_question(), 1, False),
    (make_question().upper().replace(" ", " | "), 1, False),
    (make_question().lower(), 1, False),
    (make_question().title(), 1, False),
    (
        make_question(a="Émile", b="Zoe", n="1,200", m="seven", unit="km", her="his"),
        1,
        True,
    ),
    (make_question(a="Bob", b="Alice"), 1, True),
    (MULTIWORD_QUESTION, 1, True),
    (
        make_question(
            a="John Smith", b="Jane Smith", n="3/4", m="2 million", unit="km"
        ),
        1,
        True,
    ),
    (
        make_question(
            a="Mary Ann", b="Tom", c="Ann Mary", n="twenty one", m=2, unit="km"
        ),
        None,
        False,
    ),
    (
        make_question(a="Ann", b="Tom", n="twenty one", k="twenty two", unit="km"),
        None,
        False,
    ),
    (
        make_question(
            a="Ann", b="Tom", c="Eve", d="Max", e="Kim", n=1, m=2, k=3, unit="km"
        ),
        None,
        False,
    ),
    (make_question(a="Ann", b="Ann", unit="km"), None, False),
    (make_question(a="Ann", b="Tom", n=5, k=6, unit="km"), None, False),
    (make_question(a=7, b=8, n="Ann", m="Tom"), None, False),
    (" ".join(PASSAGE.split()[20:33]), 2, False),
    (" ".join(PASSAGE.split()[20:32]), None, False),
    (PASSAGE.replace(PASSAGE.split()[30], "three other words"), 2, False),
    ("which river flows through the capital", 3, False),
    ("Which river flows through the valley? Yes, it does.", None, False),
    (" ".join(map(str, range(100))), None, False),
]


def assert_contamination_cases(spark):
    docs_df = documents(
        spark,
        [
            (n, f"{random_text(n, 30)} {text}\n{random_text(-n, 30)}")
            for n, (text, *_) in enumerate(CASES)
        ],
    )
    result_df = find_contamination(
        docs_df, corpus.table(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    expected = [
        (n, item_id is not None, item_id, reparameterised)
        for n, (_, item_id, reparameterised) in enumerate(CASES)
    ]
    assert collect_sorted_rows(
        result_df.select("doc_id", "contaminated", "item_id", "reparameterised")
    ) == sort_rows(expected)


def test_reparameterised_items_match_only_with_consistent_slot_values(spark):
    assert_contamination_cases(spark)


def test_results_are_unchanged_with_shuffle_joins_and_saturated_bloom_filter(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(WindowBloomFilter, "MAX_CELL_BITS", 1)
    assert_contamination_cases(spark)


def test_max_conflicts_allows_inconsistent_slot_values(spark):
    docs_df = documents(
        spark, [(1, make_question(a="Ann", b="Tom", n=5, k=6, unit="km"))]
    )
    actual = find_contamination(
        docs_df,
        corpus.table(spark, BENCHMARK, ITEMS_SCHEMA),
        ContaminationRule(max_conflicts=1),
    ).first()
    assert (actual.contaminated, actual.coverage) == (True, 1.0)


def test_assigns_slot_types_to_words():
    slots = Templates.of(
        pa.array(["Maria paid 1,200.50 Euros, and she got two. NASA I 3rd"])
    ).slots
    assert [
        Slot(slot).name[:3] for slot in slots
    ] == "NAM LIT NUM UNI LIT PRO LIT NUM LIT LIT NUM".split()


@pytest.mark.parametrize(
    ("item", "text"),
    [(make_question(), MULTIWORD_QUESTION), (MULTIWORD_QUESTION, make_question())],
)
def test_reports_full_coverage_when_slot_values_differ_in_length(spark, item, text):
    result_df = find_contamination(
        documents(spark, [(1, f"Question {text}")]),
        corpus.table(spark, [(1, item)], ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(result_df.select("coverage", "reparameterised")) == [
        (1.0, True)
    ]


def test_slot_values_end_at_punctuation_and_text_boundaries():
    texts = [
        "Then Mary Ann saw Tom, Eve and Max",
        "Kim\nLee had twenty-five, six",
        "",
        "7 degrees Celsius",
    ]
    _, template = Templates.of(pa.array(texts)).readings()
    lengths = [
        part.tolist()
        for part in np.split(np.diff(template.bounds), template.offsets[1:-1])
    ]
    assert lengths == [[1, 2, 1, 1, 1, 1, 1], [1, 1, 1, 2, 1], [], [1, 2]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    windows_df = spark.range(5000).selectExpr("xxhash64(id) AS window")
    bloom_filter = WindowBloomFilter.of(windows_df, 5000)
    assert (
        len(bloom_filter.passing(windows_df.toArrow()[0].to_numpy().view(np.uint64)))
        == 5000
    )
    assert (
        len(
            bloom_filter.passing(
                np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
            )
        )
        < 100
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalise(row["text"]) for row in read_records(medium_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalise(row["text"])
        for row in read_records(medium_dir, "documents")
    }
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = collect_records(queries.benchmark_leaks(spark, medium_dir))
    assert (
        any(expected.values())
        and {row["doc_id"]: row["n_items"] for row in actual} == expected
    )


def test_handles_edge_case_rows(spark):
    halves = [" ".join(PASSAGE.split()[:7]), " ".join(PASSAGE.split()[7:14])]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, halves[0]),
        (4, halves[1]),
        (7, "harmless"),
        (None, "harmless"),
        (2, ""),
    ]
    contaminated_rows = [
        (5, f"{random_text('long', 200_000)} {PASSAGE}"),
        (6, PASSAGE),
        (6, PASSAGE),
    ]
    contaminated_rows += [(7, f"{PASSAGE} " * 50), (None, PASSAGE)]
    docs_df = corpus.with_clashing_columns(
        documents(spark, clean_rows + contaminated_rows)
    )
    items = [
        (9, PASSAGE),
        (9, PASSAGE),
        (8, PASSAGE),
        (1, None),
        (2, ""),
        (None, random_text("unseen", 20)),
    ]
    benchmark_df = corpus.with_clashing_columns(
        corpus.table(spark, items, ITEMS_SCHEMA)
    )

    expected = [(doc_id, False, 0, None, 0, 0.0, False) for doc_id, _ in clean_rows]
    expected += [
        (doc_id, True, 2, 8, 60, 1.0, False) for doc_id, _ in contaminated_rows
    ]
    assert collect_sorted_rows(find_contamination(docs_df, benchmark_df)) == sort_rows(
        expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        clean_df.select("doc_id", "text")
    ) == sort_rows(clean_rows)


@pytest.mark.parametrize(("texts", "items"), [([], BENCHMARK), ([(1, PASSAGE)], [])])
def test_empty_tables(spark, texts, items):
    result_df = find_contamination(
        documents(spark, texts), corpus.table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result_df.select("contaminated")) == [(False,)] * len(
        texts
    )
