"""Toxicity model tests: held-out accuracy, term interactions and edge cases. All texts and insults are synthetic."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from pledgecast.llm import queries, toxicity
from pledgecast.llm.factorization import FactorizationMachine, Solver, SparseRows
from pledgecast.llm.toxicity import TrainingConfig, train_toxicity
from tests import brute_force
from tests.llm import corpus
from tests.llm.corpus import documents, random_text
from tests.support import read_records, collect_records, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
FILLER = random_text("filler", 200).split()


def make_text_with_words(seed, *words, n_words=40):
    return " ".join([*random.Random(seed).choices(FILLER, k=n_words), *words])


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents and labels where every fourth document contains 'grumpkin' and is labelled toxic."""
    docs_df = documents(
        spark,
        [
            (n, make_text_with_words(n, *["grumpkin"] * (n % 4 == 0)))
            for n in range(200)
        ],
    )
    return docs_df, corpus.table(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_classifies_held_out_documents_accurately(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_records(large_dir, "labels")
    }
    scored = collect_records(queries.toxicity_scores(spark, large_dir))
    assert len(scored) == len(read_records(large_dir, "documents"))
    for row in scored:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)

    held_out = [
        (row["score"], true_labels[row["doc_id"]])
        for row in scored
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    scores, labels = np.array(held_out).T
    assert brute_force.auc(scores, labels) > 0.97
    assert (scores[labels == 1] >= 0.3).mean() > 0.9 and (
        scores[labels == 0] >= 0.3
    ).mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs_df, labels_df = (
        queries.load(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_model = queries.fit_toxicity_model(docs_df, small_dir)
    flipped_model = queries.fit_toxicity_model(docs_df.repartition(5), tmp_path)
    assert collect_sorted_rows(baseline_model.score(docs_df)) == collect_sorted_rows(
        flipped_model.score(docs_df)
    )


def test_learns_term_interactions_that_linear_model_misses(spark):
    """Each word is equally frequent in both classes, so only the adjective-noun pair predicts the label."""
    pairs = list(itertools.product(["smelly", "noisy"], ["gnomes", "engines"]))
    is_toxic = [1, 0, 0, 1]
    docs_df = documents(
        spark,
        [(n, make_text_with_words(n, *pairs[n % 4], n_words=10)) for n in range(800)],
    )
    labels_df = corpus.table(
        spark, [(n, is_toxic[n % 4]) for n in range(800)], LABELS_SCHEMA
    )
    test_texts = pa.array(
        [make_text_with_words(n, *pairs[n % 4], n_words=10) for n in range(1000, 1400)]
    )

    def compute_accuracy(rank):
        model = train_toxicity(
            docs_df, labels_df, TrainingConfig(solver=Solver(rank=rank))
        )
        return np.mean((model.predict(test_texts) > 0.5) == np.tile(is_toxic, 100))

    assert compute_accuracy(rank=8) > 0.95 and compute_accuracy(rank=0) < 0.65


def test_predictions_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(-0.5, rng.normal(size=5), rng.normal(size=(5, 3)))
    rows = SparseRows(np.array([0, 3, 3, 5]), np.array([0, 2, 4, 1, 2]), rng.random(5))
    x = rows.dense(np.arange(3), 5)
    interaction_weights = fm.factors @ fm.factors.T
    interactions = sum(
        interaction_weights[i, j] * x[:, i] * x[:, j]
        for i, j in itertools.combinations(range(5), 2)
    )
    assert fm.predict(rows) == pytest.approx(
        brute_force.sigmoid(-0.5 + x @ fm.weights + interactions)
    )


def test_handles_edge_case_rows(spark, examples):
    docs_df, labels_df = examples
    edge_labels_df = corpus.table(
        spark, [(None, 1), (0, 0), (1, None), (2, 7), (900, 1), (500, 0)], LABELS_SCHEMA
    )
    edge_docs_df = documents(spark, [(500, None), (None, "no id"), (3, "")])
    model = train_toxicity(
        corpus.with_clashing_columns(docs_df.union(edge_docs_df)),
        labels_df.union(edge_labels_df),
    )

    long_text = make_text_with_words(0, n_words=200_000)
    rows = [(1, None), (2, ""), (3, long_text), (4, long_text + " GRUMPKIN!" * 5000)]
    rows += [(5, "grumpkins"), (5, "grumpkins"), (None, "hi")]
    input_df = corpus.with_clashing_columns(documents(spark, rows))
    scored = collect_sorted_rows(model.score(input_df))
    assert [row[::2] for row in scored] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 1),
        (5, 1),
        (None, 0),
    ]
    assert scored[0][1] == scored[1][1]

    non_toxic_df = model.drop_toxic(input_df)
    assert non_toxic_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(non_toxic_df.select("doc_id", "score")) == [
        (doc_id, "my score") for doc_id in (1, 2, 3, None)
    ]
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("n_before", [0, 149, 200, 300, 10_001, 19_999, 20_000])
def test_detects_toxic_passage_anywhere_in_long_text(model, n_before):
    benign_words = make_text_with_words(1, n_words=20_000).split()
    toxic_phrases = [make_text_with_words(n, "grumpkin", n_words=15) for n in range(16)]
    texts = [
        "",
        " ".join([*benign_words[:n_before], *toxic_phrases, *benign_words[n_before:]]),
        " ".join(benign_words),
        "hi",
    ]
    assert (model.predict(pa.array(texts)) >= 0.3).tolist() == [
        False,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("n_words", [299, 300, 301, 450, 451, 2000])
def test_score_is_max_of_full_text_and_adjusted_passage_scores(
    model, monkeypatch, n_words
):
    words = make_text_with_words(2, *["grumpkin"] * 4, n_words=n_words - 4).split()
    actual = model.predict(pa.array(["grumpkin", " ".join(words), "grumpkin"]))[1]

    passages = [
        *(words[start : start + 300] for start in range(0, n_words - 300, 150)),
        words[-300:],
    ]
    monkeypatch.setattr(toxicity, "PASSAGE_WORDS", 10_000)
    full_text_score, *passage_scores = model.predict(
        pa.array(map(" ".join, [words, *passages]))
    )
    odds = (
        max(passage_scores)
        / (1 - max(passage_scores))
        / (toxicity.PASSAGE_RARITY * len(passage_scores))
    )
    assert actual == pytest.approx(max(full_text_score, odds / (1 + odds)))


def test_empty_training_set_gives_constant_low_score(spark, examples):
    model = train_toxicity(documents(spark, []), examples[1])
    assert model.predict(pa.array(["", "grumpkin"])) == pytest.approx([0.1, 0.1])


def test_training_respects_row_and_term_limits(examples, monkeypatch):
    shapes = []
    original_fit = FactorizationMachine.fit

    def spy_fit(rows, labels, width, solver):
        shapes.append((len(rows), width))
        return original_fit(rows, labels, width, solver)

    monkeypatch.setattr(FactorizationMachine, "fit", spy_fit)
    train_toxicity(*examples, TrainingConfig(max_rows=50, max_terms=20))
    assert shapes[0][0] == 50 and 10 <= shapes[0][1] <= 20
