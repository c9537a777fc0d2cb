"""Save/load round-trip tests for models. The labelled texts and the insult in them are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from pledgecast.llm.neighbours import IndexSettings, PartitionIndex
from pledgecast.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm import corpus
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("n_labels", [0, 60])
def test_loaded_toxicity_model_returns_same_scores(spark, tmp_path, n_labels):
    docs_df = documents(
        spark,
        [(n, random_text(n % 7, 40) + " you grumpkin" * (n % 2)) for n in range(60)]
        + [(60, None)],
    )
    labels_df = corpus.table(
        spark, [(n, n % 2) for n in range(n_labels)], "doc_id long, toxic int"
    )
    model = train_toxicity(docs_df, labels_df)
    path = str(tmp_path / "toxicity.npz")
    model.save(spark, path)
    scores = collect_sorted_rows(ToxicityModel.load(spark, path).score(docs_df))
    assert (
        scores == collect_sorted_rows(model.score(docs_df))
        and sum(predicted for *_, predicted in scores) == n_labels // 2
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)


@pytest.mark.parametrize("n_vectors", [0, 200])
def test_loaded_index_returns_same_neighbours(spark, tmp_path, n_vectors):
    rows = list(
        enumerate(np.random.default_rng(0).normal(size=(n_vectors, 8)).tolist())
    )
    vectors_df = corpus.table(spark, rows, "vec_id long, embedding array<double>")
    index = PartitionIndex.build(vectors_df, IndexSettings(partitions=4, seed=5))
    path = str(tmp_path / "index")
    index.save(path)
    loaded_index = PartitionIndex.load(spark, path)
    actual = collect_sorted_rows(loaded_index.search(vectors_df, 3, probes=1))
    assert loaded_index.settings == index.settings
    assert len(actual) == 3 * n_vectors and actual == collect_sorted_rows(
        index.search(vectors_df, 3, probes=1)
    )
    with pytest.raises(FileExistsError):
        index.save(path)
