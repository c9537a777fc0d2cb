"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot
product of their vectors to its score. This captures interactions that a linear model cannot, such as
a rude word being toxic alongside the name of a group while either is harmless alone.

Long texts are scored both in full and per passage, so that length does not dilute abusive content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, sqrt, try_divide, xxhash64

from pledgecast.llm import batches as arrow
from pledgecast.llm.array_files import read_arrays, write_arrays
from pledgecast.llm.batches import Batches
from pledgecast.llm.factorization import FactorizationMachine, Solver, SparseRows
from pledgecast.llm.words import (
    SEPARATOR,
    Words,
    to_code_points,
    letters_and_digits,
    generate_odd_multipliers,
    mix64,
)
from pledgecast.operators.joins import LookupTable
from pledgecast.sources.scratch import materialize, short_lived_results

THRESHOLD = 0.3
STEM_LENGTH = 5
# A term that occurs once in a text of about this many words has a feature value of 1.
TYPICAL_WORDS = 300
# Added to every text's word count so that a single word is not overweighted in a very short text.
SMOOTHING_WORDS = 50
# Passages overlap by 50%, so any span of half this length is fully contained in one passage.
PASSAGE_WORDS = TYPICAL_WORDS
# Prior: partially toxic texts are assumed to be this many times rarer than fully toxic ones.
PASSAGE_RARITY = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and solver settings. At most `max_rows` x `max_terms` values are held in memory.

    Up to `max_rows` labelled documents are sampled by id hash. Half of the `max_terms` are the terms most
    associated with the label. The rest are the most frequent, which may matter only in interactions.
    """

    max_rows: int = 20_000
    max_terms: int = 2_048
    solver: Solver = Solver()


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary, with one term hash per feature."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model, which reproduces the original's scores exactly."""
        arrays = read_arrays(spark, path)
        return cls(
            arrays["terms"],
            FactorizationMachine(
                arrays["bias"][()], arrays["weights"], arrays["factors"]
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file, so that other corpora can be scored without labels or training."""
        machine = self.machine
        write_arrays(
            spark,
            path,
            terms=self.terms,
            bias=machine.bias,
            weights=machine.weights,
            factors=machine.factors,
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each full text and its passages.

        `texts` must not contain nulls. A passage's odds are divided by `PASSAGE_RARITY` and by the number
        of passages, since length alone would otherwise cause false positives.
        """
        scores = np.empty(len(texts))
        for row_slice in arrow.slice_bounds(texts):
            hashed = _HashedTerms.of(texts[row_slice])
            text_indices, starts = _split_passages(hashed.offsets)
            spans = np.append(hashed.offsets[:-1], starts), np.append(
                hashed.offsets[1:], starts + PASSAGE_WORDS
            )
            probs = self.machine.predict(hashed.features(self.terms, *spans))
            scores[row_slice], passage_probs = np.split(
                probs, [row_slice.stop - row_slice.start]
            )
            discounts = PASSAGE_RARITY * np.bincount(text_indices)[text_indices]
            np.maximum.at(
                scores[row_slice],
                text_indices,
                passage_probs / (passage_probs + (1 - passage_probs) * discounts),
            )
        return scores

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return `doc_id, score, predicted` for every row, using only its full text and no shuffle.

        A null or empty text scores the same as one with no known terms. A text longer than `PASSAGE_WORDS`
        gets its highest passage score if that exceeds its own. `predicted` is 1 when `score >= threshold`.
        Duplicate rows and null ids are scored normally. Empty input gives empty output.
        """
        scored = documents.select(
            col("doc_id").cast("long"), self._score_of(documents).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter out the rows that `score` predicts to be toxic, preserving all columns."""
        return documents.filter(self._score_of(documents) < threshold)

    def _score_of(self, documents: DataFrame) -> Column:
        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(texts))

        arrow.prepare_workers(documents.sparkSession)
        return arrow_udf(predict, "double")(arrow.whole_text())


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the `documents` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other label values, null ids and unmatched labels are ignored. An id with conflicting labels counts as
    toxic, and duplicate ids keep the lexicographically greatest text. Null text is treated as empty.
    Unless both classes are present, the model predicts a constant score, which is 0.1 for an empty
    training set. Training is deterministic regardless of partitioning.
    """
    with short_lived_results(documents.sparkSession):
        examples = materialize(
            _sample_labelled_documents(documents, labels, config), "toxicity-examples"
        )
        terms = _select_terms(examples, config.max_terms)
        features, targets = _collect_features(examples, terms)
    fitted = FactorizationMachine.fit(features, targets, len(terms), config.solver)
    nonzero = (fitted.weights != 0) | fitted.factors.any(axis=1)
    return ToxicityModel(
        terms[nonzero],
        FactorizationMachine(
            fitted.bias, fitted.weights[nonzero], fitted.factors[nonzero]
        ),
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    texts = arrow.select_id_and_text(documents)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").try_cast("int")
    ).filter("toxic IN (0, 1)")
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(config.solver.seed)), "doc_id")
        .limit(config.max_rows)
    )
    return (
        LookupTable.computed(sampled, "doc_id")
        .join(texts)
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _select_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    def count_document_frequencies(batches: Batches) -> Batches:
        for batch in arrow.split_batches(batches):
            hashed = _HashedTerms.of(batch["text"])
            text_indices = (
                np.searchsorted(hashed.offsets, hashed.places, side="right") - 1
            )
            text_term_keys = np.unique_counts(
                (text_indices << 32) | hashed.hashes
            ).values
            terms, term_indices, n_texts = np.unique(
                text_term_keys & 0xFFFFFFFF, return_inverse=True, return_counts=True
            )
            n_toxic = np.bincount(
                term_indices, batch["toxic"].to_numpy()[text_term_keys >> 32]
            ).astype(np.int64)
            yield pa.record_batch(
                {"term": terms, "n_texts": n_texts, "n_toxic": n_toxic}
            )

    partial_counts = arrow.map_batches(
        examples, count_document_frequencies, "term long, n_texts long, n_toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("n_texts").alias("n_texts"), F.sum("n_toxic").alias("n_toxic")
    )
    counts = materialize(counts, "toxicity-terms")
    expected = (
        col("n_texts")
        * counts.agg(try_divide(F.sum("n_toxic"), F.sum("n_texts"))).scalar()
    )
    association = F.abs(col("n_toxic") - expected) / sqrt(col("n_texts") + 2)
    predictive = (
        counts.withColumn("association", association)
        .orderBy(desc("association"), "term")
        .limit(max_terms // 2)
    )
    frequent = counts.orderBy(desc("n_texts"), "term").limit(max_terms // 2)
    return np.unique(
        predictive.select("term")
        .union(frequent.select("term"))
        .toArrow()["term"]
        .to_numpy()
    )


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def vectorise(batches: Batches) -> Batches:
        for batch in arrow.split_batches(batches):
            hashed = _HashedTerms.of(batch["text"])
            features = hashed.features(terms, hashed.offsets[:-1], hashed.offsets[1:])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"],
                    "columns": arrow.to_list_array(
                        features.columns.astype(np.int32), features.offsets
                    ),
                    "values": arrow.to_list_array(
                        features.values.astype(np.float32), features.offsets
                    ),
                }
            )

    vectors = arrow.map_batches(
        examples,
        vectorise,
        "doc_id long, toxic int, columns array<int>, values array<float>",
    )
    table = vectors.toArrow().sort_by("doc_id")
    offsets = arrow.lengths_to_offsets(
        pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return SparseRows(offsets, columns, values), table["toxic"].to_numpy()


def _split_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start word of each passage of the long texts. The last is aligned to its text's end."""
    n_words = np.diff(offsets)
    stride = PASSAGE_WORDS // 2
    n_passages = np.where(n_words > PASSAGE_WORDS, (n_words - 1) // stride, 0)
    text_indices = np.repeat(np.arange(len(n_words)), n_passages)
    starts = offsets[text_indices] + stride * arrow.concat_ranges(
        np.zeros_like(n_words), n_passages
    )
    return text_indices, np.minimum(starts, offsets[text_indices + 1] - PASSAGE_WORDS)


@dataclass(frozen=True)
class _HashedTerms:
    """The 32-bit hashes of all words and stems in a batch of texts, in order, with their source word indices.

    Text `i` has the words from `offsets[i]` to `offsets[i + 1]`. A stem is a fixed-length word prefix,
    which lets the model generalise across forms of the same word.
    """

    hashes: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _HashedTerms:
        code_points, text_offsets = to_code_points(texts)
        symbols = letters_and_digits().take(code_points)
        words = Words.from_symbols(symbols, text_offsets)
        stems = np.zeros(len(words.starts), np.uint64)
        has_stem = np.ones(len(words.starts), bool)
        for position, multiplier in enumerate(
            generate_odd_multipliers(STEM_LENGTH, seed=3)
        ):
            symbol = symbols.take(words.starts + position, mode="clip")
            has_stem &= symbol != SEPARATOR
            stems += symbol * multiplier
        term_indices = np.flatnonzero(
            np.column_stack([np.ones_like(has_stem), has_stem])
        )
        hashes = np.column_stack([words.hashes, mix64(stems)]).take(term_indices)
        return cls((hashes >> 32).view(np.int64), term_indices // 2, words.offsets)

    def features(
        self, terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> SparseRows:
        """Return square-root term frequencies per word span, length-normalised so repeating a text has little effect."""
        columns = (
            pc.index_in(pa.array(self.hashes), value_set=pa.array(terms))
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(columns >= 0)
        first, end = np.searchsorted(self.places[in_vocab], [starts, stops])
        span_indices = np.repeat(np.arange(len(starts)), end - first)
        keys, counts = np.unique_counts(
            (span_indices << 32)
            | columns[in_vocab[arrow.concat_ranges(first, end - first)]]
        )
        values = np.sqrt(
            counts * TYPICAL_WORDS / ((stops - starts)[keys >> 32] + SMOOTHING_WORDS)
        )
        return SparseRows(
            np.searchsorted(keys >> 32, np.arange(len(starts) + 1)),
            keys & 0xFFFFFFFF,
            values,
        )
