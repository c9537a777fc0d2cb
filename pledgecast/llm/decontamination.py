"""Detect benchmark items in documents, including variants with different numbers, names and units.

Items and documents are split into hashed n-gram windows twice: verbatim, and as templates in which a
multi-word value is a single token. Windows are joined on their hash. Matches of one item at the same relative
offset in a document form a run, whose template windows count only if its slot values are consistent. The
corpus is prefiltered with a Bloom filter of the benchmark, so only a few candidate windows leave the scan tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    inline,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
)

from pledgecast.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    split_batches,
    whole_text,
)
from pledgecast.llm.rows import pack_rows, row_key
from pledgecast.llm.templates import Slot, Templates
from pledgecast.operators.joins import LookupTable
from pledgecast.sources.scratch import materialize, materialize_result


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows must cover at least `min_words` of the item's words, or a `min_coverage` fraction of them.
    Items shorter than a window must match in full, and those shorter than `min_item_words` are ignored as too
    generic. A run is consistent if it has at most `max_conflicts` conflicts, where a conflict is one item
    value mapping to two document values, or two names mapping to the same name.
    """

    window_words: int = 8
    min_item_words: int = 5
    min_words: int = 13
    min_coverage: float = 0.5
    max_conflicts: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_words <= self.window_words:
            raise ValueError("min_item_words must be from 1 to window_words")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Check every row of `documents` (`doc_id`, `text`) against `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `contaminated` and `n_items`, plus `item_id`, `matched_words`, `coverage` and
    `reparameterised` (whether any slot value differs) for the item with the highest coverage. Ties go to
    the smallest id. Clean rows have a null `item_id` and zero counts and coverage.

    Matching ignores case and punctuation, and texts are never truncated. Null or empty documents are
    clean, and null or empty items match nothing. Duplicate rows and null ids are checked like any
    others; duplicate items count once. An empty benchmark leaves all rows clean.
    """
    spark = documents.sparkSession
    return materialize_result(
        spark,
        lambda: _flag_contaminated_rows(documents, benchmark, rule).drop("row_key"),
        "contamination",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        return (
            _flag_contaminated_rows(documents, benchmark, rule)
            .filter("contaminated")
            .select("row_key")
            .distinct()
        )

    contaminated = LookupTable.stored(
        materialize_result(documents.sparkSession, find_contaminated_keys, "leaks"),
        "row_key",
    )
    return contaminated.join(pack_rows(documents, row_key()), "left_anti").select(
        "row.*"
    )


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter capped at 32 MiB. An oversized benchmark only sends more false positives to the join."""

    cells: np.ndarray

    MAX_CELL_BITS = 22
    # Offsets of the six-bit hash fields that select which bits a window sets in its cell.
    FIELDS = (0, 6, 12, 18)

    @classmethod
    def of(cls, windows: DataFrame, n_windows: int) -> WindowBloomFilter:
        """Build a filter containing every hash in the `window` column."""
        cell_bits = min(n_windows.bit_length() + 1, cls.MAX_CELL_BITS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
            for shift in cls.FIELDS
        )
        cell_index = shiftrightunsigned("window", 64 - cell_bits).alias("cell")
        cell_masks = (
            windows.groupBy(cell_index)
            .agg(expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        cells = np.zeros(1 << cell_bits, np.uint64)
        cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        cells = self.cells.take(
            (hashes >> (65 - len(self.cells).bit_length())).view(np.int64)
        )
        candidates = np.flatnonzero(
            (cells >> ((hashes >> self.FIELDS[0]) & 63)) & 1 != 0
        )
        for shift in self.FIELDS[1:]:
            candidates = candidates[
                (cells[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 != 0
            ]
        return candidates


def _flag_contaminated_rows(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    item_windows = materialize(
        _extract_item_windows(benchmark, rule), "benchmark-windows"
    )
    counts_by_width = dict(item_windows.groupBy("width").count().collect()) or {
        rule.window_words: 0
    }
    bloom_filter = WindowBloomFilter.of(item_windows, sum(counts_by_width.values()))
    doc_windows = materialize(
        _extract_document_windows(documents, sorted(counts_by_width), bloom_filter),
        "document-windows",
    )

    matches = LookupTable.stored(item_windows, "window").join(
        doc_windows.select("row_key", inline("windows"))
    )
    item_match = struct("item_id", "matched_words", "coverage", "reparameterised")
    best_matches = (
        _find_contaminated_pairs(matches, rule)
        .groupBy("row_key")
        .agg(
            count("*").alias("n_items"),
            F.min(struct(-col("coverage"), item_match.alias("leak"))).alias("best"),
        )
        .select("row_key", "n_items", "best.leak.*")
    )
    joined = LookupTable.computed(best_matches, "row_key").join(
        doc_windows.select("row_key", "doc_id"), "left"
    )
    return joined.selectExpr(
        "row_key",
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(matched_words, 0) AS matched_words",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def _extract_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    def extract_windows(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            templates = Templates.of(batch["text"])
            for tokenization in templates.readings():
                n_tokens = np.diff(tokenization.offsets)
                widths = np.repeat(np.minimum(n_tokens, rule.window_words), n_tokens)
                for width in range(rule.min_item_words, rule.window_words + 1):
                    windows = tokenization.describe(
                        np.flatnonzero(widths == width),
                        tokenization.hashed_windows(width),
                        width,
                    )
                    row_indices = windows["owner"].to_numpy()
                    yield pa.record_batch(
                        {
                            "window": windows["window"],
                            "item_key": batch["row_key"].take(row_indices),
                            "item_id": batch["item_id"].take(row_indices),
                            "item_words": templates.words.counts[row_indices],
                            "item_position": windows["position"],
                            "first_word": windows["first_word"],
                            "n_words": windows["n_words"],
                            "width": np.full(len(row_indices), width),
                            "item_values": windows["values"],
                            "slots": windows["slots"],
                        }
                    )

    items = benchmark.select(
        col("item_id").cast("long"), row_key("item_id"), whole_text()
    ).distinct()
    schema = """window long, item_key string, item_id long, item_words long, item_position long, first_word long,
        n_words long, width long, item_values array<long>, slots array<byte>"""
    return map_batches(items, extract_windows, schema)


def _extract_document_windows(
    documents: DataFrame, widths: Sequence[int], bloom_filter: WindowBloomFilter
) -> DataFrame:
    """Return one row per document with an array of its windows that pass the Bloom filter."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            candidate_batches = []
            for tokenization, width in product(
                Templates.of(batch["text"]).readings(), widths
            ):
                hashes = tokenization.hashed_windows(width)
                candidate_batches.append(
                    tokenization.describe(bloom_filter.passing(hashes), hashes, width)
                )
            candidates = pa.concat_batches(candidate_batches).sort_by("owner")
            offsets = np.searchsorted(
                candidates["owner"].to_numpy(), np.arange(len(batch) + 1)
            )
            windows = to_list_array(
                candidates.select(["window", "position", "values"]).to_struct_array(),
                offsets,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "windows": windows,
                }
            )

    texts = documents.select(col("doc_id").cast("long"), row_key(), whole_text())
    schema = "doc_id long, row_key string, windows array<struct<window: long, position: long, values: array<long>>>"
    return map_batches(texts, extract_windows, schema)


def _find_contaminated_pairs(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the (row, item) pairs that satisfy `rule`. Collected sets are bounded by the item's window count."""
    pair_cols = ["row_key", "item_key", "item_id", "item_words"]
    runs = matches.groupBy(*pair_cols, expr("position - item_position AS shift")).agg(
        expr(
            "collect_set(struct(first_word, n_words, size(slots) = 0 AS verbatim)) AS windows"
        ),
        expr(
            "array_distinct(flatten(collect_set(arrays_zip(slots, item_values, values)))) AS fillings"
        ),
    )
    bindings = F.filter(
        "fillings", lambda binding: binding["slots"] != Slot.PRONOUN.value
    )
    name_bindings = F.filter(
        "fillings", lambda binding: binding["slots"] == Slot.NAME.value
    )
    n_value_conflicts = size(bindings) - size(array_distinct(bindings["item_values"]))
    n_name_conflicts = size(name_bindings) - size(
        array_distinct(name_bindings["values"])
    )
    flagged_runs = runs.select(
        *pair_cols,
        (n_value_conflicts + n_name_conflicts <= rule.max_conflicts).alias(
            "consistent"
        ),
        exists(
            "fillings", lambda binding: binding["item_values"] != binding["values"]
        ).alias("changed"),
        "windows",
    )
    valid_windows = F.filter(
        "windows", lambda window: window["verbatim"] | col("consistent")
    )
    spans = transform(
        valid_windows,
        lambda w: sequence(w["first_word"], w["first_word"] + w["n_words"] - 1),
    )
    return (
        flagged_runs.withColumn("word", explode(array_distinct(flatten(spans))))
        .groupBy(*pair_cols)
        .agg(
            size(collect_set("word")).alias("matched_words"),
            expr("any(consistent AND changed) AS reparameterised"),
        )
        .withColumn("coverage", col("matched_words") / col("item_words"))
        .filter(
            (col("matched_words") >= rule.min_words)
            | (col("coverage") >= rule.min_coverage)
        )
    )
