"""Report the most frequent words in a directory of text files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from pledgecast.operators.ordering import top_k_per_group
from pledgecast.operators.profiling import preview
from pledgecast.operators.words import merge_case_variants, word_counts
from pledgecast.sources.text_files import read_lines

log = logging.getLogger(__name__)

LIST_LENGTH = 10
TRIMMED_LIST_LENGTH = 20


def build_word_report(spark: SparkSession, text_path: str) -> DataFrame:
    """Build four top-k lists (`list_name`, `place`, `word`, `n_uses`) from one word count; log a ten-line preview.

    'plain' counts every word and 'trimmed' excludes each line's trailing empty words; the '_folded' lists
    are their case-insensitive variants.
    """
    lines = read_lines(spark, text_path)
    for line in preview(lines).collect():
        log.info("preview: %s", line.value)

    counts = word_counts(lines)
    candidates = _select_candidate_words(counts, "").unionByName(
        _select_candidate_words(merge_case_variants(counts), "_folded")
    )
    max_rank = when(col("list_name") == "trimmed", TRIMMED_LIST_LENGTH).otherwise(
        LIST_LENGTH
    )
    return (
        top_k_per_group(
            candidates, ["list_name"], [desc("n_uses"), "word"], TRIMMED_LIST_LENGTH
        )
        .filter(col("place") <= max_rank)
        .select("list_name", "place", "word", "n_uses")
    )


def _select_candidate_words(counts: DataFrame, suffix: str) -> DataFrame:
    """Select top-k candidates for both lists. Trimming only demotes the empty word, so one extra row is enough."""
    return (
        counts.orderBy(desc("n_uses"), "word")
        .limit(TRIMMED_LIST_LENGTH + 1)
        .selectExpr("word", f"n_uses AS plain{suffix}", f"n_trimmed AS trimmed{suffix}")
        .unpivot("word", None, "list_name", "n_uses")
        .filter(col("n_uses") > 0)
    )
