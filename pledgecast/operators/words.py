"""Word frequencies of text lines (column `value`).

Partial aggregation reduces frequent words to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lower,
    posexplode_outer,
    row_number,
    size,
)

from pledgecast.functions.text import count_trailing_empty_words, words
from pledgecast.operators.profiling import most_frequent


def word_counts(lines: DataFrame) -> DataFrame:
    """Compute case-sensitive word counts with and without trailing empty words, in a single pass.

    `n_uses` counts every word; `n_trimmed` excludes the empty words at the end of a line.
    """
    line_words = lines.select(
        words("value").alias("words"),
        count_trailing_empty_words("value").alias("n_trailing"),
    )
    return (
        line_words.select("words", (size("words") - col("n_trailing")).alias("n_kept"))
        .select("n_kept", posexplode_outer("words").alias("position", "word"))
        .filter(isnotnull("word"))
        .groupBy("word")
        .agg(
            count("*").alias("n_uses"),
            count_if(expr("position < n_kept")).alias("n_trimmed"),
        )
    )


def merge_case_variants(counts: DataFrame) -> DataFrame:
    """Aggregate `word_counts` by lowercase word, with the number of case variants and the most frequent one."""
    return (
        counts.withColumnRenamed("word", "spelling")
        .groupBy(lower("spelling").alias("word"))
        .agg(
            F.sum("n_uses").alias("n_uses"),
            F.sum("n_trimmed").alias("n_trimmed"),
            count("*").alias("n_spellings"),
            most_frequent("spelling", col("n_uses")).alias("top_spelling"),
        )
    )


def explode_lowercase_words(lines: DataFrame) -> DataFrame:
    """Return one row per word occurrence, converted to lowercase."""
    return lines.select(explode(words("value")).alias("word")).select(
        lower("word").alias("word")
    )


def lowercase_word_counts(lines: DataFrame) -> DataFrame:
    """Compute only the lowercase word counts, in one shuffle instead of the two `merge_case_variants` needs."""
    return (
        explode_lowercase_words(lines).groupBy("word").agg(count("*").alias("n_uses"))
    )


def top_words(counts: DataFrame, k: int, count_column: str = "n_uses") -> DataFrame:
    """Return the top `k` words by `count_column`, ranked in `place`, breaking ties in code point order."""
    order_by = [desc("n_uses"), asc("word")]
    top_k_df = (
        counts.select("word", col(count_column).alias("n_uses"))
        .filter(col("n_uses") > 0)
        .orderBy(*order_by)
        .limit(k)
    )
    return top_k_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "word", "n_uses"
    )
