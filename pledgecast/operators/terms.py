"""Term statistics for campaign texts: counts, vocabularies, TF-IDF and association with the outcome.

Per-document values are computed within each row. Only per-term aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
)

from pledgecast.functions.text import Tokenizer, run_length, run_token
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import top_k_by_count, with_running_totals
from pledgecast.operators.splitting import labelled
from pledgecast.schemas import KEY, LABEL
from pledgecast.sources.scratch import materialize

VOCABULARY_SIZE = 262_144
# Up to this size, each task's top terms are merged in one task; larger vocabularies use range-partitioned ranking.
SMALL_VOCABULARY = 1_000
# A common term has at least 1 / MAX_COMMON_TERMS of the total document frequency, which bounds their number.
MAX_COMMON_TERMS = 1_000_000


def with_tokens(df: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add the array columns `tokens` and `terms` (the tokens without stop words)."""
    return df.withColumn("tokens", tokenizer.tokens(text)).withColumn(
        "terms", tokenizer.terms("tokens")
    )


def explode_terms(
    df: DataFrame, keep: Sequence[str], tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Return one row per term occurrence, with the `keep` columns and `term`."""
    return df.select(*keep, explode(tokenizer.tokens(text)).alias("term")).filter(
        tokenizer.is_term("term")
    )


def explode_distinct_terms(
    df: DataFrame, keep: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per distinct term in each document, with the `keep` columns and `term`."""
    tokens = array_distinct(tokenizer.tokens("text"))
    return df.select(*keep, explode(tokens).alias("term")).filter(
        tokenizer.is_term("term")
    )


def count_vocabulary_terms(
    df: DataFrame, keep: Sequence[str], tokenizer: Tokenizer, vocabulary: DataFrame
) -> DataFrame:
    """Count each `vocabulary` term per document, returning the `keep` and `vocabulary` columns and `n_uses`."""
    runs = df.select(
        *keep, explode(tokenizer.token_runs("text")).alias("run")
    ).withColumn("term", run_token("run"))
    matched_df = LookupTable.computed(
        vocabulary.filter(tokenizer.is_term("term")), "term"
    ).join(runs)
    return matched_df.select(
        *keep, *vocabulary.columns, run_length("run").alias("n_uses")
    )


def term_statistics(
    df: DataFrame, tokenizer: Tokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Compute occurrence count `n_uses` and document frequency `n_campaigns` per group and term, in one shuffle.

    In a row's sorted tokens, a term's first occurrence is the one that differs from its predecessor.
    """
    return (
        df.select(*by, sort_array(tokenizer.tokens("text")).alias("tokens"))
        .selectExpr(
            *by,
            "inline(arrays_zip(tokens, concat(array(string(null)), tokens))) AS (term, previous)",
        )
        .filter(isnotnull("term") & tokenizer.is_term("term"))
        .groupBy(*by, "term")
        .agg(
            count("*").alias("n_uses"),
            count_if(~equal_null("term", "previous")).alias("n_campaigns"),
        )
    )


def inverse_document_frequency(
    n_documents: Column, document_frequency: Column
) -> Column:
    """Compute the smoothed IDF, ln((N + 1) / (d + 1)), which is 0 for a term that occurs in every document."""
    return log((n_documents + 1) / (document_frequency + 1))


def fit_vocabulary(
    df: DataFrame, tokenizer: Tokenizer, size: int = VOCABULARY_SIZE, min_df: int = 1
) -> DataFrame:
    """Build a vocabulary of the `size` most frequent terms that occur in at least `min_df` documents.

    Returns `term`, its index `slot`, its counts and `idf`. Ties are broken in code point order, so the
    indices do not depend on how the rows are partitioned.
    """
    candidates = term_statistics(df, tokenizer).filter(col("n_campaigns") >= min_df)
    order_by = [desc("n_uses"), asc("term")]
    if size <= SMALL_VOCABULARY:
        row_number = F.row_number().over(Window.orderBy(*order_by))
        top_terms = (
            candidates.orderBy(*order_by).limit(size).withColumn("rank", row_number - 1)
        )
    else:
        top_terms = top_k_by_count(candidates, [], "n_uses", "term", lit(size))
    idf = inverse_document_frequency(df.agg(count("*")).scalar(), col("n_campaigns"))
    return top_terms.select(
        "term",
        col("rank").cast("int").alias("slot"),
        "n_uses",
        "n_campaigns",
        idf.alias("idf"),
    )


def tf_idf(
    df: DataFrame, keep: Sequence[str], tokenizer: Tokenizer, vocabulary: DataFrame
) -> DataFrame:
    """Compute per-document counts of vocabulary terms and their unnormalised TF-IDF `weight` (count * idf)."""
    counts = count_vocabulary_terms(
        df, keep, tokenizer, vocabulary.select("term", "idf")
    )
    return counts.select(*keep, "term", "n_uses", expr("n_uses * idf AS weight"))


def _max_document_frequencies(
    campaigns: DataFrame, tokenizer: Tokenizer, terms: LookupTable
) -> DataFrame:
    """Return the highest document frequency (`min_df`) among each campaign's terms, omitting campaigns with none.

    Nearly every campaign contains a common term, which determines its maximum. So if the vocabulary is too large
    to broadcast, the common terms are joined first, and only the tokens of the few unmatched campaigns are shuffled.
    """

    def get_max_frequency(df: DataFrame, lookup: LookupTable, how: str) -> DataFrame:
        occurrences = lookup.join(explode_terms(df, [KEY], tokenizer), how)
        return occurrences.groupBy(KEY).agg(F.max("min_df").alias("min_df"))

    if terms.is_broadcast:
        return get_max_frequency(campaigns, terms, "inner")
    is_common = (
        col("min_df") >= terms.table.agg(F.sum("min_df") / MAX_COMMON_TERMS).scalar()
    )
    common_terms = LookupTable.computed(terms.table.filter(is_common), "term")
    common_frequencies = materialize(
        get_max_frequency(campaigns, common_terms, "left"), "widest-terms"
    )
    unmatched_keys = LookupTable.stored(
        common_frequencies.filter(isnull("min_df")).select(KEY), KEY
    )
    unmatched_campaigns = materialize(
        unmatched_keys.join(campaigns.select(KEY, "text"), "left_semi"),
        "unsettled-texts",
    )
    return common_frequencies.dropna().unionByName(
        get_max_frequency(unmatched_campaigns, terms, "inner")
    )


def vocabulary_coverage(campaigns: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute the terms, share of occurrences and campaigns covered at each distinct `min_df` threshold.

    A campaign is covered as long as any of its terms is, so it is counted at its highest document frequency.
    """
    terms = LookupTable.computed(
        term_statistics(campaigns, tokenizer).withColumnRenamed(
            "n_campaigns", "min_df"
        ),
        "term",
    )
    max_frequencies = _max_document_frequencies(campaigns, tokenizer, terms)
    histogram = (
        terms.table.select("min_df", "n_uses")
        .unionByName(max_frequencies.select("min_df"), allowMissingColumns=True)
        .groupBy("min_df")
        .agg(
            count("n_uses").alias("terms"),
            F.sum("n_uses").alias("uses"),
            count_if(isnull("n_uses")).alias("campaigns"),
        )
    )
    return with_running_totals(
        histogram, [], [desc("min_df")], ["terms", "uses", "campaigns"]
    ).selectExpr(
        "min_df",
        "running_terms AS n_terms",
        "running_uses / total_uses AS use_share",
        "running_campaigns AS n_campaigns",
    )


def term_success_rates(
    campaigns: DataFrame, tokenizer: Tokenizer, min_df: int = 2
) -> DataFrame:
    """Compute the success rate of campaigns containing each term, and Pearson's chi-square against the rest."""
    labelled_df = labelled(campaigns)
    totals = labelled_df.agg(
        struct(count("*").cast("double").alias("n"), F.sum(LABEL).alias("successes"))
    ).scalar()
    n, n_success = totals["n"], totals["successes"]
    n_with_term = col("n_campaigns").cast("double")
    n_success_with_term = col("n_success")
    determinant = n * n_success_with_term - n_with_term * n_success
    chi_square = try_divide(
        n * determinant * determinant,
        n_with_term * (n - n_with_term) * n_success * (n - n_success),
    )
    return (
        explode_distinct_terms(labelled_df, [LABEL], tokenizer)
        .groupBy("term")
        .agg(count("*").alias("n_campaigns"), F.sum(LABEL).alias("n_success"))
        .filter(col("n_campaigns") >= min_df)
        .withColumns(
            {
                "success_rate": n_success_with_term / n_with_term,
                "chi_square": chi_square,
            }
        )
    )
