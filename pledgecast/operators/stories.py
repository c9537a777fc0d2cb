"""Term statistics for campaign stories, which are stored as multiple lines per campaign.

One story may account for a large share of all text, so its lines are never concatenated: terms are
counted within the input partitions, and the partial counts are shuffled by term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, desc

from pledgecast.functions.text import Tokenizer
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import top_k_per_group
from pledgecast.operators.splitting import labelled
from pledgecast.operators.terms import inverse_document_frequency, explode_terms
from pledgecast.schemas import KEY, LABEL
from pledgecast.sources.scratch import checkpoint, materialize


def terms_by_outcome(
    lines: DataFrame, campaigns: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Compute each term's occurrence count, campaign count and share of all occurrences within each outcome."""
    labelled_lines = LookupTable.stored(
        labelled(campaigns).select(KEY, LABEL), KEY
    ).join(lines.select(KEY, "value"))
    counts = checkpoint(
        explode_terms(labelled_lines, [LABEL, KEY], tokenizer, text="value")
        .groupBy(LABEL, "term")
        .agg(count("*").alias("n_uses"), count_distinct(KEY).alias("n_campaigns"))
    )
    label_totals = counts.groupBy(LABEL).agg(F.sum("n_uses").alias("all_uses"))
    return counts.join(broadcast(label_totals), LABEL).selectExpr(
        *counts.columns, "n_uses / all_uses AS use_share"
    )


def top_terms(lines: DataFrame, tokenizer: Tokenizer, k: int = 5) -> DataFrame:
    """Return each story's top `k` terms by TF-IDF, with no limit on vocabulary size."""
    occurrences = explode_terms(lines, [KEY], tokenizer, text="value")
    counts = materialize(
        occurrences.groupBy(KEY, "term").agg(count("*").alias("n_uses")), "story-terms"
    )
    n_stories = lines.agg(count_distinct(KEY)).scalar()
    idf = inverse_document_frequency(n_stories, col("count"))
    idf_lookup = LookupTable.computed(
        counts.groupBy("term").count().select("term", idf.alias("idf")), "term"
    )
    weighted_terms = idf_lookup.join(counts).selectExpr(
        KEY, "term", "n_uses", "n_uses * idf AS weight"
    )
    top_k_df = top_k_per_group(weighted_terms, [KEY], [desc("weight"), "term"], k)
    return top_k_df.select(KEY, "place", "term", "n_uses", "weight")
