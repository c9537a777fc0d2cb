"""Single-pass estimates with known error bounds, for tables where exact results are too expensive.

Every task builds fixed-size sketches. They are merged in two stages, first within a fixed number of
shards, so that no single task receives the sketches of all the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pledgecast.functions.codes import or_unknown
from pledgecast.functions.text import Tokenizer
from pledgecast.operators.ordering import cumulative_window
from pledgecast.schemas import LABEL

MERGE_SHARDS = 256
# 2^14 HyperLogLog registers: a standard error of 0.8%.
HLL_PRECISION = 14
# KLL sketches of this size have a normalised rank error below 0.03%, with 99% confidence.
KLL_SIZE = 10_000
AUC_POINTS = 1_000


def _shard_id() -> Column:
    return (spark_partition_id() % MERGE_SHARDS).alias("shard")


def _distinct_sketch(column: Column | str) -> Column:
    # Hashing first makes the sketch count the empty string, which it would otherwise skip.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_PRECISION)


def _distinct_estimate(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def _sum_or_zero(count_column: str) -> Column:
    return coalesce(F.sum(count_column), lit(0))


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count `n_values` and the approximate distinct count of each column."""
    indexed_columns = list(enumerate(df.columns))
    shards = df.groupBy(_shard_id()).agg(
        *(count(name).alias(f"count_{i}") for i, name in indexed_columns),
        *(_distinct_sketch(name).alias(f"sketch_{i}") for i, name in indexed_columns),
    )
    summaries = [
        struct(lit(name), _sum_or_zero(f"count_{i}"), _distinct_estimate(f"sketch_{i}"))
        for i, name in indexed_columns
    ]
    merged_df = shards.agg(array(*summaries).alias("summaries"))
    return merged_df.select(
        inline("summaries").alias("column_name", "n_values", "n_distinct")
    )


def estimate_vocabulary_sizes(
    campaigns: DataFrame, tokenizer: Tokenizer, by: str = "country"
) -> DataFrame:
    """Count campaigns and term occurrences and estimate distinct terms, per value of `by` and overall ('all')."""
    shards = (
        campaigns.select(or_unknown(by).alias(by), "text")
        .select(by, posexplode_outer(tokenizer.tokens("text")).alias("place", "token"))
        .withColumn("term", when(tokenizer.is_term("token"), col("token")))
        .groupBy(by, _shard_id())
        .agg(
            expr("count_if(coalesce(place, 0) = 0) AS n_campaigns"),
            count("term").alias("n_uses"),
            _distinct_sketch("term").alias("sketch"),
        )
    )
    merge_exprs = [
        _sum_or_zero("n_campaigns").alias("n_campaigns"),
        _sum_or_zero("n_uses").alias("n_uses"),
        _distinct_estimate("sketch").alias("n_terms"),
    ]
    per_group_df = (
        shards.groupBy(by).agg(*merge_exprs).select(lit(False).alias("is_total"), "*")
    )
    return per_group_df.unionByName(
        shards.agg(lit(True).alias("is_total"), lit("all").alias(by), *merge_exprs)
    )


def estimate_frequent_words(
    occurrences: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find the frequent values of `word` and estimate their counts as `n_uses`.

    Returns every word with a relative frequency of at least `min_support`, and none below half of that.
    The frequent-items sketch is sized to keep the count error below `min_support` / 4 of the total.
    """
    max_tracked = math.ceil(12 / min_support)
    max_reported = math.ceil(2 / min_support)
    return (
        occurrences.groupBy(_shard_id())
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
            count("*").alias("n_total"),
        )
        # Group by a constant, since Spark fails to combine sketches in a global aggregate over empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n_total").alias("n_total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_reported})) AS (word, n_uses)",
            "n_total",
        )
        .filter(col("n_uses") >= col("n_total") * (0.75 * min_support))
    )


def _sketched_quantiles(
    df: DataFrame, groups: Sequence[str], column: str, ranks: Sequence[float]
) -> DataFrame:
    """Return one row per group and rank: `n_values`, the index `place` into `ranks` and the quantile `estimate`."""
    rank_array = expr(f"array({', '.join(f'{rank!r}D' for rank in ranks)})")
    estimates = kll_sketch_get_quantile_double("sketch", rank_array)
    return (
        df.filter(isnotnull(column))
        .groupBy(*groups, _shard_id())
        .agg(
            count("*").alias("n_values"),
            kll_sketch_agg_double(col(column).cast("double"), KLL_SIZE).alias("sketch"),
        )
        .groupBy(*groups)
        .agg(
            F.sum("n_values").alias("n_values"),
            kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .select(*groups, "n_values", posexplode(estimates).alias("place", "estimate"))
    )


def estimate_quantiles(
    df: DataFrame, groups: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return the exact `n_values` and an `estimate` (always an observed value) per group and `quantile_percent`."""
    return _sketched_quantiles(
        df, groups, column, [percent / 100 for percent in percents]
    ).select(
        *groups,
        get(lit(list(percents)), "place").alias("quantile_percent"),
        "n_values",
        col("estimate").cast(df.schema[column].dataType),
    )


def auc(
    scored_df: DataFrame, groups: Sequence[str], score_column: str = "probability"
) -> DataFrame:
    """Estimate the area under the ROC curve per group to within 0.002, with exact `n_success` and `n_failure`.

    Each label's scores are approximated by `AUC_POINTS` evenly spaced quantiles. Unlike fixed bins,
    these adapt to the score distribution and preserve ties.
    """
    midpoints = [(point + 0.5) / AUC_POINTS for point in range(AUC_POINTS)]
    is_success = col(LABEL) == 1
    failure_points = col("failure_points")
    failure_points_below = (
        F.sum(failure_points).over(cumulative_window(groups, ["estimate"]))
        - failure_points / 2
    )
    return (
        _sketched_quantiles(scored_df, [*groups, LABEL], score_column, midpoints)
        .groupBy(*groups, "estimate")
        .agg(
            count_if(is_success).alias("success_points"),
            count_if(~is_success).alias("failure_points"),
            F.max(when(is_success, col("n_values")).otherwise(0)).alias("n_success"),
            F.max(when(~is_success, col("n_values")).otherwise(0)).alias("n_failure"),
        )
        .withColumn("wins", col("success_points") * failure_points_below)
        .groupBy(*groups)
        .agg(
            F.max("n_success").alias("n_success"),
            F.max("n_failure").alias("n_failure"),
            try_divide(
                F.sum("wins"), F.sum("success_points") * F.sum(failure_points)
            ).alias("auc"),
        )
    )
