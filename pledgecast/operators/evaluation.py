"""Exact evaluation metrics for scored campaigns, for any grouping.

Unless stated otherwise, every input row must have a 0/1 label and a valid `probability`. Use
`filter_valid_scores` to select those rows from a score log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    rint,
    row_number,
    sequence,
    try_divide,
    when,
)

from pledgecast.functions.scores import (
    SUCCESS_THRESHOLD,
    apply_threshold,
    is_probability,
    probability_band,
)
from pledgecast.operators.ordering import (
    RANGE,
    with_running_totals,
    cumulative_window,
    with_value_range,
)
from pledgecast.operators.splitting import labelled
from pledgecast.schemas import LABEL

OUTCOME_COUNTS = ("n_success", "n_failure")


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the rows that have both a valid probability and a label."""
    return labelled(scores_df).filter(is_probability(col("probability")))


def outcome_counts(
    df: DataFrame, group_cols: Sequence[str], score_col: Column | str
) -> DataFrame:
    """Compute `n_success` and `n_failure` per group and distinct score."""
    successes = F.sum(LABEL)
    return df.groupBy(*group_cols, score_col).agg(
        successes.alias("n_success"), (count("*") - successes).alias("n_failure")
    )


def auc_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Compute ROC AUC per group from `outcome_counts`, along with totals of the counts and `also_sum` columns.

    AUC is the fraction of success/failure pairs where the success scores higher, with ties counting half. A success
    outranks the lower-scored failures in its own score range and all failures in lower ranges, so pairs are
    counted per range without being materialized. AUC is null if either class is missing.
    """
    sum_exprs = [F.sum(name).alias(name) for name in (*OUTCOME_COUNTS, *also_sum)]
    successes = col("n_success").cast("double")
    failures = col("n_failure")
    lower_failures_in_range = (
        F.sum(failures).over(cumulative_window([*group_cols, RANGE], [score_col]))
        - failures / 2
    )
    failures_below_range = (
        F.sum(failures).over(cumulative_window(group_cols, [RANGE])) - failures
    )
    return (
        with_value_range(counts_df, score_col)
        .withColumn("wins", successes * lower_failures_in_range)
        .groupBy(*group_cols, RANGE)
        .agg(*sum_exprs, F.sum("wins").alias("wins"))
        .withColumn("wins", col("wins") + successes * failures_below_range)
        .groupBy(*group_cols)
        .agg(
            *sum_exprs,
            try_divide(F.sum("wins"), F.sum(successes) * F.sum(failures)).alias("auc"),
        )
    )


def auc(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Compute `n_success`, `n_failure` and the exact `auc` per group."""
    return auc_from_counts(
        outcome_counts(scored_df, group_cols, score_col), group_cols, score_col
    )


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct probability as an inclusive cutoff."""
    counts_df = outcome_counts(
        scored_df, group_cols, col("probability").alias("cutoff")
    )
    true_pos = col("running_n_success")
    false_pos = col("running_n_failure")
    return with_running_totals(
        counts_df, group_cols, [desc("cutoff")], OUTCOME_COUNTS
    ).select(
        *group_cols,
        "cutoff",
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        try_divide(true_pos, "total_n_success").alias("true_pos_rate"),
        try_divide(false_pos, "total_n_failure").alias("false_pos_rate"),
        (true_pos / (true_pos + false_pos)).alias("precision_rate"),
    )


def lift(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute lift and cumulative gain per group and score decile, with the highest scores in decile 1.

    `captured_share` is the cumulative fraction of successes through the decile, and `lift` is the decile's
    success rate divided by the group's. Tied scores are all assigned to the decile where the tie begins.
    """
    counts_df = outcome_counts(scored_df, group_cols, "probability").withColumn(
        "n_rows", expr("n_success + n_failure")
    )
    successes = F.sum("n_success")
    n_rows = F.sum("n_rows")
    total_successes = F.max("total_n_success")
    return (
        with_running_totals(
            counts_df, group_cols, [desc("probability")], ["n_rows", "n_success"]
        )
        .groupBy(
            *group_cols,
            expr("int((running_n_rows - n_rows) * 10 DIV total_n_rows) + 1").alias(
                "decile"
            ),
        )
        .agg(
            F.min("probability").alias("min_probability"),
            n_rows.alias("n_rows"),
            successes.alias("n_success"),
            try_divide(F.max("running_n_success"), total_successes).alias(
                "captured_share"
            ),
            try_divide(
                successes / n_rows, total_successes / F.max("total_n_rows")
            ).alias("lift"),
        )
    )


def confusion_matrix(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`n_rows`) per group, label and `prediction`. Combinations with no rows are omitted."""
    return predictions_df.groupBy(*group_cols, LABEL, "prediction").agg(
        count("*").alias("n_rows")
    )


def _aggregate_confusion_counts(
    counts_df: DataFrame, group_cols: Sequence[str], is_positive: Column
) -> DataFrame:
    """Aggregate `outcome_counts` into the four confusion matrix columns and the RMSE of the predicted labels."""

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    return (
        counts_df.groupBy(*group_cols)
        .agg(
            sum_if(is_positive, "n_success").alias("true_pos"),
            sum_if(is_positive, "n_failure").alias("false_pos"),
            sum_if(~is_positive, "n_success").alias("false_neg"),
            sum_if(~is_positive, "n_failure").alias("true_neg"),
        )
        .withColumn(
            "rmse",
            expr(
                "sqrt((false_pos + false_neg) / (true_pos + false_pos + false_neg + true_neg))"
            ),
        )
    )


def classification_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = SUCCESS_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, RMSE, precision, recall and F1 per group. Division by zero gives null."""
    counts_df = scored_df.withColumns(
        {"n_success": col(LABEL), "n_failure": 1 - col(LABEL)}
    )
    return _aggregate_confusion_counts(
        counts_df, group_cols, col("probability") > threshold
    ).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS precision_rate",
        "try_divide(true_pos, true_pos + false_neg) AS recall_rate",
        "try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg) AS f1",
    )


def threshold_sweep(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and RMSE at each threshold from 1 to 99 percent, and flag the best per group.

    Rows are pre-aggregated by the highest threshold they exceed, so the sweep's cost is independent of input size.
    """
    probability = col("probability")
    # probability * 100 has floating-point error, so check the nearest threshold with the comparison used for predictions.
    nearest_percent = rint(probability * 100)
    highest_exceeded = (
        nearest_percent - (probability <= nearest_percent / 100).cast("int")
    ).alias("cleared")
    candidates_df = outcome_counts(scored_df, group_cols, highest_exceeded).withColumn(
        "threshold_percent", explode(sequence(lit(1), lit(99)))
    )
    error_window = Window.partitionBy(*group_cols).orderBy(
        expr("false_pos + false_neg"), "threshold_percent"
    )
    sweep_df = _aggregate_confusion_counts(
        candidates_df,
        [*group_cols, "threshold_percent"],
        expr("cleared >= threshold_percent"),
    )
    return sweep_df.withColumn("is_best", row_number().over(error_window) == 1)


def calibration(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute predicted and observed success rates and the Brier score per group and 0.1-wide probability band."""
    probability = col("probability")
    error = probability - col(LABEL)
    return scored_df.groupBy(
        *group_cols, probability_band(probability).alias("band")
    ).agg(
        count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_success"),
        avg(probability).alias("mean_probability"),
        avg(LABEL).alias("success_rate"),
        avg(error * error).alias("brier_score"),
    )


def segment_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = SUCCESS_THRESHOLD,
) -> DataFrame:
    """Compute row and success counts, RMSE of the predicted labels and exact AUC per group in a single pass."""
    errors = when(
        apply_threshold(col("probability"), threshold) == 1, col("n_failure")
    ).otherwise(col("n_success"))
    counts_df = outcome_counts(scored_df, group_cols, "probability").withColumn(
        "n_errors", errors
    )
    return auc_from_counts(
        counts_df, group_cols, "probability", also_sum=["n_errors"]
    ).selectExpr(
        *group_cols,
        "n_success + n_failure AS n_rows",
        "n_success",
        "sqrt(n_errors / (n_success + n_failure)) AS rmse",
        "auc",
    )
