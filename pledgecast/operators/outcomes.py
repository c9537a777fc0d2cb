"""Campaign success rates by market, month, goal and duration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, try_divide, when

from pledgecast.functions.codes import or_unknown
from pledgecast.functions.dates import days_between, format_month, to_utc_date
from pledgecast.functions.numbers import power_of_ten_floor
from pledgecast.functions.scores import is_binary_label
from pledgecast.operators.evaluation import auc_from_counts, outcome_counts
from pledgecast.operators.ordering import with_running_totals
from pledgecast.operators.profiling import cells, fill_missing_column_rows
from pledgecast.operators.splitting import labelled
from pledgecast.schemas import LABEL, MISSING_NUMBER


def success_rates(campaigns: DataFrame, *groups: Column | str) -> DataFrame:
    """Compute the labelled campaign count, success count and success rate per group."""
    return (
        labelled(campaigns)
        .groupBy(*groups)
        .agg(count("*").alias("n_campaigns"), F.sum(LABEL).alias("n_success"))
        .withColumn("success_rate", try_divide("n_success", "n_campaigns"))
    )


def success_by_goal_and_length(prepared_df: DataFrame) -> DataFrame:
    """Compute `success_rates` by currency, order of magnitude of the goal and duration in whole weeks."""
    goal, days = col("goal"), col("days_campaign")
    goal_bucket = (
        when(goal > 0, power_of_ten_floor(goal))
        .when(goal == 0, 0)
        .otherwise(MISSING_NUMBER)
    )
    weeks = when(days >= 0, (days / 7).cast("int")).otherwise(MISSING_NUMBER)
    currency = or_unknown("currency")
    return success_rates(
        prepared_df,
        currency.alias("currency"),
        goal_bucket.alias("goal_from"),
        weeks.alias("weeks"),
    )


def launches_by_month(campaigns: DataFrame) -> DataFrame:
    """Aggregate launches, outcomes and mean duration per UTC month. Expects integer timestamps and labels."""
    launched_at = col("launched_at")
    label = col(LABEL)
    n_labelled = count_if(is_binary_label(label))
    n_success = count_if(label == 1)
    return campaigns.groupBy(
        or_unknown(format_month(to_utc_date(launched_at))).alias("launch_month")
    ).agg(
        count("*").alias("n_campaigns"),
        n_labelled.alias("n_decided"),
        n_success.alias("n_success"),
        try_divide(n_success, n_labelled).alias("success_rate"),
        avg(days_between(launched_at, col("deadline"))).alias("mean_days"),
    )


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Compute `n_values` and the exact nearest-rank percentiles `p<percent>` per group.

    Unlike `percentile_disc`, this never requires one task to hold all of a group's values.
    """
    counts = df.filter(isnotnull(column)).groupBy(*groups, column).count()
    meets_percentile = {
        percent: col("running_count") * 100 >= col("total_count") * percent
        for percent in percents
    }
    return (
        with_running_totals(counts, groups, [column], ["count"])
        .groupBy(*groups)
        .agg(
            F.sum("count").alias("n_values"),
            *(
                F.min(when(meets_percentile[percent], col(column))).alias(f"p{percent}")
                for percent in percents
            ),
        )
    )


def compute_univariate_auc(campaigns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the AUC of each numeric column as a sole predictor. An AUC near 0 or 1 indicates target leakage."""
    unpivoted_df = (
        cells(campaigns, columns, keep=[LABEL])
        .transform(labelled)
        .filter(isnotnull("value"))
    )
    value = col("value").cast("double")
    counts = outcome_counts(unpivoted_df, ["column_name"], "value").withColumns(
        {
            "sum_success": value * col("n_success"),
            "sum_failure": value * col("n_failure"),
        }
    )
    auc_df = auc_from_counts(
        counts, ["column_name"], "value", also_sum=["sum_success", "sum_failure"]
    ).select(
        "column_name",
        "n_success",
        "n_failure",
        "auc",
        try_divide("sum_success", "n_success").alias("mean_success"),
        try_divide("sum_failure", "n_failure").alias("mean_failure"),
    )
    return fill_missing_column_rows(auc_df, columns, zeros=["n_success", "n_failure"])
