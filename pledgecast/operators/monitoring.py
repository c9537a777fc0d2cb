"""Monitor deployed models using their score log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    log,
    percentile,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pledgecast.functions.codes import or_unknown
from pledgecast.functions.dates import format_month
from pledgecast.functions.draws import uniform, uniform_to_poisson
from pledgecast.functions.scores import (
    PROBABILITY_BANDS,
    SUCCESS_THRESHOLD,
    apply_threshold,
    is_binary_label,
    is_probability,
    probability_band,
)
from pledgecast.operators.evaluation import filter_valid_scores
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import latest_per_key
from pledgecast.schemas import KEY, LABEL

SCORE_ORDER_COLUMNS = ("scored_at", "score_id")


def with_predictions(
    log_df: DataFrame, threshold: float = SUCCESS_THRESHOLD
) -> DataFrame:
    """Add `prediction` (null for an invalid probability) and `is_correct` (also null without a valid label)."""
    probability = col("probability")
    label = col(LABEL)
    prediction = when(
        is_probability(probability), apply_threshold(probability, threshold)
    )
    return log_df.withColumns(
        {
            "prediction": prediction,
            "is_correct": when(is_binary_label(label), prediction == label),
        }
    )


def with_country(log_df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Add each scored campaign's `country`, or 'unknown' if it is null or has no match in `campaigns_df`."""
    country_lookup = LookupTable.stored(campaigns_df.select(KEY, "country"), KEY)
    return country_lookup.join(log_df, "left").withColumn(
        "country", or_unknown("country")
    )


def get_latest_pre_outcome_predictions(
    log_df: DataFrame, threshold: float = SUCCESS_THRESHOLD
) -> DataFrame:
    """Return the latest `prediction` per campaign and model made before the outcome was known."""
    probability = col("probability")
    pre_outcome_df = log_df.filter(isnull(LABEL) & is_probability(probability)).select(
        KEY,
        "model_name",
        *SCORE_ORDER_COLUMNS,
        apply_threshold(probability, threshold).alias("prediction"),
    )
    return latest_per_key(
        pre_outcome_df, [KEY, "model_name"], SCORE_ORDER_COLUMNS
    ).drop(*SCORE_ORDER_COLUMNS)


def compare_models(
    log_df: DataFrame,
    first_model: str,
    second_model: str,
    threshold: float = SUCCESS_THRESHOLD,
) -> DataFrame:
    """Count campaigns per label and pair of predictions, using each model's latest valid, labelled score.

    The label is the one logged with `second_model`. Campaigns without such a score from both models are excluded.
    """
    model = col("model_name")
    score_struct = struct(
        *SCORE_ORDER_COLUMNS,
        LABEL,
        apply_threshold(col("probability"), threshold).alias("prediction"),
    )
    return (
        filter_valid_scores(log_df)
        .filter(model.isin(first_model, second_model))
        .groupBy(KEY)
        .agg(
            F.max(when(model == first_model, score_struct)).alias("first"),
            F.max(when(model == second_model, score_struct)).alias("second"),
        )
        .dropna(subset=["first", "second"])
        .groupBy(
            col(f"second.{LABEL}").alias(LABEL),
            col("first.prediction").alias(f"{first_model}_prediction"),
            col("second.prediction").alias(f"{second_model}_prediction"),
        )
        .agg(count("*").alias("n_campaigns"))
    )


def compute_score_drift(log_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each model's monthly scores against all of its scores.

    Add-one smoothing keeps the index finite when a band is empty. Labels are not required.
    """
    probability = col("probability")
    band_cols = [f"band_{band}" for band in range(PROBABILITY_BANDS)]
    monthly_df = (
        log_df.filter(is_probability(probability))
        .withColumn("band", probability_band(probability))
        .groupBy(
            "model_name", trunc(col("scored_at").cast("date"), "month").alias("month")
        )
        .agg(
            count("*").alias("n_rows"),
            avg(probability).alias("mean_probability"),
            *(
                expr(f"count_if(band = {band}) AS {name}")
                for band, name in enumerate(band_cols)
            ),
        )
    )

    def compute_band_psi(month_count: Column, model_count: Column) -> Column:
        actual = (month_count + 1) / (col("n_rows") + PROBABILITY_BANDS)
        expected = (model_count + 1) / (col("model_rows") + PROBABILITY_BANDS)
        return (actual - expected) * log(actual / expected)

    model_window = Window.partitionBy("model_name")
    psi = aggregate(
        zip_with(array(*band_cols), "model_bands", compute_band_psi),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return monthly_df.withColumns(
        {
            "model_rows": F.sum("n_rows").over(model_window),
            "model_bands": array(
                *(F.sum(name).over(model_window) for name in band_cols)
            ),
        }
    ).select(
        "model_name",
        format_month(col("month")).alias("score_month"),
        "n_rows",
        "mean_probability",
        psi.alias("stability_index"),
    )


def bootstrap_error_rate(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int = 200,
    confidence: float = 0.95,
    threshold: float = SUCCESS_THRESHOLD,
    seed: int = 42,
) -> DataFrame:
    """Compute the error rate per group, with a Poisson bootstrap confidence interval clustered by campaign.

    Each campaign gets a Poisson(1) weight per resample, derived from a hash of the campaign and resample.
    Weights are aggregated map-side, so only one row per task, group and resample is shuffled.
    """
    is_misclassified = apply_threshold(col("probability"), threshold) != col(LABEL)
    is_original = col("sample") == 0
    weight = col("times")
    samples_df = (
        scored_df.groupBy(*group_cols, KEY)
        .agg(count("*").alias("rows"), count_if(is_misclassified).alias("errors"))
        .withColumn("campaign", xxhash64(lit(seed), KEY))
        .withColumn("sample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("chance", uniform(col("campaign"), col("sample")))
        .withColumn(
            "times", when(is_original, 1).otherwise(uniform_to_poisson(col("chance")))
        )
        .groupBy(*group_cols, "sample")
        .agg(
            F.sum(weight * col("rows")).alias("n_rows"),
            F.sum(weight).alias("n_campaigns"),
            F.sum(weight * col("errors")).alias("n_errors"),
        )
        .withColumn("error_rate", try_divide("n_errors", "n_rows"))
    )
    resampled_rate = when(~is_original, col("error_rate"))
    tail_probability = (1 - confidence) / 2
    return samples_df.groupBy(*group_cols).agg(
        *(
            F.max(when(is_original, col(name))).alias(name)
            for name in ("n_rows", "n_campaigns", "error_rate")
        ),
        percentile(resampled_rate, tail_probability).alias("lower_bound"),
        percentile(resampled_rate, 1 - tail_probability).alias("upper_bound"),
    )
