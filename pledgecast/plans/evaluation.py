"""Evaluation metrics for the models in the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from pledgecast.models import small_models
from pledgecast.operators import evaluation, monitoring, sketches
from pledgecast.plans import sql
from pledgecast.schemas import KEY, LABEL
from pledgecast.sources.tables import load

BY_MODEL = ("model_name",)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(load(spark, data_dir, "score_log"))


def threshold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict success for logged probabilities above 0.3 and flag whether each prediction is correct."""
    predictions_df = monitoring.with_predictions(load(spark, data_dir, "score_log"))
    return predictions_df.select(
        "score_id", KEY, "model_name", "prediction", "is_correct"
    )


THRESHOLD_PREDICT_SQL = f"""
SELECT score_id, project_id, model_name,
       CASE WHEN {sql.HAS_PROBABILITY} THEN (probability > 0.3::DOUBLE)::INTEGER END AS prediction,
       CASE WHEN final_status IN (0, 1) THEN prediction = final_status END AS is_correct
FROM score_log"""


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, RMSE of the predicted labels, precision, recall and F1 per model."""
    return evaluation.classification_metrics(
        _load_labelled_scores(spark, data_dir), BY_MODEL
    )


_RMSE = "sqrt(avg((prediction - final_status) ** 2))"
_CONFUSION = f"""
    count(*) FILTER (final_status = 1 AND prediction = 1) AS true_pos,
    count(*) FILTER (final_status = 0 AND prediction = 1) AS false_pos,
    count(*) FILTER (final_status = 1 AND prediction = 0) AS false_neg,
    count(*) FILTER (final_status = 0 AND prediction = 0) AS true_neg, {_RMSE} AS rmse"""
EVALUATE_RMSE_SQL = f"""
SELECT model_name, {_CONFUSION},
       true_pos / nullif(sum(prediction), 0) AS precision_rate, true_pos / nullif(sum(final_status), 0) AS recall_rate,
       2 * true_pos / nullif(sum(prediction + final_status), 0) AS f1
FROM {sql.LABELLED_SCORES}
GROUP BY model_name"""


def evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return evaluation.auc(_load_labelled_scores(spark, data_dir), BY_MODEL)


EVALUATE_AUC_SQL = (
    f"SELECT * FROM {sql.auc(sql.LABELLED_SCORES, 'model_name', 'probability')}"
)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC by model and year in a single pass."""
    scores_df = _load_labelled_scores(spark, data_dir).withColumn(
        "score_year", year("scored_at")
    )
    return sketches.auc(scores_df, [*BY_MODEL, "score_year"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each model."""
    return evaluation.roc_curve(_load_labelled_scores(spark, data_dir), BY_MODEL)


ROC_CURVE_SQL = f"""
SELECT DISTINCT model_name, probability AS cutoff,
       (sum(final_status) OVER at_or_above)::BIGINT AS true_pos,
       (sum(1 - final_status) OVER at_or_above)::BIGINT AS false_pos,
       true_pos / nullif(sum(final_status) OVER model, 0) AS true_pos_rate,
       false_pos / nullif(sum(1 - final_status) OVER model, 0) AS false_pos_rate,
       true_pos / (true_pos + false_pos) AS precision_rate
FROM {sql.LABELLED_SCORES}
WINDOW model AS (PARTITION BY model_name), at_or_above AS (PARTITION BY model_name ORDER BY probability DESC)"""


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gains by score decile to assess each model for shortlisting campaigns."""
    return evaluation.lift(_load_labelled_scores(spark, data_dir), BY_MODEL)


LIFT_TABLE_SQL = f"""
SELECT model_name, decile, min(probability) AS min_probability, count(*) AS n_rows,
       sum(final_status)::BIGINT AS n_success,
       sum(n_success) OVER (PARTITION BY model_name ORDER BY decile)
           / nullif(sum(n_success) OVER (PARTITION BY model_name), 0) AS captured_share,
       avg(final_status) / nullif(any_value(usual_rate), 0) AS lift
FROM (SELECT *, avg(final_status) OVER model AS usual_rate,
             ((rank() OVER (model ORDER BY probability DESC) - 1) * 10 // count(*) OVER model + 1)::INTEGER AS decile
      FROM {sql.LABELLED_SCORES} WINDOW model AS (PARTITION BY model_name))
GROUP BY model_name, decile"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors across thresholds in steps of 0.01 to validate the fixed threshold."""
    return evaluation.threshold_sweep(_load_labelled_scores(spark, data_dir), BY_MODEL)


THRESHOLD_SWEEP_SQL = f"""
SELECT model_name, threshold_percent, {_CONFUSION},
       row_number() OVER (PARTITION BY model_name ORDER BY false_pos + false_neg, threshold_percent) = 1 AS is_best
FROM (SELECT * REPLACE ((probability > threshold_percent / 100)::INTEGER AS prediction)
      FROM (SELECT *, unnest(range(1, 100))::INTEGER AS threshold_percent FROM {sql.LABELLED_SCORES}))
GROUP BY model_name, threshold_percent"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed success rates per probability bin to assess calibration."""
    return evaluation.calibration(_load_labelled_scores(spark, data_dir), BY_MODEL)


_BAND = "least(floor(probability * 10), 9)::INTEGER"
CALIBRATION_TABLE_SQL = f"""
SELECT model_name, {_BAND} AS band, count(*) AS n_rows, sum(final_status)::BIGINT AS n_success,
       avg(probability) AS mean_probability, n_success / n_rows AS success_rate,
       avg((probability - final_status) ** 2) AS brier_score
FROM {sql.LABELLED_SCORES}
GROUP BY model_name, band"""


def recalibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear recalibration of each model's log-odds. Intercept 0 and slope 1 mean no correction is needed."""
    return small_models.fit_recalibration(
        _load_labelled_scores(spark, data_dir), "model_name"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate base and tuned predictions against the label for campaigns scored by both models."""
    return monitoring.compare_models(
        load(spark, data_dir, "score_log"), "base", "tuned"
    )


MODEL_COMPARISON_SQL = f"""
WITH latest AS (
    SELECT * FROM {sql.LABELLED_SCORES}
    QUALIFY row_number() OVER (PARTITION BY project_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT tuned.final_status, base.prediction AS base_prediction, tuned.prediction AS tuned_prediction,
       count(*) AS n_campaigns
FROM latest base JOIN latest tuned USING (project_id)
WHERE base.model_name = 'base' AND tuned.model_name = 'tuned'
GROUP BY ALL"""


def metrics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE and AUC per country to identify markets where it underperforms."""
    scores_df = _load_labelled_scores(spark, data_dir).select(
        KEY, *BY_MODEL, "probability", LABEL
    )
    enriched_df = monitoring.with_country(
        scores_df, load(spark, data_dir, "prepared_campaigns")
    )
    return evaluation.segment_metrics(enriched_df, [*BY_MODEL, "country"])


METRICS_BY_COUNTRY_SQL = f"""
WITH located AS (
    SELECT scores.*, coalesce(country, 'unknown') AS country
    FROM {sql.LABELLED_SCORES} scores LEFT JOIN prepared_campaigns USING (project_id))
SELECT model_name, country, n_rows, n_success, rmse, auc
FROM (SELECT model_name, country, count(*) AS n_rows, {_RMSE} AS rmse FROM located GROUP BY ALL)
JOIN {sql.auc("located", "model_name, country", "probability")} USING (model_name, country)"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) against each model's overall score distribution."""
    return monitoring.compute_score_drift(load(spark, data_dir, "score_log"))


SCORE_DRIFT_SQL = f"""
WITH bands AS (
    SELECT model_name, strftime(scored_at, '%Y-%m') AS score_month, band, count(*) AS n_rows,
           avg(probability) AS mean_probability, count(*) FILTER (band = {_BAND}) AS n_in_band
    FROM (SELECT *, unnest(range(10)) AS band FROM score_log WHERE {sql.HAS_PROBABILITY})
    GROUP BY ALL),
shares AS (
    SELECT *, (n_in_band + 1) / (n_rows + 10) AS a, (sum(n_in_band) OVER w + 1) / (sum(n_rows) OVER w + 10) AS e
    FROM bands WINDOW w AS (PARTITION BY model_name, band))
SELECT model_name, score_month, n_rows, any_value(mean_probability) AS mean_probability,
       sum((a - e) * ln(a / e)) AS stability_index
FROM shares
GROUP BY ALL"""


def error_rate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error rate with a 95% bootstrap confidence interval to quantify sampling noise."""
    return monitoring.bootstrap_error_rate(
        _load_labelled_scores(spark, data_dir), BY_MODEL
    )
