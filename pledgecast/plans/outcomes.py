"""Campaign outcome analysis by country, launch month, goal, duration and text terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pledgecast.operators import cleaning, outcomes, sketches, terms
from pledgecast.operators.profiling import cells
from pledgecast.operators.splitting import labelled
from pledgecast.plans import sql
from pledgecast.schemas import (
    CATEGORICAL_FEATURES,
    LABEL,
    MISSING_NUMBER,
    NUMERIC_FEATURES,
)
from pledgecast.sources.tables import load, load_tokenizer

GOAL_PERCENTS = (25, 50, 75, 99)
ESTIMATED_PERCENTS = (1, 25, 50, 75, 99)


def success_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign counts and success rates by country directly from the raw table."""
    return (
        load(spark, data_dir, "raw_campaigns")
        .select(LABEL, *CATEGORICAL_FEATURES)
        .transform(cleaning.cast_numbers)
        .transform(cleaning.repair_codes)
        .transform(cleaning.fill_categories)
        .transform(outcomes.success_rates, "country")
    )


_RATES = "count(*) AS n_campaigns, sum(final_status)::BIGINT AS n_success, n_success / n_campaigns AS success_rate"
SUCCESS_BY_COUNTRY_SQL = f"""
SELECT country, {_RATES}
FROM (SELECT {sql.CLEANED_COLUMNS} FROM raw_campaigns)
WHERE final_status IN (0, 1)
GROUP BY country"""


def success_by_launch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate campaign counts, outcomes and mean duration by launch month to check for data drift."""
    raw_df = load(spark, data_dir, "raw_campaigns").select(
        "launched_at", "deadline", LABEL
    )
    return outcomes.launches_by_month(cleaning.cast_numbers(raw_df))


SUCCESS_BY_LAUNCH_MONTH_SQL = f"""
SELECT coalesce(strftime({sql.as_time("launched_at")}, '%Y-%m'), 'unknown') AS launch_month, count(*) AS n_campaigns,
       count(*) FILTER (label IN (0, 1)) AS n_decided, count(*) FILTER (label = 1) AS n_success,
       n_success / nullif(n_decided, 0) AS success_rate, avg({sql.DAYS_CAMPAIGN}) AS mean_days
FROM (SELECT *, {sql.as_int("final_status")} AS label FROM raw_campaigns)
GROUP BY launch_month"""


def success_by_goal_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates by currency, goal bucket and campaign duration in weeks."""
    return outcomes.success_by_goal_and_length(
        load(spark, data_dir, "prepared_campaigns")
    )


SUCCESS_BY_GOAL_AND_LENGTH_SQL = f"""
SELECT coalesce(currency, 'unknown') AS currency,
       CASE WHEN goal > 0 THEN 10 ** floor(log10(goal + 0.5::DOUBLE)) WHEN goal = 0 THEN 0 ELSE -1 END::INTEGER
           AS goal_from,
       CASE WHEN days_campaign >= 0 THEN days_campaign // 7 ELSE -1 END AS weeks, {_RATES}
FROM {sql.LABELLED}
GROUP BY 1, 2, 3"""


def goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact goal quantiles by currency and outcome. Goals are heavy-tailed, so the mean is misleading."""
    valid_goals_df = cleaning.fill_categories(
        labelled(load(spark, data_dir, "prepared_campaigns"))
    ).filter("goal >= 0")
    quantiles_df = outcomes.exact_quantiles(
        valid_goals_df, ["currency", LABEL], "goal", GOAL_PERCENTS
    )
    return quantiles_df.withColumnRenamed("n_values", "n_campaigns")


GOAL_QUANTILES_SQL = f"""
SELECT coalesce(currency, 'unknown') AS currency, final_status, count(*) AS n_campaigns,
       {", ".join(f"list(goal ORDER BY goal)[({q} * count(*) + 99) // 100] AS p{q}" for q in GOAL_PERCENTS)}
FROM {sql.LABELLED}
WHERE goal >= 0
GROUP BY 1, 2"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of goal, campaign duration and preparation time by outcome in a single pass."""
    unpivoted_df = cells(
        labelled(load(spark, data_dir, "prepared_campaigns")),
        NUMERIC_FEATURES,
        keep=[LABEL],
    )
    non_missing_df = unpivoted_df.filter(col("value") != MISSING_NUMBER)
    return sketches.estimate_quantiles(
        non_missing_df, ["column_name", LABEL], "value", ESTIMATED_PERCENTS
    )


def term_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's success rate and the chi-square statistic for its association with the outcome."""
    return terms.term_success_rates(
        load(spark, data_dir, "prepared_campaigns"), load_tokenizer(spark, data_dir)
    )


TERM_SUCCESS_RATES_SQL = f"""
WITH rates AS (
    SELECT term, {_RATES} FROM (SELECT DISTINCT * FROM {sql.terms(sql.LABELLED)}) GROUP BY term HAVING count(*) >= 2),
two_by_two AS (
    SELECT *, n_success::DOUBLE AS a, n_campaigns - a AS b,
           (SELECT sum(final_status) FROM {sql.LABELLED}) - a AS c,
           (SELECT sum(1 - final_status) FROM {sql.LABELLED}) - b AS d
    FROM rates)
SELECT term, n_campaigns, n_success, success_rate,
       (a + b + c + d) * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM two_by_two"""
