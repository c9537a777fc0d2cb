"""Data profiling and quality audits of the raw table, used to define the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgecast.operators import outcomes, profiling, sketches, validation
from pledgecast.operators.cleaning import cast_numbers, clean_campaigns
from pledgecast.plans import sql
from pledgecast.schemas import (
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    SUMMARY_COLUMNS,
)
from pledgecast.sources.tables import load


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw table."""
    return profiling.table_shape(load(spark, data_dir, "raw_campaigns"))


TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE raw_campaigns))::INTEGER AS n_columns FROM raw_campaigns"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's null count, distinct count and mode to identify columns to drop."""
    return profiling.column_profile(load(spark, data_dir, "raw_campaigns"))


COLUMN_PROFILE_SQL = f"""
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null, count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT value) AS n_distinct,
       first(value ORDER BY n_equal DESC, value) AS top_value,
       max(n_equal) / nullif(count(value), 0) AS top_share, max(length(value))::INTEGER AS max_length
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS n_equal
      FROM {sql.cells("raw_campaigns", RAW_COLUMNS)})
GROUP BY column_name"""


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's distinct count without shuffling its values."""
    return sketches.estimate_distinct_counts(load(spark, data_dir, "raw_campaigns"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and range of goal, backers and label, cast to integers."""
    return profiling.describe(
        cast_numbers(load(spark, data_dir, "raw_campaigns"), SUMMARY_COLUMNS),
        SUMMARY_COLUMNS,
    )


DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, count(number) AS n_values, avg(number) AS mean_value, stddev_samp(number) AS std_dev,
       min(number) AS min_value, max(number) AS max_value
FROM (SELECT column_name, {sql.as_int("value")} AS number FROM {sql.cells("raw_campaigns", SUMMARY_COLUMNS)})
GROUP BY column_name"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent currencies, countries and preparation times after cleaning."""
    cleaned_df = clean_campaigns(load(spark, data_dir, "raw_campaigns"))
    return profiling.value_counts(cleaned_df, ["currency", "country", "days_prep"])


VALUE_COUNTS_SQL = f"""
WITH cleaned AS (
    SELECT currency, country, days_prep::VARCHAR AS days_prep FROM (SELECT {sql.CLEANED_COLUMNS} FROM raw_campaigns))
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS place,
       value AS column_value, count(*) AS n_rows
FROM {sql.cells("cleaned", ["currency", "country", "days_prep"])}
GROUP BY column_name, value
QUALIFY place <= 100"""


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, invalid, overflowing, truncated and exact integer casts for each numeric column."""
    return validation.count_cast_results(load(spark, data_dir, "raw_campaigns"))


CAST_FAILURE_REPORT_SQL = f"""
SELECT column_name, count(*) - count(value) AS n_null, count(*) FILTER (NOT is_numeric) AS n_junk,
       count(*) FILTER (is_numeric) - count(number) AS n_overflow,
       count(number) FILTER (has_fraction) AS n_truncated, count(number) FILTER (NOT has_fraction) AS n_exact
FROM (SELECT *, regexp_full_match(value, '[+-]?[0-9]+([.][0-9]*)?') AS is_numeric, {sql.as_int("value")} AS number,
             trim(split_part(value, '.', 2), '0') != '' AS has_fraction
      FROM {sql.cells("raw_campaigns", NUMERIC_COLUMNS)})
GROUP BY column_name"""


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned values and row count for each raw country and currency pair."""
    return validation.summarize_code_repairs(load(spark, data_dir, "raw_campaigns"))


REPAIR_AUDIT_SQL = f"""
SELECT *, country IS DISTINCT FROM raw_country OR currency IS DISTINCT FROM raw_currency AS is_changed,
       count(*) AS n_rows
FROM (SELECT country AS raw_country, currency AS raw_currency,
             coalesce({sql.REPAIRED_COUNTRY}, 'unknown') AS country,
             coalesce({sql.VALID_CURRENCY}, 'unknown') AS currency
      FROM raw_campaigns)
GROUP BY ALL"""


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate campaign IDs in the export and report whether their rows or labels conflict."""
    return validation.find_duplicate_ids(load(spark, data_dir, "raw_campaigns"))


REPEATED_ID_AUDIT_SQL = f"""
SELECT project_id, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_versions,
       count(DISTINCT label) FILTER (label IN (0, 1)) = 2 AS has_label_conflict
FROM (SELECT *, {sql.as_int("final_status")} AS label, count(*) AS n_copies FROM raw_campaigns GROUP BY ALL)
WHERE project_id IS NOT NULL
GROUP BY project_id
HAVING n_rows > 1"""


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each raw measure to detect target leakage."""
    return outcomes.compute_univariate_auc(
        cast_numbers(load(spark, data_dir, "raw_campaigns")), MEASURE_COLUMNS
    )


LEAKAGE_SCREEN_SQL = f"""
WITH numbers AS (
    SELECT column_name, {sql.as_int("final_status")} AS final_status, {sql.as_int("value")} AS value
    FROM {sql.cells("raw_campaigns", MEASURE_COLUMNS, keep="final_status,")}),
counted AS (SELECT * FROM numbers WHERE final_status IN (0, 1) AND value IS NOT NULL),
means AS (
    SELECT column_name, avg(value) FILTER (final_status = 1) AS mean_success,
           avg(value) FILTER (final_status = 0) AS mean_failure
    FROM numbers GROUP BY column_name)
SELECT column_name, coalesce(n_success, 0) AS n_success, coalesce(n_failure, 0) AS n_failure, auc,
       mean_success, mean_failure
FROM means LEFT JOIN {sql.auc("counted", "column_name", "value")} USING (column_name)"""
