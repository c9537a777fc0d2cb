"""Individual cleaning steps applied to the raw table, so that each can be inspected in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pledgecast.operators import cleaning
from pledgecast.plans import sql
from pledgecast.schemas import (
    CATEGORICAL_FEATURES,
    KEY,
    NUMERIC_FEATURES,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    SUMMARY_COLUMNS,
    TEXT_COLUMNS,
    TIME_COLUMNS,
)
from pledgecast.sources.tables import load


def _load_raw(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the ID and `columns` from the raw table, or all columns if none are given."""
    raw_df = load(spark, data_dir, "raw_campaigns")
    return raw_df.select(KEY, *columns) if columns else raw_df


def _load_with_durations(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cleaning.add_durations(
        cleaning.cast_numbers(_load_raw(spark, data_dir, *TIME_COLUMNS, *columns))
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, goal, backer count and label from the raw table without reading other columns."""
    return _load_raw(spark, data_dir, *SUMMARY_COLUMNS)


SELECT_COLUMNS_SQL = (
    "SELECT project_id, goal, backers_count, final_status FROM raw_campaigns"
)


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the seven numeric columns to integers, truncating fractions and nulling invalid or overflowing values."""
    return cleaning.cast_numbers(_load_raw(spark, data_dir, *NUMERIC_COLUMNS))


CAST_INT_SQL = f"""
SELECT project_id, {", ".join(f"{sql.as_int(name)} AS {name}" for name in NUMERIC_COLUMNS)} FROM raw_campaigns"""


def drop_uninformative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the near-constant `disable_communication` column from the raw table."""
    return cleaning.drop_uninformative(_load_raw(spark, data_dir))


DROP_UNINFORMATIVE_SQL = "SELECT * EXCLUDE (disable_communication) FROM raw_campaigns"


def drop_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns that are only known after the outcome, to prevent target leakage."""
    return cleaning.drop_leakage(_load_raw(spark, data_dir))


DROP_LEAKAGE_SQL = (
    "SELECT * EXCLUDE (backers_count, state_changed_at) FROM raw_campaigns"
)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived duration and text columns, before missing values are imputed."""
    derived_df = cleaning.add_text(
        cleaning.lower_texts(_load_with_durations(spark, data_dir, *TEXT_COLUMNS))
    )
    return derived_df.drop(*TIME_COLUMNS, *TEXT_COLUMNS)


DERIVE_COLUMNS_SQL = f"""
SELECT project_id, {sql.DAYS_CAMPAIGN} AS days_campaign, {sql.DAYS_PREP} AS days_prep, {sql.JOINED_TEXT} AS text
FROM raw_campaigns"""


def _before_and_after_repair(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    codes_df = _load_raw(spark, data_dir, *CATEGORICAL_FEATURES).withColumn(
        f"raw_{column}", col(column)
    )
    return cleaning.repair_codes(codes_df).select(KEY, f"raw_{column}", column)


def repair_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's country before and after repairing records with shifted columns."""
    return _before_and_after_repair(spark, data_dir, "country")


REPAIR_COUNTRY_SQL = f"SELECT project_id, country AS raw_country, {sql.REPAIRED_COUNTRY} AS country FROM raw_campaigns"


def validate_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's currency before and after replacing invalid codes with null."""
    return _before_and_after_repair(spark, data_dir, "currency")


VALIDATE_CURRENCY_SQL = f"""
SELECT project_id, currency AS raw_currency, {sql.VALID_CURRENCY} AS currency FROM raw_campaigns"""


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the durations and goal, filling nulls with -1."""
    return cleaning.fill_numbers(
        _load_with_durations(spark, data_dir, "goal").select(KEY, *NUMERIC_FEATURES)
    )


FILL_NUMERIC_SQL = f"""
SELECT project_id, days_campaign, days_prep, goal FROM (SELECT {sql.CLEANED_COLUMNS} FROM raw_campaigns)"""


def fill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired country and currency, filling nulls with 'unknown'."""
    return cleaning.fill_categories(
        cleaning.repair_codes(_load_raw(spark, data_dir, *CATEGORICAL_FEATURES))
    )


FILL_CATEGORY_SQL = f"SELECT project_id, country, currency FROM (SELECT {sql.CLEANED_COLUMNS} FROM raw_campaigns)"


def epoch_to_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the creation, launch and deadline epoch timestamps as UTC datetimes."""
    return cleaning.format_times(
        cleaning.cast_numbers(_load_raw(spark, data_dir, *TIME_COLUMNS))
    )


_FORMATTED_TIME_COLUMNS = ", ".join(
    f"strftime({sql.as_time(name)}, '%Y-%m-%d %H:%M:%S') AS {name}"
    for name in TIME_COLUMNS
)
EPOCH_TO_DATETIME_SQL = (
    f"SELECT project_id, {_FORMATTED_TIME_COLUMNS} FROM raw_campaigns"
)


def campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of calendar days from launch to deadline."""
    return _load_with_durations(spark, data_dir).select(KEY, "days_campaign")


CAMPAIGN_DAYS_SQL = (
    f"SELECT project_id, {sql.DAYS_CAMPAIGN} AS days_campaign FROM raw_campaigns"
)


def prep_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of calendar days from creation to launch, which may be negative."""
    return _load_with_durations(spark, data_dir).select(KEY, "days_prep")


PREP_DAYS_SQL = f"SELECT project_id, {sql.DAYS_PREP} AS days_prep FROM raw_campaigns"


def campaign_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creation, launch and deadline as UTC datetimes, with the campaign and preparation durations."""
    return cleaning.format_times(_load_with_durations(spark, data_dir))


CAMPAIGN_DURATIONS_SQL = f"""
SELECT project_id, {_FORMATTED_TIME_COLUMNS}, {sql.DAYS_CAMPAIGN} AS days_campaign, {sql.DAYS_PREP} AS days_prep
FROM raw_campaigns"""


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the name, description and keywords to lowercase."""
    return cleaning.lower_texts(_load_raw(spark, data_dir, *TEXT_COLUMNS))


LOWERCASE_SQL = f"""
SELECT project_id, {", ".join(f"{sql.lower(name)} AS {name}" for name in TEXT_COLUMNS)} FROM raw_campaigns"""


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the raw name, description and keywords. The result is null if any input is null."""
    return cleaning.add_text(_load_raw(spark, data_dir, *TEXT_COLUMNS)).select(
        KEY, "text"
    )


CONCAT_TEXT_SQL = "SELECT project_id, name || ' ' || description || ' ' || keywords AS text FROM raw_campaigns"


def realign_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign records with shifted columns in the raw table and report the offset in `shift_by`."""
    return cleaning.realign_shifted(_load_raw(spark, data_dir))


_REALIGNED_COLUMNS = ", ".join(
    f"fields[{index} + shift_by] AS {name}"
    for index, name in enumerate(RAW_COLUMNS[3:], start=4)
)
REALIGN_SHIFTED_ROWS_SQL = f"""
SELECT project_id, name,
       CASE shift_by WHEN 0 THEN description
            WHEN 1 THEN concat(description, ',', goal)
            WHEN 2 THEN concat(description, ',', goal, ',', keywords)
            ELSE concat(description, ',', goal, ',', keywords, ',', disable_communication) END AS description,
       {_REALIGNED_COLUMNS}, shift_by
FROM (SELECT *, [{", ".join(RAW_COLUMNS)}] AS fields,
             CASE WHEN disable_communication IN ('True', 'False') THEN 0 WHEN country IN ('True', 'False') THEN 1
                  WHEN currency IN ('True', 'False') THEN 2 WHEN deadline IN ('True', 'False') THEN 3
                  ELSE 0 END AS shift_by
      FROM raw_campaigns)"""
