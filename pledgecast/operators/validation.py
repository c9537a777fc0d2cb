"""Data quality checks for issues in raw campaigns that cleaning would mask."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

from pledgecast.functions.codes import SHIFTED_COUNTRY, valid_currency
from pledgecast.functions.numbers import try_parse_int, is_numeric
from pledgecast.functions.scores import is_binary_label
from pledgecast.operators import cleaning
from pledgecast.operators.profiling import cells, fill_missing_column_rows
from pledgecast.schemas import (
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    TIME_COLUMNS,
    require_columns,
)

CAST_RESULT_COLUMNS = ("n_null", "n_junk", "n_overflow", "n_truncated", "n_exact")


def failure_conditions() -> dict[str, Column]:
    """Map each check's name to the condition under which a raw row fails it, in reporting order."""
    created_at, launched_at, deadline = (
        try_parse_int(col(name)) for name in TIME_COLUMNS
    )
    return {
        "id": isnull(KEY) | (col(KEY) == ""),
        "text": isnull("name") | isnull("description") | isnull("keywords"),
        "goal": isnull(try_parse_int(col("goal"))),
        "country": isnull("country") | (col("country") == SHIFTED_COUNTRY),
        "currency": isnull(valid_currency(col("currency"))),
        "time": isnull(created_at) | isnull(launched_at) | isnull(deadline),
        "label": isnotnull(LABEL)
        & ~is_binary_label(try_parse_int(col(LABEL))).eqNullSafe(True),
    }


def with_failed_checks(
    raw_df: DataFrame, conditions: dict[str, Column] | None = None
) -> DataFrame:
    """Add `problems`: the comma-separated names of the failed checks, or '' for a valid row."""
    conditions = failure_conditions() if conditions is None else conditions
    failed_checks = [when(condition, name) for name, condition in conditions.items()]
    return require_columns(raw_df, RAW_COLUMNS).withColumn(
        "problems", concat_ws(",", *failed_checks)
    )


def count_cast_results(
    raw_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Count each column's values by integer cast result: null, non-numeric, overflow, truncated or exact."""
    value = col("value")
    cast_result = (
        when(isnull(value), "n_null")
        .when(~is_numeric(value), "n_junk")
        .when(isnull(substring_index(value, ".", 1).try_cast("int")), "n_overflow")
        .when(value.contains(".") & value.rlike(r"\.0*[1-9]"), "n_truncated")
        .otherwise("n_exact")
    )
    counts = (
        cells(raw_df, columns)
        .select("column_name", cast_result.alias("fate"))
        .groupBy("column_name")
        .agg(
            *(count_if(col("fate") == name).alias(name) for name in CAST_RESULT_COLUMNS)
        )
    )
    return fill_missing_column_rows(counts, columns, zeros=CAST_RESULT_COLUMNS)


def summarize_code_repairs(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned values and row count for each raw (country, currency) pair."""
    return (
        raw_df.groupBy("country", "currency")
        .agg(count("*").alias("n_rows"))
        .withColumns({"raw_country": col("country"), "raw_currency": col("currency")})
        .transform(cleaning.repair_codes)
        .transform(cleaning.fill_categories)
        .withColumn(
            "is_changed",
            ~(
                equal_null("country", "raw_country")
                & equal_null("currency", "raw_currency")
            ),
        )
        .select(
            "raw_country", "raw_currency", "country", "currency", "is_changed", "n_rows"
        )
    )


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return each duplicate ID with its row count, distinct row count and whether its labels conflict.

    Rows are compared by SHA-256 hash, so 32 bytes per row are shuffled instead of the full text.
    """
    row_hash = unhex(sha2(to_json(struct(*RAW_COLUMNS)), 256))
    label = col(LABEL)
    return (
        raw_df.filter(isnotnull(KEY))
        .groupBy(KEY, row_hash.alias("fingerprint"), try_parse_int(label).alias(LABEL))
        .agg(count("*").alias("n_copies"))
        .groupBy(KEY)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            ((count_if(label == 0) > 0) & (count_if(label == 1) > 0)).alias(
                "has_label_conflict"
            ),
        )
        .filter(col("n_rows") > 1)
    )
