"""Exact profiles of any table: shape, summaries, frequent values, types and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_and,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
)

from pledgecast.functions.text import truncate_text
from pledgecast.operators.ordering import top_k_per_group

# One bit flag per type that a string can be parsed as, narrowest first.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}
WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`, retaining nulls and the `keep` columns."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def fill_missing_column_rows(
    report: DataFrame, columns: Sequence[str], zeros: Sequence[str] = ()
) -> DataFrame:
    """Add missing rows so that `report` lists all `columns`, even for an empty table.

    Expects at most one row per `column_name`. Nulls in the `zeros` columns are filled with 0.
    """
    names_df = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return names_df.join(broadcast(report), "column_name", "left").fillna(
        0, list(zeros)
    )


def most_frequent(value: Column | str, count: Column) -> Column:
    """Build an aggregate for the non-null value with the highest count, breaking ties in code point order."""
    return min_by(value, when(isnotnull(value), struct(-count, value)))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and column count."""
    return df.agg(F.count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def numeric_summaries(columns: Sequence[str]) -> Column:
    """Build an aggregate array with the count, mean, sample standard deviation, min and max of each column."""
    return array(
        *(
            struct(
                lit(name).alias("column_name"),
                F.count(name).alias("n_values"),
                avg(name).alias("mean_value"),
                stddev_samp(name).alias("std_dev"),
                F.min(name).alias("min_value"),
                F.max(name).alias("max_value"),
            )
            for name in columns
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `numeric_summaries` as a DataFrame with one typed row per column."""
    return df.agg(numeric_summaries(columns).alias("summaries")).select(
        inline("summaries")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and distinct counts, most frequent value and maximum length."""
    value, count = col("value"), col("count")
    non_null_count = when(isnotnull(value), count)
    profile = (
        cells(df, df.columns)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(isnull(value), count)).alias("n_null"),
            F.sum(when(value == "", count)).alias("n_empty"),
            F.count(value).alias("n_distinct"),
            most_frequent(value, count).alias("top_value"),
            (F.max(non_null_count) / F.sum(non_null_count)).alias("top_share"),
            F.max(length(value)).alias("max_length"),
        )
    )
    return fill_missing_column_rows(
        profile, df.columns, zeros=["n_rows", "n_null", "n_empty", "n_distinct"]
    )


def value_counts(df: DataFrame, columns: Sequence[str], k: int = 100) -> DataFrame:
    """Return the `k` most frequent values of each column as strings, using a single scan."""
    string_df = df.select(*(col(name).cast("string") for name in columns))
    counts = (
        cells(string_df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    top_k_df = top_k_per_group(counts, ["column_name"], [desc("n_rows"), "value"], k)
    return top_k_df.select(
        "column_name", "place", col("value").alias("column_value"), "n_rows"
    )


def infer_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type that fits all non-null values, and count them, per group and string column."""
    value = col("value")
    double_mask = TYPE_BITS["double"]
    bigint_mask = double_mask | TYPE_BITS["bigint"]
    whole_number_mask = (
        when(isnotnull(value.try_cast("int")), bigint_mask | TYPE_BITS["int"])
        .when(isnotnull(value.try_cast("bigint")), bigint_mask)
        .otherwise(double_mask)
    )
    type_mask = (
        when(value.rlike(WHOLE_NUMBER_PATTERN), whole_number_mask)
        .when(value.rlike(DOUBLE_PATTERN), double_mask)
        .when(value.rlike(BOOLEAN_PATTERN), TYPE_BITS["boolean"])
        .when(isnotnull(value), 0)
    )
    candidate_types = [
        when(col("fitting").bitwiseAND(bit) > 0, name)
        for name, bit in TYPE_BITS.items()
    ]
    return (
        cells(df, columns, keep=by)
        .groupBy(*by, "column_name")
        .agg(F.count(value).alias("n_values"), bit_and(type_mask).alias("fitting"))
        .select(
            *by,
            "column_name",
            "n_values",
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        )
    )


def preview(
    lines: DataFrame, order_by: Sequence[str] = (), n: int = 10, width: int = 20
) -> DataFrame:
    """Return the first `n` lines by `order_by` (any `n` if omitted), with `short_value` truncated to `width`."""
    first_lines = (lines.orderBy(*order_by) if order_by else lines).limit(n)
    return first_lines.withColumn("short_value", truncate_text("value", width))
