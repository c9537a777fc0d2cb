"""Clean raw campaign fields into the prepared columns. Every step is a projection and requires no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    lower,
    when,
)

from pledgecast import schemas
from pledgecast.functions.codes import repair_country, valid_currency
from pledgecast.functions.dates import days_between, format_utc_timestamp
from pledgecast.functions.numbers import try_parse_int
from pledgecast.functions.text import concat_text

# The column holding the True/False flag when a record is shifted by 0, 1, 2 or 3 columns.
FLAG_POSITIONS = ("disable_communication", "country", "currency", "deadline")
FLAG_VALUES = ("True", "False")

_REQUIRED_COLUMNS = (
    *schemas.TEXT_COLUMNS,
    *schemas.TIME_COLUMNS,
    *schemas.CATEGORICAL_FEATURES,
    "goal",
    schemas.LABEL,
)


def clean_campaigns(
    raw_df: DataFrame, missing_number: int | None = schemas.MISSING_NUMBER
) -> DataFrame:
    """Run the full cleaning pipeline, producing one output row per input row.

    Extra columns, such as a message ID, are passed through ahead of the prepared columns.
    With `missing_number=None`, missing goals and day counts stay null.
    """
    cleaned_df = (
        schemas.require_columns(raw_df, _REQUIRED_COLUMNS)
        .transform(drop_uninformative)
        .transform(drop_leakage)
        .transform(cast_numbers)
        .transform(repair_codes)
        .transform(add_durations)
        .transform(lower_texts)
        .transform(add_text)
        .transform(fill_numbers, missing_number)
        .transform(fill_categories)
    )
    known_cols = {*schemas.RAW_COLUMNS, *schemas.PREPARED_COLUMNS}
    passthrough_cols = [
        f"`{name}`" for name in raw_df.columns if name not in known_cols
    ]
    return cleaned_df.select(
        *passthrough_cols,
        *(name for name in schemas.PREPARED_COLUMNS if name in cleaned_df.columns),
    )


def drop_uninformative(df: DataFrame) -> DataFrame:
    """Drop near-constant columns."""
    return df.drop(*schemas.UNINFORMATIVE_COLUMNS)


def drop_leakage(df: DataFrame) -> DataFrame:
    """Drop columns that are only known after the outcome, to prevent target leakage."""
    return df.drop(*schemas.LEAKAGE_COLUMNS)


def cast_numbers(
    df: DataFrame, columns: Sequence[str] = schemas.NUMERIC_COLUMNS
) -> DataFrame:
    """Cast `columns` to integers where present. Decimals are truncated and invalid values become null."""
    return df.withColumns(
        {
            name: (
                try_parse_int(col(name))
                if dtype == "string"
                else col(name).try_cast("int")
            )
            for name, dtype in df.dtypes
            if name in columns and dtype != "int"
        }
    )


def repair_codes(df: DataFrame) -> DataFrame:
    """Recover the country of shifted records and set malformed currency codes to null."""
    country = col("country")
    currency = col("currency")
    return df.withColumns(
        {
            "country": repair_country(country, currency),
            "currency": valid_currency(currency),
        }
    )


def add_durations(df: DataFrame) -> DataFrame:
    """Add calendar days from launch to deadline and from creation to launch. Expects Unix timestamps."""
    created, launched, deadline = map(col, schemas.TIME_COLUMNS)
    return df.withColumns(
        {
            "days_campaign": days_between(launched, deadline),
            "days_prep": days_between(created, launched),
        }
    )


def format_times(df: DataFrame) -> DataFrame:
    """Format the Unix timestamp columns as UTC datetime strings."""
    return df.withColumns(
        {name: format_utc_timestamp(col(name)) for name in schemas.TIME_COLUMNS}
    )


def lower_texts(df: DataFrame) -> DataFrame:
    """Lowercase the title, description and keywords."""
    return df.withColumns({name: lower(name) for name in schemas.TEXT_COLUMNS})


def add_text(df: DataFrame) -> DataFrame:
    """Concatenate the title, description and keywords into `text`, which is null if any input is null."""
    return df.withColumn("text", concat_text(*schemas.TEXT_COLUMNS))


def fill_numbers(
    df: DataFrame, value: int | None = schemas.MISSING_NUMBER
) -> DataFrame:
    """Fill missing goals and day counts with `value`; `None` leaves them null."""
    existing_cols = [name for name in schemas.NUMERIC_FEATURES if name in df.columns]
    return df if value is None else df.fillna(value, existing_cols)


def fill_categories(df: DataFrame) -> DataFrame:
    """Fill missing countries and currencies with 'unknown'."""
    existing_cols = [
        name for name in schemas.CATEGORICAL_FEATURES if name in df.columns
    ]
    return df.fillna(schemas.MISSING_CATEGORY, existing_cols)


def realign_shifted(raw_df: DataFrame) -> DataFrame:
    """Realign records whose description was split on up to three commas, and add `shift_by`.

    The offset is inferred from the position of the True/False flag. The description fragments are
    rejoined, subsequent values are shifted left, and values truncated from the end of the record are null.
    """
    tail_cols = schemas.RAW_COLUMNS[schemas.RAW_COLUMNS.index("description") :]
    shift_candidates = [
        when(col(name).isin(*FLAG_VALUES), shift)
        for shift, name in enumerate(FLAG_POSITIONS)
    ]
    values, shift = col("_tail"), col("shift_by")
    full_description = array_join(
        F.slice(values, 1, shift + 1), ",", null_replacement=""
    )
    realigned_cols = {
        name: get(values, shift + index)
        for index, name in enumerate(tail_cols[1:], start=1)
    }
    return (
        raw_df.withColumns(
            {
                "shift_by": coalesce(*shift_candidates, lit(0)),
                "_tail": array(*tail_cols),
            }
        )
        .withColumns(
            {
                "description": when(shift > 0, full_description).otherwise(
                    col("description")
                ),
                **realigned_cols,
            }
        )
        .drop("_tail")
    )
