"""Column expressions for cleaning country and currency codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, when

from pledgecast.schemas import MISSING_CATEGORY

# In a record shifted one column to the right, the country column holds the preceding boolean flag.
SHIFTED_COUNTRY = "False"
CURRENCY_LENGTH = 3


def repair_country(country: Column, currency: Column) -> Column:
    """Return the country, recovering it from the raw currency column for shifted records."""
    return when(country == SHIFTED_COUNTRY, currency).otherwise(country)


def valid_currency(currency: Column) -> Column:
    """Return the currency if it has three characters, else null. It is not checked against a code list."""
    return when(length(currency) == CURRENCY_LENGTH, currency)


def or_unknown(category: Column | str) -> Column:
    """Replace a null category with 'unknown'."""
    return coalesce(category, lit(MISSING_CATEGORY))
