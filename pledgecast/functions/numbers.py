"""Column expressions for parsing numbers from dirty strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, substring_index, when

# \z rather than $, which would also accept a trailing line break.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]*)?\z"


def is_numeric(text: Column) -> Column:
    """Return whether `text` consists only of an optional sign, ASCII digits and an optional fractional part."""
    return text.rlike(NUMBER_PATTERN)


def try_parse_int(text: Column) -> Column:
    """Parse and truncate `text` to a 32-bit integer; null on invalid input or overflow, regardless of ANSI mode."""
    return when(is_numeric(text), substring_index(text, ".", 1).try_cast("int"))


def power_of_ten_floor(number: Column) -> Column:
    """Round a positive integer down to a power of ten, counting digits to avoid `log10` rounding error."""
    return F.pow(lit(10), length(number.cast("string")) - 1).cast("int")
