"""Column expressions that convert model margins to probabilities, predictions and losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, greatest, least, lit, log1p

# Class thresholds of 0.7 for failure and 0.3 for success are equivalent to predicting success above 0.3.
SUCCESS_THRESHOLD = 0.3
PROBABILITY_BANDS = 10


def is_binary_label(label: Column) -> Column:
    """Return whether the label is a final outcome (0 or 1), excluding invalid values and open campaigns."""
    return label.between(0, 1)


def is_probability(value: Column) -> Column:
    """Return whether `value` is in [0, 1]. False for NaN, which Spark orders above every number."""
    return value.between(0.0, 1.0)


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds `margin` to a probability. Extreme margins saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of a 0/1 label. The result is finite for every finite margin."""
    return greatest(margin, lit(0.0)) - margin * label + log1p(exp(-F.abs(margin)))


def apply_threshold(
    probability: Column, threshold: float = SUCCESS_THRESHOLD
) -> Column:
    """Return 1 if `probability` is strictly above `threshold`, else 0."""
    return (probability > threshold).cast("int")


def probability_band(probability: Column) -> Column:
    """Assign `probability` to one of ten equal-width bins, numbered 0 to 9."""
    return least(
        floor(probability * PROBABILITY_BANDS), lit(PROBABILITY_BANDS - 1)
    ).cast("int")
