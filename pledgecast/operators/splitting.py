"""Split campaigns into training, validation and test sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rand, when

from pledgecast.functions.draws import hash_bucket
from pledgecast.functions.scores import is_binary_label
from pledgecast.schemas import KEY, LABEL


def labelled(df: DataFrame) -> DataFrame:
    """Return the rows whose integer label is a valid binary outcome."""
    return df.filter(is_binary_label(col(LABEL)))


def _split_name(is_training: Column) -> Column:
    return when(is_training, "train").otherwise("test")


@dataclass(frozen=True)
class HashSplit:
    """A train/test split based only on the hashed key, so assignments stay stable as the table grows."""

    seed: int
    train_percent: int = 80
    key: str = KEY

    def bucket(self, buckets: int = 100) -> Column:
        """Return the row's zero-based hash bucket."""
        return hash_bucket(self.key, self.seed, buckets)

    def is_training(self) -> Column:
        """Return whether the row belongs to the training set."""
        return self.bucket() < self.train_percent

    def side(self) -> Column:
        """Return the row's split name, 'train' or 'test'."""
        return _split_name(self.is_training())

    def apply(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into training and held-out sets."""
        is_training = self.is_training()
        return df.filter(is_training), df.filter(~is_training)


# Holds out the test set.
TEST_SPLIT = HashSplit(seed=42)
# Splits the training set again for tuning; a different seed makes it independent of the test split.
TUNING_SPLIT = HashSplit(seed=43)


def with_random_split(
    df: DataFrame, train_fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Randomly and independently assign each row a `split_name`, for tables without a key.

    Assigning rows in one pass keeps the splits disjoint and exhaustive, which sampling twice does not.
    The assignment depends on row order, so materialize the result before using the splits separately.
    """
    return df.withColumn("split_name", _split_name(rand(seed) < train_fraction))
