"""Read and write plain text files with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of a file or directory, including empty ones, into the `value` column."""
    return spark.read.text(str(path)).select("value")


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the `value` column to a new directory of text files."""
    lines_df.select("value").write.text(str(path))
