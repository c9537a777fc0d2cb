"""Parquet I/O for named tables in a data directory and for arbitrary paths."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgecast import schemas
from pledgecast.functions.text import Tokenizer
from pledgecast.sources import storage

TABLES = {
    "campaign_csv": schemas.CAMPAIGN_CSV,
    "raw_campaigns": schemas.RAW_CAMPAIGNS,
    "prepared_campaigns": schemas.PREPARED_CAMPAIGNS,
    "campaign_feed": schemas.CAMPAIGN_FEED,
    "story_lines": schemas.STORY_LINES,
    "score_log": schemas.SCORE_LOG,
    "saved_model": schemas.MODEL_WEIGHTS,
    "stop_words": schemas.STOP_WORDS,
    "term_list": schemas.TERM_LIST,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a named table in `data_dir`."""
    return storage.child(data_dir, f"{table_name}.parquet")


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid an inference job. Return an empty DataFrame if given no paths."""
    return (
        spark.read.schema(schema).parquet(*map(str, paths))
        if paths
        else create_small_dataframe(spark, [], schema)
    )


def read_validated(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the `schema` columns from an external table, raising `SchemaError` if the first path does not conform."""
    schemas.require_schema(spark.read.parquet(str(paths[0])), schema)
    return read_parquet(spark, schema, *paths)


def write_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. Fail if `path` already exists."""
    df.write.mode("errorifexists").parquet(str(path), compression=compression)
    return read_parquet(df.sparkSession, df.schema, path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table registered in `TABLES` from `data_dir`."""
    return read_parquet(spark, TABLES[table_name], table_path(data_dir, table_name))


def build_tokenizer(stop_words_df: DataFrame) -> Tokenizer:
    """Build a tokenizer with the stop words in the `word` column."""
    return Tokenizer(
        tuple(
            sorted(
                row.word
                for row in stop_words_df.select("word").dropna().distinct().collect()
            )
        )
    )


def load_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Build a tokenizer from the `stop_words` table in `data_dir`."""
    return build_tokenizer(load(spark, data_dir, "stop_words"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
