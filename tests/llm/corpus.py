"""Synthetic documents and pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from pledgecast.llm.queries import TABLES
from pledgecast.sources.tables import create_small_dataframe, table_path
from tests.support import SPARK_TYPES, assert_same_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CLASHING_NAMES = """
    row row_key n_rows cut size score predicted kept component node digest window windows spans start part
    host path rule verdict scope prefix payload head partition key target taken name count _salt _key_hash
""".split()


def table(spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    full_rows = []
    for doc_id, text, *source in rows:
        full_rows.append(
            (
                doc_id,
                text,
                "en",
                *(source or ["web"]),
                None if text is None else len(text),
            )
        )
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of `CLASHING_NAMES`, plus a map column, which Spark cannot hash or compare."""
    extra_columns = {name: lit(f"my {name}") for name in CLASHING_NAMES}
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def random_text(seed: Any, n_words: int) -> str:
    """Generate random lowercase words. Texts with different seeds have almost no words in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(
    rows: Sequence[Sequence[Any]], min_percent: int = 75, width: int = 5
) -> dict[int, int]:
    """Map each ID to its connected component, using all-pairs Jaccard similarity over `(doc_id, text)` rows."""
    shingles = {doc_id: build_shingles(text, width) for doc_id, text, *_ in rows}
    edges = (
        (left, right)
        for left, right in itertools.combinations(shingles, 2)
        if (n_shared := len(shingles[left] & shingles[right]))
        and 100 * n_shared
        >= min_percent * (len(shingles[left]) + len(shingles[right]) - n_shared)
    )
    return find_connected_components(shingles, edges)


def assert_matches_corpus_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as DuckDB's result for `query` over the corpus tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(query)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())
