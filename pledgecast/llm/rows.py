"""Join decisions computed on narrow tables back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, xxhash64

from pledgecast.operators.joins import LookupTable


def row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build the non-null join key `row_key` from the id and hashes of `text` and any `content_columns`.

    Unlike the id alone, it distinguishes different documents with duplicate or null ids.
    """
    hashes = [xxhash64(name).cast("string") for name in ("text", *content_columns)]
    return concat_ws(":", col(id_column).cast("string"), *hashes).alias("row_key")


def pack_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Select `row_key` and nest all input columns in a `row` struct to avoid name collisions."""
    return documents.select(key, struct("*").alias("row"))


def apply_decisions(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Join each of the materialised `decisions` to its source `row` on `row_key`, dropping unmatched rows.

    `n_rows` is the number of rows that share a decision's key. Only documents with `n_rows > 1`
    are shuffled for deduplication.
    """
    rows = pack_rows(documents, key)
    unique_matches = LookupTable.stored(decisions.filter("n_rows = 1"), "row_key").join(
        rows
    )
    duplicate_lookup = LookupTable.stored(decisions.filter("n_rows > 1"), "row_key")
    if duplicate_lookup.is_empty:
        return unique_matches
    return unique_matches.unionByName(
        duplicate_lookup.join(
            duplicate_lookup.join(rows, "left_semi").dropDuplicates(["row_key"])
        )
    )
