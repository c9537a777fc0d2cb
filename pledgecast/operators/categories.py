"""Frequency-based category indexing and one-hot encoding. Nulls are treated as 'unknown'."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    raise_error,
    when,
)

from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import with_rank
from pledgecast.operators.profiling import cells
from pledgecast.schemas import CATEGORICAL_FEATURES, MISSING_CATEGORY

OnUnseen = Literal["error", "ignore"]


def category_counts(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`n_rows`) per group, `column_name` and `category`."""
    unpivoted_df = cells(df.fillna(MISSING_CATEGORY, list(columns)), columns, keep=by)
    return unpivoted_df.groupBy(*by, "column_name", col("value").alias("category")).agg(
        count("*").alias("n_rows")
    )


@dataclass(frozen=True)
class CategoryIndex:
    """Indexes each column's categories from 0 by descending frequency, breaking ties in code point order.

    The mapping is stored in a DataFrame, so there is no limit on column cardinality.
    """

    columns: tuple[str, ...]
    numbers: LookupTable

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
    ) -> CategoryIndex:
        """Fit the category indices for all `columns` in a single scan."""
        ranked_df = with_rank(
            category_counts(df, columns), ["column_name"], [desc("n_rows"), "category"]
        )
        mapping_df = ranked_df.selectExpr(
            "column_name", "category", "int(rank) AS category_index", "n_rows"
        )
        return cls(tuple(columns), LookupTable.computed(mapping_df, "category"))

    @property
    def table(self) -> DataFrame:
        """The fitted mapping: `column_name`, `category`, `category_index` and training row count `n_rows`."""
        return self.numbers.table

    def number(self, df: DataFrame, on_unseen: OnUnseen = "error") -> DataFrame:
        """Add `<column>_index`. Unseen categories fail the query, or map to null with `on_unseen="ignore"`."""
        indexed_df = df.fillna(MISSING_CATEGORY, list(self.columns))
        for name in self.columns:
            index_col = f"{name}_index"
            mapping_df = self.table.filter(col("column_name") == name).select(
                "category", "category_index"
            )
            indexed_df = replace(
                self.numbers, table=mapping_df.toDF(name, index_col), key=name
            ).join(indexed_df, "left")
            if on_unseen == "error":
                unseen_error = raise_error(concat(lit(f"unseen {name}: "), name))
                indexed_df = indexed_df.withColumn(
                    index_col, coalesce(index_col, unseen_error)
                )
        return indexed_df.select(
            *df.columns, *(f"{name}_index" for name in self.columns)
        )

    def one_hot(
        self, df: DataFrame, drop_last: bool = True, on_unseen: OnUnseen = "error"
    ) -> DataFrame:
        """One-hot encode each column as `<column>_slot` (the active index) and `<column>_size`.

        A null slot represents the zero vector: the least frequent category with `drop_last`, or an ignored unseen one.
        """
        n_categories = dict(self.table.groupBy("column_name").count().collect())
        encoded_cols = []
        for name in self.columns:
            index = col(f"{name}_index")
            size = max(n_categories.get(name, 0) - drop_last, 0)
            encoded_cols += [
                when(index < size, index).alias(f"{name}_slot"),
                lit(size).alias(f"{name}_size"),
            ]
        return self.number(df, on_unseen).select(*df.columns, *encoded_cols)
