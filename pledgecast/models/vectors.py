"""Convert campaigns to sparse feature vectors for MLlib training.

A layout is bounded by the model size: at most `vocabulary_size` terms per feature rule, plus a validated
number of categories. Vectorizing rows requires no shuffle.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    format_string,
    get,
    isnotnull,
    lit,
    raise_error,
    transform,
    unwrap_udt,
    when,
)

from pledgecast.functions.codes import or_unknown
from pledgecast.functions.text import Tokenizer
from pledgecast.operators.features import (
    TERM,
    select_features,
    feature_statistics,
    numeric_feature_values,
)
from pledgecast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, build_schema
from pledgecast.sources.tables import read_parquet

COUNTS = "counts"
# Value of the `type` field that marks a sparse vector in the VectorUDT struct.
SPARSE_VECTOR_TYPE = 0


class FeatureRule(NamedTuple):
    """The row filter (a SQL predicate) and limits used to fit a feature set."""

    rows: str
    vocabulary_size: int
    min_df: int
    max_categories: int


class FeatureSet(NamedTuple):
    """A rule's feature mask and IDF weights, indexed by slot. IDF is NaN for non-term features.

    `row_share` is the fraction of the rule's rows that contain the feature, or 1 for numeric features.
    """

    is_present: np.ndarray
    idf: np.ndarray
    row_share: np.ndarray


@dataclass(frozen=True, eq=False)
class VectorLayout:
    """Maps the features of all rules to vector slots: terms and categories first, then numeric features."""

    tokenizer: Tokenizer
    counted_tokens: list[str]
    names: pa.ChunkedArray
    groups: np.ndarray
    features: dict[FeatureRule, FeatureSet]

    @classmethod
    def fit(
        cls,
        campaigns_df: DataFrame,
        tag_cols: Sequence[str],
        tokenizer: Tokenizer,
        rules: Sequence[FeatureRule],
    ) -> VectorLayout:
        """Fit the feature sets for all `rules` in a single pass over the text."""
        selected = _collect_features(
            feature_statistics(campaigns_df, tokenizer, tag_cols),
            rules,
            is_grouped=bool(tag_cols),
        )
        slots = (
            selected.group_by(["feature", "kind", "token"])
            .aggregate([])
            .sort_by("feature")
            .combine_chunks()
        )
        selected = selected.append_column(
            "slot", pc.index_in(selected["feature"], slots["feature"])
        )
        groups = np.where(pc.equal(slots["kind"], TERM), "text", "categories")
        return cls(
            tokenizer,
            counted_tokens=slots["token"].to_pylist(),
            names=pa.chunked_array(
                [
                    *slots["feature"].chunks,
                    pa.array(NUMERIC_FEATURES, slots["feature"].type),
                ]
            ),
            groups=np.append(groups, ["numbers"] * len(NUMERIC_FEATURES)),
            features={
                rule: _build_feature_set(
                    selected.filter(pc.field("rule") == rule_index), slots.num_rows
                )
                for rule_index, rule in enumerate(rules)
            },
        )

    def write_vectors(
        self, campaigns_df: DataFrame, keep_cols: Sequence[str], path: str
    ) -> DataFrame:
        """Write `keep_cols` and the unweighted `COUNTS` vector to a new Parquet table and read it back."""
        spark = campaigns_df.sparkSession
        category_tokens = [
            _category_token(lit(name), or_unknown(name))
            for name in CATEGORICAL_FEATURES
        ]
        tokens_df = campaigns_df.select(
            *keep_cols,
            concat(array(*category_tokens), self.tokenizer.tokens("text")).alias(
                "tokens"
            ),
            array(*numeric_feature_values()).alias("numbers"),
        )
        vectorizer = (
            count_vectorizer(spark, self.counted_tokens)
            .setInputCol("tokens")
            .setOutputCol(COUNTS)
        )
        # Append the numeric features directly to the sparse vector struct. VectorAssembler would do the
        # same, but it adds per-slot names to the schema metadata, which is serialized with every task.
        vector_struct = expr(f"""named_struct(
                'type', {COUNTS}.type,
                'size', {len(self.names)},
                'indices', concat({COUNTS}.indices, sequence({len(self.counted_tokens)}, {len(self.names) - 1})),
                'values', concat({COUNTS}.values, numbers))""")
        (
            vectorizer.transform(tokens_df)
            .select(*keep_cols, "numbers", unwrap_udt(COUNTS).alias(COUNTS))
            .select(*keep_cols, vector_struct.alias(COUNTS))
            .write.parquet(path)
        )
        return read_parquet(
            spark,
            build_schema(
                *(tokens_df.schema[name] for name in keep_cols), **{COUNTS: VectorUDT()}
            ),
            path,
        )


def scale_vectors(
    vectors_df: DataFrame, weights: np.ndarray, output_col: str
) -> DataFrame:
    """Add `output_col`, the element-wise product of the `COUNTS` vector and `weights`."""
    return ElementwiseProduct(
        scalingVec=DenseVector(weights), inputCol=COUNTS, outputCol=output_col
    ).transform(vectors_df)


def write_sliced_vectors(
    vectors_df: DataFrame, keep_cols: Sequence[str], slot_mask: np.ndarray, path: str
) -> DataFrame:
    """Write `keep_cols` and `COUNTS`, sliced by `slot_mask` and reindexed from 0, to a new table and read it back.

    VectorSlicer would iterate over all selected slots for every row. Instead, each entry is multiplied by
    its new 1-based index, or by 0 if it is dropped. Dividing by the original value recovers that index.
    """
    scaled_df = scale_vectors(vectors_df, np.cumsum(slot_mask) * slot_mask, "placed")
    entries = arrays_zip(
        *(unwrap_udt(name)["values"].alias(name) for name in ("placed", COUNTS))
    )
    vector_struct = expr(f"""named_struct(
            'type', {SPARSE_VECTOR_TYPE}Y,
            'size', {slot_mask.sum()},
            'indices', transform(entries, entry -> int(rint(entry.placed / entry.{COUNTS})) - 1),
            'values', entries.{COUNTS})""")
    (
        scaled_df.select(
            *keep_cols,
            F.filter(entries, lambda entry: entry["placed"] != 0).alias("entries"),
        )
        .select(*keep_cols, vector_struct.alias(COUNTS))
        .write.parquet(path)
    )
    schema = build_schema(
        *(vectors_df.schema[name] for name in keep_cols), **{COUNTS: VectorUDT()}
    )
    return read_parquet(vectors_df.sparkSession, schema, path)


def with_dot_product(
    vectors_df: DataFrame, weights: np.ndarray, output_col: str
) -> DataFrame:
    """Add `output_col`, the dot product of `COUNTS` and `weights`."""
    total = aggregate(
        unwrap_udt(output_col)["values"], lit(0.0), lambda acc, x: acc + x
    )
    return scale_vectors(vectors_df, weights, output_col).withColumn(output_col, total)


def vector_size(vector_col: str) -> Column:
    """Return the length of a dense or sparse vector."""
    return coalesce(
        unwrap_udt(vector_col)["size"], F.size(unwrap_udt(vector_col)["values"])
    )


def non_zero_entries(vector_col: str) -> Column:
    """Return the `slot` and `value` of each non-zero entry of a dense or sparse vector, in slot order."""
    values = unwrap_udt(vector_col)["values"]
    slots = coalesce(
        unwrap_udt(vector_col)["indices"], transform(values, lambda _, index: index)
    )
    return F.filter(
        arrays_zip(slots.alias("slot"), values.alias("value")),
        lambda entry: entry["value"] != 0,
    )


def _category_token(kind: Column | str, category: Column | str) -> Column:
    """Encode a category as a token. The uppercase prefix avoids collisions with the lowercase text tokens."""
    return concat_ws(":", lit("C"), kind, category)


def _collect_features(
    stats_df: DataFrame, rules: Sequence[FeatureRule], is_grouped: bool
) -> pa.Table:
    """Collect each rule's terms and categories: `rule` (index in `rules`), `kind`, `feature`, `token`, `n_campaigns`."""

    def lookup_by_rule(values: Iterable[int]) -> Column:
        return get(lit(list(values)), "rule")

    matching_rules = array(
        *(when(expr(rule.rows), rule_index) for rule_index, rule in enumerate(rules))
    )
    rule_stats_df = stats_df.withColumn("rule", explode(matching_rules)).filter(
        isnotnull("rule")
    )
    if is_grouped:
        rule_stats_df = rule_stats_df.groupBy("rule", "kind", "name").agg(
            F.sum("n_uses").alias("n_uses"), F.sum("n_campaigns").alias("n_campaigns")
        )
    vocabulary_size = lookup_by_rule(rule.vocabulary_size for rule in rules)
    min_df = lookup_by_rule(rule.min_df for rule in rules)
    max_categories = lookup_by_rule(rule.max_categories for rule in rules)
    is_within_limit = (col("kind") == TERM) | (col("rank") < max_categories)
    limit_error = raise_error(
        format_string(
            "%s has over %,d categories; see max_categories", "kind", max_categories
        )
    )
    token = when(col("kind") == TERM, col("name")).otherwise(
        _category_token("kind", "name")
    )
    return (
        select_features(rule_stats_df, vocabulary_size, min_df, by=["rule"])
        .select(
            "rule",
            "kind",
            when(is_within_limit, concat_ws(":", "kind", "name"))
            .otherwise(limit_error)
            .alias("feature"),
            token.alias("token"),
            "n_campaigns",
        )
        .toArrow()
    )


def _build_feature_set(selected: pa.Table, n_token_slots: int) -> FeatureSet:
    """Index one rule's `selected` terms and categories by slot. Numeric features come last and are always present."""
    size = n_token_slots + len(NUMERIC_FEATURES)
    is_present = np.arange(size) >= n_token_slots
    idf = np.full(size, np.nan)
    is_present[selected["slot"].to_numpy()] = True
    terms, countries = (
        selected.filter(pc.field("kind") == kind) for kind in (TERM, "country")
    )
    # Every row has exactly one country, so the country counts sum to the row count.
    n_rows = countries["n_campaigns"].to_numpy().sum()
    idf[terms["slot"].to_numpy()] = np.log(
        (n_rows + 1) / (terms["n_campaigns"].to_numpy() + 1)
    )
    row_share = is_present.astype(float)
    row_share[selected["slot"].to_numpy()] = selected["n_campaigns"].to_numpy() / n_rows
    return FeatureSet(is_present, idf, row_share)


def count_vectorizer(
    spark: SparkSession, vocabulary: Sequence[str]
) -> CountVectorizerModel:
    """Build a model like `CountVectorizerModel.from_vocabulary`, but without one JVM call per term."""
    characters = set("".join(vocabulary))
    separator = next(
        code for code in itertools.count(ord("A")) if chr(code) not in characters
    )
    pattern = spark._jvm.java.util.regex.Pattern.compile(rf"\x{{{separator:x}}}")
    # For an empty vocabulary, splitting a lone separator with limit 0 drops the empty strings and gives an empty array.
    java_vocabulary = (
        pattern.split(chr(separator).join(vocabulary), -1)
        if vocabulary
        else pattern.split(chr(separator), 0)
    )
    uid = f"counter_{uuid.uuid4().hex[:12]}"
    return CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(
            uid, java_vocabulary
        )
    )
