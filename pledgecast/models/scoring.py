"""Score campaigns by joining their features to a model's weights table.

Storing weights by feature name makes models easy to inspect, compare and average, allows externally
trained weights to be served unchanged, and puts no limit on model size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from pledgecast.functions.scores import apply_threshold, sigmoid
from pledgecast.models.definition import ModelDefinition
from pledgecast.operators.features import (
    INTERCEPT,
    TERM_PREFIX,
    extract_raw_features,
    feature_fingerprint,
    is_not_stop_word,
)
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import top_k_per_group
from pledgecast.schemas import KEY, LABEL
from pledgecast.sources.scratch import lasting_results


@dataclass(frozen=True)
class Model:
    """A `weights` table (`feature`, `weight`, `idf`) and the definition that supplies its tokenizer and threshold.

    If `hash_slots` is set, terms and categories are hashed into that many buckets per feature type, with
    names like 'term:#17'.
    """

    weights: DataFrame
    definition: ModelDefinition
    hash_slots: int | None = None

    @cached_property
    def lookup(self) -> LookupTable:
        """Lookup table of `weight` and `scale` (value per occurrence), keyed by `stored_name`, without stop words."""
        scale = coalesce(
            when(col("feature").startswith(TERM_PREFIX), col("idf")), lit(1.0)
        )
        filtered_df = self.weights.filter(is_not_stop_word(self.definition.tokenizer))
        with lasting_results():
            return LookupTable.computed(
                filtered_df.select(
                    expr("feature AS _name"), "weight", scale.alias("scale")
                ),
                "_name",
            )

    def stored_name(self) -> Column:
        """Return the join key that matches `feature` to `weights`, applying feature hashing if enabled."""
        feature = col("feature")
        if not self.hash_slots:
            return feature
        prefix = substring_index(feature, ":", 1)
        bucket = pmod(xxhash64(feature), lit(self.hash_slots))
        hashed_name = concat_ws(":#", prefix, bucket)
        return when(prefix == feature, feature).when(
            is_not_stop_word(self.definition.tokenizer), hashed_name
        )

    def with_weights(self, features_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row's `feature` to its `weight` and `scale`."""
        return self.lookup.join(
            features_df.withColumn("_name", self.stored_name()), how
        ).drop("_name")

    def decide(self, margin: Column) -> Column:
        """Convert a margin to a 0/1 prediction using this model's threshold."""
        return apply_threshold(sigmoid(margin), self.definition.threshold)

    def with_predictions(self, scored_df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` to rows that have this model's `margin`."""
        margin = col("margin")
        return scored_df.withColumns(
            {"probability": sigmoid(margin), "prediction": self.decide(margin)}
        )

    def score(self, df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
        """Return each row's `keep` columns with `margin`, `probability` and `prediction`.

        Every row is scored: nulls are filled, and features unknown to the model contribute 0.
        """
        return self.with_predictions(margins(df, keep, {"margin": self}))

    def contributions(self, df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
        """Return each feature's nonzero contribution to each row's margin, excluding the intercept.

        The result has the `keep` columns, `feature` and `contribution`.
        """
        features_df = extract_raw_features(
            df, keep, self.definition.tokenizer, merge_repeats=True
        )
        contributions_df = self.with_weights(features_df).selectExpr(
            *keep, "feature", "amount * scale * weight AS contribution"
        )
        return contributions_df.filter(
            f"contribution != 0 AND feature != '{INTERCEPT}'"
        )

    def explain(
        self, df: DataFrame, keep: Sequence[str] = (KEY,), k: int = 3
    ) -> DataFrame:
        """Return the top `k` contributions by absolute value per `keep` group, with their rank in `place`."""
        top_df = top_k_per_group(
            self.contributions(df, keep),
            keep,
            [F.abs("contribution").desc(), "feature"],
            k,
        )
        return top_df.select(*keep, "place", "feature", "contribution")

    def influence(self, df: DataFrame) -> DataFrame:
        """Aggregate nonzero contributions per feature: row count, mean and sum of absolute values."""
        return (
            self.contributions(df, keep=[])
            .groupBy("feature")
            .agg(
                count("*").alias("n_campaigns"),
                avg("contribution").alias("mean_contribution"),
                F.sum(F.abs("contribution")).alias("total_influence"),
            )
        )


def margins(
    df: DataFrame, keep: Sequence[str], models: Mapping[str, Model]
) -> DataFrame:
    """Return each row's `keep` columns and its log-odds of success in one column per model name.

    Text is tokenized once for all models. A row's contributions are aggregated map-side, so only one
    narrow row per campaign is shuffled. No unique key is required: rows are identified by a fingerprint of
    their features, and duplicates are scored together. A generated row ID could change on task retry.
    """
    tokenizers = [model.definition.tokenizer for model in models.values()]
    if len({tokenizer.pattern for tokenizer in tokenizers}) != 1:
        raise ValueError(
            "models that are scored together must share their token pattern"
        )
    fingerprinted_df = df.withColumn(
        "_mark", xxhash64(spark_partition_id(), feature_fingerprint())
    )
    features_df = extract_raw_features(
        fingerprinted_df, [*keep, "_mark"], tokenizers[0], merge_repeats=False
    )
    for name, model in models.items():
        contribution = expr("coalesce(amount * scale * weight, 0D)")
        features_df = model.with_weights(features_df, "left").select(
            *features_df.columns, contribution.alias(name)
        )
    n_copies = count_if(col("feature") == INTERCEPT)
    return (
        features_df.groupBy(*keep, "_mark")
        .agg(
            n_copies.alias("_n_equal"),
            *((F.sum(name) / n_copies).alias(name) for name in models),
        )
        .withColumn("_copy", explode(sequence(lit(1), "_n_equal")))
        .select(*keep, *models)
    )


def predictions_by_model(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one row per input row and model, with ID, label, `model_name` and `prediction`."""
    keep = [KEY, LABEL]
    predictions_df = margins(df, keep, models).withColumns(
        {name: m.decide(col(name)) for name, m in models.items()}
    )
    return predictions_df.unpivot(keep, list(models), "model_name", "prediction")
