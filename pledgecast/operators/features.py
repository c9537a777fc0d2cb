"""Extraction, selection and statistics for the model's named features.

A prepared campaign has 'term:<term>' for each term in its text, weighted by TF-IDF; 'days_campaign',
'days_prep' and 'goal', with nulls filled with -1; and 'country:<code>' and 'currency:<code>', set to 1.
Vectors are stored in long format, one row per non-zero entry, so they can be queried like any table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from pledgecast.functions.codes import or_unknown
from pledgecast.functions.text import Tokenizer, run_length, run_token
from pledgecast.operators.categories import category_counts
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import top_k_by_count
from pledgecast.operators.terms import (
    VOCABULARY_SIZE,
    inverse_document_frequency,
    term_statistics,
)
from pledgecast.schemas import (
    CATEGORICAL_FEATURES,
    DOUBLE,
    INT,
    MISSING_NUMBER,
    NUMERIC_FEATURES,
    STRING,
    build_schema,
)
from pledgecast.sources.tables import create_small_dataframe

INTERCEPT = "intercept"
TERM = "term"
TERM_PREFIX = f"{TERM}:"
FEATURE_SPACE_SCHEMA = build_schema(slot=INT, feature=STRING, idf=DOUBLE)


def numeric_feature_values() -> list[Column]:
    """Return the numeric feature columns with nulls replaced by `MISSING_NUMBER`."""
    return [coalesce(name, lit(float(MISSING_NUMBER))) for name in NUMERIC_FEATURES]


def feature_fingerprint() -> Column:
    """Return a 64-bit hash of all feature input columns."""
    return xxhash64(
        "text", *numeric_feature_values(), *map(or_unknown, CATEGORICAL_FEATURES)
    )


def is_not_stop_word(tokenizer: Tokenizer) -> Column:
    """Return a predicate that is true unless `feature` is a stop word term."""
    return ~col("feature").startswith(TERM_PREFIX) | tokenizer.is_term(
        f"substr(feature, {len(TERM_PREFIX) + 1})"
    )


def extract_raw_features(
    df: DataFrame, keep_cols: Sequence[str], tokenizer: Tokenizer, merge_repeats: bool
) -> DataFrame:
    """Explode each row into unweighted features (`keep_cols`, `feature`, `amount`) without a shuffle.

    With `merge_repeats`, a repeated token yields one row with its count. Otherwise each occurrence yields
    a row with amount 1, which is cheaper when amounts are only summed. The intercept and stop words are
    included, for a downstream join to keep or drop.
    """
    categories = [
        concat(lit(f"{name}:"), or_unknown(name)) for name in CATEGORICAL_FEATURES
    ]
    non_text_features = [*map(lit, NUMERIC_FEATURES), lit(INTERCEPT), *categories]
    entry, position = col("entry"), col("place")
    if merge_repeats:
        entries = tokenizer.token_runs("text")
        token = run_token(entry)
        count = run_length(entry)
    else:
        entries = tokenizer.tokens("text")
        token = entry
        count = lit(1)
    is_token = position >= len(non_text_features)
    amount = when(is_token, count)
    for index, value in enumerate(numeric_feature_values()):
        amount = amount.when(position == index, value)
    return df.select(
        "*",
        posexplode(concat(array(*non_text_features), entries)).alias("place", "entry"),
    ).select(
        *keep_cols,
        when(is_token, concat(lit(TERM_PREFIX), token))
        .otherwise(entry)
        .alias("feature"),
        amount.otherwise(1.0).alias("amount"),
    )


def feature_statistics(
    df: DataFrame, tokenizer: Tokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_uses` and `n_campaigns` per group, `kind` ('term' or a categorical column) and `name`.

    Both counts are additive across groups, so one pass over the text supports any combination of groups.
    """
    terms_df = term_statistics(df, tokenizer, by).selectExpr(
        *by, f"'{TERM}' AS kind", "term AS name", "n_uses", "n_campaigns"
    )
    categories_df = category_counts(df, by=by).selectExpr(
        *by,
        "column_name AS kind",
        "category AS name",
        "n_rows AS n_uses",
        "n_rows AS n_campaigns",
    )
    return terms_df.unionByName(categories_df)


def select_features(
    stats_df: DataFrame, vocabulary_size: Column, min_df: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Select all categories and the most frequent terms in at least `min_df` campaigns, with `rank` per `kind`."""
    is_category = col("kind") != TERM
    eligible_df = stats_df.filter(is_category | (col("n_campaigns") >= min_df))
    return top_k_by_count(
        eligible_df,
        [*by, "kind"],
        "n_uses",
        "name",
        when(~is_category, vocabulary_size),
    )


def fit_feature_space(
    train_df: DataFrame,
    tokenizer: Tokenizer,
    vocabulary_size: int = VOCABULARY_SIZE,
    min_df: int = 1,
) -> LookupTable:
    """Fit a feature lookup table on `train_df`, with `slot`, `feature` and, for terms, `idf`.

    Slots are assigned in order to vocabulary terms, numeric features, countries and currencies.
    """
    selected_df = select_features(
        feature_statistics(train_df, tokenizer), lit(vocabulary_size), lit(min_df)
    )
    kind, rank = col("kind"), col("rank")
    counts_by_kind = dict(selected_df.groupBy(kind).count().collect())
    numeric_rows = [
        (slot, name, None)
        for slot, name in enumerate(NUMERIC_FEATURES, start=counts_by_kind.get(TERM, 0))
    ]

    slot, offset = when(kind == TERM, rank), counts_by_kind.get(TERM, 0) + len(
        numeric_rows
    )
    for name in CATEGORICAL_FEATURES:
        slot = slot.when(kind == name, rank + offset)
        offset += counts_by_kind.get(name, 0)

    idf = inverse_document_frequency(
        train_df.agg(F.count("*")).scalar(), col("n_campaigns")
    )
    features_df = selected_df.select(
        slot.cast("int").alias("slot"),
        concat_ws(":", kind, "name").alias("feature"),
        when(kind == TERM, idf).alias("idf"),
    )
    return LookupTable.computed(
        features_df.unionByName(
            create_small_dataframe(
                train_df.sparkSession, numeric_rows, FEATURE_SPACE_SCHEMA
            )
        ),
        "feature",
    )


def assemble(
    df: DataFrame,
    keep_cols: Sequence[str],
    tokenizer: Tokenizer,
    feature_space: LookupTable,
) -> DataFrame:
    """Return the non-zero entries of each row's feature vector: `keep_cols`, `slot`, `feature`, `feature_value`."""
    matched_df = feature_space.join(
        extract_raw_features(df, keep_cols, tokenizer, merge_repeats=True)
    )
    entries_df = matched_df.selectExpr(
        *keep_cols, "slot", "feature", "amount * coalesce(idf, 1D) AS feature_value"
    )
    return entries_df.filter("feature_value != 0")


def scale_statistics(
    df: DataFrame, tokenizer: Tokenizer, feature_space: LookupTable
) -> DataFrame:
    """Compute the mean, sample standard deviation, min and max over `df` of each feature in `feature_space`.

    Only non-zero entries are aggregated. The zeros are merged in afterwards as a second group, which
    is exact and avoids the catastrophic cancellation of the sum-of-squares formula.
    """
    n_rows = df.count()
    all_slots_df = feature_space.table.select(
        "slot", lit(None).cast("double").alias("feature_value")
    )
    nonzero_stats_df = (
        assemble(df, [], tokenizer, feature_space)
        .select(*all_slots_df.columns)
        .unionByName(all_slots_df)
        .groupBy("slot")
        .agg(
            F.count("feature_value").alias("n_nonzero"),
            avg("feature_value").alias("mean"),
            var_pop("feature_value").alias("variance"),
            F.min("feature_value").alias("low"),
            F.max("feature_value").alias("high"),
        )
        .fillna(0.0)
    )
    n_nonzero = col("n_nonzero")
    mean = col("mean")
    density = try_divide(n_nonzero, lit(n_rows))
    squared_deviations = n_nonzero * (col("variance") + mean * mean * (1 - density))
    implicit_zero = when(n_nonzero < n_rows, 0.0)
    return (
        nonzero_stats_df.join(feature_space.table, "slot")
        .filter(lit(n_rows > 0))
        .select(
            "feature",
            n_nonzero,
            (mean * density).alias("mean_value"),
            sqrt(squared_deviations / max(n_rows - 1, 1)).alias("std_dev"),
            least("low", implicit_zero).alias("min_value"),
            greatest("high", implicit_zero).alias("max_value"),
        )
    )


def find_unseen_values(
    df: DataFrame, is_training: Column, tokenizer: Tokenizer
) -> DataFrame:
    """Return the terms and categories that occur only outside the training set, with their campaign counts."""
    return (
        feature_statistics(
            df.withColumn("is_training", is_training), tokenizer, by=["is_training"]
        )
        .groupBy("kind", col("name").alias("unseen_value"))
        .agg(
            bool_or("is_training").alias("is_seen"),
            F.sum("n_campaigns").alias("n_campaigns"),
        )
        .filter(~col("is_seen"))
        .drop("is_seen")
    )
