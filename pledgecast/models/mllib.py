"""Export features and models in native MLlib formats, for Spark applications without this library."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from pledgecast.functions.text import Tokenizer
from pledgecast.models.definition import ModelDefinition
from pledgecast.models.scoring import Model
from pledgecast.models.vectors import count_vectorizer
from pledgecast.operators.features import INTERCEPT, TERM, fit_feature_space
from pledgecast.schemas import (
    CATEGORICAL_FEATURES,
    MISSING_CATEGORY,
    MISSING_NUMBER,
    NUMERIC_FEATURES,
)
from pledgecast.sources import storage

FEATURES = "features"
VECTOR_COLUMNS = (
    *(f"{kind}_vector" for kind in (TERM, *CATEGORICAL_FEATURES)),
    FEATURES,
)


def vectorise(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    training_df: DataFrame,
    definition: ModelDefinition,
) -> tuple[DataFrame, DataFrame]:
    """Vectorise prepared rows without shuffling them.

    Return `passthrough_columns` and the `VECTOR_COLUMNS` for `df`, and a `slot, feature, idf` table
    describing the assembled vector. The vocabulary, IDF and category indices are fitted on `training_df`.
    """
    slots = fit_feature_space(
        training_df, definition.tokenizer, definition.vocabulary_size, definition.min_df
    ).table
    stages = _build_feature_stages(
        df.sparkSession,
        _collect_feature_table(slots, definition).sort_by("slot"),
        definition.tokenizer,
    )
    transformed = PipelineModel(stages).transform(df)
    empty_vector = array_to_vector(array().cast("array<double>"))
    vectors = {
        name: col(name) if name in transformed.columns else empty_vector
        for name in VECTOR_COLUMNS
    }
    # Strip MLlib's per-slot metadata, which would otherwise be repeated in every task and file footer.
    stripped = (
        vector.alias(name, metadata={"comment": "see the table of slots"})
        for name, vector in vectors.items()
    )
    return transformed.select(*passthrough_columns, *stripped), slots


def to_pipeline(model: Model) -> PipelineModel:
    """Convert `model` to an equivalent pipeline of built-in MLlib stages for scoring prepared campaigns."""
    if model.hash_slots:
        raise ValueError("a model of hashed features has no vocabulary to export")
    spark = model.weights.sparkSession
    weights = _collect_feature_table(model.weights, model.definition).sort_by("feature")
    scalar_features = weights.filter(
        pc.field("feature").isin([INTERCEPT, *NUMERIC_FEATURES])
    )
    scalar_weights = dict(
        zip(
            scalar_features["feature"].to_pylist(),
            scalar_features["weight"].to_pylist(),
        )
    )
    terms, *categories = (
        _filter_by_kind(weights, kind)["weight"].to_numpy()
        for kind in (TERM, *CATEGORICAL_FEATURES)
    )
    coefficients = np.concatenate(
        [
            terms,
            [scalar_weights.get(name, 0.0) for name in NUMERIC_FEATURES],
            *categories,
        ]
    )

    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        "success",
        DenseVector(coefficients),
        scalar_weights.get(INTERCEPT, 0.0),
    )
    classifier = LogisticRegressionModel(java_model).setThreshold(
        model.definition.threshold
    )
    return PipelineModel(
        [*_build_feature_stages(spark, weights, model.definition.tokenizer), classifier]
    )


def export_model(model: Model, path: str) -> None:
    """Save the model for `PipelineModel.load`, archiving any previous export in a sibling `_replaced` directory."""
    spark = model.weights.sparkSession
    if storage.list_names(spark, path) and not storage.exists(
        spark, storage.child(path, "stages")
    ):
        raise FileExistsError(f"{path} holds something other than an exported model")
    with storage.draft_in(spark, storage.parent(spark, path)) as staging_path:
        to_pipeline(model).save(staging_path)
        storage.archive_existing_output(spark, path)
        storage.rename(spark, staging_path, path)


def _collect_feature_table(
    features: DataFrame, definition: ModelDefinition
) -> pa.Table:
    """Collect the feature table to the driver, as MLlib needs it in memory. Fail if it exceeds the definition's limits."""
    limit = (
        definition.vocabulary_size
        + len(CATEGORICAL_FEATURES) * definition.max_categories
        + len(NUMERIC_FEATURES)
        + 1
    )
    if features.count() > limit:
        raise ValueError(
            f"over {limit:,} features are more than vocabulary_size and max_categories allow"
        )
    return features.toArrow()


def _filter_by_kind(features: pa.Table, kind: str) -> pa.Table:
    return features.filter(pc.starts_with(pc.field("feature"), f"{kind}:"))


def _build_feature_stages(
    spark: SparkSession, features: pa.Table, tokenizer: Tokenizer
) -> list[Transformer]:
    """Build the stages that produce the `VECTOR_COLUMNS`, with terms and categories ordered as in `features`.

    MLlib stages reject zero-length vectors, so a kind with no features gets no column.
    """

    def build_vectorizer(kind: str, output_col: str) -> Transformer:
        vocabulary = pc.utf8_slice_codeunits(
            _filter_by_kind(features, kind)["feature"], len(kind) + 1
        ).to_pylist()
        return (
            count_vectorizer(spark, vocabulary)
            .setInputCol(f"{kind}_values")
            .setOutputCol(output_col)
        )

    fill_null_exprs = [
        "lower(coalesce(text, '')) AS lower_text",
        *(
            f"coalesce({name}, {MISSING_NUMBER}) AS {name}_value"
            for name in NUMERIC_FEATURES
        ),
        *(
            f"array(coalesce({name}, '{MISSING_CATEGORY}')) AS {name}_values"
            for name in CATEGORICAL_FEATURES
        ),
    ]
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(fill_null_exprs)} FROM __THIS__"
        )
    ]
    assembler_inputs = [f"{name}_value" for name in NUMERIC_FEATURES]
    term_col, *category_cols, _ = VECTOR_COLUMNS
    if len(idf := _filter_by_kind(features, TERM)["idf"].fill_null(1.0).to_numpy()):
        regex_tokenizer = RegexTokenizer(
            pattern=tokenizer.pattern, gaps=False, toLowercase=False
        )
        remover = StopWordsRemover(
            stopWords=list(tokenizer.stop_words), caseSensitive=True
        )
        stages += [
            regex_tokenizer.setInputCol("lower_text").setOutputCol("tokens"),
            remover.setInputCol("tokens").setOutputCol(f"{TERM}_values"),
            build_vectorizer(TERM, "term_counts"),
            ElementwiseProduct(
                inputCol="term_counts", outputCol=term_col, scalingVec=DenseVector(idf)
            ),
            VectorSizeHint(
                inputCol=term_col, size=len(idf), handleInvalid="optimistic"
            ),
        ]
        assembler_inputs.insert(0, term_col)
    for kind, output_col in zip(CATEGORICAL_FEATURES, category_cols):
        if _filter_by_kind(features, kind).num_rows:
            stages.append(build_vectorizer(kind, output_col))
            assembler_inputs.append(output_col)
    return [*stages, VectorAssembler(inputCols=assembler_inputs, outputCol=FEATURES)]
