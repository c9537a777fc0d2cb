"""Online training of the success model on a stream of prepared campaigns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    monotonically_increasing_id,
    var_pop,
    when,
)

from pledgecast.functions.scores import sigmoid
from pledgecast.models.definition import ModelDefinition
from pledgecast.models.scoring import Model
from pledgecast.models.store import ModelStore
from pledgecast.operators.features import (
    INTERCEPT,
    extract_raw_features,
    is_not_stop_word,
)
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.splitting import TEST_SPLIT, labelled
from pledgecast.schemas import DOUBLE, KEY, LABEL, MODEL_WEIGHTS, build_schema
from pledgecast.sources.scratch import checkpoint_with_metric
from pledgecast.sources.tables import read_parquet
from pledgecast.streaming.job import StreamJob

MAX_RETAINED_MODELS = 10
# Upper bound on the second derivative of the log loss, so steps based on it never overshoot.
CURVATURE_BOUND = 0.25
# Each weight starts with a zero-mean prior equivalent to 20 observed campaigns.
PRIOR_CURVATURE = 20 * CURVATURE_BOUND
_STATE_SCHEMA = build_schema(*MODEL_WEIGHTS, curvature=DOUBLE)


class OnlineModel(StreamJob):
    """Updates the saved weights with one gradient step on each micro-batch's training rows.

    Terms, countries and currencies are each hashed into `vocabulary_size` buckets, which bounds the
    model size without dropping any words. Each weight is stored with its accumulated curvature, which
    acts as a precision estimate: the higher the curvature, the smaller the update.
    """

    def __init__(
        self, spark: SparkSession, folder: str, definition: ModelDefinition
    ) -> None:
        super().__init__(spark, folder)
        self._definition = definition
        self._store = ModelStore(spark, self.path("model"))

    @property
    def n_learned(self) -> int:
        """The number of rows the saved model has been trained on."""
        return (
            self._store.folder.latest().notes["n_learned"]
            if self._store.folder.versions
            else 0
        )

    def model(self) -> Model:
        """Return the model as of the last committed batch. The initial model is empty and predicts probability 0.5."""
        if not self._store.folder.versions:
            return Model(
                read_parquet(self.spark, _STATE_SCHEMA),
                self._definition,
                self._definition.vocabulary_size,
            )
        return replace(
            self._store.load(),
            weights=read_parquet(
                self.spark, _STATE_SCHEMA, self._store.folder.latest().path
            ),
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return labelled(stream_df).filter(TEST_SPLIT.is_training()).drop(KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._store.folder.find(batch_id):
            return
        updated_model, n_rows = learn(self.model(), batch_df)
        self._store.save(updated_model, batch_id, n_learned=self.n_learned + n_rows)
        self._store.folder.retire_all_but(
            range(batch_id - MAX_RETAINED_MODELS + 1, batch_id + 1)
        )

    def result(self) -> DataFrame:
        return self.model().weights


def learn(model: Model, batch_df: DataFrame) -> tuple[Model, int]:
    """Run one gradient step on a labelled batch and return the updated hashed model and the row count.

    Each weight's descent direction is its negative gradient divided by its curvature, both centered on the
    batch means to decouple the intercept. Features are correlated, so a full step would overshoot. The step
    size minimizes an upper bound on the loss, derived from the variance of the per-row margin changes.
    """
    indexed_df = batch_df.withColumn("row", monotonically_increasing_id())
    raw_features_df = extract_raw_features(
        indexed_df, ["row", LABEL], model.definition.tokenizer, merge_repeats=True
    )
    hashed_df = raw_features_df.filter(
        is_not_stop_word(model.definition.tokenizer)
    ).withColumn("feature", model.stored_name())
    features_df, n_rows = checkpoint_with_metric(
        hashed_df, count_if(col("feature") == INTERCEPT)
    )
    if not n_rows:
        return model, 0

    def compute_dot_products(coef_df: DataFrame, coef_column: str) -> DataFrame:
        joined_df = LookupTable.stored(
            coef_df.select("feature", coef_column), "feature"
        ).join(features_df, "left")
        return joined_df.groupBy("row", LABEL).agg(
            expr(f"coalesce(sum(amount * {coef_column}), 0) AS total")
        )

    errors_df = compute_dot_products(model.weights, "weight").select(
        "row", (sigmoid(col("total")) - col(LABEL)).alias("error")
    )
    errors_df, mean_error = checkpoint_with_metric(errors_df, avg("error"))
    amount = col("amount")
    is_intercept = col("feature") == INTERCEPT
    sum_of_squares = when(is_intercept, n_rows).otherwise(
        F.sum(amount * amount) - F.sum(amount) ** 2 / n_rows
    )
    updates_df = (
        LookupTable.stored(errors_df, "row")
        .join(features_df)
        .groupBy("feature")
        .agg(
            F.sum(amount * (col("error") - mean_error)).alias("gradient"),
            F.abs(sum_of_squares).alias("spread"),
        )
        .join(model.weights.drop("idf"), "feature", "full")
        .fillna(
            {
                "gradient": 0.0,
                "spread": 0.0,
                "weight": 0.0,
                "curvature": PRIOR_CURVATURE,
            }
        )
        .withColumn("new_curvature", col("curvature") + CURVATURE_BOUND * col("spread"))
        .withColumn("direction", expr("-gradient / new_curvature"))
    )
    updates_df, (descent_rate, curvature_penalty) = checkpoint_with_metric(
        updates_df,
        expr(
            "array(-sum(gradient * direction), sum(curvature * direction * direction))"
        ),
    )
    mean_shift, shift_variance = (
        compute_dot_products(updates_df, "direction")
        .agg(avg("total"), var_pop("total"))
        .first()
    )
    step_size = (
        descent_rate / (curvature_penalty + CURVATURE_BOUND * n_rows * shift_variance)
        if curvature_penalty
        else 0.0
    )

    intercept_step = -step_size * mean_shift - n_rows * mean_error / col(
        "new_curvature"
    )
    step = when(is_intercept, intercept_step).otherwise(step_size * col("direction"))
    weights_df = updates_df.withColumn("weight", col("weight") + step)
    state_df = weights_df.selectExpr(
        "feature", "weight", "double(null) AS idf", "new_curvature AS curvature"
    )
    return replace(model, weights=state_df), n_rows
