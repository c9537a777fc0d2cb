"""Train one or more models on the same campaigns.

Tuning and experiments fit many models that differ in training rows, vocabulary or penalty. Processing the
text is the expensive part, so a `TrainingDataset` needs only two passes over it for any number of fits: one
to count terms, and one to write each row's count vector. Each fit then masks the features that its own
training rows would not have selected, and computes IDF from those rows too. Held-out rows therefore never
leak into a model, exactly as if the feature pipeline were refitted every time.

Standardisation cancels any per-feature scaling, so standardised fits run on the raw counts, and the
weights are divided by the IDF afterwards.

MLlib's optimiser collects a dense gradient to the driver on every pass, including masked features. A fit
with many inactive features (masked, or held at 0 by the L1 penalty) therefore runs on a copy of its rows
without them. An L2 penalty leaves every term active and takes dozens of passes to converge, so
high-dimensional L2 fits use `ridge`, which finds the same optimum and keeps gradients on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from pledgecast.models import ridge
from pledgecast.models.definition import ITERATIONS_TO_CONVERGE, ModelDefinition
from pledgecast.models.scoring import Model
from pledgecast.models.vectors import (
    COUNTS,
    FeatureRule,
    VectorLayout,
    with_dot_product,
    scale_vectors,
    write_sliced_vectors,
)
from pledgecast.operators.features import INTERCEPT
from pledgecast.operators.splitting import labelled
from pledgecast.schemas import LABEL, MODEL_WEIGHTS
from pledgecast.sources.scratch import short_lived_path

EVERY_ROW = "true"
# Finite log-odds whose probability is effectively 1.
CERTAIN_MARGIN = 36.0
# With fewer rows than this per task, scheduling overhead dominates each iteration.
MIN_ROWS_PER_TASK = 25_000
MAX_CONCURRENT_FITS = 8
# Approximate maximum number of inputs per node in the tree aggregation of gradients.
GRADIENT_FAN_IN = 64
# Up to this many inactive features (256 KiB per pass) do not justify copying the rows to drop them.
MAX_IDLE_SLOTS = 32_768
# Up to this many features (512 KiB per pass), even a long fit can collect its gradients to the driver.
MAX_COLLECTED_SLOTS = 65_536


@dataclass(frozen=True)
class Trial:
    """A model to fit, with SQL predicates on the dataset's tag columns that select training and evaluation rows."""

    definition: ModelDefinition
    fit_rows: str = EVERY_ROW
    judged_rows: str = EVERY_ROW

    @property
    def feature_rule(self) -> FeatureRule:
        """The feature selection rule for this trial."""
        limits = (
            self.definition.vocabulary_size,
            self.definition.min_df,
            self.definition.max_categories,
        )
        return FeatureRule(self.fit_rows, *limits)

    def essence(self) -> Trial:
        """Return a canonical trial for deduplicating equivalent fits. Without a penalty, `mix` has no effect."""
        l1_ratio = self.definition.mix if self.definition.penalty else 0.0
        return Trial(replace(self.definition, mix=l1_ratio), self.fit_rows)


@dataclass(frozen=True, eq=False)
class FitResult:
    """A trial's raw-count weights in the dataset's vector layout. `objective` is None if a class was missing."""

    trial: Trial
    is_used: np.ndarray
    n_terms: int
    weights: np.ndarray
    intercept: float
    objective: float | None

    @property
    def n_features(self) -> int:
        """The number of features available to the model, excluding the intercept."""
        return int(self.is_used.sum())


class TrainingDataset:
    """Labelled campaigns written to shared storage as count vectors for a given set of trials."""

    def __init__(
        self,
        vectors: DataFrame,
        layout: VectorLayout,
        label_counts: dict[str, Sequence[int]],
    ) -> None:
        """`label_counts` maps each row predicate to its success and failure counts."""
        self._vectors = vectors
        self._layout = layout
        self._outcomes = label_counts
        self._n_splits = vectors.rdd.getNumPartitions()

    def n_rows(self, predicate: str) -> int:
        """Return the number of rows matching `predicate`, which must come from one of the trials."""
        return sum(self._outcomes[predicate])

    def fit(self, trial: Trial) -> FitResult:
        """Fit one trial. Empty or single-class training data gives a constant model with a finite intercept."""
        definition = trial.definition
        features = self._layout.features[trial.feature_rule]
        is_used = features.is_present & np.isin(
            self._layout.groups, definition.feature_groups
        )
        n_terms = int(is_used[self._layout.groups == "text"].sum())
        n_success, n_failure = self._outcomes[trial.fit_rows]
        if not (n_success and n_failure):
            intercept = (
                CERTAIN_MARGIN * float(np.sign(n_success - n_failure))
                if definition.fit_intercept
                else 0.0
            )
            return FitResult(
                trial,
                is_used,
                n_terms,
                np.zeros(len(is_used)),
                intercept,
                objective=None,
            )

        scales = is_used * (
            features.idf != 0
            if definition.standardise
            else np.nan_to_num(features.idf, nan=1.0)
        )
        is_active = (scales != 0) & ~_stays_at_zero(features.row_share, definition)
        weights = np.zeros(len(is_used))
        with self._fitted_rows(trial, is_active) as (train_df, feature_mask):
            weights[feature_mask], intercept, objective = _minimise_objective(
                train_df, scales[feature_mask], definition, self._tasks(trial)
            )
        return FitResult(trial, is_used, n_terms, weights, intercept, objective)

    def fit_all(self, trials: Sequence[Trial]) -> list[FitResult]:
        """Fit the trials, deduplicating equivalent ones and running them concurrently when cores are available."""
        unique_trials = list(dict.fromkeys(trial.essence() for trial in trials))
        spark = self._vectors.sparkSession
        concurrency = (
            spark.sparkContext.defaultParallelism
            // max(map(self._tasks, unique_trials))
            + 1
        )
        with ThreadPoolExecutor(min(concurrency, MAX_CONCURRENT_FITS)) as pool:
            futures = {
                trial: pool.submit(inheritable_thread_target(spark)(self.fit), trial)
                for trial in unique_trials
            }
            return [
                replace(futures[trial.essence()].result(), trial=trial)
                for trial in trials
            ]

    def judged_margins(self, fits: Sequence[FitResult]) -> DataFrame:
        """Score each fit on its evaluation rows, returning the label, `fit` (its index in `fits`) and `margin`."""
        margin_dfs = []
        for predicate in dict.fromkeys(fit.trial.judged_rows for fit in fits):
            eval_df = self._vectors.where(predicate)
            margin_structs = []
            for fit_index, fit in enumerate(fits):
                if fit.trial.judged_rows == predicate:
                    eval_df = with_dot_product(eval_df, fit.weights, f"sum_{fit_index}")
                    margin_structs.append(
                        struct(lit(fit_index), col(f"sum_{fit_index}") + fit.intercept)
                    )
            margin_dfs.append(
                eval_df.select(
                    LABEL, inline(array(*margin_structs)).alias("fit", "margin")
                )
            )
        return reduce(DataFrame.unionByName, margin_dfs)

    def model(self, fit: FitResult) -> Model:
        """Convert a fit to a `Model` that remains valid after the dataset is cleaned up."""
        idf = self._layout.features[fit.trial.feature_rule].idf
        feature_names = self._layout.names.filter(fit.is_used)
        rescaled_weights = fit.weights / np.where(idf > 0, idf, 1.0)
        table = pa.table(
            {
                "feature": pa.chunked_array(
                    [pa.array([INTERCEPT], feature_names.type), *feature_names.chunks]
                ),
                "weight": np.append(fit.intercept, rescaled_weights[fit.is_used]),
                "idf": pa.array(np.append(np.nan, idf[fit.is_used]), from_pandas=True),
            }
        )
        weights_df = self._vectors.sparkSession.createDataFrame(table, MODEL_WEIGHTS)
        return Model(
            weights_df.coalesce(math.ceil(table.num_rows / MIN_ROWS_PER_TASK)),
            fit.trial.definition,
        )

    def _tasks(self, trial: Trial) -> int:
        return max(
            1, min(self._n_splits, self.n_rows(trial.fit_rows) // MIN_ROWS_PER_TASK)
        )

    @contextmanager
    def _fitted_rows(
        self, trial: Trial, is_active: np.ndarray
    ) -> Iterator[tuple[DataFrame, np.ndarray]]:
        """Yield the trial's training rows and a mask of the retained features, which include all active ones."""
        train_df = self._vectors.where(trial.fit_rows)
        if is_active.any() and (~is_active).sum() > MAX_IDLE_SLOTS:
            with short_lived_path(train_df.sparkSession, "vectors") as path:
                yield write_sliced_vectors(
                    train_df, [LABEL], is_active, path
                ), is_active
        else:
            yield train_df, np.ones_like(is_active)


def _stays_at_zero(row_fraction: np.ndarray, definition: ModelDefinition) -> np.ndarray:
    """Return a mask of features too rare to overcome the L1 penalty, regardless of labels and other weights.

    A weight becomes nonzero only if the magnitude of the loss gradient at 0 exceeds the penalty. Residuals
    are bounded by 1, so by Cauchy-Schwarz the gradient for a standardised count present in a fraction p of
    the rows is at most 2 * sqrt(p / (1 - p)).
    """
    l1_penalty = definition.penalty * definition.mix if definition.standardise else 0.0
    return 4 * row_fraction < l1_penalty**2 * (1 - row_fraction)


def _is_converged_ridge(definition: ModelDefinition) -> bool:
    """Return whether this is a pure L2 fit run to convergence, whose unique optimum is optimiser-independent."""
    return (
        definition.penalty > 0
        and definition.mix == 0
        and definition.max_iterations >= ITERATIONS_TO_CONVERGE
    )


def _minimise_objective(
    df: DataFrame, scales: np.ndarray, definition: ModelDefinition, n_tasks: int
) -> tuple[np.ndarray, float, float]:
    """Fit on `COUNTS` scaled by `scales` and return the raw-count weights, intercept and objective."""
    if len(scales) > MAX_COLLECTED_SLOTS and _is_converged_ridge(definition):
        return ridge.minimise(df, scales, definition, n_tasks)
    df = df.coalesce(n_tasks)
    if (scales != 1).any():
        df = scale_vectors(df, scales, "scaled").selectExpr(
            LABEL, f"scaled AS {COUNTS}"
        )
    lr_model = LogisticRegression(
        featuresCol=COUNTS,
        labelCol=LABEL,
        family="binomial",
        fitIntercept=definition.fit_intercept,
        standardization=definition.standardise,
        regParam=definition.penalty,
        elasticNetParam=definition.mix,
        maxIter=definition.max_iterations,
        tol=definition.tolerance,
        aggregationDepth=max(2, math.ceil(math.log(n_tasks, GRADIENT_FAN_IN))),
    ).fit(df)
    return (
        lr_model.coefficients.toArray() * scales,
        lr_model.intercept,
        lr_model.summary.objectiveHistory[-1],
    )


@contextmanager
def open_workbench(
    campaigns_df: DataFrame, trials: Sequence[Trial], tags: Sequence[str] = ()
) -> Iterator[TrainingDataset]:
    """Vectorise the prepared campaigns that have a label and yield a `TrainingDataset` for `trials`.

    `tags` are the low-cardinality columns that the trials filter on. The vectors are deleted on exit.
    """
    tokenizers = {trial.definition.tokenizer for trial in trials}
    if len(tokenizers) != 1:
        raise ValueError(
            "a workbench needs at least one trial, and all its trials must share their tokenizer"
        )
    campaigns_df = labelled(campaigns_df)
    rules = list(dict.fromkeys(trial.feature_rule for trial in trials))
    layout = VectorLayout.fit(campaigns_df, tags, tokenizers.pop(), rules)

    observation = Observation()
    predicates = {
        predicate
        for trial in trials
        for predicate in (trial.fit_rows, trial.judged_rows)
    }
    label_count_exprs = [
        expr(
            f"array(count_if(({predicate}) AND {LABEL} = 1), count_if(({predicate}) AND {LABEL} = 0))"
        ).alias(predicate)
        for predicate in predicates
    ]
    with short_lived_path(campaigns_df.sparkSession, "vectors") as path:
        vectors = layout.write_vectors(
            campaigns_df.observe(observation, *label_count_exprs), [LABEL, *tags], path
        )
        yield TrainingDataset(vectors, layout, observation.get)


def train(campaigns_df: DataFrame, definition: ModelDefinition) -> Model:
    """Fit the vocabulary, IDF, categories and weights on the prepared campaigns that have a label."""
    trial = Trial(definition)
    with open_workbench(campaigns_df, [trial]) as dataset:
        return dataset.model(dataset.fit(trial))
