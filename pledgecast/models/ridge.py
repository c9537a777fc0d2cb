"""L2-regularised logistic regression that keeps weights and gradients on the executors.

MLlib collects the full gradient to the driver on every pass. Here each task's gradient is split into
slices that are summed in a shuffle, and each slice stores its part of the L-BFGS history. The search
direction is a linear combination of the history vectors, with coefficients that depend only on their inner
products (Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce"). Each pass therefore sends only a few
kilobytes to the driver, and the weights are collected once.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, unwrap_udt

from pledgecast.models.definition import ModelDefinition
from pledgecast.models.vectors import COUNTS
from pledgecast.schemas import LABEL
from pledgecast.sources.scratch import checkpoint_rdd, short_lived_results

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LBFGS_HISTORY_SIZE = 10
# As in MLlib, a fit converges when the gradient, or the improvement over this many steps, is within tolerance.
CONVERGENCE_WINDOW = 20
STEPS_PER_CHECKPOINT = 10
MAX_SLOTS_PER_SLICE = 70_000
MAX_TASKS_PER_SLICE = 16
# A task refetches the weights for each batch of blocks.
BLOCKS_PER_BUNDLE = 16
# Armijo condition: a step must achieve this fraction of the decrease predicted by its slope, up to rounding.
MIN_DECREASE = 1e-4
ROUNDING_TOLERANCE = 1e-13
# Below this gradient norm, a step's change to the objective is too small for double precision.
MIN_GRADIENT = 1e-8

# A block of sparse rows: labels, entry count per row and distinct feature indices, followed by each entry's
# position within those indices and its value.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# The objective, a slice of the parameter vector and the matching slice of the history. The history holds the
# gradient, then each (step, gradient difference) pair, newest first.
Slice = tuple[float, np.ndarray, np.ndarray]


class RidgeProblem(NamedTuple):
    """The preconditioned problem: one parameter per feature, then the intercept, scaled to similar curvature.

    `units` converts each parameter to a weight, and is 0 where the weight is fixed at 0.
    """

    n_rows: int
    centres: np.ndarray
    units: np.ndarray
    penalties: np.ndarray


class OptimiserState(NamedTuple):
    """An L-BFGS iterate: its slices keyed by slice ID, its objective and the Gram matrix of its history."""

    slices: RDD[tuple[int, Slice]]
    objective: float
    products: np.ndarray


def minimise(
    df: DataFrame, scales: np.ndarray, definition: ModelDefinition, n_tasks: int
) -> tuple[np.ndarray, float, float]:
    """Fit on sparse `COUNTS` scaled by `scales` and return the raw-count weights, intercept and objective."""
    spark, df = df.sparkSession, df.coalesce(n_tasks)
    problem = _build_problem(df, scales, definition)
    n_slices = math.ceil(
        max(len(problem.units) / MAX_SLOTS_PER_SLICE, n_tasks / MAX_TASKS_PER_SLICE)
    )
    initial_params = np.array_split(np.zeros(len(problem.units)), n_slices)
    slices = [
        (slice_id, (math.inf, part, np.empty((0, len(part)))))
        for slice_id, part in enumerate(initial_params)
    ]
    sparse_df = df.select(
        LABEL, *(unwrap_udt(COUNTS)[name].alias(name) for name in ("indices", "values"))
    )
    packed_df = sparse_df.mapInArrow(
        _pack_blocks, "labels binary, sizes binary, slots binary, values binary"
    )

    with short_lived_results(spark), ExitStack() as cleanup:
        problem_bc = spark.sparkContext.broadcast(problem)
        cleanup.callback(problem_bc.destroy)
        batches = packed_df.rdd.mapPartitions(
            lambda blocks: itertools.batched(
                map(_unpack_block, blocks), BLOCKS_PER_BUNDLE
            )
        )
        cleanup.callback(batches.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        state = _evaluate_step(
            spark.sparkContext.parallelize(slices, n_slices),
            np.empty(0),
            batches,
            problem_bc,
        )
        cleanup.callback(lambda: state.slices.unpersist())

        objective_history: list[float] = []
        while len(objective_history) < definition.max_iterations and not _has_converged(
            state, objective_history, definition.tolerance
        ):
            objective_history.append(state.objective)
            state = _take_lbfgs_step(state, batches, problem_bc)
            if len(objective_history) % STEPS_PER_CHECKPOINT == 0:
                cached_slices, state = state.slices, state._replace(
                    slices=checkpoint_rdd(spark, state.slices)
                )
                cached_slices.unpersist()
        weights, intercept = _recover_weights(
            problem,
            _concat_slices(state.slices.mapValues(lambda part: part[1]).collect()),
        )
    return weights, intercept, state.objective


def _build_problem(
    df: DataFrame, scales: np.ndarray, definition: ModelDefinition
) -> RidgeProblem:
    summary = Summarizer.metrics("count", "mean", "variance").summary(col(COUNTS))
    n_rows, means, variances = df.select(summary).first()[0]
    variances = variances.toArray()
    is_trainable = np.append((variances > 0) & (scales != 0), definition.fit_intercept)
    squared_norms = (
        variances
        if definition.standardise
        else np.where(scales != 0, scales, 1.0) ** -2
    )
    penalties = np.append(definition.penalty * squared_norms, 0.0)
    # The second derivative of the log loss is at most a quarter of the feature's variance.
    curvatures = np.append(variances, 1.0) / 4 + penalties
    preconditioner = is_trainable / np.sqrt(np.where(is_trainable, curvatures, 1.0))
    return RidgeProblem(
        n_rows,
        means.toArray() * definition.fit_intercept,
        preconditioner,
        penalties * preconditioner**2,
    )


def _has_converged(
    state: OptimiserState, objective_history: list[float], tolerance: float
) -> bool:
    abs_tolerance = tolerance * state.objective
    if math.sqrt(state.products[0, 0]) <= max(abs_tolerance, MIN_GRADIENT):
        return True
    window = objective_history[-CONVERGENCE_WINDOW:]
    return (
        len(window) == CONVERGENCE_WINDOW
        and window[0] - state.objective <= abs_tolerance
    )


def _take_lbfgs_step(
    state: OptimiserState, batches: RDD, problem_bc: Broadcast[RidgeProblem]
) -> OptimiserState:
    """Take one L-BFGS step with backtracking line search, then unpersist the previous state."""
    coefficients = _compute_search_direction(state.products)
    candidate = _evaluate_step(state.slices, coefficients, batches, problem_bc)
    while candidate.objective > state.objective * (
        1 + ROUNDING_TOLERANCE
    ) + MIN_DECREASE * (state.products[0] @ coefficients):
        candidate.slices.unpersist()
        coefficients = coefficients / 2
        candidate = _evaluate_step(state.slices, coefficients, batches, problem_bc)
    state.slices.unpersist()
    return candidate


def _compute_search_direction(gram: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion and return the direction as one coefficient per history vector."""
    coefficients = -np.eye(len(gram))[0]
    step_indices = [i for i in range(1, len(gram), 2) if gram[i, i + 1] > 0]
    alphas = {}
    for i in step_indices:
        alphas[i] = gram[i] @ coefficients / gram[i, i + 1]
        coefficients[i + 1] -= alphas[i]
    for i in step_indices[:1]:
        coefficients *= gram[i, i + 1] / gram[i + 1, i + 1]
    for i in reversed(step_indices):
        coefficients[i] += alphas[i] - gram[i + 1] @ coefficients / gram[i, i + 1]
    return coefficients


def _evaluate_step(
    slices: RDD[tuple[int, Slice]],
    coefficients: np.ndarray,
    batches: RDD,
    problem_bc: Broadcast[RidgeProblem],
) -> OptimiserState:
    """Add `coefficients @ history` to the parameters and compute the new state in one pass over the data."""
    n_slices = slices.getNumPartitions()
    # A cartesian product with the cached rows sends the parameters directly between executors.
    # A broadcast would require collecting them to the driver.
    params_rdd = (
        slices.mapValues(lambda part: part[1] + coefficients @ part[2])
        .partitionBy(1)
        .glom()
        .map(_concat_slices)
        .cache()
    )
    gradient_sums = (
        batches.cartesian(params_rdd)
        .mapPartitions(
            lambda pairs: _compute_gradient_slices(pairs, problem_bc.value, n_slices)
        )
        .reduceByKey(np.add, n_slices)
    )
    # The RDDs are co-partitioned, so this needs no shuffle and copies the history less often than a join.
    combined = slices.union(gradient_sums).partitionBy(n_slices)
    updated_slices = combined.mapPartitions(
        lambda records: _update_slices(records, coefficients),
        preservesPartitioning=True,
    )
    updated_slices.persist(StorageLevel.MEMORY_AND_DISK)
    objectives, partial_grams = zip(
        *updated_slices.values()
        .map(lambda part: (part[0], part[2] @ part[2].T))
        .collect()
    )
    params_rdd.unpersist()
    updated_slices.cleanShuffleDependencies()
    return OptimiserState(updated_slices, objectives[0], sum(partial_grams))


def _compute_gradient_slices(
    pairs: Iterable[tuple[Iterable[Block], np.ndarray]],
    problem: RidgeProblem,
    n_slices: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a partition's partial gradient by slice ID, with its partial objective appended to each slice."""
    n_rows = 0
    loss = 0.0
    residual_sum = 0.0
    loss_gradient = np.zeros(len(problem.centres))
    for blocks, params in pairs:
        weights, intercept = _recover_weights(problem, params)
        for labels, sizes, feature_indices, local_indices, values in blocks:
            margins = np.full(len(labels), intercept)
            is_nonempty = sizes > 0
            margins[is_nonempty] += np.add.reduceat(
                weights[feature_indices][local_indices] * values,
                (sizes.cumsum() - sizes)[is_nonempty],
            )
            residuals = (1 + np.tanh(margins / 2)) / 2 - labels
            loss_gradient[feature_indices] += np.bincount(
                local_indices, residuals.repeat(sizes) * values
            )
            n_rows += len(labels)
            loss += np.logaddexp(0, np.where(labels, -margins, margins)).sum()
            residual_sum += residuals.sum()
    if n_rows:
        penalty_gradient = n_rows * problem.penalties * params
        gradient = (
            np.append(loss_gradient - residual_sum * problem.centres, residual_sum)
            * problem.units
            + penalty_gradient
        )
        objective = loss + penalty_gradient @ params / 2
        for slice_id, part in enumerate(np.array_split(gradient, n_slices)):
            yield slice_id, np.append(part, objective) / problem.n_rows


def _update_slices(
    records: Iterable[tuple[int, Slice | np.ndarray]], coefficients: np.ndarray
) -> Iterator[tuple[int, Slice]]:
    """Apply the step to each slice and update its history from the summed `_compute_gradient_slices` output."""
    slices, gradient_sums = {}, {}
    for slice_id, record in records:
        (slices if isinstance(record, tuple) else gradient_sums)[slice_id] = record
    for slice_id, (_, params, history) in slices.items():
        step = coefficients @ history
        gradient = gradient_sums[slice_id][:-1]
        objective = float(gradient_sums[slice_id][-1])
        corrections = (
            [step, gradient - history[0], *history[1:]] if len(history) else []
        )
        yield slice_id, (
            objective,
            params + step,
            np.stack([gradient, *corrections[: 2 * LBFGS_HISTORY_SIZE]]),
        )


def _recover_weights(
    problem: RidgeProblem, params: np.ndarray
) -> tuple[np.ndarray, float]:
    """Convert preconditioned parameters to raw-count weights and an intercept."""
    scaled = params * problem.units
    return scaled[:-1], float(scaled[-1] - scaled[:-1] @ problem.centres)


def _concat_slices(indexed_slices: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return np.concatenate([part for _, part in sorted(indexed_slices)])


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each Arrow batch into one row of flat arrays to avoid creating a Python object per campaign."""
    for batch in batches:
        labels, feature_indices, values = batch.columns
        flat_arrays = (
            labels.cast(pa.int8()),
            feature_indices.value_lengths().cast(pa.int32()),
            feature_indices.flatten(),
            values.flatten(),
        )
        yield pa.record_batch(
            [[array.to_numpy().tobytes()] for array in flat_arrays],
            ["labels", "sizes", "slots", "values"],
        )


def _unpack_block(packed_row: Row) -> Block:
    """Decode a packed row into arrays, downcasting losslessly because they are read on every pass."""
    labels, sizes, feature_indices, values = map(
        np.frombuffer, packed_row, (np.int8, np.int32, np.int32, np.float64)
    )
    feature_indices, local_indices = np.unique(feature_indices, return_inverse=True)
    local_indices = local_indices.astype(np.min_scalar_type(len(feature_indices)))
    values_f32 = values.astype(np.float32)
    return (
        labels,
        sizes,
        feature_indices,
        local_indices,
        values_f32 if (values_f32 == values).all() else values,
    )
