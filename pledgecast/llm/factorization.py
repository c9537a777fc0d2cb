"""A sparse second-order factorization machine (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pledgecast.llm.batches import concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: row `i` spans `offsets[i]` to `offsets[i + 1]` in `values` and `columns`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dense(self, row_indices: np.ndarray, n_features: int) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        value_indices = concat_ranges(self.offsets[row_indices], lengths)
        matrix = np.zeros((len(row_indices), n_features), np.float32)
        matrix[
            np.repeat(np.arange(len(row_indices)), lengths), self.columns[value_indices]
        ] = self.values[value_indices]
        return matrix


@dataclass(frozen=True)
class Solver:
    """Hyperparameters for proximal AdaGrad on the logistic loss.

    `weight_penalty` is the L1 penalty on the weights and `factor_penalty` is the group lasso penalty on the
    factor vectors, both relative to the loss summed over all rows. They shrink uninformative features to
    exactly zero, so spurious correlations do not accumulate over the words of a long text.
    """

    rank: int = 8
    steps: int = 400
    batch_rows: int = 512
    weight_penalty: float = 1.0
    factor_penalty: float = 3.0
    weight_rate: float = 0.5
    factor_rate: float = 0.1
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -80, 80)))


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with log-odds `bias + sum(w[i] x[i]) + sum over pairs of dot(v[i], v[j]) x[i] x[j]`."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return each row's probability of label 1. Pairwise interactions take one pass per factor."""
        row_indices = np.repeat(np.arange(len(rows)), np.diff(rows.offsets))
        logits = self.bias + np.bincount(
            row_indices, self.weights[rows.columns] * rows.values, len(rows)
        )
        for factor in self.factors.T:
            terms = factor[rows.columns] * rows.values
            logits += (
                np.bincount(row_indices, terms, len(rows)) ** 2
                - np.bincount(row_indices, terms**2, len(rows))
            ) / 2
        return _sigmoid(logits)

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, solver: Solver
    ) -> FactorizationMachine:
        """Fit a model to `rows` and `labels`. If either class is missing, the model predicts the smoothed base rate."""
        rng = np.random.default_rng(solver.seed)
        n_rows = len(rows)
        n_positive = int(labels.sum())
        prior = float(np.log((n_positive + 0.1) / (n_rows - n_positive + 0.9)))
        if n_positive in (0, n_rows):
            return cls(prior, np.zeros(n_features), np.zeros((n_features, solver.rank)))

        bias = _Parameters(np.full((1, 1), prior), solver.weight_rate, 0)
        weights = _Parameters(
            np.zeros((n_features, 1)), solver.weight_rate, solver.weight_penalty
        )
        factors = _Parameters(
            rng.normal(0, 0.01, (n_features, solver.rank)),
            solver.factor_rate,
            solver.factor_penalty,
        )
        batch_size = min(solver.batch_rows, n_rows)
        for _ in range(solver.steps):
            batch_indices = rng.choice(n_rows, batch_size, replace=False)
            x = rows.dense(batch_indices, n_features)
            x_squared, factor_sums = x * x, x @ factors.values
            interactions = (
                np.square(factor_sums).sum(axis=1)
                - x_squared @ np.square(factors.values).sum(axis=1)
            ) / 2
            logits = bias.values + x @ weights.values + interactions[:, None]
            errors = (_sigmoid(logits) - labels[batch_indices, None]).astype(np.float32)
            batch_fraction = batch_size / n_rows
            bias.step(errors.sum(keepdims=True), batch_fraction)
            weights.step(x.T @ errors, batch_fraction)
            factors.step(
                x.T @ (errors * factor_sums) - (x_squared.T @ errors) * factors.values,
                batch_fraction,
            )
        return cls(
            bias.values.item(),
            weights.values[:, 0].astype(float),
            factors.values.astype(float),
        )


class _Parameters:
    """One parameter vector per feature, each with an adaptive step size and a penalty on its L2 norm."""

    def __init__(
        self, values: np.ndarray, learning_rate: float, penalty: float
    ) -> None:
        self.values = values.astype(np.float32)
        self._rate, self._penalty = learning_rate, penalty
        self._squared_gradients = np.ones((len(values), 1), np.float32)

    def step(self, gradient: np.ndarray, batch_fraction: float) -> None:
        self._squared_gradients += np.square(gradient).sum(axis=1, keepdims=True)
        step_sizes = self._rate / np.sqrt(self._squared_gradients)
        self.values -= step_sizes * gradient
        norms = np.maximum(np.linalg.norm(self.values, axis=1, keepdims=True), 1e-12)
        self.values *= np.maximum(
            1 - step_sizes * self._penalty * batch_fraction / norms, 0
        )
