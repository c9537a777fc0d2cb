"""Brute-force reference implementations of the model and metrics in dense NumPy, used to validate the Spark ones."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np

from tests.support import read_records

Record = dict[str, Any]
NUMERIC_FEATURES = ("days_campaign", "days_prep", "goal")
CATEGORICAL_FEATURES = ("country", "currency")


def bucket(row: Record, seed: int = 42, buckets: int = 100) -> int:
    return (
        int(
            hashlib.md5(f"{seed}:{row['project_id'] or ''}".encode()).hexdigest()[:8],
            16,
        )
        % buckets
    )


def split(rows: Sequence[Record], seed: int = 42) -> tuple[list[Record], list[Record]]:
    labelled = [row for row in rows if row["final_status"] in (0, 1)]
    return [row for row in labelled if bucket(row, seed) < 80], [
        row for row in labelled if bucket(row, seed) >= 80
    ]


def load(data_dir: str) -> tuple[list[Record], list[Record], set[str]]:
    """Load the training rows, test rows and stop words from a data directory."""
    stop_words = {row["word"].lower() for row in read_records(data_dir, "stop_words")}
    return *split(read_records(data_dir, "prepared_campaigns")), stop_words


def labels(rows: Sequence[Record]) -> np.ndarray:
    return np.array([row["final_status"] for row in rows], dtype=float)


def raw_feature_values(row: Record, stop_words: set[str]) -> Counter[str]:
    tokens = re.findall("[a-z0-9_]+", (row["text"] or "").lower())
    features = Counter(f"term:{token}" for token in tokens if token not in stop_words)
    features.update(
        {name: -1 if row[name] is None else row[name] for name in NUMERIC_FEATURES}
    )
    features.update(
        f"{name}:{'unknown' if row[name] is None else row[name]}"
        for name in CATEGORICAL_FEATURES
    )
    return features


def fit_feature_scales(
    rows: Sequence[Record], stop_words: set[str], min_df: int = 1
) -> dict[str, float]:
    """Return the scale of each feature derived from `rows`: the IDF for terms and 1 for all other features."""
    doc_freq = Counter(
        name for row in rows for name in raw_feature_values(row, stop_words)
    )
    scales = dict.fromkeys(NUMERIC_FEATURES, 1.0)
    for name, count in doc_freq.items():
        if not name.startswith("term:"):
            scales[name] = 1.0
        elif count >= min_df:
            scales[name] = math.log((len(rows) + 1) / (count + 1))
    return scales


def build_feature_matrix(
    rows: Sequence[Record], stop_words: set[str], scales: dict[str, float]
) -> np.ndarray:
    row_features = [raw_feature_values(row, stop_words) for row in rows]
    return np.array(
        [
            [features[name] * scale for name, scale in scales.items()]
            for features in row_features
        ]
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, margins) - y * margins))


def auc(scores: Sequence[float], y: Sequence[float]) -> float | None:
    scores, y = np.asarray(scores), np.asarray(y)
    positives = scores[y == 1]
    negatives = np.sort(scores[y == 0])
    if not len(positives) or not len(negatives):
        return None
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(negatives))


@dataclass
class LogisticSolution:
    intercept: float
    weights: np.ndarray
    objective: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.intercept


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, penalty: float, mix: float = 0.0
) -> LogisticSolution:
    """Fit an elastic-net logistic regression using accelerated proximal gradient descent with restarts."""
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    inv_std = np.divide(1, std, out=np.zeros_like(std), where=np.ptp(x, axis=0) > 0)
    z = np.column_stack([np.ones(len(y)), (x - mean) * inv_std])
    is_penalised = np.arange(z.shape[1]) > 0
    l1_penalty = penalty * mix * is_penalised
    l2_penalty = penalty * (1 - mix) * is_penalised
    step_size = 1 / (np.linalg.norm(z, 2) ** 2 / (4 * len(y)) + penalty)

    beta = lookahead = np.zeros(z.shape[1])
    momentum_steps = 0
    for _ in range(100_000):
        updated = lookahead - step_size * (
            z.T @ (sigmoid(z @ lookahead) - y) / len(y) + l2_penalty * lookahead
        )
        next_beta = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalty, 0
        )
        if np.abs(next_beta - lookahead).max() < 1e-13:
            break
        momentum_steps = (
            0
            if (lookahead - next_beta) @ (next_beta - beta) > 0
            else momentum_steps + 1
        )
        beta, lookahead = next_beta, next_beta + momentum_steps / (
            momentum_steps + 3
        ) * (next_beta - beta)
    else:
        raise AssertionError("no convergence")
    objective = (
        log_loss(z @ next_beta, y)
        + l1_penalty @ np.abs(next_beta)
        + l2_penalty @ next_beta**2 / 2
    )
    weights = next_beta[1:] * inv_std
    return LogisticSolution(next_beta[0] - mean @ weights, weights, objective)


def evaluate_ridge(
    train_rows: Sequence[Record],
    eval_rows: Sequence[Record],
    stop_words: set[str],
    scales: dict[str, float],
) -> tuple[float, float | None]:
    """Fit a model with an L2 penalty of 0.1 and return its training objective and its AUC on `eval_rows`."""
    model = fit_elastic_net(
        build_feature_matrix(train_rows, stop_words, scales), labels(train_rows), 0.1
    )
    return model.objective, auc(
        model.margins(build_feature_matrix(eval_rows, stop_words, scales)).round(9),
        labels(eval_rows),
    )


def parse_csv_line(line: str) -> list[str | None] | None:
    """Parse a line in the export's CSV dialect. Return None if it is malformed (text follows a closing quote)."""
    fields, value, state = [], "", "start"
    for character in line:
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character == ",":
            fields = [*fields, value or None]
            value = ""
            state = "start"
        elif state == "closed" and character != '"':
            return None
        elif character == '"' and state != "plain":
            state, value = "quoted", value + ('"' if state == "closed" else "")
        else:
            state, value = "plain", value + character
    return [*fields, value or None]
