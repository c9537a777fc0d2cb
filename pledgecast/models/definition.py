"""Model hyperparameters and feature configuration."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from typing import Any

from pyspark.sql import SparkSession

from pledgecast.functions.scores import SUCCESS_THRESHOLD
from pledgecast.functions.text import Tokenizer
from pledgecast.operators.terms import VOCABULARY_SIZE
from pledgecast.sources.versions import VersionedFolder

FEATURE_GROUPS = ("text", "numbers", "categories")
# Far more than a regularised fit needs, so training stops on the convergence tolerance.
ITERATIONS_TO_CONVERGE = 1_000
# With L1 regularisation the final steps are so small that the default tolerance would stop training too early.
L1_TOLERANCE = 1e-8


@dataclass(frozen=True)
class ModelDefinition:
    """Configuration of a logistic regression on TF-IDF, numeric and categorical features.

    Training minimises mean log loss + `penalty` * (`mix` * L1 + (1 - `mix`) / 2 * squared L2), with the
    norms computed on standardised weights unless `standardise` is off. Constant features get weight 0.
    Success is predicted above `threshold`. Training fails rather than truncating if a column has more
    than `max_categories` values. The optimiser keeps about twenty dense copies of the weights, so
    raising that limit requires more memory.
    """

    tokenizer: Tokenizer = field(default_factory=Tokenizer)
    vocabulary_size: int = VOCABULARY_SIZE
    min_df: int = 1
    feature_groups: tuple[str, ...] = FEATURE_GROUPS
    penalty: float = 0.0
    mix: float = 0.0
    max_iterations: int = 20
    tolerance: float = 1e-6
    threshold: float = SUCCESS_THRESHOLD
    fit_intercept: bool = True
    standardise: bool = True
    max_categories: int = 5_000_000

    def __post_init__(self) -> None:
        object.__setattr__(self, "feature_groups", tuple(self.feature_groups))
        if not set(self.feature_groups) <= set(FEATURE_GROUPS):
            raise ValueError(
                f"feature_groups must be among {FEATURE_GROUPS}, not {self.feature_groups}"
            )
        if self.penalty < 0 or not 0 <= self.mix <= 1 or not 0 <= self.threshold <= 1:
            raise ValueError(
                "penalty must not be negative, and mix and threshold must lie from 0 to 1"
            )

    def converged(self, penalty: float, mix: float = 0.0) -> ModelDefinition:
        """Return a regularised copy configured to converge to its unique optimum, for reproducible results."""
        tolerance = min(self.tolerance, L1_TOLERANCE) if mix else self.tolerance
        return replace(
            self,
            penalty=penalty,
            mix=mix,
            max_iterations=ITERATIONS_TO_CONVERGE,
            tolerance=tolerance,
        )

    def grid(self, **param_grid: Sequence[Any]) -> list[ModelDefinition]:
        """Return one definition per combination of the given field values, with the last field varying fastest."""
        if unknown := sorted(
            param_grid.keys() - {setting.name for setting in fields(self)}
        ):
            raise ValueError(f"no such model settings: {', '.join(unknown)}")
        return [
            replace(self, **dict(zip(param_grid, values)))
            for values in itertools.product(*param_grid.values())
        ]

    def to_dict(self) -> dict[str, Any]:
        """Convert the definition to a JSON-serialisable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, values: dict[str, Any]) -> ModelDefinition:
        """Build a definition from the output of `to_dict`."""
        return cls(**{**values, "tokenizer": Tokenizer(**values["tokenizer"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the definition to a directory, superseding any previous version."""
        with VersionedFolder(spark, path).publish() as version:
            version.notes["definition"] = self.to_dict()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelDefinition:
        """Load the latest definition saved to `path`, either standalone or as part of a model."""
        return cls.from_dict(VersionedFolder(spark, path).latest().notes["definition"])
