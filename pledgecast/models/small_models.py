"""Per-group logistic regressions on a few numeric columns, fitted together in shared passes over the data.

One task per group does not scale under heavy skew, and one MLlib fit per group does not scale to many
groups. Newton's method avoids both: each iteration is a single aggregation over all rows, after which the
next step is solved within each group's aggregated row. Only a count is returned to the driver.

In the intermediate tables, coefficient indices start at 0 for the intercept. `b<i>` is a candidate
standardised weight and `a<i>` the last accepted one; `g<i>` is the gradient, and `h<i>_<j>` the upper
triangle of the Hessian.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    expr,
    first,
    inline,
    lit,
    when,
)

from pledgecast.functions.scores import log_loss, sigmoid
from pledgecast.operators.features import INTERCEPT
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.profiling import fill_missing_column_rows
from pledgecast.schemas import LABEL
from pledgecast.sources.scratch import checkpoint_with_metric, materialize

MAX_ITERATIONS = 200
# A fit has converged once the next step is predicted to lower the objective by less than this.
CONVERGENCE_TOLERANCE = 1e-16
# A final curvature below this means the weights are diverging or the optimum is not unique.
FLATNESS_TOLERANCE = 1e-13
# Curvature below this is indistinguishable from rounding error, so no step is taken in that direction.
SINGULARITY_TOLERANCE = 1e-15


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the iteration limit."""


def fit_per_group(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    penalty: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit the 0/1 label on `feature_cols` for each group that has both classes. Inputs must not be null.

    Each fit minimises mean log loss + `penalty` / 2 * the squared standardised weights; constant columns
    get weight 0. The result has `group_col`, `n_rows`, and the arrays `weights` and `std_errors`, on the
    original feature scale with the intercept first. The usual standard errors apply only without a penalty.

    Both arrays hold nulls if there is no unique finite optimum, e.g. with separable classes and no penalty.
    Raises `ConvergenceError` if any fit needs more than `max_iterations`.
    """
    if max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    indices = range(len(feature_cols) + 1)
    cols_by_alias = {f"x{i}": name for i, name in enumerate(feature_cols, start=1)}
    aliased_df = df.select(
        col(group_col).alias("key"),
        LABEL,
        *(col(name).alias(x) for x, name in cols_by_alias.items()),
    )
    aggregated_df = aliased_df.groupBy("key", *cols_by_alias).agg(
        count("*").alias("n"), avg(LABEL).alias("rate")
    )
    train_df = materialize(aggregated_df, "points")

    active_fits = LookupTable.computed(_initialise_groups(aliased_df, indices), "key")
    converged_dfs = []
    state_cols = active_fits.table.columns
    loss_projections, derivatives = _build_derivative_exprs(indices, penalty)
    state_aggs = [first(name).alias(name) for name in state_cols if name != "key"]
    update_projections = [
        *_build_hessian_inverse_exprs(indices),
        *_build_newton_step_exprs(indices),
    ]
    for _ in range(max_iterations):
        derivatives_df = (
            reduce(DataFrame.withColumns, loss_projections, active_fits.join(train_df))
            .groupBy("key")
            .agg(*state_aggs, *derivatives)
        )
        updated_df, n_active = checkpoint_with_metric(
            reduce(DataFrame.withColumns, update_projections, derivatives_df),
            count_if("is_open"),
        )
        converged_dfs.append(updated_df.filter("NOT is_open"))
        if not n_active:
            return reduce(DataFrame.union, converged_dfs).select(
                col("key").alias(group_col), "n_rows", *_build_estimate_exprs(indices)
            )
        # The table only shrinks, so its initial size remains a valid upper bound.
        active_fits = replace(
            active_fits, table=updated_df.filter("is_open").select(*state_cols)
        )
    raise ConvergenceError(
        f"{n_active} fits did not converge in {max_iterations} iterations"
    )


def fit_with_std_errors(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fit all rows by maximum likelihood and return `feature`, `weight` and `std_error`.

    The estimates are null if there is no unique finite optimum.
    """
    feature_names = [INTERCEPT, *feature_cols]
    fit_df = fit_per_group(df.withColumn("everyone", lit(0)), "everyone", feature_cols)
    estimates = inline(arrays_zip(lit(feature_names), "weights", "std_errors")).alias(
        "column_name", "weight", "std_error"
    )
    return fill_missing_column_rows(
        fit_df.select(estimates), feature_names
    ).withColumnRenamed("column_name", "feature")


def fit_recalibration(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Fit Platt scaling per group: regress the label on the log-odds of `probability`, with standard errors.

    A `slope` below 1 indicates an overconfident model. Probabilities of exactly 0 or 1 are excluded
    because their log-odds are undefined.
    """
    valid_df = scored_df.filter("probability > 0 AND probability < 1")
    log_odds_df = valid_df.withColumn(
        "log_odds", expr("ln(probability) - log1p(-probability)")
    )
    return fit_per_group(log_odds_df, group_col, ["log_odds"]).selectExpr(
        group_col,
        "n_rows",
        "weights[0] AS intercept",
        "weights[1] AS slope",
        "std_errors[0] AS intercept_error",
        "std_errors[1] AS slope_error",
    )


def _hessian_column_name(i: int, j: int) -> str:
    return f"h{min(i, j)}_{max(i, j)}"


def _parse_expressions(sql_exprs: dict[str, str]) -> dict[str, Column]:
    return {name: expr(sql_expr) for name, sql_expr in sql_exprs.items()}


def _initialise_groups(aliased_df: DataFrame, indices: range) -> DataFrame:
    """Compute standardisation statistics and intercept-only initial weights for each group with both classes."""
    stats_df = aliased_df.groupBy("key").agg(
        count("*").alias("n_rows"),
        avg(LABEL).alias("rate"),
        *(avg(f"x{i}").alias(f"center{i}") for i in indices[1:]),
        *(
            expr(f"coalesce(try_divide(1D, stddev_samp(x{i})), 0D) AS unit{i}")
            for i in indices[1:]
        ),
    )
    weights = {
        f"{prefix}{i}": "0D" if i else "ln(rate / (1 - rate))"
        for prefix in "ab"
        for i in indices
    }
    initial_state = _parse_expressions(weights | {"lowest": "double('inf')"})
    return (
        stats_df.filter("rate > 0 AND rate < 1").withColumns(initial_state).drop("rate")
    )


def _build_derivative_exprs(
    indices: range, penalty: float
) -> tuple[list[dict[str, Column]], list[Column]]:
    """Build projections and aggregates for a group's `objective`, gradient and Hessian at its candidate weights."""
    standardised = _parse_expressions(
        {f"x{i}": f"(x{i} - center{i}) * unit{i}" if i else "1D" for i in indices}
    )
    margin = _parse_expressions({"margin": " + ".join(f"b{i} * x{i}" for i in indices)})
    probability_and_loss = {
        "p": sigmoid(col("margin")),
        "loss": log_loss(col("margin"), col("rate")),
    }

    terms = {"objective": "loss"} | {f"g{i}": f"(p - rate) * x{i}" for i in indices}
    terms |= {
        _hessian_column_name(i, j): f"p * (1 - p) * x{i} * x{j}"
        for i, j in combinations_with_replacement(indices, 2)
    }
    means = {name: f"sum(n * {term}) / first(n_rows)" for name, term in terms.items()}
    for i in indices[1:]:
        means["objective"] += f" + {penalty}D / 2 * pow(first(b{i}), 2)"
        means[f"g{i}"] += f" + {penalty}D * first(b{i})"
        # A constant column has zero gradient, so any positive curvature keeps its weight at 0.
        means[
            _hessian_column_name(i, i)
        ] += f" + if(first(unit{i}) = 0, 1D, {penalty}D)"
    return [standardised, margin, probability_and_loss], [
        expr(mean).alias(name) for name, mean in means.items()
    ]


def _build_hessian_inverse_exprs(indices: range) -> Iterator[dict[str, Column]]:
    """Yield projections that invert the Hessian in place and set `is_flat` if it is singular or nearly so.

    Uses the sweep operator (Goodnight, "A Tutorial on the SWEEP Operator", 1979).
    """
    upper_triangle = list(combinations_with_replacement(indices, 2))
    yield {"is_flat": lit(False)}
    for k in indices:
        inverse_pivot = f"if({_hessian_column_name(k, k)} > {SINGULARITY_TOLERANCE}, 1 / {_hessian_column_name(k, k)}, 0D)"
        non_pivot_updates = {
            _hessian_column_name(
                i, j
            ): f"{_hessian_column_name(i, j)} - {_hessian_column_name(i, k)} * {_hessian_column_name(k, j)} * {inverse_pivot}"
            for i, j in upper_triangle
            if k not in (i, j)
        }
        pivot_updates = {
            _hessian_column_name(i, k): (
                f"-{inverse_pivot}"
                if i == k
                else f"{_hessian_column_name(i, k)} * {inverse_pivot}"
            )
            for i in indices
        }
        yield _parse_expressions(
            non_pivot_updates
            | pivot_updates
            | {"is_flat": f"is_flat OR {inverse_pivot} = 0"}
        )
    trace = " + ".join(f"abs({_hessian_column_name(i, i)})" for i in indices)
    yield _parse_expressions(
        {
            _hessian_column_name(i, j): f"-{_hessian_column_name(i, j)}"
            for i, j in upper_triangle
        }
        | {"is_flat": f"is_flat OR {trace} > 1 / {FLATNESS_TOLERANCE}"}
    )


def _build_newton_step_exprs(indices: range) -> Iterator[dict[str, Column]]:
    """Yield projections that take a Newton step, or halve the previous step if it increased the objective."""
    steps = {
        f"step{i}": " + ".join(f"{_hessian_column_name(i, j)} * g{j}" for j in indices)
        for i in indices
    }
    # The tolerance prevents floating-point summation error from being treated as an overshoot.
    yield _parse_expressions(steps | {"overshot": "objective > lowest * (1 + 1e-10)"})
    predicted_decrease = " + ".join(f"step{i} * g{i} / 2" for i in indices)
    yield _parse_expressions(
        {f"a{i}": f"if(overshot, a{i}, b{i})" for i in indices}
        | {f"b{i}": f"if(overshot, (a{i} + b{i}) / 2, b{i} - step{i})" for i in indices}
        | {
            "lowest": "if(overshot, lowest, objective)",
            "is_open": f"overshot OR {predicted_decrease} > {CONVERGENCE_TOLERANCE}",
        }
    )


def _build_estimate_exprs(indices: range) -> Iterator[Column]:
    """Yield the `weights` and `std_errors` columns on the original feature scale.

    Standardisation is linear, so the same transform converts both.
    """
    to_raw = [
        {i: f"(-center{i} * unit{i})" if i else "1D" for i in indices},
        *({i: f"unit{i}"} for i in indices[1:]),
    ]
    weights = [" + ".join(f"{row[i]} * b{i}" for i in row) for row in to_raw]
    variances = [
        " + ".join(
            f"{row[i]} * {_hessian_column_name(i, j)} * {row[j]}"
            for i in row
            for j in row
        )
        for row in to_raw
    ]
    std_errors = [f"sqrt(greatest({variance}, 0D) / n_rows)" for variance in variances]
    for name, sql_exprs in (("weights", weights), ("std_errors", std_errors)):
        yield array(
            *(when(~col("is_flat"), expr(sql_expr)) for sql_expr in sql_exprs)
        ).alias(name)
