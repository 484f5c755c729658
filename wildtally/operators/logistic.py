"""Batch fitting of many L2-regularised logistic regressions, each over any number of rows.

MLlib would fit them in sequential jobs. Here each Newton step is one aggregation: Spark sums every model's
gradient and Hessian across partitions, and tasks solve the small linear systems. Converged models stop iterating.
The optimum is unique, so warm-starting from a small sample only saves steps. The sample is stratified by outcome
and weighted, since a uniform sample holds too few rows of a rare class to start near the optimum.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, count_if, transform
from pyspark.sql.types import ArrayType, DoubleType

from wildtally.operators import ConvergenceError
from wildtally.operators.checkpoints import checkpoint_with_stats, measure_afresh
from wildtally.operators.joins import join_lookup, join_with_size_bound

L2_PENALTY = 0.5
START_ROWS = 5_000
# Newton's method converges quadratically, so after a step this small the weights are accurate well past WEIGHT_DIGITS.
CONVERGENCE_TOLERANCE = 1e-6
WEIGHT_DIGITS = 6
MAX_STEPS = 100
_LOSS_TOLERANCE_FACTOR = 1 + 1e-9
# Once less than this fraction of the models is unconverged, only their training rows are kept for the remaining steps.
_UNCONVERGED_FRACTION = 0.2


def predict_probability(terms: Sequence[str]) -> Column:
    """Return the probability predicted from the ``weights`` column and the SQL feature expressions ``terms``."""
    return F.expr(f"1 / (1 + exp(-({_logit_sql(terms)})))")


def fit_logistic_regressions(
    training_df: DataFrame, keys: Sequence[str], terms: Sequence[str], outcome: str
) -> DataFrame:
    """Fit a model of the boolean ``outcome`` per ``keys`` and return its ``weights``: an intercept, then one per term.

    ``training_df`` is read once per step until most models have converged. Raises ``ConvergenceError`` if any
    model fails to converge.
    """
    feature_cols = [f"x{i}" for i in range(len(terms))]
    feature_exprs = (
        f"double({term}) AS {name}"
        for name, term in zip(feature_cols, terms, strict=True)
    )
    rows = training_df.selectExpr(*keys, f"double({outcome}) AS y", *feature_exprs)
    design_terms = ["1", *feature_cols]
    term_pairs = combinations_with_replacement(design_terms, 2)
    agg_exprs = {
        "loss": "sum(greatest(logit, 0) + log1p(exp(-abs(logit))) - y * logit)",
        "gradient": f"array({', '.join(f'sum((y - p) * {x})' for x in design_terms)})",
        "curvature": f"array({', '.join(f'sum(p * (1 - p) * {a} * {b})' for a, b in term_pairs)})",
    }
    newton_udf = arrow_udf(
        _newton_step,
        "weights array<double>, best array<double>, best_loss double, step double",
    )

    initial_schema = rows.select(*keys).schema.add("weights", ArrayType(DoubleType()))
    models = checkpoint_with_stats(
        _stratified_sample(rows, keys)
        .groupBy(*keys)
        .applyInArrow(lambda sample: _fit_sample(keys, sample), initial_schema)
    )
    active = models.rows.selectExpr(
        "*", "weights AS best", "double('infinity') AS best_loss"
    )
    converged = []
    num_input_models = models.count
    for _ in range(MAX_STEPS):
        totals = (
            join_with_size_bound(rows, active, models.size_bytes, keys)
            .withColumn("logit", F.expr(_logit_sql(feature_cols)))
            .withColumn("p", F.expr("1 / (1 + exp(-logit))"))
            .groupBy(*keys)
            .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        )
        updated = newton_udf("weights", "best", "best_loss", *agg_exprs).alias("_next")
        updated = (
            join_with_size_bound(totals, active, models.size_bytes, keys)
            .select(*keys, updated)
            .select(*keys, "_next.*")
        )
        models = measure_afresh(
            updated, moving=count_if(F.col("step") > CONVERGENCE_TOLERANCE)
        )
        active = models.rows.filter(F.col("step") > CONVERGENCE_TOLERANCE)
        converged.append(models.rows.filter(F.col("step") <= CONVERGENCE_TOLERANCE))
        if not models.figures["moving"]:
            rounded = transform(
                "weights", lambda weight: F.round(weight, WEIGHT_DIGITS)
            )
            return reduce(DataFrame.union, converged).select(
                *keys, rounded.alias("weights")
            )
        if models.figures["moving"] < _UNCONVERGED_FRACTION * num_input_models:
            rows = measure_afresh(
                join_with_size_bound(
                    rows, active.select(*keys), models.size_bytes, keys, "left_semi"
                )
            ).rows
            num_input_models = models.figures["moving"]
    raise ConvergenceError(
        f"{models.figures['moving']:,} regressions did not settle in {MAX_STEPS} steps"
    )


def _logit_sql(terms: Sequence[str]) -> str:
    return " + ".join(
        ["weights[0]", *(f"weights[{i}] * ({term})" for i, term in enumerate(terms, 1))]
    )


def _build_l2_penalties(size: int) -> np.ndarray:
    return np.r_[L2_PENALTY / 50, np.full(size - 1, L2_PENALTY)]


def _stratified_sample(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample up to about ``START_ROWS`` rows per model and outcome, with the sample weight as the first column."""
    counts = checkpoint_with_stats(
        rows.groupBy(*keys).agg(count("*").alias("_size"), F.sum("y").alias("_hits"))
    )
    sample_weight = (
        f"greatest(if(y = 1, _hits, _size - _hits) / {START_ROWS}, 1) AS _stands_for"
    )
    return (
        join_lookup(rows, counts, keys)
        .selectExpr(sample_weight, *rows.columns)
        .filter("rand(0) * _stands_for < 1")
    )


def _fit_sample(keys: Sequence[str], sample: pa.Table) -> pa.Table:
    sample_weight, y, *terms = (
        column.to_numpy() for column in sample.drop_columns(list(keys)).columns
    )
    design = np.column_stack([np.ones(len(y)), *terms])
    penalty = _build_l2_penalties(len(terms) + 1)

    def compute_loss(weights: np.ndarray) -> float:
        logit = design @ weights
        return (
            sample_weight @ (np.logaddexp(0, logit) - y * logit)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(len(penalty))
    current_loss = compute_loss(weights)
    for _ in range(MAX_STEPS):
        p = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * (sample_weight * p * (1 - p))) @ design + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design.T @ (sample_weight * (y - p)) - penalty * weights
        )
        while (
            candidate_loss := compute_loss(weights + step)
        ) > current_loss * _LOSS_TOLERANCE_FACTOR:
            step /= 2
        weights, current_loss = weights + step, candidate_loss
        if np.linalg.norm(step) <= CONVERGENCE_TOLERANCE:
            break
    return (
        sample.select(list(keys))
        .slice(0, 1)
        .append_column("weights", pa.array([weights]))
    )


def _newton_step(
    weights: pa.Array,
    best: pa.Array,
    best_loss: pa.Array,
    loss: pa.Array,
    gradient: pa.Array,
    curvature: pa.Array,
) -> pa.Array:
    """Apply one Newton step to each model, or backtrack halfway to its best weights if its loss increased."""
    list_arrays = (weights, best, gradient, curvature)
    weights, best, gradient, hessian_upper = (
        arr.flatten().to_numpy().reshape(len(arr), -1) for arr in list_arrays
    )
    num_models, size = weights.shape
    penalty, hessian, (row, col) = (
        _build_l2_penalties(size),
        np.zeros((num_models, size, size)),
        np.triu_indices(size),
    )
    hessian[:, row, col] = hessian[:, col, row] = hessian_upper
    step = np.linalg.solve(
        hessian + np.diag(penalty), (gradient - penalty * weights)[..., None]
    )[..., 0]
    loss = loss.to_numpy() + weights**2 @ penalty / 2
    best_loss = best_loss.to_numpy()
    loss_increased = loss > best_loss * _LOSS_TOLERANCE_FACTOR
    state = {
        "weights": list(
            np.where(loss_increased[:, None], (weights + best) / 2, weights + step)
        ),
        "best": list(np.where(loss_increased[:, None], best, weights)),
        "best_loss": np.where(loss_increased, best_loss, loss),
        "step": np.where(loss_increased, np.inf, np.linalg.norm(step, axis=1)),
    }
    return pa.record_batch(state).to_struct_array()
