"""Geometric medians for many point groups of any size, each with a guaranteed error bound.

Spark aggregates each group's points into a bounded number of log-polar grid cells around an initial estimate,
and a task solves the resulting small weighted problem. Replacing points with their centroid can only lower
the mean distance, so the solver's lower bound also holds for the original points, and one exact pass checks
whether the solution is within tolerance. Unconverged groups are retried with the grid centred on that solution.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, expr

from wildtally.operators import ConvergenceError
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.operators.joins import join_lookup

# Maximum relative error of the mean distance compared with the optimum.
TOLERANCE = 0.001
SECTOR_RADIANS = 2 * math.pi / 128
MAX_PASSES = 32
MAX_SOLVER_STEPS = 5_000


def compute_geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return ``count``, ``centre_x``, ``centre_y`` and ``mean_distance`` of the points ``x``, ``y`` per ``key``.

    Every centre is verified to be within ``TOLERANCE``. Raises ``ConvergenceError`` if any group fails to converge.
    """
    # Clamping keeps the mean of identical positions from drifting by a rounding error.
    means = {
        axis: expr(f"least(greatest(avg({axis}), min({axis})), max({axis}))")
        for axis in ("x", "y")
    }
    distance = "sqrt((x - centre_x) * (x - centre_x) + (y - centre_y) * (y - centre_y))"
    is_converged = f"mean_distance <= lower_bound * {1 + TOLERANCE}D"
    solve_udf = arrow_udf(
        _solve_median_batch, "centre_x double, centre_y double, lower_bound double"
    )

    estimates = points.groupBy(key).agg(
        *(mean.alias(f"centre_{axis}") for axis, mean in means.items())
    )
    converged = []
    for _ in range(MAX_PASSES):
        cells = (
            join_lookup(points, estimates, [key])
            .groupBy(
                key,
                expr(f"floor(ln({distance}) / {SECTOR_RADIANS}D)"),
                expr(f"floor(atan2(y - centre_y, x - centre_x) / {SECTOR_RADIANS}D)"),
            )
            .agg(
                count("*").alias("weight"),
                *(mean.alias(axis) for axis, mean in means.items()),
            )
        )
        problems = cells.groupBy(key).agg(
            expr("sort_array(collect_list(struct(x, y, weight))) AS cells")
        )
        solutions = problems.select(key, solve_udf("cells").alias("answer")).select(
            key, "answer.*"
        )
        scored = (
            join_lookup(points, solutions, [key])
            .groupBy(*solutions.columns)
            .agg(count("*").alias("count"), expr(f"avg({distance}) AS mean_distance"))
        )
        results = checkpoint_with_stats(
            scored, unproven=expr(f"count_if(NOT {is_converged})")
        )
        converged.append(results.rows.filter(is_converged))
        if not results.figures["unproven"]:
            return reduce(DataFrame.union, converged).select(
                key, "count", "centre_x", "centre_y", "mean_distance"
            )
        estimates = results.rows.filter(f"NOT {is_converged}").select(
            key, "centre_x", "centre_y"
        )
    raise ConvergenceError(
        f"{results.figures['unproven']:,} centres were still unproven after {MAX_PASSES} passes"
    )


def _solve_median_batch(problems: pa.Array) -> pa.Array:
    cells = problems.flatten()
    points = cells.field("x").to_numpy() + 1j * cells.field("y").to_numpy()
    group_sizes = problems.value_lengths().to_numpy()
    centre, lower_bound = _weiszfeld(
        points, cells.field("weight").to_numpy().astype(float), group_sizes
    )
    return pa.StructArray.from_arrays(
        [centre.real, centre.imag, lower_bound], ["centre_x", "centre_y", "lower_bound"]
    )


def _weiszfeld(
    points: np.ndarray, weights: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Weiszfeld's algorithm with momentum on contiguous groups of points in the complex plane.

    Returns each group's best centre and a lower bound, from the dual problem, on its minimum mean distance.
    A group stops iterating as soon as its duality gap is small enough.
    """

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, group_sizes.cumsum() - group_sizes)

    weights = weights / np.repeat(sum_by_group(weights), group_sizes)
    mean = sum_by_group(weights * points)
    # Smoothing avoids division by zero when the centre coincides with a point.
    smoothing = np.maximum(
        sum_by_group(weights * abs(points - np.repeat(mean, group_sizes)))
        * TOLERANCE
        / 20,
        1e-150,
    )
    best = mean.copy()
    best_cost = np.full(len(mean), np.inf)
    lower_bound = np.zeros(len(mean))
    active, centre, previous, momentum_steps = (
        np.arange(len(mean)),
        mean,
        mean,
        np.zeros(len(mean)),
    )

    for _ in range(MAX_SOLVER_STEPS):
        offset = points - np.repeat(centre, group_sizes)
        distance = abs(offset)
        inv_dist_weights = weights / np.hypot(
            distance, np.repeat(smoothing[active], group_sizes)
        )
        cost = sum_by_group(weights * distance)
        neg_grad = sum_by_group(inv_dist_weights * offset)
        dual = (
            sum_by_group(inv_dist_weights * distance**2)
            - (neg_grad.conj() * (mean[active] - centre)).real
        ) / (1 + abs(neg_grad))
        improved = cost < best_cost[active]
        best[active[improved]], best_cost[active[improved]] = (
            centre[improved],
            cost[improved],
        )
        lower_bound[active] = np.maximum(lower_bound[active], dual)

        target = centre + neg_grad / sum_by_group(inv_dist_weights)
        momentum_steps = np.where(
            (neg_grad.conj() * (target - previous)).real > 0, momentum_steps + 1, 0
        )
        centre, previous = (
            target + momentum_steps / (momentum_steps + 3) * (target - previous),
            target,
        )

        unconverged = best_cost[active] > lower_bound[active] * (1 + TOLERANCE / 3)
        if not unconverged.any():
            break
        point_mask = np.repeat(unconverged, group_sizes)
        points, weights, group_sizes = (
            points[point_mask],
            weights[point_mask],
            group_sizes[unconverged],
        )
        active, centre, previous, momentum_steps = (
            arr[unconverged] for arr in (active, centre, previous, momentum_steps)
        )
    return best, lower_bound
