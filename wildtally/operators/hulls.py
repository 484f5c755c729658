"""Convex hull areas for many point groups of any size."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wildtally.operators.checkpoints import MeasuredFrame, checkpoint_with_stats
from wildtally.operators.shaping import (
    get_max_group_size,
    repartition_by_keys,
    estimate_task_count,
)
from wildtally.session import TASK_ROWS


def compute_convex_hull_areas(points: DataFrame, key: str) -> DataFrame:
    """Return the ``hull_area`` of the points ``x``, ``y`` per ``key``.

    The hull of a group equals the hull of its partitions' hull vertices. Each task therefore first reduces its
    points to hull vertices, and groups that are still too large for one task are repartitioned and reduced again.
    """
    spark, points = points.sparkSession, points.select(key, "x", "y")
    max_rows = TASK_ROWS.of(spark)

    def reduce_to_vertices(df: DataFrame) -> MeasuredFrame:
        return checkpoint_with_stats(
            df.mapInPandas(partial(_find_partition_vertices, key), points.schema)
        )

    vertices = reduce_to_vertices(points)
    prev_max_size = math.inf
    # A group that has stopped shrinking consists mostly of vertices of its final hull.
    while (
        vertices.count > max_rows
        and max_rows
        < (max_size := get_max_group_size(vertices.rows, [key]))
        < 0.9 * prev_max_size
    ):
        salt = expr(f"pmod(xxhash64(x, y), {math.ceil(max_size / max_rows)})")
        vertices = reduce_to_vertices(
            vertices.rows.repartition(
                estimate_task_count(spark, vertices.count), key, salt
            )
        )
        prev_max_size = max_size
    schema = points.selectExpr(key, "x AS hull_area").schema
    return repartition_by_keys(vertices, [key]).mapInPandas(
        partial(_compute_partition_areas, key), schema
    )


def _find_partition_vertices(
    key: str, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    if batches := list(frames):
        points = pd.concat(batches)
        is_vertex, _ = _quickhull(
            points[key].factorize()[0], points["x"].to_numpy(), points["y"].to_numpy()
        )
        yield points[is_vertex]


def _compute_partition_areas(
    key: str, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    if batches := list(frames):
        points = pd.concat(batches)
        group, group_keys = points[key].factorize()
        _, areas = _quickhull(group, points["x"].to_numpy(), points["y"].to_numpy())
        yield pd.DataFrame({key: group_keys, "hull_area": areas})


def _quickhull(
    group: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Quickhull on all groups at once, returning a mask of hull vertices and the area per group.

    Each point is assigned to the hull edge it lies outside of. The farthest point from each edge adds a
    triangle and splits that edge in two.
    """

    def cross_product(
        start: np.ndarray, end: np.ndarray, point: np.ndarray
    ) -> np.ndarray:
        return (x[end] - x[start]) * (y[point] - y[start]) - (y[end] - y[start]) * (
            x[point] - x[start]
        )

    group_sizes = np.bincount(group)
    sort_order = np.lexsort((y, x, group))
    leftmost = sort_order[group_sizes.cumsum() - group_sizes]
    rightmost = sort_order[group_sizes.cumsum() - 1]
    is_vertex = np.zeros(len(x), dtype=bool)
    areas = np.zeros(len(group_sizes))
    is_vertex[leftmost] = is_vertex[rightmost] = True

    point = np.arange(len(x))
    above = cross_product(leftmost[group], rightmost[group], point) > 0
    start, end = np.where(above, leftmost[group], rightmost[group]), np.where(
        above, rightmost[group], leftmost[group]
    )
    edge = 2 * group + above
    while (outside := (cross := cross_product(start, end, point)) > 0).any():
        point, start, end, cross = (
            point[outside],
            start[outside],
            end[outside],
            cross[outside],
        )
        _, edge, counts = np.unique(
            edge[outside], return_inverse=True, return_counts=True
        )
        farthest = np.lexsort((cross, edge))[counts.cumsum() - 1]
        is_vertex[point[farthest]] = True
        np.add.at(areas, group[point[farthest]], cross[farthest] / 2)
        apex = point[farthest][edge]
        first_half = cross_product(start, apex, point) > 0
        start, end = np.where(first_half, start, apex), np.where(first_half, apex, end)
        edge = 2 * edge + first_half
    return is_vertex, areas
