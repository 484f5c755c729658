"""Exact DBSCAN clustering on the sphere, without enumerating all point pairs in dense regions.

Space is divided into cubes small enough that any two points in the same cube are neighbours. A cube with enough
points is *dense*: all its points are core points, with no distance checks needed. Sparse cubes hold few points
each, so their neighbour search takes linear time. Clusters are the connected components of a graph of cubes,
where a single pair of points within the radius is enough to connect two dense cubes.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
)
from wildtally.operators.components import connected_components
from wildtally.operators.joins import join_lookup
from wildtally.operators.proximity import (
    AXES,
    SPATIAL_SPLIT,
    NeighbourGrid,
    NeighbourSearch,
    chord_m,
    close_pairs,
    corner_sql,
    distance_sql,
    box_distance_sql,
    point_struct,
)
from wildtally.session import run_concurrently

_CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]


def assign_dbscan_clusters(
    points: DataFrame, key: str, radius_m: float, min_points: int
) -> DataFrame:
    """Add ``point_kind`` (core, border or noise) and ``cluster_id`` to points with coordinates and a ``record_id``.

    Only points with the same ``key`` can be neighbours, and each point counts as its own neighbour. The cluster ID
    is the smallest core ``record_id``; a border point is assigned to the neighbouring cluster with the smallest ID.
    """
    location_keys = [key, "latitude", "longitude"]
    cube_side_m = chord_m(radius_m) / math.sqrt(3) * (1 - 1e-9)
    # Deduplicate points into one weighted row per location, identified by the ``spot`` column.
    binned_locations = checkpoint(
        points.groupBy(*location_keys)
        .agg(count("*").alias("weight"), F.min("record_id").alias("spot"))
        .withColumn("point", point_struct("spot AS id"))
        .withColumns(
            {
                f"cube_{axis}": expr(f"floor(point.{axis} / {cube_side_m}D)")
                for axis in AXES
            }
        )
    )
    cubes = binned_locations.groupBy(key, *_CUBE_COLUMNS).agg(
        F.min("spot").alias("cube"), expr(f"sum(weight) >= {min_points} AS dense")
    )
    locations = checkpoint(
        join_lookup(binned_locations, cubes, [key, *_CUBE_COLUMNS]).drop(*_CUBE_COLUMNS)
    )
    dense_locations = locations.filter("dense")

    core_neighbours, dense_edges = run_concurrently(
        points.sparkSession,
        [
            lambda: _find_core_neighbours(locations, key, radius_m, min_points),
            lambda: _find_dense_cube_edges(dense_locations, key, radius_m),
        ],
    )
    edges = (
        core_neighbours.filter("is_core")
        .selectExpr("cube AS a", "core_cube AS b")
        .union(dense_edges)
    )
    memberships = core_neighbours.unionByName(
        dense_locations.selectExpr(
            "spot", "cube", "true AS is_core", "cube AS core_cube"
        )
    )
    labels = (
        join_lookup(
            memberships,
            _assign_cluster_ids(memberships.filter("is_core"), edges),
            ["core_cube"],
        )
        .groupBy("spot")
        .agg(
            expr("if(bool_or(is_core), 'core', 'border') AS point_kind"),
            F.min("cluster_id").alias("cluster_id"),
        )
    )
    location_labels = locations.join(labels, "spot").select(
        *location_keys, "point_kind", "cluster_id"
    )
    return join_lookup(points, location_labels, location_keys, "left").fillna(
        "noise", ["point_kind"]
    )


def _find_core_neighbours(
    locations: DataFrame, key: str, radius_m: float, min_points: int
) -> DataFrame:
    """Return ``cube``, ``is_core`` and every neighbouring ``core_cube`` for each ``spot`` in a sparse cube."""
    grid = NeighbourGrid(radius_m, [key])
    probes = grid.visits(locations, "spot AS id", "cube", "dense", "weight")
    targets = grid.members(locations.filter("NOT dense"), "spot AS id", "cube")
    # Aggregate each neighbouring dense cube into one row to bound the number of rows per location.
    neighbours = checkpoint(
        close_pairs(probes, targets, grid.on)
        .selectExpr(
            "target.id AS spot",
            "target.cube",
            "probe.cube AS core_cube",
            "if(probe.dense, target.id, probe.id) AS neighbour",
            "probe.dense",
            "probe.weight",
        )
        .groupBy("spot", "cube", "core_cube", "neighbour", "dense")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "is_core", F.sum("weight").over(Window.partitionBy("spot")) >= min_points
        )
    )
    core_locations = neighbours.filter("is_core AND neighbour = spot").selectExpr(
        "spot AS neighbour"
    )
    sparse = neighbours.filter("NOT dense").join(
        core_locations, "neighbour", "left_semi"
    )
    return checkpoint(
        neighbours.filter("dense")
        .unionByName(sparse)
        .select("spot", "cube", "is_core", "core_cube")
    )


def _find_dense_cube_edges(
    dense_locations: DataFrame, key: str, radius_m: float
) -> DataFrame:
    """Return the edges ``a``, ``b`` between dense cubes that have a pair of points within the radius."""
    cubes = dense_locations.groupBy(key, "cube").agg(
        count("*").alias("size"),
        expr(f"{corner_sql('min', 'point')} AS low"),
        expr(f"{corner_sql('max', 'point')} AS high"),
        *(min_by(axis, "spot").alias(axis) for axis in ("latitude", "longitude")),
    )
    # Use one representative point per cube. Representatives of connected cubes are at most three radii apart.
    grid = NeighbourGrid(3 * radius_m, [key])
    cube_fields = ("cube AS id", "size", "low", "high")
    candidates = checkpoint(
        close_pairs(
            grid.visits(cubes, *cube_fields), grid.members(cubes, *cube_fields), grid.on
        )
        .filter("(target.size, target.id) < (probe.size, probe.id)")
        .filter(
            f"{box_distance_sql('probe.low', 'probe.high', 'target.low', 'target.high')} <= {radius_m}D"
        )
        .selectExpr(
            "probe.id AS cube",
            "target.id AS other",
            "target.low",
            "target.high",
            "distance_m",
        )
    )
    probes = (
        join_lookup(
            dense_locations, candidates.filter(f"distance_m > {radius_m}D"), ["cube"]
        )
        .filter(f"{box_distance_sql('point', 'point', 'low', 'high')} <= {radius_m}D")
        .selectExpr(
            "other",
            f"struct(point.*, {radius_m}D AS reach, cube AS a, other AS b) AS probe",
        )
    )
    targets = dense_locations.selectExpr("cube AS other", "point AS target")
    edges = _ClosePairSearch().run(probes, targets, ["other"])
    return edges.distinct().union(
        candidates.filter(f"distance_m <= {radius_m}D").select("cube", "other")
    )


class _ClosePairSearch(NeighbourSearch):
    """Finds the cube pairs ``a``, ``b`` for which some probe from ``a`` has a neighbour in ``b``."""

    witnesses = ("min_by(target, target.id)",)

    def from_pairs(self, pairs: DataFrame) -> DataFrame:
        return pairs.select("probe.a", "probe.b")

    def assess(self, candidates: DataFrame) -> DataFrame:
        within_radius = f"{distance_sql('probe', 'node.witnesses[0]')} <= probe.reach"
        return candidates.selectExpr(
            "*",
            f"if({within_radius}, struct(probe.a, probe.b), NULL) AS verdict",
            f"if({within_radius}, NULL, '{SPATIAL_SPLIT}') AS split",
        )

    def still_open(self, unresolved: DataFrame, results: DataFrame) -> DataFrame:
        return join_lookup(
            unresolved.select("*", "probe.a", "probe.b"),
            results.distinct(),
            ["a", "b"],
            "left_anti",
        )


def _assign_cluster_ids(core_locations: DataFrame, edges: DataFrame) -> MeasuredFrame:
    """Return ``core_cube`` and ``cluster_id`` for every cube that contains a core point."""
    cubes = checkpoint(
        core_locations.groupBy(col("cube").alias("node"))
        .agg(F.min("spot").alias("first_core"))
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS core_cube", "first_core", "coalesce(component, node) AS component"
        )
    )
    cluster_ids = cubes.groupBy("component").agg(
        F.min("first_core").alias("cluster_id")
    )
    return checkpoint_with_stats(
        join_lookup(cubes, cluster_ids, ["component"]).select("core_cube", "cluster_id")
    )
