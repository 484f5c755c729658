"""Exact search for targets within a great-circle radius of each probe, robust to spatial skew.

Probes and targets are structs with an ``id`` and Earth-centred ``x``, ``y``, ``z`` in metres; a probe also has
a search radius, ``reach``. Each target is assigned to a grid cell twice as wide as the radius (``members``), and
each probe is replicated to the four cells that can contain its neighbours (``visits``). The grid wraps at the
date line and narrows to two columns at the poles.

Sparse cells are joined pairwise. Dense cells are instead aggregated into a *node*, a summary of their targets,
which the caller uses to resolve or prune each probe. Nodes with unresolved probes are split iteratively until
they are small enough for a pairwise join.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr

from wildtally.functions.geo import EARTH_RADIUS_M
from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint_with_stats,
    measure_afresh,
)
from wildtally.operators.joins import is_small, join_lookup, split_by_bloom_filter
from wildtally.operators.shaping import estimate_task_count
from wildtally.session import CELL_POINTS

AXES = ("x", "y", "z")
SPATIAL_SPLIT = "space"
# Number of buckets a node is split into: per axis for a spatial split, or per attribute for a range split.
SPATIAL_SPLIT_FACTOR = 4
RANGE_SPLIT_FACTOR = 16


def point_struct(*attributes: str) -> Column:
    """Build a probe or target struct with ``x``, ``y``, ``z`` and SQL ``attributes``, which must include an ``id``."""
    equatorial_projection = f"{EARTH_RADIUS_M} * cos(radians(latitude))"
    return expr(f"""struct(
        {equatorial_projection} * cos(radians(longitude)) AS x,
        {equatorial_projection} * sin(radians(longitude)) AS y,
        {EARTH_RADIUS_M} * sin(radians(latitude)) AS z,
        {", ".join(attributes)})""")


def _sum_of_squares_sql(differences: Sequence[str]) -> str:
    return " + ".join(f"({difference}) * ({difference})" for difference in differences)


def _great_circle_metres_sql(differences: Sequence[str]) -> str:
    return f"{2 * EARTH_RADIUS_M} * asin(least(sqrt({_sum_of_squares_sql(differences)}) / {2 * EARTH_RADIUS_M}, 1))"


def chord_m(radius_m: float) -> float:
    """Return the chord length in metres for a great-circle distance of ``radius_m``."""
    return 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))


def distance_sql(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in metres between two point structs."""
    return _great_circle_metres_sql([f"{a}.{axis} - {b}.{axis}" for axis in AXES])


def box_distance_sql(low: str, high: str, other_low: str, other_high: str) -> str:
    """Return SQL for the minimum distance in metres between two bounding boxes, given their corner structs."""
    return _great_circle_metres_sql(
        [
            f"greatest({low}.{axis} - {other_high}.{axis}, {other_low}.{axis} - {high}.{axis}, 0)"
            for axis in AXES
        ]
    )


def corner_sql(agg_func: str, point: str, attributes: Sequence[str] = AXES) -> str:
    """Return SQL for the ``min`` or ``max`` bounding-box corner of a group of point structs."""
    return f"struct({', '.join(f'{agg_func}({point}.{name}) AS {name}' for name in attributes)})"


class NeighbourGrid:
    """Spatial grid index for one search radius. ``keys`` are additional join keys that points must match on."""

    def __init__(self, radius_m: float, keys: Sequence[str] = ()):
        angular_radius = radius_m * (1 + 1e-9) / EARTH_RADIUS_M
        self.on = [*keys, "cell"]
        self._radius_m = radius_m
        self._row_degrees = f"{2 * math.degrees(angular_radius)}D"
        poleward_edge = (
            f"radians(least((abs(grid_row + 0.5D) + 0.5D) * {self._row_degrees}, 90))"
        )
        self._columns = f"floor(pi() / asin(least({math.sin(angular_radius)}D / cos({poleward_edge}), 1)))"

    def members(self, points: DataFrame, *attributes: str) -> DataFrame:
        """Return each point as a ``target`` struct with ``attributes``, keyed by the cell that contains it."""
        return self.own_cells(
            points.withColumn("target", point_struct(*attributes))
        ).select(*self.on, "target")

    def visits(self, points: DataFrame, *attributes: str) -> DataFrame:
        """Replicate each point, as a ``probe`` with ``attributes``, to the four cells around its nearest grid corner."""
        probe = point_struct(*attributes, f"{self._radius_m}D AS reach")
        return self._near_cells(points.withColumn("probe", probe)).select(
            *self.on, "probe"
        )

    def own_cells(self, points: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each point."""
        return self._place(points, shift=0, steps=(0,))

    def around(self, points: DataFrame, cells: MeasuredFrame) -> DataFrame:
        """Return points within the radius of any ``cell`` in ``cells``, plus all points that share a cell with them."""
        indexed_points = self.own_cells(points).withColumnRenamed("cell", "home")
        nearby_points = join_lookup(
            self._near_cells(indexed_points), cells, ["cell"], "left_semi"
        )
        return join_lookup(
            indexed_points,
            nearby_points.select("home").distinct(),
            ["home"],
            "left_semi",
        ).drop("home")

    def _near_cells(self, points: DataFrame) -> DataFrame:
        return self._place(points, shift=0.5, steps=(0, 1))

    def _place(
        self, points: DataFrame, shift: float, steps: tuple[int, ...]
    ) -> DataFrame:
        def explode_indices_sql(position: str) -> str:
            return f"explode(array({', '.join(f'floor({position} - {shift}D) + {step}' for step in steps)}))"

        return (
            points.selectExpr(
                "*",
                f"{explode_indices_sql(f'latitude / {self._row_degrees}')} AS grid_row",
            )
            .selectExpr("*", f"explode(array({self._columns})) AS grid_columns")
            .selectExpr(
                "*",
                f"{explode_indices_sql('(longitude + 180) / 360 * grid_columns')} AS grid_column",
            )
            .select(
                *points.columns,
                expr("grid_row * 1000000007 + pmod(grid_column, grid_columns) AS cell"),
            )
        )


def close_pairs(
    visits: DataFrame, members: DataFrame | MeasuredFrame, on: Sequence[str]
) -> DataFrame:
    """Return ``probe``, ``target`` and ``distance_m`` for all pairs within the probe's radius. Cells must be sparse."""
    # Compare squared chord lengths to avoid trigonometry in the per-pair filter.
    max_squared_chord = (
        f"pow({2 * EARTH_RADIUS_M} * sin(probe.reach / {2 * EARTH_RADIUS_M}), 2)"
    )
    probes = visits.selectExpr(
        *on,
        "probe",
        f"{max_squared_chord} AS _reach",
        *(f"probe.{axis} AS _{axis}" for axis in AXES),
    )
    squared_chord = _sum_of_squares_sql([f"_{axis} - target.{axis}" for axis in AXES])
    matched_pairs = join_lookup(probes, members, on).filter(
        f"{squared_chord} <= _reach"
    )
    return matched_pairs.selectExpr(
        "probe", "target", f"{distance_sql('probe', 'target')} AS distance_m"
    )


class NeighbourSearch:
    """Base class for radius searches. Subclasses define how to handle individual pairs and nodes.

    A ``node`` struct summarises a set of targets: their count (``size``), whether they are few enough to compare
    pairwise (``is_small``), the ``low`` and ``high`` bounds of their axes and of the integer attributes in
    ``ranges``, and the representative targets selected by the SQL aggregates in ``witnesses``.
    """

    ranges: tuple[str, ...] = ("id",)
    witnesses: tuple[str, ...] = ()

    def from_pairs(self, pairs: DataFrame) -> DataFrame:
        """Convert the output of ``close_pairs`` into search results."""
        raise NotImplementedError

    def assess(self, probe_nodes: DataFrame) -> DataFrame:
        """Evaluate probe-node pairs with columns ``probe``, ``path``, ``node``, ``nearest_m`` and ``farthest_m``.

        The result has ``probe`` (possibly with a reduced ``reach``), ``path``, a nullable ``verdict`` and ``split``.
        ``split`` is null if the pair is resolved, otherwise ``SPATIAL_SPLIT`` or one of ``ranges``. Unless the
        node is small, its targets must differ along the chosen split dimension.
        """
        raise NotImplementedError

    def from_verdicts(self, verdicts: DataFrame, members: DataFrame) -> DataFrame:
        """Convert one iteration's verdicts into results. ``members`` holds each ``target`` and its node ``path``."""
        return verdicts.select("verdict.*")

    def still_open(self, unresolved: DataFrame, results: DataFrame) -> DataFrame:
        """Prune unresolved rows made redundant by the results of other probes. Keeps all rows by default."""
        return unresolved

    def run(
        self,
        visits: DataFrame,
        members: DataFrame,
        on: Sequence[str],
        cell_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Search the targets in ``members`` for each probe in ``visits``, joining on the cell key columns ``on``.

        ``cell_counts`` optionally supplies a precomputed target ``count`` per cell and must cover all dense cells.
        """
        max_cell_points = CELL_POINTS.of(visits.sparkSession)
        targets = checkpoint_with_stats(members)
        dense_counts = (
            targets.rows.groupBy(*on).count() if cell_counts is None else cell_counts
        ).filter(f"count > {max_cell_points}")
        root_nodes = dense_counts.selectExpr(
            *on, "string(monotonically_increasing_id()) AS parent"
        )
        results = []
        if (
            targets.count > max_cell_points
            and (dense_cells := checkpoint_with_stats(root_nodes)).count
        ):
            results = self._descend(
                join_lookup(visits, dense_cells, on),
                join_lookup(targets.rows, dense_cells, on),
                max_cell_points,
            )
            visits = join_lookup(visits, dense_cells, on, "left_anti")
        if not is_small(targets):
            # Filter out probes in empty cells to avoid shuffling and sorting them.
            visits, _ = split_by_bloom_filter(visits, targets, on)
        return reduce(
            DataFrame.unionByName,
            results,
            self.from_pairs(close_pairs(visits, targets, on)),
        )

    def _descend(
        self, visits: DataFrame, members: DataFrame, max_cell_points: int
    ) -> Iterator[DataFrame]:
        members = members.withColumn("path", col("parent"))
        while True:
            targets = measure_afresh(members.select("parent", "path", "target"))
            nodes = checkpoint_with_stats(
                targets.rows.groupBy("parent", "path").agg(
                    self._summary(max_cell_points)
                )
            )
            assessed = measure_afresh(
                self.assess(self._meetings(visits, nodes))
                .filter("verdict IS NOT NULL OR split IS NOT NULL")
                .select("probe", "path", "verdict", "split", "node.is_small"),
                verdicts=count("verdict"),
                to_compare=expr("count_if(split IS NOT NULL AND is_small)"),
                to_split=expr("count_if(split IS NOT NULL AND NOT is_small)"),
            )
            unresolved = assessed.rows.filter("split IS NOT NULL")
            if assessed.figures["verdicts"]:
                yield (
                    results := self.from_verdicts(
                        assessed.rows.filter("verdict IS NOT NULL"), targets.rows
                    )
                )
                unresolved = self.still_open(unresolved, results)
            if assessed.figures["to_compare"]:
                yield self.from_pairs(
                    close_pairs(unresolved.filter("is_small"), targets, ["path"])
                )
            if not assessed.figures["to_split"]:
                return
            visits = unresolved.filter("NOT is_small").withColumn(
                "parent", concat_ws("/", "path", "split")
            )
            node_splits = (
                visits.select("path", "split", "parent")
                .distinct()
                .join(nodes.rows.drop("parent"), "path")
            )
            members = join_lookup(
                targets.rows.drop("parent"), node_splits, ["path"]
            ).withColumn("path", self._child_path())
            num_partitions = estimate_task_count(
                visits.sparkSession, assessed.figures["to_split"] * RANGE_SPLIT_FACTOR
            )
            visits = visits.repartition(num_partitions, "probe.id")

    def _summary(self, max_cell_points: int) -> Column:
        return expr(f"""struct(
            count(*) AS size,
            count(*) <= {max_cell_points} AS is_small,
            {corner_sql("min", "target", AXES + self.ranges)} AS low,
            {corner_sql("max", "target", AXES + self.ranges)} AS high,
            array({", ".join(self.witnesses)}) AS witnesses) AS node""")

    def _meetings(self, visits: DataFrame, nodes: MeasuredFrame) -> DataFrame:
        max_differences = [
            f"greatest(probe.{axis} - node.low.{axis}, node.high.{axis} - probe.{axis})"
            for axis in AXES
        ]
        bounds = f"struct({box_distance_sql('probe', 'probe', 'node.low', 'node.high')}, {_great_circle_metres_sql(max_differences)})"
        probe_nodes = join_lookup(visits.select("probe", "parent"), nodes, ["parent"])
        with_bounds = probe_nodes.selectExpr(
            "probe",
            "path",
            "node",
            f"inline(array({bounds})) AS (nearest_m, farthest_m)",
        )
        return with_bounds.filter("nearest_m <= probe.reach")

    def _child_path(self) -> Column:
        """Return the path of the child node that a target is assigned to after a split."""
        max_extent = f"greatest({', '.join(f'node.high.{axis} - node.low.{axis}' for axis in AXES)})"
        axis_buckets = (
            f"string(floor((target.{axis} - node.low.{axis}) / {max_extent} * {SPATIAL_SPLIT_FACTOR}))"
            for axis in AXES
        )
        range_cases = (
            f"""WHEN '{name}' THEN string(floor(
                double(target.{name}::decimal(20) - node.low.{name})
                / double(node.high.{name}::decimal(20) - node.low.{name}) * {RANGE_SPLIT_FACTOR}))"""
            for name in self.ranges
        )
        bucket = f"CASE split {' '.join(range_cases)} ELSE concat_ws(',', {', '.join(axis_buckets)}) END"
        return concat_ws("=", "parent", expr(bucket))
