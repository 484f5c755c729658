"""Point-in-polygon joins in plain Spark SQL.

An area is a row with ``polygons``: a list of polygons, each a list of closed rings (the exterior, then any
holes), each a list of (lon, lat) points. Geometry is planar and follows the even-odd rule.

A point is first joined to the areas whose bounding box contains it. Every area is split into horizontal bands,
and a second join fetches only the edges in the point's band, so a detailed boundary costs little more per
point than a simple one. As long as the index is small enough to broadcast, the points are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wildtally.operators.boxes import BoxIndex
from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.joins import join_lookup, bloom_filtered_join
from wildtally.session import BROADCAST_BYTES, run_concurrently

# Band height is twice the mean edge height, so the bands hold fewer than three entries per vertex.
_BAND_HEIGHT = """greatest(
    2 * aggregate(zip_with(lats, slice(lats, 2, size(lats)), (a, b) -> abs(a - coalesce(b, a))),
                  0D, (climb, step) -> climb + step) / size(lats),
    1e-9)"""
# Spark interprets lambdas, which is far slower than generated code. Nearly all bands hold a few edges of one
# exterior ring, so up to this many are tested with an unrolled expression instead.
_MAX_FLAT_EDGES = 12


def _ray_crosses_sql(edge: str) -> str:
    """Build a SQL predicate for whether an eastward ray from the point crosses ``edge``."""
    return f"""({edge}.lat1 > latitude) != ({edge}.lat2 > latitude)
               AND longitude < {edge}.lon1 + (latitude - {edge}.lat1) * {edge}.slope"""


def point_in_ring_sql(ring: str) -> str:
    """Build a point-in-ring SQL predicate. ``ring.edges`` must hold all the ring's edges at the point's latitude."""
    return f"aggregate({ring}.edges, false, (odd, edge) -> odd != ({_ray_crosses_sql('edge')}))"


def _point_in_area_sql() -> str:
    """Build a point-in-area SQL predicate that uses ``_edges`` for small bands and ``_rings`` otherwise."""
    crossings = (
        f"(size(_edges) > {i} AND {_ray_crosses_sql(f'_edges[{i}]')})"
        for i in range(_MAX_FLAT_EDGES)
    )
    in_hole = f"exists(_rings, hole -> hole.is_hole AND hole.polygon = outline.polygon AND {point_in_ring_sql('hole')})"
    return f"""if(_rings IS NULL,
        {" != ".join(crossings)},
        exists(_rings, outline -> NOT outline.is_hole AND {point_in_ring_sql("outline")} AND NOT {in_hole}))"""


def rings_to_areas(rings: DataFrame) -> DataFrame:
    """Convert rows with a single ``ring`` to areas, closing any open rings.

    Rows whose ring has a missing coordinate or fewer than three distinct points are dropped.
    """
    other_points = "array_remove(ring, get(ring, 0))"
    valid_rings = rings.filter(
        f"""
        size(array_remove({other_points}, get({other_points}, 0))) > 0
        AND forall(ring, point -> abs(point.lon) + abs(point.lat) < double('infinity'))"""
    )
    closed_ring = "if(get(ring, 0) = try_element_at(ring, -1), ring, concat(ring, slice(ring, 1, 1)))"
    return valid_rings.withColumn(
        "polygons", expr(f"array(array({closed_ring}))")
    ).drop("ring")


def explode_area_edges(areas: DataFrame) -> DataFrame:
    """Return one row per edge, from ``lon1``, ``lat1`` to ``lon2``, ``lat2``, with its ``polygon`` and ``ring``."""
    other_cols = [name for name in areas.columns if name != "polygons"]
    vertex_pairs = "arrays_zip(slice(points, 1, size(points) - 1), slice(points, 2, size(points) - 1))"
    endpoint_cols = [
        "_1.lon AS lon1",
        "_1.lat AS lat1",
        "_2.lon AS lon2",
        "_2.lat AS lat2",
    ]
    return (
        areas.selectExpr(*other_cols, "posexplode_outer(polygons) AS (polygon, rings)")
        .selectExpr(*other_cols, "polygon", "posexplode(rings) AS (ring, points)")
        .selectExpr(
            *other_cols, "polygon", "ring", f"inline({vertex_pairs}) AS (_1, _2)"
        )
        .selectExpr(*other_cols, "polygon", "ring", *endpoint_cols)
    )


class AreaIndex:
    """A spatial index for finding the areas, identified by their ``keys``, that contain each point."""

    def __init__(self, areas: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        vertices = "flatten(flatten(polygons))"
        coordinates = (
            f"inline(array(struct({vertices}.lon, {vertices}.lat))) AS (lons, lats)"
        )
        shapes = areas.selectExpr(*keys, "polygons", coordinates).withColumn(
            "_band_height", expr(_BAND_HEIGHT)
        )
        bounds = [
            f"array_{bound}({axis}s) AS {bound}_{axis}"
            for axis in ("lon", "lat")
            for bound in ("min", "max")
        ]
        boxes = shapes.selectExpr(*keys, "_band_height", *bounds)
        self._boxes, self._bands = run_concurrently(
            areas.sparkSession,
            [
                lambda: BoxIndex(boxes),
                lambda: checkpoint_with_stats(
                    self._cut_into_bands(shapes.drop("lons", "lats"))
                ),
            ],
        )

    def is_small(self) -> bool:
        """Return whether the index is small enough to broadcast, which avoids shuffling the points."""
        return max(
            self._boxes.size_bytes, self._bands.size_bytes
        ) <= BROADCAST_BYTES.of(self._bands.rows.sparkSession)

    def match(self, points: DataFrame) -> DataFrame:
        """Join each point to the areas that contain it, returning the point's columns and the area's keys.

        ``points`` may be a streaming DataFrame. A point exactly on an edge may fall on either side.
        """
        return self._inside(self._candidates(points)).select(
            *points.columns, *self._keys
        )

    def match_wide(self, points: DataFrame, id_col: str) -> DataFrame:
        """Like ``match``, for wide rows. If the spatial joins need a shuffle, only ids and coordinates are shuffled.

        The other columns are then joined back to the matches, which avoids shuffling full rows for unmatched points.
        """
        if self.is_small():
            return self.match(points)
        candidates = checkpoint(
            self._candidates(points.select(id_col, "latitude", "longitude"))
        )
        return bloom_filtered_join(
            points,
            checkpoint_with_stats(self._inside(candidates).select(id_col, *self._keys)),
            [id_col],
        )

    def _candidates(self, points: DataFrame) -> DataFrame:
        band = expr("floor(latitude / _band_height) AS _band")
        return self._boxes.containing(points).select(*points.columns, *self._keys, band)

    def _inside(self, candidates: DataFrame) -> DataFrame:
        return join_lookup(candidates, self._bands, [*self._keys, "_band"]).filter(
            _point_in_area_sql()
        )

    def _cut_into_bands(self, shapes: DataFrame) -> DataFrame:
        edge_sql = "struct(polygon, ring, lat1, lat2, lon1, (lon2 - lon1) / (lat2 - lat1) AS slope)"
        rings_sql = """transform(array_distinct(transform(edges, edge -> (edge.polygon, edge.ring))), id -> struct(
            id.polygon AS polygon,
            id.ring > 0 AS is_hole,
            filter(edges, edge -> edge.polygon = id.polygon AND edge.ring = id.ring) AS edges))"""
        return (
            explode_area_edges(
                shapes.repartition(
                    shapes.sparkSession.sparkContext.defaultParallelism, *self._keys
                )
            )
            .filter("lat1 != lat2")
            .withColumn(
                "_band",
                expr(
                    "explode(sequence(floor(lat1 / _band_height), floor(lat2 / _band_height)))"
                ),
            )
            .groupBy(*self._keys, "_band")
            .agg(
                expr(f"collect_list({edge_sql}) AS edges"),
                expr(
                    f"count(*) <= {_MAX_FLAT_EDGES} AND max(ring) = 0 AND min(polygon) = max(polygon) AS few"
                ),
            )
            .selectExpr(
                *self._keys,
                "_band",
                "if(few, edges, NULL) AS _edges",
                f"if(few, NULL, {rings_sql}) AS _rings",
            )
        )
