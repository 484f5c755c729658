"""Point-in-polygon join that tags each point with an array of the polygons containing it.

``AreaIndex.match`` returns one row per point and area, so finding unmatched points or counting each point once
would need an extra shuffle. Here the plane is divided into a single grid of wide, short cells. For every polygon
that overlaps it, a cell stores the edges in its latitude band, so a single outer join resolves each point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from wildtally.operators.areas import explode_area_edges, point_in_ring_sql
from wildtally.operators.boxes import MAX_ABS_DEGREES
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.operators.joins import join_lookup


def tag_with_polygons(
    points: DataFrame, polygons: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``around``: the ``keys`` of all ``rings_to_areas`` polygons containing the point; null or empty if none."""
    lons = "polygons[0][0].lon"
    lon_bounds = (
        f"{_clamp_degrees_sql(f'array_{bound}({lons})')} AS {bound}_lon"
        for bound in ("min", "max")
    )
    edges = checkpoint_with_stats(
        explode_area_edges(polygons.selectExpr(*keys, "polygons", *lon_bounds)).filter(
            "lat1 != lat2"
        ),
        height=expr(
            f"greatest(avg(abs({_clamp_degrees_sql('lat1')} - {_clamp_degrees_sql('lat2')})), 1e-9)"
        ),
        width=expr("greatest(4 * avg(max_lon - min_lon), 1e-9)"),
    )

    def cell_index_sql(degrees: str, dimension: str) -> str:
        return f"floor({_clamp_degrees_sql(degrees)} / {edges.figures[dimension]}D)"

    def explode_cells_sql(start: str, end: str, dimension: str) -> str:
        return f"explode(sequence({cell_index_sql(start, dimension)}, {cell_index_sql(end, dimension)}))"

    cells = (
        edges.rows.selectExpr(
            "*", f"{explode_cells_sql('min_lon', 'max_lon', 'width')} AS _column"
        )
        .selectExpr("*", f"{explode_cells_sql('lat1', 'lat2', 'height')} AS _band")
        .repartition("_column", "_band")
        .groupBy("_column", "_band", struct(*keys).alias("keys"))
        .agg(
            expr(
                "collect_list(struct(lat1, lat2, lon1, (lon2 - lon1) / (lat2 - lat1) AS slope)) AS edges"
            )
        )
        .groupBy("_column", "_band")
        .agg(expr("collect_list(struct(keys, edges)) AS _nearby"))
    )
    cell_exprs = [
        f"{cell_index_sql('longitude', 'width')} AS _column",
        f"{cell_index_sql('latitude', 'height')} AS _band",
    ]
    binned_points = points.selectExpr("*", *cell_exprs)
    polygon_keys = (
        f"filter(_nearby, outline -> {point_in_ring_sql('outline')}).keys AS around"
    )
    return join_lookup(binned_points, cells, ["_column", "_band"], "left").selectExpr(
        *points.columns, polygon_keys
    )


def _clamp_degrees_sql(degrees: str) -> str:
    return f"least(greatest({degrees}, -{MAX_ABS_DEGREES}), {MAX_ABS_DEGREES})"
