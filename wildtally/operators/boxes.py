"""Bounding-box joins implemented as equi-joins on grid cells.

Each box is indexed at the finest of five grid levels at which it spans only a few cells, so lookups are equally
selective for small and large boxes, and no box takes more than 25 index rows. Only the levels in use are probed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from wildtally.functions.geo import has_position
from wildtally.operators.checkpoints import checkpoint_with_stats, row_size_sql
from wildtally.operators.joins import join_with_size_bound, split_by_bloom_filter
from wildtally.session import BROADCAST_BYTES

BOX_COLUMNS = ("min_lon", "max_lon", "min_lat", "max_lat")
CELL_DEGREES = (1 / 256, 1 / 16, 1, 16, 256)
MAX_CELLS_ACROSS = 4
# Coordinates beyond this limit are invalid anyway and are clamped to the outermost cells.
MAX_ABS_DEGREES = 512


def _index(degrees: str, level: int | str) -> str:
    sizes = ", ".join(f"{size}D" for size in CELL_DEGREES)
    return f"floor(least(greatest({degrees}, -{MAX_ABS_DEGREES}), {MAX_ABS_DEGREES}) / array({sizes})[{level}])"


def _cell(level: int | str, x: str, y: str) -> str:
    return f"({x} * 1000003 + {y}) * {len(CELL_DEGREES)} + {level}"


def _cell_range_sql(axis: str) -> str:
    return f"sequence({_index(f'min_{axis}', '_level')}, {_index(f'max_{axis}', '_level')})"


def _with_grid_level(boxes: DataFrame) -> DataFrame:
    extent = "greatest(max_lon - min_lon, max_lat - min_lat)"
    exceeds_level = (
        f"int({extent} > {MAX_CELLS_ACROSS * size}D)" for size in CELL_DEGREES[:-1]
    )
    return boxes.withColumn("_level", expr(" + ".join(exceeds_level)))


def _explode_grid_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per grid cell that it intersects at its ``_level``."""
    cells = boxes.selectExpr(
        "*", f"explode({_cell_range_sql('lon')}) AS _x"
    ).selectExpr("*", f"explode({_cell_range_sql('lat')}) AS _y")
    return cells.selectExpr(*boxes.columns, f"{_cell('_level', '_x', '_y')} AS _cell")


class BoxIndex:
    """A multi-level grid index over bounding boxes defined by ``BOX_COLUMNS``."""

    def __init__(self, boxes: DataFrame):
        boxes_with_level = _with_grid_level(boxes)
        cell_count = f"size({_cell_range_sql('lon')}) * size({_cell_range_sql('lat')})"
        index_bytes = expr(
            f"coalesce(sum({cell_count} * ({row_size_sql(boxes_with_level)})), 0)"
        )
        checkpointed = checkpoint_with_stats(
            boxes_with_level, levels=collect_set("_level"), index_bytes=index_bytes
        )
        self._boxes = checkpointed.rows
        self.size_bytes = checkpointed.figures["index_bytes"]
        self._levels = sorted(checkpointed.figures["levels"]) or [0]

    def containing(self, points: DataFrame) -> DataFrame:
        """Join each point to every box that contains it."""
        cells = (
            _cell(level, _index("longitude", level), _index("latitude", level))
            for level in self._levels
        )
        probes = points.filter(has_position()).selectExpr(
            "*", f"explode(array({', '.join(cells)})) AS _cell"
        )
        if (
            self.size_bytes > BROADCAST_BYTES.of(points.sparkSession)
            and not points.isStreaming
        ):
            # The join will shuffle, so first drop probes of empty cells with a Bloom filter.
            probes = split_by_bloom_filter(
                probes,
                checkpoint_with_stats(_explode_grid_cells(self._boxes).select("_cell")),
                ["_cell"],
            )[0]
        return self._join(probes).filter(
            "longitude >= min_lon AND longitude <= max_lon AND latitude >= min_lat AND latitude <= max_lat"
        )

    def overlaps(self) -> DataFrame:
        """Join each box to the boxes it overlaps, as ``other``. Each pair appears at least once, in either order."""
        probe_level = explode(
            F.filter(lit(self._levels), lambda level: level >= col("_level"))
        )
        probes = _explode_grid_cells(
            self._boxes.withColumn("_level", probe_level)
        ).selectExpr("_cell", "struct(*) AS other")
        return self._join(probes).filter(
            "other.max_lon >= min_lon AND other.min_lon <= max_lon "
            "AND other.max_lat >= min_lat AND other.min_lat <= max_lat"
        )

    def _join(self, probes: DataFrame) -> DataFrame:
        return join_with_size_bound(
            probes, _explode_grid_cells(self._boxes), self.size_bytes, ["_cell"]
        ).drop("_cell", "_level")
