"""Coordinate, distance and grid expressions over the ``latitude`` and ``longitude`` columns, in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195
GRID_CELLS_PER_DEGREE = 10


def has_position() -> Column:
    """Return whether neither coordinate is null or NaN, without checking their ranges."""
    return expr(
        "latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (isnan(latitude) OR isnan(longitude))"
    )


def is_located() -> Column:
    """Return whether both coordinates are present and within their valid ranges. Never null."""
    return expr("""
        latitude IS NOT NULL AND latitude >= -90 AND latitude <= 90
        AND longitude IS NOT NULL AND longitude >= -180 AND longitude <= 180""")


def great_circle_m(other_latitude: str, other_longitude: str) -> Column:
    """Return the haversine distance in metres from the row's coordinates to those in the given columns."""
    haversine = f"""
        pow(sin(radians({other_latitude} - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians({other_latitude}))
          * pow(sin(radians({other_longitude} - longitude) / 2), 2)"""
    return expr(f"{2 * EARTH_RADIUS_M} * asin(least(sqrt({haversine}), 1))")


def grid_cell() -> list[Column]:
    """Return the 0.1-degree grid cell as ``cell_x`` and ``cell_y``. Expects valid coordinates."""
    return [
        expr(f"int(floor(longitude * {GRID_CELLS_PER_DEGREE})) AS cell_x"),
        expr(f"int(floor(latitude * {GRID_CELLS_PER_DEGREE})) AS cell_y"),
    ]


def explode_neighbour_cells(offsets: list[tuple[int, int]]) -> Column:
    """Generate one row of ``near_x`` and ``near_y`` per (east, north) offset from ``cell_x``, ``cell_y``."""
    cells = ", ".join(
        f"struct(cell_x + {dx} AS near_x, cell_y + {dy} AS near_y)"
        for dx, dy in offsets
    )
    return expr(f"inline(array({cells}))")


def map_tile(zoom: int) -> list[Column]:
    """Return the Web Mercator tile as ``tile_x`` and ``tile_y``. Valid within 85 degrees of the equator."""
    northing = "ln(tan(radians(latitude)) + 1 / cos(radians(latitude)))"
    return [
        expr(f"int(floor((longitude + 180) / 360 * {2**zoom})) AS tile_x"),
        expr(f"int(floor((1 - {northing} / pi()) / 2 * {2**zoom})) AS tile_y"),
    ]
