"""Spatial operations on reserves: point-in-polygon joins, buffer searches and dissolving overlaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from wildtally.files import output_folder
from wildtally.functions.geo import METRES_PER_DEGREE, is_located
from wildtally.operators.areas import AreaIndex, explode_area_edges, rings_to_areas
from wildtally.operators.boxes import BoxIndex
from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.components import connected_components
from wildtally.operators.joins import join_lookup, filter_in_list
from wildtally.operators.outlines import tag_with_polygons
from wildtally.session import run_concurrently
from wildtally.sinks.tables import store
from wildtally.sources.tables import Lookups, read_tables

_EDGE_COLUMNS = ["lon1", "lat1", "lon2", "lat2"]


def _build_reserve_polygons(reserves: DataFrame) -> DataFrame:
    return rings_to_areas(reserves.select("reserve_id", "ring"))


def build_reserve_index(reserves: DataFrame) -> AreaIndex:
    return AreaIndex(_build_reserve_polygons(reserves), ["reserve_id"])


def join_containing_reserves(sightings: DataFrame, reserves: DataFrame) -> DataFrame:
    """Return one row per sighting and containing reserve, with the ``reserve_id`` added."""
    return build_reserve_index(reserves).match(sightings)


def tag_with_reserves(
    sightings: DataFrame, reserves: DataFrame, *columns: str
) -> DataFrame:
    """Add an ``around`` array to each sighting with the ``reserve_id`` and ``columns`` of its containing reserves."""
    keys = ["reserve_id", *columns]
    return tag_with_polygons(
        sightings, rings_to_areas(reserves.select(*keys, "ring")), keys
    )


def sightings_in_reserves(sightings: DataFrame, reserves: DataFrame) -> DataFrame:
    """Left join sightings to their containing reserves. Unmatched sightings appear once, with null reserve columns."""
    tagged = tag_with_reserves(sightings, reserves, "reserve_name")
    return tagged.selectExpr("record_id", "inline_outer(around)", "scientific_name")


def find_reserve_buffer_sightings(
    sightings: DataFrame,
    reserves: DataFrame,
    threatened: DataFrame,
    buffer_m: float = 1000,
) -> DataFrame:
    """Find sightings of threatened species outside a reserve but within ``buffer_m`` of its boundary.

    Distances use an equirectangular projection that is true to scale at the sighting's latitude.
    """
    lat_margin = f"{buffer_m / METRES_PER_DEGREE * (1 + 1e-9)}D"
    lon_margin = f"least({lat_margin} / cos(radians(least(greatest(abs(lat1), abs(lat2)) + {lat_margin}, 90))), 360)"
    edge_boxes = explode_area_edges(_build_reserve_polygons(reserves)).selectExpr(
        "reserve_id",
        *_EDGE_COLUMNS,
        f"least(lon1, lon2) - {lon_margin} AS min_lon",
        f"greatest(lon1, lon2) + {lon_margin} AS max_lon",
        f"least(lat1, lat2) - {lat_margin} AS min_lat",
        f"greatest(lat1, lat2) + {lat_margin} AS max_lat",
    )
    edge_index, reserve_index = run_concurrently(
        sightings.sparkSession,
        [lambda: BoxIndex(edge_boxes), lambda: build_reserve_index(reserves)],
    )

    points = filter_in_list(
        sightings.filter(is_located()), "species", threatened
    ).selectExpr(
        "record_id",
        "species",
        "latitude",
        "longitude",
        "cos(radians(latitude)) AS squeeze",
    )
    segment_fraction = "least(greatest(coalesce(try_divide(-(x * dx + y * dy), dx * dx + dy * dy), 0), 0), 1)"
    within_buffer = (
        edge_index.containing(points)
        .selectExpr(
            "record_id",
            "reserve_id",
            "species",
            "(lon1 - longitude) * squeeze AS x",
            "lat1 - latitude AS y",
            "(lon2 - lon1) * squeeze AS dx",
            "lat2 - lat1 AS dy",
        )
        .withColumn("along", expr(segment_fraction))
        .groupBy("record_id", "reserve_id", "species")
        .agg(
            expr(
                f"{METRES_PER_DEGREE} * sqrt(min(pow(x + along * dx, 2) + pow(y + along * dy, 2))) AS distance_m"
            )
        )
        .filter(f"distance_m <= {buffer_m}D")
    )
    return within_buffer.join(
        reserve_index.match(points), ["record_id", "reserve_id"], "left_anti"
    )


def _find_intersecting_boundaries(polygons: DataFrame) -> DataFrame:
    """Return graph edges (``a``, ``b``) connecting all reserves whose boundaries cross or touch."""
    # Deduplicate identical polygons: link each to the copy with the lowest reserve_id and compare only that one.
    unique_polygons = checkpoint(
        polygons.groupBy("polygons").agg(F.min("reserve_id").alias("a"))
    )
    duplicate_pairs = polygons.join(unique_polygons, "polygons").selectExpr(
        "a", "reserve_id AS b"
    )

    def straddles(line_prefix: str, edge_prefix: str) -> str:
        orientations = (
            f"""sign(({line_prefix}lon2 - {line_prefix}lon1) * ({edge_prefix}lat{endpoint} - {line_prefix}lat1)
                     - ({line_prefix}lat2 - {line_prefix}lat1) * ({edge_prefix}lon{endpoint} - {line_prefix}lon1))"""
            for endpoint in (1, 2)
        )
        return f"{' * '.join(orientations)} <= 0"

    bound_fns = {"min": "least", "max": "greatest"}
    bounds = [
        f"{fn}({axis}1, {axis}2) AS {bound}_{axis}"
        for axis in ("lon", "lat")
        for bound, fn in bound_fns.items()
    ]
    intersecting_pairs = (
        BoxIndex(
            explode_area_edges(unique_polygons).selectExpr("a", *_EDGE_COLUMNS, *bounds)
        )
        .overlaps()
        .filter(
            f"a != other.a AND {straddles('', 'other.')} AND {straddles('other.', '')}"
        )
        .selectExpr("a", "other.a AS b")
    )
    return checkpoint(intersecting_pairs.union(duplicate_pairs).distinct())


def _find_nested_polygons(polygons: DataFrame, reserve_index: AreaIndex) -> DataFrame:
    """Return graph edges (``a``, ``b``) where the first vertex of reserve ``a`` lies inside reserve ``b``."""
    vertex = "polygons[0][0][0]"
    first_vertices = polygons.selectExpr(
        "reserve_id AS a", f"{vertex}.lon AS longitude", f"{vertex}.lat AS latitude"
    )
    return reserve_index.match(checkpoint(first_vertices)).selectExpr(
        "a", "reserve_id AS b"
    )


def reserve_dissolve(sightings: DataFrame, reserves: DataFrame) -> DataFrame:
    """Dissolve overlapping or touching reserves into blocks, counting each sighting and species once per block."""
    polygons = _build_reserve_polygons(reserves)
    reserve_index, intersecting_pairs = run_concurrently(
        sightings.sparkSession,
        [
            lambda: build_reserve_index(reserves),
            lambda: _find_intersecting_boundaries(polygons),
        ],
    )
    components = connected_components(
        intersecting_pairs.union(_find_nested_polygons(polygons, reserve_index))
    )
    reserve_components = checkpoint_with_stats(
        polygons.selectExpr("reserve_id AS node")
        .join(components, "node", "left")
        .selectExpr("node AS reserve_id", "coalesce(component, node) AS component")
    )
    blocks = reserve_components.rows.groupBy("component").agg(
        F.min("reserve_id").alias("block_id"), count("*").alias("reserve_count")
    )
    counts = (
        tag_with_reserves(
            sightings,
            join_lookup(reserves, reserve_components, ["reserve_id"]),
            "component",
        )
        .selectExpr("species", "explode(array_distinct(around.component)) AS component")
        .groupBy("component")
        .agg(
            count("*").alias("sightings"),
            count_distinct("species").alias("species_count"),
        )
    )
    return blocks.join(counts, "component", "left").drop("component").fillna(0)


def run_sightings_in_reserves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every sighting tagged with the reserves that contain it."""
    tagged = sightings_in_reserves(
        *read_tables(spark, data_dir, "occurrences", "reserves")
    )
    return store(tagged, f"{output_folder(spark, output_dir)}/sightings_in_reserves")


def run_reserve_buffer_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sightings of threatened species just outside a reserve's boundary."""
    sightings, reserves = read_tables(spark, data_dir, "occurrences", "reserves")
    return find_reserve_buffer_sightings(
        sightings, reserves, Lookups(spark, data_dir).threatened()
    )


def run_reserve_dissolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve overlapping reserves into blocks and count their sightings and species."""
    return reserve_dissolve(*read_tables(spark, data_dir, "occurrences", "reserves"))
