"""Species range analyses: size, centre, subpopulations and hotspots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by

from wildtally.functions.geo import (
    METRES_PER_DEGREE,
    grid_cell,
    is_located,
    explode_neighbour_cells,
)
from wildtally.operators.checkpoints import checkpoint
from wildtally.operators.components import connected_components
from wildtally.operators.density import assign_dbscan_clusters
from wildtally.operators.geometric_median import compute_geometric_medians
from wildtally.operators.hulls import compute_convex_hull_areas
from wildtally.operators.joins import filter_in_list
from wildtally.sources.tables import Lookups, read_table

KM_PER_DEGREE = METRES_PER_DEGREE / 1000
# Side length of the grid squares that threat assessments use to measure area of occupancy.
SQUARE_KM = 2
# Edges are undirected, so four of the eight neighbour offsets cover every adjacent pair of cells.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def _filter_located_species(sightings: DataFrame) -> DataFrame:
    return sightings.filter(is_located()).filter("species IS NOT NULL")


def compute_species_range_size(sightings: DataFrame) -> DataFrame:
    """Compute each species' area of occupancy and extent of occurrence on an equal-area projection.

    The extent is the greater of the convex hull area and the occupied area. Placeholder (0, 0) positions are ignored.
    """
    positions = checkpoint(
        _filter_located_species(sightings)
        .filter("latitude != 0 OR longitude != 0")
        .select("species", "latitude", "longitude")
        .distinct()
        .selectExpr(
            "species",
            f"{KM_PER_DEGREE}D * longitude * cos(radians(latitude)) AS x",
            f"{KM_PER_DEGREE}D * latitude AS y",
        )
    )
    occupancy = positions.groupBy("species").agg(
        count("*").alias("positions"),
        expr(
            f"{SQUARE_KM**2} * count(DISTINCT floor(x / {SQUARE_KM}), floor(y / {SQUARE_KM})) AS occupied_km2"
        ),
    )
    range_sizes = occupancy.join(
        compute_convex_hull_areas(positions, "species"), "species"
    )
    return range_sizes.selectExpr(
        *occupancy.columns, "greatest(hull_area, occupied_km2) AS extent_km2"
    )


def compute_species_median_centre(sightings: DataFrame) -> DataFrame:
    """Compute each species' geometric median, a centre robust to outliers, treating degrees as planar coordinates."""
    points = _filter_located_species(sightings).selectExpr(
        "species", "longitude AS x", "latitude AS y"
    )
    return compute_geometric_medians(points, "species").selectExpr(
        "species",
        "count AS sightings",
        "centre_y AS latitude",
        "centre_x AS longitude",
        "mean_distance",
    )


def find_species_subpopulations(sightings: DataFrame) -> DataFrame:
    """Find the connected components of each species' occupied grid cells, each identified by its smallest cell."""

    def cell_id_sql(x: str, y: str) -> str:
        return f"{x} * 10000 + {y}"

    cells = checkpoint(
        _filter_located_species(sightings)
        .groupBy("species", *grid_cell())
        .count()
        .withColumn("node", expr(cell_id_sql("cell_x", "cell_y")))
    )
    edges = (
        cells.select(
            "species", "node", explode_neighbour_cells(_FORWARD_NEIGHBOUR_OFFSETS)
        )
        .selectExpr("species", "node AS a", f"{cell_id_sql('near_x', 'near_y')} AS b")
        .join(cells.selectExpr("species", "node AS b"), ["species", "b"], "left_semi")
    )
    return (
        cells.join(
            connected_components(edges, within=["species"]), ["species", "node"], "left"
        )
        .groupBy("species", coalesce("component", "node").alias("patch"))
        .agg(
            min_by("cell_x", "node").alias("cell_x"),
            min_by("cell_y", "node").alias("cell_y"),
            count("*").alias("cells"),
            F.sum("count").alias("sightings"),
        )
        .withColumn(
            "share",
            col("sightings") / F.sum("sightings").over(Window.partitionBy("species")),
        )
        .drop("patch")
    )


def find_threatened_hotspots(
    sightings: DataFrame,
    threatened: DataFrame,
    radius_m: float = 300,
    min_sightings: int = 5,
) -> DataFrame:
    """Cluster each threatened species' sightings into hotspots using DBSCAN.

    A core sighting has at least ``min_sightings`` within ``radius_m``, a border sighting is within ``radius_m``
    of a core sighting, and the rest are noise. The hotspot id is the smallest record id among its core sightings.
    """
    points = filter_in_list(sightings.filter(is_located()), "species", threatened)
    clustered = assign_dbscan_clusters(points, "species", radius_m, min_sightings)
    return clustered.selectExpr(
        "record_id", "species", "point_kind", "cluster_id AS hotspot_id"
    )


def run_species_range_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' area of occupancy and extent of occurrence."""
    return compute_species_range_size(read_table(spark, data_dir, "occurrences"))


def run_species_median_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a central position for each species that is robust to coordinate errors."""
    return compute_species_median_centre(read_table(spark, data_dir, "occurrences"))


def run_species_subpopulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each species' range into connected patches."""
    return find_species_subpopulations(read_table(spark, data_dir, "occurrences"))


def run_threatened_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sightings of each threatened species into dense hotspots."""
    return find_threatened_hotspots(
        read_table(spark, data_dir, "occurrences"),
        Lookups(spark, data_dir).threatened(),
    )
