"""Detect coordinate outliers and suggest corrections for data entry errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wildtally.functions.geo import (
    GRID_CELLS_PER_DEGREE,
    great_circle_m,
    grid_cell,
    has_position,
    is_located,
)
from wildtally.operators.checkpoints import measure_afresh
from wildtally.operators.joins import join_lookup
from wildtally.operators.medians import compute_exact_medians
from wildtally.sources.tables import read_table

# Maps each common data entry error to SQL expressions for the corrected latitude and longitude.
COORDINATE_CORRECTIONS = {
    "swapped": ("longitude", "latitude"),
    "latitude_sign": ("-latitude", "longitude"),
    "longitude_sign": ("latitude", "-longitude"),
}


def find_coordinate_outliers(
    sightings: DataFrame,
    min_sightings: int = 10,
    median_multiplier: float = 5,
    min_threshold_m: float = 50_000,
) -> DataFrame:
    """Return sightings that are unusually far from their species' median position.

    ``limit_m`` is ``median_multiplier`` times the species' median distance, with a floor of ``min_threshold_m``.
    """
    located = sightings.filter(is_located()).filter("species IS NOT NULL")
    points = measure_afresh(
        located.select("record_id", "species", "latitude", "longitude")
    )
    centres = compute_exact_medians(
        points, "species", ["latitude", "longitude"]
    ).filter(f"count >= {min_sightings}")
    distances = measure_afresh(
        join_lookup(points.rows, centres, ["species"]).select(
            "record_id",
            "species",
            great_circle_m("median_latitude", "median_longitude").alias("distance_m"),
        )
    )
    thresholds = compute_exact_medians(distances, "species", ["distance_m"]).selectExpr(
        "species",
        f"greatest({median_multiplier}D * median_distance_m, {min_threshold_m}D) AS limit_m",
    )
    candidates = join_lookup(
        distances.rows.filter(f"distance_m > {min_threshold_m}D"),
        thresholds,
        ["species"],
    )
    return candidates.filter("distance_m > limit_m").select(
        "record_id", "species", "distance_m", "limit_m"
    )


def suggest_coordinate_repairs(
    sightings: DataFrame, radius_m: float = 25_000, min_sightings: int = 3
) -> DataFrame:
    """Suggest corrections for coordinates that are far from their locality because of a data entry error.

    A locality's anchor is the centre of the grid cell containing a strict majority of its located sightings, and
    at least ``min_sightings`` of them. A position more than ``radius_m`` from the anchor is reported if
    one of ``COORDINATE_CORRECTIONS`` brings it within that radius.
    """
    with_locality = sightings.filter(has_position()).filter("locality IS NOT NULL")
    anchors = (
        with_locality.filter(is_located())
        .groupBy("locality", *grid_cell())
        .count()
        .groupBy("locality")
        .agg(
            expr(
                f"(max_by(cell_y, count) + 0.5D) / {GRID_CELLS_PER_DEGREE} AS anchor_latitude"
            ),
            expr(
                f"(max_by(cell_x, count) + 0.5D) / {GRID_CELLS_PER_DEGREE} AS anchor_longitude"
            ),
            expr(
                f"max(count) >= {min_sightings} AND 2 * max(count) > sum(count) AS is_settled"
            ),
        )
        .filter("is_settled")
    )
    is_near_anchor = is_located() & (
        great_circle_m("anchor_latitude", "anchor_longitude") <= radius_m
    )
    stack_args = ", ".join(
        f"'{error_type}', {latitude}, {longitude}"
        for error_type, (latitude, longitude) in COORDINATE_CORRECTIONS.items()
    )
    return (
        join_lookup(with_locality, anchors, ["locality"])
        .filter(~is_near_anchor)
        .selectExpr(
            "record_id",
            "locality",
            "latitude AS given_latitude",
            "longitude AS given_longitude",
            f"stack({len(COORDINATE_CORRECTIONS)}, {stack_args}) AS (slip, latitude, longitude)",
            "anchor_latitude",
            "anchor_longitude",
        )
        .filter(is_near_anchor)
        .drop("anchor_latitude", "anchor_longitude")
    )


def run_coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for swapped coordinates and sign errors."""
    return suggest_coordinate_repairs(read_table(spark, data_dir, "occurrences"))


def run_coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions far outside a species' usual range."""
    return find_coordinate_outliers(read_table(spark, data_dir, "occurrences"))
