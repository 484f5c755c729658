"""Publish sightings as CSV: in full for partners, and with sensitive locations masked for the public."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, when

from wildtally.files import output_folder
from wildtally.functions.geo import GRID_CELLS_PER_DEGREE, is_located
from wildtally.functions.labels import is_marked_sensitive
from wildtally.operators.joins import join_lookup
from wildtally.sinks.csv_files import read_csv, write_csv
from wildtally.sources.tables import read_table

FULL_RELEASE_COLUMNS = (
    "record_id",
    "scientific_name",
    "vernacular_name",
    "event_date",
    "event_year",
    "latitude",
    "longitude",
    "recorded_by",
    "data_generalizations",
    "occurrence_remarks",
)
_COORDINATE_COLUMNS = ("latitude", "longitude")
_LOCALITY_COLUMNS = ("locality", "verbatim_locality")


class DisclosureError(RuntimeError):
    """Raised when a release would disclose the location of a sensitive species."""


def mask_sensitive_locations(sightings: DataFrame) -> DataFrame:
    """Select the public columns, snapping each sighting of a sensitive species to the centre of its grid cell.

    One flagged sighting marks the whole species as sensitive, as unflagged ones would reveal the same locations.
    """
    flagged = sightings.filter(is_marked_sensitive()).filter("species IS NOT NULL")
    sensitive_species = flagged.selectExpr(
        "species", "true AS sensitive_species"
    ).distinct()
    cells_per_degree = GRID_CELLS_PER_DEGREE
    masked_coords = {
        axis: expr(
            f"if(withheld, (floor({axis} * {cells_per_degree}) + 0.5D) / {cells_per_degree}, {axis})"
        )
        for axis in _COORDINATE_COLUMNS
    }
    return (
        join_lookup(sightings, sensitive_species, ["species"], "left")
        .withColumn("withheld", is_marked_sensitive() | isnotnull("sensitive_species"))
        .select(
            "record_id",
            "species",
            "event_date",
            "withheld",
            *(
                when(is_located(), value).alias(axis)
                for axis, value in masked_coords.items()
            ),
            *(
                expr(f"if(withheld, NULL, {name}) AS {name}")
                for name in _LOCALITY_COLUMNS
            ),
        )
    )


def publish_release(release: DataFrame, path: str) -> DataFrame:
    """Write a release as CSV, or raise ``DisclosureError`` if a withheld row has a locality or unmasked coordinates."""
    leak_conditions = [f"{name} IS NOT NULL" for name in _LOCALITY_COLUMNS]
    leak_conditions += [
        f"abs(pmod({axis} * {GRID_CELLS_PER_DEGREE}, 1) - 0.5) > 1e-9"
        for axis in _COORDINATE_COLUMNS
    ]
    if leak_count := release.filter(
        f"withheld AND ({' OR '.join(leak_conditions)})"
    ).count():
        raise DisclosureError(
            f"{leak_count:,} withheld rows show their place; nothing was written"
        )
    write_csv(release, path)
    return release


def run_public_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all sightings with the locations of sensitive species masked."""
    release = mask_sensitive_locations(read_table(spark, data_dir, "occurrences"))
    return publish_release(
        release, f"{output_folder(spark, output_dir)}/public_release"
    )


def run_report_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all sightings in the report CSV format, then read the files back and return their rows."""
    sightings = read_table(spark, data_dir, "occurrences").select(*FULL_RELEASE_COLUMNS)
    path = f"{output_folder(spark, output_dir)}/full_release"
    write_csv(sightings, path)
    return read_csv(spark, path, sightings.schema)
