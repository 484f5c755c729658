"""Ingest study area polygons from KML and spatially join sightings to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, count_distinct, expr

from wildtally.files import output_folder
from wildtally.functions.aggregates import date_span
from wildtally.functions.dates import with_event_time
from wildtally.operators.areas import AreaIndex
from wildtally.operators.checkpoints import checkpoint
from wildtally.sinks.tables import store, write_with_quarantine
from wildtally.sources.boundaries import scan_polygons
from wildtally.sources.folders import (
    read_folder,
    restore_archive,
    read_repartitioned_archive,
)
from wildtally.sources.tables import read_table

AREA_KEY = ["file_id", "placemark_no"]
# Extracts are partitioned into this many buckets, each sorted by area.
# Partitioning by area would create millions of directories.
NUM_EXTRACT_BUCKETS = 16


def ingest_boundary_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the polygon table with the valid polygons of all KML files in ``input_dir``.

    The table stores the full ``rings``, point and hole counts, and the outer ring's bounding box.
    """
    scanned = checkpoint(scan_polygons(read_folder(spark, input_dir)))
    polygons = scanned.filter("reason IS NULL").selectExpr(
        *AREA_KEY,
        "polygon_no",
        "placemark_name",
        "size(rings[0]) AS n_points",
        "size(rings) - 1 AS n_holes",
        *(
            f"array_{bound}(rings[0].{axis}) AS {bound}_{axis}"
            for axis in ("lon", "lat")
            for bound in ("min", "max")
        ),
        "rings",
    )
    rejected = scanned.filter("reason IS NOT NULL").drop("rings")
    return write_with_quarantine(
        polygons, rejected, f"{output_dir}/study_area_polygons"
    )


def parse_study_areas(raw_files: DataFrame) -> DataFrame:
    """Return one row per placemark with valid polygons, collected into ``polygons``."""
    valid_polygons = scan_polygons(raw_files).filter("reason IS NULL")
    return checkpoint(
        valid_polygons.groupBy(*AREA_KEY).agg(collect_list("rings").alias("polygons"))
    )


def study_area_extracts(
    sightings: DataFrame, areas: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the extracts table with each area's sightings, and return counts and the date span per area."""
    index = AreaIndex(areas, AREA_KEY)
    bucket_id = expr(f"int(pmod(file_id, {NUM_EXTRACT_BUCKETS}))")
    matched = index.match_wide(sightings, "record_id").withColumn(
        "folder_no", bucket_id
    )
    # With a large index, rows are already evenly distributed. Rebalancing would reshuffle each once per matching area.
    balanced = matched.hint("rebalance", "folder_no") if index.is_small() else matched
    extracts = store(
        balanced.sortWithinPartitions("folder_no", *AREA_KEY),
        f"{output_dir}/study_area_extracts",
        partition_by=["folder_no"],
    )
    summaries = (
        with_event_time(extracts)
        .groupBy(*AREA_KEY)
        .agg(
            count("*").alias("sightings"),
            count_distinct("scientific_name").alias("distinct_names"),
            *date_span(),
        )
    )
    return (
        areas.select(*AREA_KEY)
        .join(summaries, AREA_KEY, "left")
        .fillna(0, ["sightings", "distinct_names"])
    )


def read_study_area(
    spark: SparkSession, output_dir: str, file_id: int, placemark_no: int
) -> DataFrame:
    """Read the stored sightings of one study area for use in any report."""
    extracts = spark.read.parquet(f"{output_dir}/study_area_extracts")
    area_filter = f"folder_no = {file_id % NUM_EXTRACT_BUCKETS} AND file_id = {file_id} AND placemark_no = {placemark_no}"
    return extracts.filter(area_filter).drop("folder_no", *AREA_KEY)


def run_ingest_boundary_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the polygons of the archived KML files into a table of rings and bounding boxes."""
    input_dir = restore_archive(spark, data_dir, "boundary_files")
    return ingest_boundary_files(
        spark, input_dir, output_folder(spark, output_dir)
    ).drop("rings")


def run_study_area_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one extract of sightings per KML study area."""
    areas = parse_study_areas(
        read_repartitioned_archive(spark, data_dir, "boundary_files")
    )
    return study_area_extracts(
        read_table(spark, data_dir, "occurrences"),
        areas,
        output_folder(spark, output_dir),
    )
