"""Publish the standard reports for all KML study areas in one batch, computing each area independently.

Output is partitioned as ``<report>/file_id=<id>/placemark_no=<number>``, with the standard CSV headers and sort order.
No partition directory is written for an area that has no rows in a report.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, when

from wildtally import files
from wildtally.functions.columns import ascending
from wildtally.operators.areas import AreaIndex
from wildtally.operators.checkpoints import checkpoint_with_stats, measure_afresh
from wildtally.plans.ingest.study_areas import AREA_KEY, parse_study_areas
from wildtally.plans.reports.publish import REPORTS, ReportInput
from wildtally.rules import RELEASE_DATE
from wildtally.schema import require_columns
from wildtally.session import run_concurrently
from wildtally.sinks.csv_files import write_csv, write_csv_per_group, write_sorted_csv
from wildtally.sources.folders import (
    read_folder,
    restore_archive,
    read_repartitioned_archive,
)
from wildtally.sources.tables import (
    LOOKUP_TABLES,
    Lookups,
    read_table,
    create_small_dataframe,
)

MANIFEST_SCHEMA = "file_id bigint, placemark_no int, report string, row_count bigint, observations bigint, latest_date string"
_UNUSED_COLUMNS = (
    "kingdom",
    "phylum",
    "occurrence_remarks",
    "basis_of_record",
    "individual_count",
    "loaded_at",
)


def publish_study_area_reports(
    sightings: DataFrame, kml_dir: str, output_dir: str, as_of: date, lookups: Lookups
) -> DataFrame:
    """Overwrite all eight reports for each study area in ``kml_dir``, then write and return their manifest.

    The manifest has one row per area and report, with its row count, observation count and latest date.
    A missing column or trait source raises ``InputError`` before anything is written.
    """
    spark = sightings.sparkSession
    lookups = lookups.using(**{name: lookups.table(name) for name in LOOKUP_TABLES})
    for name in REPORTS:
        require_columns(name, sightings.columns)
    areas = parse_study_areas(read_folder(spark, kml_dir))
    area_sightings = measure_afresh(
        AreaIndex(areas, AREA_KEY).match_wide(
            sightings.drop(*_UNUSED_COLUMNS), "record_id"
        )
    )
    inputs = ReportInput(
        area_sightings.rows, lookups, as_of, groups=areas.select(*AREA_KEY)
    )

    if files.exists(spark, f"{output_dir}/manifest"):
        # Truncate the previous manifest so it cannot mark reports as complete while they are being overwritten.
        write_csv(
            create_small_dataframe(spark, [], MANIFEST_SCHEMA), f"{output_dir}/manifest"
        )
    reports = run_concurrently(
        spark,
        [
            partial(publish_per_area, name, inputs, f"{output_dir}/{name}")
            for name in REPORTS
        ],
    )
    manifest = checkpoint_with_stats(
        _build_manifest(inputs.groups, dict(zip(REPORTS, reports, strict=True)))
    )
    write_sorted_csv(
        manifest, f"{output_dir}/manifest", ascending([*AREA_KEY, "report"])
    )
    return manifest.rows


def publish_per_area(name: str, given: ReportInput, path: str) -> DataFrame:
    """Overwrite ``path`` with one standard report partitioned by area, and return the rows for all areas."""
    report = REPORTS[name]
    result = report.make(given)
    if not result.is_saved:
        # The rows are read three times: for range partitioning, for the write, and by the caller.
        result = measure_afresh(result.rows)
    write_csv_per_group(result, path, given.within, report.sort_keys(), report.headers)
    return result.rows


def _build_manifest(areas: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    report_stats = (
        df.groupBy(*AREA_KEY, lit(name).alias("report")).agg(
            expr("count(*) AS row_count"),
            expr(f"bigint({REPORTS[name].observations or 'NULL'}) AS observations"),
            expr(f"max({REPORTS[name].date_column}) AS latest_date"),
        )
        for name, df in reports.items()
    )
    expected_keys = areas.withColumn("report", explode(lit(list(reports))))
    has_observation_count = col("report").isin(
        [name for name in reports if REPORTS[name].observations]
    )
    manifest = expected_keys.join(
        reduce(DataFrame.union, report_stats), expected_keys.columns, "left"
    ).fillna(0)
    return manifest.withColumn(
        "observations", when(has_observation_count, col("observations"))
    )


def _publish_from_tables(
    spark: SparkSession, name: str, data_dir: str, path: str
) -> DataFrame:
    areas = parse_study_areas(
        read_repartitioned_archive(spark, data_dir, "boundary_files")
    )
    area_sightings = AreaIndex(areas, AREA_KEY).match_wide(
        read_table(spark, data_dir, "occurrences"), "record_id"
    )
    inputs = ReportInput(
        area_sightings,
        Lookups(spark, data_dir),
        RELEASE_DATE,
        groups=areas.select(*AREA_KEY),
    )
    return publish_per_area(name, inputs, path)


def run_study_area_species(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the species report for every KML study area at once."""
    path = f"{files.output_folder(spark, output_dir)}/study_area_species"
    return _publish_from_tables(spark, "species_summary", data_dir, path)


def run_study_area_at_risk_species(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the at-risk report for every KML study area at once."""
    path = f"{files.output_folder(spark, output_dir)}/study_area_at_risk_species"
    return _publish_from_tables(spark, "at_risk_species", data_dir, path)


def run_study_area_report_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Publish all eight reports for every KML study area, with a manifest."""
    sightings = read_table(spark, data_dir, "occurrences")
    kml_dir = restore_archive(spark, data_dir, "boundary_files")
    reports_dir = f"{files.output_folder(spark, output_dir)}/study_area_reports"
    return publish_study_area_reports(
        sightings, kml_dir, reports_dir, as_of, Lookups(spark, data_dir)
    )
