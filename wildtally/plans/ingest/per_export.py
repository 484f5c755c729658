"""Build a separate report for each CSV export, processing all exports in one job.

Where a report's logic depends on the available columns, the rule is selected per file from its header.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from wildtally.files import output_folder
from wildtally.functions.columns import fill_null
from wildtally.functions.dates import recent_cutoff
from wildtally.functions.labels import (
    habitat_mentions,
    has_generalisation_note,
    is_declared_introduced,
    is_marked_sensitive,
)
from wildtally.functions.text import clean_name
from wildtally.operators.checkpoints import measure_afresh
from wildtally.operators.joins import flag_in_list
from wildtally.operators.shaping import filter_by_min_key_count
from wildtally.plans.reports.survey_map import MAP_COLUMNS, MAP_ORDER, select_map_rows
from wildtally.plans.reports.timeline import (
    MIN_RECORDS,
    TIMELINE_NAME_COLUMNS,
    TIMELINE_ORDER,
    filter_timeline_sightings,
)
from wildtally.rules import RELEASE_DATE
from wildtally.schema import NUMERIC_COLUMNS, SIGHTING_HEADERS
from wildtally.sinks.csv_files import write_csv_per_source
from wildtally.sources.exports import (
    get_accepted_records,
    header_has_column,
    scan_exports,
)
from wildtally.sources.folders import read_folder, restore_archive
from wildtally.sources.tables import Lookups


def write_survey_map_per_export(
    raw_files: DataFrame, output_dir: str, as_of: date
) -> DataFrame:
    """Write one map extract per export. Text columns missing from a file are filled with empty strings."""
    filled_text_columns = {
        name: when(header_has_column(name), col(name)).otherwise("")
        for name in MAP_COLUMNS
        if name not in NUMERIC_COLUMNS
    }
    records = get_accepted_records(scan_exports(raw_files, MAP_COLUMNS)).withColumns(
        filled_text_columns
    )
    extracts = measure_afresh(
        select_map_rows(records, recent_cutoff(as_of), keep=["export_id"]).distinct()
    )
    write_csv_per_source(
        extracts, f"{output_dir}/survey_maps", "export_id", MAP_ORDER, SIGHTING_HEADERS
    )
    return extracts.rows


def write_species_timeline_per_export(
    raw_files: DataFrame, output_dir: str, introduced_genera: DataFrame
) -> DataFrame:
    """Write one timeline per export. ``native_rule`` records how introduced species were identified."""
    columns = [
        *TIMELINE_NAME_COLUMNS,
        "genus",
        "taxon_rank",
        "establishment_means",
        "event_date",
        "event_year",
    ]
    records = flag_in_list(
        get_accepted_records(scan_exports(raw_files, columns)),
        "genus",
        introduced_genera,
        "listed",
    )
    has_establishment_means = header_has_column("establishment_means")
    flagged = records.withColumns(
        {
            "native_rule": when(has_establishment_means, "means").otherwise("genus"),
            "introduced": when(
                has_establishment_means, is_declared_introduced()
            ).otherwise(col("listed")),
        }
    )
    timeline_sightings = measure_afresh(
        filter_timeline_sightings(flagged).selectExpr(
            "export_id",
            "native_rule",
            *TIMELINE_NAME_COLUMNS,
            "string(seen_on) AS event_date",
        )
    ).rows
    timelines = measure_afresh(
        filter_by_min_key_count(
            timeline_sightings, ["export_id", "scientific_name"], MIN_RECORDS
        ).select(*timeline_sightings.columns)
    )
    path = f"{output_dir}/species_timelines"
    write_csv_per_source(
        timelines,
        path,
        "export_id",
        TIMELINE_ORDER,
        SIGHTING_HEADERS,
        omit=["native_rule"],
    )
    return timelines.rows


def compute_risk_flags_per_export(raw_files: DataFrame) -> DataFrame:
    """Count records that are sensitive or mention burrows or hollows, per export and cleaned name.

    ``sensitivity_rule`` identifies the column used to determine sensitivity. Names with no such records are excluded.
    """
    columns = ["scientific_name", "sensitivity", "data_generalizations", "habitat"]
    has_flag_column = header_has_column("sensitivity")
    has_note_column = header_has_column("data_generalizations")
    sensitivity_rule = (
        when(has_flag_column, "sensitive")
        .when(has_note_column, "generalizations")
        .otherwise("none")
    )
    is_sensitive = when(has_flag_column, is_marked_sensitive()).otherwise(
        has_generalisation_note()
    )
    return (
        get_accepted_records(scan_exports(raw_files, columns))
        .groupBy(
            "export_id",
            fill_null(clean_name("scientific_name"), "").alias("scientific_name"),
            sensitivity_rule.alias("sensitivity_rule"),
        )
        .agg(
            count("*").alias("records"),
            count_if(is_sensitive).alias("sensitive_records"),
            count_if(habitat_mentions("burrow")).alias("burrow_records"),
            count_if(habitat_mentions("hollow")).alias("hollow_records"),
        )
        .filter("sensitive_records + burrow_records + hollow_records > 0")
    )


def run_survey_map_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Write a six-month map extract for each archived export."""
    raw_files = read_folder(
        spark, restore_archive(spark, data_dir, "occurrence_exports")
    )
    return write_survey_map_per_export(
        raw_files, output_folder(spark, output_dir), as_of
    )


def run_species_timeline_from_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a native-species timeline for each archived export."""
    raw_files = read_folder(
        spark, restore_archive(spark, data_dir, "occurrence_exports")
    )
    introduced_genera = Lookups(spark, data_dir).listed("introduced_genera")
    return write_species_timeline_per_export(
        raw_files, output_folder(spark, output_dir), introduced_genera
    )


def run_risk_flags_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the species that are sensitive or use burrows or hollows in each archived export."""
    return compute_risk_flags_per_export(
        read_folder(spark, restore_archive(spark, data_dir, "occurrence_exports"))
    )
