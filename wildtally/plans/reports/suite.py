"""End-to-end reporting pipeline: ingest a folder of CSV downloads, then write all eight reports and a manifest.

Each step writes a completion marker to its output folder when it finishes. The marker records the step's inputs,
so a restart skips completed steps, while a change to the downloads, lookup tables, date formats or as-of date
triggers a full rebuild. Overwriting a folder removes its existing marker first.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wildtally import files
from wildtally.plans.ingest.exports import (
    EXPORT_TABLE,
    ingest_occurrence_exports,
    read_exported_sightings,
)
from wildtally.plans.ingest.workbooks import TraitWorkbooks
from wildtally.plans.reports.publish import REPORTS, publish_report
from wildtally.rules import RELEASE_DATE
from wildtally.session import run_concurrently
from wildtally.sinks.csv_files import write_csv
from wildtally.sources.folders import read_folder, restore_archive
from wildtally.sources.tables import LOOKUP_TABLES, Lookups, create_small_dataframe

COMPLETION_MARKER = "_FINISHED.json"
MANIFEST_SCHEMA = (
    "report string, row_count bigint, column_count int, latest_date string"
)


def publish_report_suite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    lookups: Lookups | None = None,
    default_encoding: str = "utf-8",
    workbooks: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Ingest the downloads in ``input_dir``, write all reports to ``output_dir`` and return the manifest.

    Bird traits come from the ``workbooks`` file or folder, falling back to ``lookups``. If neither provides them,
    ``MissingTraitsError`` is raised before anything is written. For ``date_formats`` see ``recover_dates``.
    """
    lookups = lookups or Lookups(spark)
    if trait_workbooks := workbooks and TraitWorkbooks(spark, workbooks):
        lookups = trait_workbooks.added_to(lookups)
    sources = [
        read_folder(spark, folder, default_encoding)
        for folder in (input_dir, workbooks)
        if folder
    ]
    input_signature = [str(as_of), _fingerprint_inputs(sources, lookups), *date_formats]

    def read_valid_marker(step: str) -> dict | None:
        path = f"{output_dir}/{step}/{COMPLETION_MARKER}"
        marker = files.read_json(spark, path) if files.exists(spark, path) else None
        return marker if marker and marker["inputs"] == input_signature else None

    def run_if_needed(step: str, step_fn: Callable[[], dict]) -> dict:
        if marker := read_valid_marker(step):
            return marker
        marker = {"inputs": input_signature, **step_fn()}
        files.write_json(spark, f"{output_dir}/{step}/{COMPLETION_MARKER}", marker)
        return marker

    def ingest() -> dict:
        ingest_occurrence_exports(
            spark, input_dir, output_dir, default_encoding, date_formats or None
        )
        if trait_workbooks:
            trait_workbooks.quarantine(output_dir)
        return {}

    def publish(name: str) -> dict:
        sightings = read_exported_sightings(spark, output_dir).sightings
        report = publish_report(spark, name, sightings, output_dir, lookups, as_of)
        return {
            "entry": [
                name,
                report.count,
                len(report.rows.columns),
                report.figures["last_date"],
            ]
        }

    def write_manifest(markers: list[dict]) -> DataFrame:
        manifest = create_small_dataframe(
            spark, [marker["entry"] for marker in markers], MANIFEST_SCHEMA
        )
        write_csv(manifest.coalesce(1), f"{output_dir}/manifest")
        return manifest

    if files.exists(spark, f"{output_dir}/manifest"):
        # Drop stale entries so the manifest never lists reports that are about to be overwritten.
        write_manifest(
            [marker for name in REPORTS if (marker := read_valid_marker(name))]
        )
    run_if_needed(EXPORT_TABLE, ingest)
    return write_manifest(
        run_concurrently(
            spark,
            [partial(run_if_needed, name, partial(publish, name)) for name in REPORTS],
        )
    )


def _fingerprint_inputs(sources: list[DataFrame], lookups: Lookups) -> str:
    """Return a fingerprint that changes when a file is added, removed or redelivered, or a lookup table is edited."""
    tables = [
        *(raw_files.drop("file_path", "file_bytes") for raw_files in sources),
        *map(lookups.table, LOOKUP_TABLES),
    ]
    hashes = reduce(
        DataFrame.union,
        (table.selectExpr("xxhash64(*) AS row_hash") for table in tables),
    )
    return hashes.selectExpr(
        "concat_ws(':', count(*), sum(cast(row_hash AS decimal(38, 0))))"
    ).first()[0]


def run_report_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Generate all eight reports and their manifest from the archived CSV downloads."""
    downloads = restore_archive(spark, data_dir, "occurrence_exports")
    return publish_report_suite(
        spark,
        downloads,
        files.output_folder(spark, output_dir),
        as_of,
        Lookups(spark, data_dir),
    )
