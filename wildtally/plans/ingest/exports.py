"""Ingest CSV exports into one typed table, and audit their headers before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, expr, inline, lit, struct, when

from wildtally.files import output_folder
from wildtally.functions.dates import parse_event_time, recover_dates
from wildtally.schema import (
    REQUIRED_COLUMNS,
    SIGHTING_HEADERS,
    FALLBACK_COLUMNS,
    sighting_schema,
)
from wildtally.session import temporary_settings
from wildtally.sinks.tables import store
from wildtally.sources.exports import (
    header_has_column,
    get_rejections,
    scan_exports,
    scan_headers,
    cast_fields,
)
from wildtally.sources.folders import read_archive, read_folder, restore_archive
from wildtally.sources.sightings import LoadResult, pooled

EXPORT_TABLE = "exported_sightings"
_STORED_SCHEMA = f"export_id bigint, record_no bigint, {sighting_schema()}, reason string, raw_fields array<string>"


def ingest_occurrence_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    default_encoding: str = "utf-8",
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the exported sightings table with the records of all CSV files in ``input_dir``.

    A single write populates the ``zone=accepted`` and ``zone=quarantine`` partitions. Empty or undecodable files
    and records with more fields than their header are quarantined with a rejection reason. For ``date_formats``
    see ``recover_dates``.
    """
    scanned = scan_exports(read_folder(spark, input_dir, default_encoding)).drop(
        "header_mask"
    )
    records = cast_fields(scanned.filter("record_no > 0 OR reason IS NOT NULL"))
    if date_formats is not None:
        records = recover_dates(records, date_formats)
    records_with_zone = records.withColumn(
        "zone", expr("if(reason IS NULL, 'accepted', 'quarantine')")
    )
    # Concurrent writers keep one file open per zone, which avoids a sort in each task.
    with temporary_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": 3}):
        return _filter_accepted(
            store(
                records_with_zone, f"{output_dir}/{EXPORT_TABLE}", partition_by=["zone"]
            )
        )


def read_exported_sightings(spark: SparkSession, output_dir: str) -> LoadResult:
    """Read the table written by ``ingest_occurrence_exports`` as report-ready sightings and rejections."""
    stored_records = spark.read.schema(f"{_STORED_SCHEMA}, zone string").parquet(
        f"{output_dir}/{EXPORT_TABLE}"
    )
    return LoadResult(
        pooled(_filter_accepted(stored_records)),
        get_rejections(stored_records.filter("zone = 'quarantine'")),
    )


def _filter_accepted(stored_records: DataFrame) -> DataFrame:
    return stored_records.filter("zone = 'accepted'").drop(
        "zone", "reason", "raw_fields"
    )


def audit_export_schemas(raw_files: DataFrame) -> DataFrame:
    """Return, per export and report, whether the report can run and which required headers are missing."""
    report_checks = [
        struct(
            lit(report).alias("report"),
            _missing_headers(required_columns).alias("missing_columns"),
        )
        for report, required_columns in REQUIRED_COLUMNS.items()
    ]
    return (
        scan_headers(raw_files)
        .select("export_id", inline(array(*report_checks)))
        .selectExpr(
            "export_id", "report", "missing_columns = '' AS can_run", "missing_columns"
        )
    )


def _missing_headers(required_columns: tuple[str, ...]) -> Column:
    def has_column_or_fallback(name: str) -> Column:
        return (
            header_has_column(name) | header_has_column(FALLBACK_COLUMNS[name])
            if name in FALLBACK_COLUMNS
            else header_has_column(name)
        )

    sorted_columns = sorted(required_columns, key=SIGHTING_HEADERS.get)
    return concat_ws(
        ",",
        *(
            when(~has_column_or_fallback(name), SIGHTING_HEADERS[name])
            for name in sorted_columns
        ),
    )


def run_ingest_occurrence_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV exports into one typed table, regardless of encoding or column set."""
    input_dir = restore_archive(spark, data_dir, "occurrence_exports")
    return ingest_occurrence_exports(spark, input_dir, output_folder(spark, output_dir))


def run_export_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's header against each report's required columns."""
    return audit_export_schemas(read_archive(spark, data_dir, "occurrence_exports"))


def run_recover_export_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = ("YYYY-MM-DD hh:mm:ss", "DD/MM/YYYY"),
) -> DataFrame:
    """Load the archived exports, normalising non-ISO dates, and show how each record's date was parsed."""
    input_dir = restore_archive(spark, data_dir, "occurrence_exports")
    records = ingest_occurrence_exports(
        spark, input_dir, output_folder(spark, output_dir), date_formats=date_formats
    )
    raw_date = col("verbatim_event_date")
    event_time = parse_event_time("event_date").alias("event_time")
    return records.select(
        "export_id",
        "record_no",
        raw_date.alias("event_date"),
        "date_format",
        event_time,
    )
