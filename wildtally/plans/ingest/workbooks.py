"""Ingest bird traits and nesting habits from XLSX workbooks."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wildtally.files import output_folder
from wildtally.functions.labels import nest_labels
from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.joins import join_lookup, join_with_size_bound
from wildtally.plans.ingest.exports import ingest_occurrence_exports
from wildtally.plans.reports.birds import bird_trait_report
from wildtally.plans.reports.publish import REPORTS
from wildtally.schema import TRAIT_COLUMNS, MissingTraitsError
from wildtally.session import run_concurrently
from wildtally.sinks.tables import write_with_quarantine, write_table
from wildtally.sources.folders import read_folder, restore_archive
from wildtally.sources.tables import Lookups
from wildtally.sources.workbooks import NEST_SHEET, TRAIT_SHEET, SheetLayout, scan_sheet


def _ingest_sheet(
    raw_files: DataFrame,
    layout: SheetLayout,
    value_columns: list[Column | str],
    path: str,
) -> DataFrame:
    scanned = checkpoint(scan_sheet(raw_files, layout))
    scientific_name = col("latin_name").alias("scientific_name")
    valid_rows = scanned.filter("reason IS NULL").select(
        "workbook_id", "row_no", scientific_name, *value_columns
    )
    return write_with_quarantine(
        valid_rows,
        scanned.filter("reason IS NOT NULL").select("workbook_id", "reason"),
        path,
    )


def ingest_trait_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the workbook traits table with the first sheet of each workbook in ``input_dir``."""
    return _ingest_sheet(
        read_folder(spark, input_dir),
        TRAIT_SHEET,
        [*TRAIT_COLUMNS],
        f"{output_dir}/workbook_traits",
    )


def ingest_nest_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the workbook nests table with the decoded nest sheet of each workbook in ``input_dir``."""
    return _ingest_sheet(
        read_folder(spark, input_dir),
        NEST_SHEET,
        nest_labels(),
        f"{output_dir}/workbook_nests",
    )


class TraitWorkbooks:
    """The latest bird ``traits`` and ``nests`` from a workbook or a directory of workbooks.

    For each sheet, all rows for a name come from the latest workbook that lists the name on that sheet. Raises
    ``MissingTraitsError`` if either sheet cannot be read from any workbook.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._raw_files = read_folder(spark, path)
        self._path = path
        self._arrivals = checkpoint_with_stats(
            self._raw_files.selectExpr("file_id AS workbook_id", "received_at")
        )
        sheet_readers = [
            partial(self._read, "trait", TRAIT_SHEET),
            partial(self._read, "nest", NEST_SHEET),
        ]
        (self.traits, trait_rejections), (self.nests, nest_rejections) = (
            run_concurrently(spark, sheet_readers)
        )
        self._rejected = trait_rejections.union(nest_rejections)

    def added_to(self, lookups: Lookups) -> Lookups:
        return lookups.using(bird_traits=self.traits, bird_nests=self.nests)

    def quarantine(self, output_dir: str) -> None:
        """Overwrite the quarantine table with the rejection reason for each unreadable sheet."""
        write_table(self._rejected, f"{output_dir}/workbook_quarantine")

    def _read(self, sheet: str, layout: SheetLayout) -> tuple[DataFrame, DataFrame]:
        scanned = checkpoint_with_stats(
            scan_sheet(self._raw_files, layout),
            rejected=count("reason"),
            reason=F.min("reason"),
        )
        if scanned.figures["rejected"] == self._arrivals.count:
            reason = scanned.figures["reason"] or "no files"
            raise MissingTraitsError(
                f"No workbook at {self._path} has a readable {sheet} sheet ({reason})"
            )
        named_rows = scanned.rows.filter("latin_name IS NOT NULL").drop("reason")
        latest_workbooks = (
            join_lookup(named_rows, self._arrivals, ["workbook_id"])
            .groupBy("latin_name")
            .agg(
                expr("max(struct(received_at, workbook_id)).workbook_id AS workbook_id")
            )
        )
        rejected = scanned.rows.filter("reason IS NOT NULL").select(
            "workbook_id", lit(sheet).alias("sheet"), "reason"
        )
        return (
            join_with_size_bound(
                named_rows,
                latest_workbooks,
                scanned.size_bytes,
                latest_workbooks.columns,
                "left_semi",
            ),
            rejected,
        )


def publish_bird_report_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    workbook_dir: str,
    output_dir: str,
    default_encoding: str = "utf-8",
) -> DataFrame:
    """Publish the bird report for the CSV exports in ``input_dir``, using traits from ``TraitWorkbooks``.

    The returned rows also include their source workbook IDs.
    """
    workbooks = TraitWorkbooks(spark, workbook_dir)
    workbooks.quarantine(output_dir)
    sightings = ingest_occurrence_exports(
        spark, input_dir, output_dir, default_encoding
    )
    report = checkpoint_with_stats(
        bird_trait_report(
            sightings, workbooks.traits, workbooks.nests, origin=["workbook_id"]
        )
    )
    published_report = replace(
        report, rows=report.rows.drop("trait_workbook_id", "nest_workbook_id")
    )
    REPORTS["bird_trait_report"].write(
        published_report, f"{output_dir}/bird_trait_report"
    )
    return report.rows


def run_bird_report_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the bird report directly from the archived exports and trait workbooks."""
    input_dirs = (
        restore_archive(spark, data_dir, table)
        for table in ("occurrence_exports", "trait_workbooks")
    )
    return publish_bird_report_from_workbooks(
        spark, *input_dirs, output_folder(spark, output_dir)
    )


def run_ingest_trait_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the trait sheet of the archived workbooks into one typed table."""
    input_dir = restore_archive(spark, data_dir, "trait_workbooks")
    return ingest_trait_workbooks(spark, input_dir, output_folder(spark, output_dir))


def run_ingest_nest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the nest sheet of the archived workbooks and decode its indicators into labels."""
    input_dir = restore_archive(spark, data_dir, "trait_workbooks")
    return ingest_nest_workbooks(spark, input_dir, output_folder(spark, output_dir))
