"""Maintain one row of traits per bird species by upserting supplementary workbooks."""

from pyspark.sql import DataFrame, SparkSession

from wildtally.files import output_folder
from wildtally.operators.checkpoints import checkpoint
from wildtally.operators.merges import (
    UNCHANGED,
    get_latest_per_key,
    select_changes_to_apply,
)
from wildtally.schema import TRAIT_COLUMNS
from wildtally.sinks.keyed_tables import KeyedTable
from wildtally.sources.folders import read_repartitioned_archive
from wildtally.sources.tables import read_table
from wildtally.sources.workbooks import TRAIT_SHEET, scan_sheet

PRECEDENCE_COLUMNS = ("received_at", "workbook_id", "row_no")


def create_trait_table(traits: DataFrame, path: str) -> KeyedTable:
    """Create the table from the latest row for each name in ``traits``, unless it already exists."""
    latest_traits = get_latest_per_key(
        traits.filter("latin_name IS NOT NULL"), "latin_name", ["bird_species_id"]
    )
    return KeyedTable(traits.sparkSession, path, ["scientific_name"]).create(
        latest_traits.selectExpr(
            "latin_name AS scientific_name",
            *TRAIT_COLUMNS,
            "timestamp(NULL) AS received_at",
            "bigint(NULL) AS workbook_id",
            "int(NULL) AS row_no",
            f"'{UNCHANGED}' AS origin",
        )
    )


def upsert_bird_traits(table: KeyedTable, workbooks: DataFrame) -> None:
    """Upsert the trait sheets of raw ``workbooks``, keeping the last row of the latest workbook for each name."""
    metadata = workbooks.selectExpr("file_id AS workbook_id", "received_at")
    traits = (
        scan_sheet(workbooks, TRAIT_SHEET)
        .filter("latin_name IS NOT NULL")
        .join(metadata, "workbook_id")
    )
    incoming = checkpoint(
        traits.selectExpr(
            "latin_name AS scientific_name", *TRAIT_COLUMNS, *PRECEDENCE_COLUMNS
        )
    )
    table.upsert(select_changes_to_apply(table, incoming, PRECEDENCE_COLUMNS))


def run_upsert_bird_traits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the bird traits, upsert the archived workbooks, and return one row per species."""
    path = f"{output_folder(spark, output_dir)}/bird_traits"
    table = create_trait_table(read_table(spark, data_dir, "bird_traits"), path)
    upsert_bird_traits(
        table, read_repartitioned_archive(spark, data_dir, "trait_workbooks")
    )
    return table.read([*TRAIT_COLUMNS, "workbook_id", "origin"])
