"""Read the sightings for a single report from a Parquet table, or from CSV using the same parser as the loaders."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, struct

from wildtally.operators.checkpoints import measure_afresh
from wildtally.schema import SIGHTING_COLUMNS, InputError
from wildtally.sources.exports import (
    UNDECODABLE_FILE,
    get_accepted_records,
    get_rejections,
    scan_exports,
)
from wildtally.sources.folders import read_folder


class LoadResult(NamedTuple):
    """Valid ``sightings`` and, for CSV input, the ``rejected`` records and files with their rejection reasons."""

    sightings: DataFrame
    rejected: DataFrame | None = None


def read_sightings(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> LoadResult:
    """Read sightings from a file or folder, as Parquet if a ``.parquet`` extension is found and otherwise as CSV."""
    if path.rstrip("/").endswith(".parquet") or _has_parquet_files(spark, path):
        return LoadResult(spark.read.parquet(path))
    return read_sighting_csv(spark, path, encoding)


def read_sighting_csv(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> LoadResult:
    """Read sighting CSV files of any size with Darwin Core headers, omitting columns missing from every header.

    Records with more fields than their header and files with invalid bytes are rejected. Raises ``InputError``
    if that leaves no readable files.
    """
    scan_result = measure_afresh(
        scan_exports(read_folder(spark, path, encoding)),
        header_mask=expr("coalesce(bit_or(header_mask), 0)"),
        undecodable=count_if(col("reason") == UNDECODABLE_FILE),
    )
    if scan_result.figures["undecodable"] and not scan_result.figures["header_mask"]:
        raise InputError(f"{path} cannot be read as {encoding}")
    missing_columns = (
        name
        for bit, name in enumerate(SIGHTING_COLUMNS)
        if not scan_result.figures["header_mask"] >> bit & 1
    )
    return LoadResult(
        pooled(
            get_accepted_records(scan_result.rows).drop("header_mask", *missing_columns)
        ),
        get_rejections(scan_result.rows),
    )


def pooled(records_df: DataFrame) -> DataFrame:
    """Replace ``export_id`` and ``record_no`` with a composite ``record_id`` that preserves order within each file."""
    return records_df.withColumn("record_id", struct("export_id", "record_no")).drop(
        "export_id", "record_no"
    )


def _has_parquet_files(spark: SparkSession, path: str) -> bool:
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
        .load(path)
    )
    return not files_df.isEmpty()
