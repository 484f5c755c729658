"""Validate and standardise all sightings once for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, when, year

from wildtally.files import output_folder
from wildtally.functions.columns import fingerprint, fill_null
from wildtally.functions.dates import (
    date_from_parts,
    utc_day,
    utc_midnight,
    with_event_time,
)
from wildtally.functions.geo import is_located
from wildtally.functions.text import clean_name
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.operators.joins import join_with_size_bound
from wildtally.schema import SIGHTING_COLUMNS
from wildtally.session import TASK_ROWS, run_concurrently
from wildtally.sinks.tables import store
from wildtally.sources.tables import read_table

_ROW_HASH_COLUMNS = ["hash_high", "hash_low"]


def validate_occurrences(sightings: DataFrame) -> DataFrame:
    """Add ``clean_name``, ``event_time``, its ``date_source`` and the first ``verdict`` that applies.

    The verdicts are ``repeat`` (a duplicate of a record with a smaller id), ``no_name``, ``no_date``,
    ``no_position`` and ``ok``. Duplicates share a year, so one shuffle both co-locates them and prepares the rows
    for a write partitioned by year. Years are salted into task-sized buckets, as are records with too many
    duplicates for one task.
    """
    max_task_rows = TASK_ROWS.of(sightings.sparkSession)
    hashed = _standardise_sightings(sightings).select(
        "*", *fingerprint(*SIGHTING_COLUMNS)
    )
    hashed = hashed.withColumn("year", fill_null(year(utc_day("event_time")), 0))
    salt_counts = checkpoint_with_stats(
        hashed.groupBy("year", *_ROW_HASH_COLUMNS)
        .agg(count("*").alias("copies"), F.min("record_id").alias("first_id"))
        .groupBy(
            "year",
            *(
                expr(f"if(copies > {max_task_rows}, {name}, NULL) AS {name}")
                for name in _ROW_HASH_COLUMNS
            ),
        )
        .agg(
            expr(f"ceil(sum(copies) / {max_task_rows}) AS slices"),
            F.min("first_id").alias("first_id"),
        )
    )
    salts_per_year = salt_counts.rows.filter("hash_high IS NULL").select(
        "year", "slices"
    )
    skewed_keys = salt_counts.rows.filter("hash_high IS NOT NULL").selectExpr(
        *_ROW_HASH_COLUMNS, "first_id", "slices AS own_slices"
    )
    joined = join_with_size_bound(
        hashed, salts_per_year, salt_counts.size_bytes, ["year"], "left"
    )
    joined = join_with_size_bound(
        joined, skewed_keys, salt_counts.size_bytes, _ROW_HASH_COLUMNS, "left"
    )
    salt = expr(
        "coalesce(-1 - pmod(xxhash64(record_id), own_slices), pmod(hash_low, slices))"
    )
    first_id = f"coalesce(first_id, min(record_id) OVER (PARTITION BY year, slice_no, {', '.join(_ROW_HASH_COLUMNS)}))"
    verdict = (
        when(expr(f"record_id > {first_id}"), "repeat")
        .when(expr("coalesce(clean_name, '') = ''"), "no_name")
        .when(isnull("event_time"), "no_date")
        .when(~is_located(), "no_position")
        .otherwise("ok")
    )
    salted = joined.withColumn("slice_no", salt).repartition("year", "slice_no")
    return salted.select(
        *sightings.columns,
        "clean_name",
        "event_time",
        "date_source",
        verdict.alias("verdict"),
    )


def _standardise_sightings(sightings: DataFrame) -> DataFrame:
    date_source = "CASE WHEN seen_at IS NOT NULL THEN 'text' WHEN event_time IS NULL THEN 'none' ELSE 'parts' END"
    standardised_columns = {
        "clean_name": clean_name("scientific_name"),
        "event_time": coalesce("seen_at", utc_midnight(date_from_parts())),
    }
    return (
        with_event_time(sightings)
        .withColumns(standardised_columns)
        .withColumn("date_source", expr(date_source))
    )


def curate_occurrences(sightings: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the clean table, partitioned by event year, and the quarantine table. Return the rows of both.

    They are the ``zone=clean`` and ``zone=quarantine`` partitions of a single write, so they always belong to
    the same run. Raises ``RuntimeError`` if their combined row count differs from the input's.
    """
    validated = validate_occurrences(sightings).withColumns(
        {
            "zone": expr("if(verdict = 'ok', 'clean', 'quarantine')"),
            "utc_year": when(expr("verdict = 'ok'"), year(utc_day("event_time"))),
        }
    )
    written = store(
        validated, f"{output_dir}/curated_occurrences", ["zone", "utc_year"]
    )
    input_count, output_count = run_concurrently(
        sightings.sparkSession, [sightings.count, written.count]
    )
    if input_count != output_count:
        raise RuntimeError(
            f"The clean table and the quarantine hold {output_count:,} of {input_count:,} sightings"
        )
    return written


def run_curate_occurrences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all sightings into clean and quarantine tables, and return each record's validation verdict."""
    curated = curate_occurrences(
        read_table(spark, data_dir, "occurrences"), output_folder(spark, output_dir)
    )
    return curated.select(
        "record_id", "clean_name", "event_time", "date_source", "verdict"
    )
