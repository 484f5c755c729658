"""Approximate distinct counts, quantiles and heavy hitters using fixed-size, mergeable sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
    xxhash64,
)

from wildtally.files import output_folder
from wildtally.functions.columns import fill_null
from wildtally.functions.dates import (
    filter_by_date_range,
    filter_by_year_range,
    with_event_time,
)
from wildtally.functions.geo import grid_cell, is_located
from wildtally.rules import LAST_YEAR
from wildtally.sinks.tables import store
from wildtally.sources.tables import read_table

# HyperLogLog with 2**bits registers has a standard error of about 1.04 / 2**(bits / 2): 1.6% and 0.8%.
CELL_SKETCH_BITS = 12
YEAR_SKETCH_BITS = 14
# A quantile's rank error over n values is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Tracking this many names per class keeps the count error below 0.2% of the class total.
MAX_TRACKED_NAMES = 2_000
DOMINANT_SHARE = 0.015
# Ingestion began on this date, so delays for earlier events do not reflect a source's reporting latency.
FIRST_LOAD_DAY = date(2015, 1, 1)


def approx_cell_richness(sightings: DataFrame) -> DataFrame:
    """Return the exact sighting count and approximate distinct species and survey days per grid cell.

    An unmerged sketch's estimate depends on insertion order. Taking the union of each sketch with itself makes the
    estimate depend only on the set of values, so duplicates and file layout do not affect the result.
    """
    distinct_exprs = {
        "species_estimate": "species",
        "days_estimate": "unix_date(seen_on)",
    }
    return (
        with_event_time(sightings.filter(is_located()))
        .groupBy(*grid_cell())
        .agg(
            count("*").alias("sightings"),
            *(
                hll_sketch_agg(F.expr(expr), CELL_SKETCH_BITS).alias(name)
                for name, expr in distinct_exprs.items()
            ),
        )
        .withColumns(
            {
                name: hll_sketch_estimate(hll_union(name, name))
                for name in distinct_exprs
            }
        )
    )


def yearly_name_sketches(sightings: DataFrame) -> DataFrame:
    """Return the sighting count and a mergeable HLL sketch of distinct ``names`` per class and year."""
    return (
        filter_by_year_range(
            sightings.filter("taxon_class IS NOT NULL AND scientific_name IS NOT NULL")
        )
        .groupBy("taxon_class", "survey_year")
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg(xxhash64("scientific_name"), YEAR_SKETCH_BITS).alias(
                "names"
            ),
        )
    )


def approx_richness_rollup(
    sketches: DataFrame, last_year: int = LAST_YEAR
) -> DataFrame:
    """Roll up yearly sketches into annual, trailing ten-year and cumulative distinct name estimates per class."""
    period_filters = {
        "names_in_year": "age = 0",
        "names_in_decade": "age < 10",
        "names_so_far": "true",
    }
    return (
        sketches.selectExpr(
            "*", f"explode(sequence(0, {last_year} - survey_year)) AS age"
        )
        .groupBy("taxon_class", F.expr("survey_year + age AS survey_year"))
        .agg(
            F.expr("sum(sightings) FILTER (WHERE age = 0) AS sightings"),
            *(
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg(names) FILTER (WHERE {predicate})) AS {name}"
                )
                for name, predicate in period_filters.items()
            ),
        )
        .filter("sightings IS NOT NULL")
    )


def approx_reporting_delay(
    sightings: DataFrame, since: date = FIRST_LOAD_DAY
) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum reporting delay per source, in seconds."""
    percentiles = (50, 90, 99)
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        filter_by_date_range(sightings, first=since)
        .filter("seen_at <= loaded_at")
        .withColumn(
            "delay",
            F.expr("(unix_micros(loaded_at) - unix_micros(seen_at)) DIV 1000000"),
        )
        .groupBy(fill_null("data_resource_name", "").alias("data_resource_name"))
        .agg(
            count("*").alias("sightings"),
            percentile_approx("delay", fractions, QUANTILE_ACCURACY).alias("quantiles"),
            F.max("delay").alias("max_seconds"),
        )
        .selectExpr(
            "data_resource_name",
            "sightings",
            *(
                f"quantiles[{index}] AS p{percentile}_seconds"
                for index, percentile in enumerate(percentiles)
            ),
            "max_seconds",
        )
    )


def approx_dominant_species(sightings: DataFrame) -> DataFrame:
    """Return each class's heavy hitters: all names with at least 2% of its sightings, and none below 1%."""
    top_k = int(1 / DOMINANT_SHARE) * 2
    return (
        sightings.filter("taxon_class IS NOT NULL AND scientific_name IS NOT NULL")
        .groupBy("taxon_class")
        .agg(
            count("*").alias("class_sightings"),
            F.expr(
                f"approx_top_k(scientific_name, {top_k}, {MAX_TRACKED_NAMES}) AS leaders"
            ),
        )
        .selectExpr(
            "taxon_class",
            "inline(leaders) AS (scientific_name, sightings_estimate)",
            "class_sightings",
        )
        .filter(f"sightings_estimate >= {DOMINANT_SHARE} * class_sightings")
    )


def run_approx_cell_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct species and survey days per grid cell."""
    return approx_cell_richness(read_table(spark, data_dir, "occurrences"))


def run_approx_richness_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly name sketches per class and roll them up to longer periods."""
    sketches = yearly_name_sketches(read_table(spark, data_dir, "occurrences"))
    return approx_richness_rollup(
        store(sketches, f"{output_folder(spark, output_dir)}/yearly_name_sketches")
    )


def run_approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each source takes to publish sightings."""
    return approx_reporting_delay(read_table(spark, data_dir, "occurrences"))


def run_approx_dominant_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent names in each class, with approximate counts."""
    return approx_dominant_species(read_table(spark, data_dir, "occurrences"))
