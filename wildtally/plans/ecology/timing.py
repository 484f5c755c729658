"""Temporal patterns in species sightings: detection gaps and seasonality.

Sightings are reduced to distinct days or months before any window function, so the date range bounds partition size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lag

from wildtally.functions.aggregates import date_span
from wildtally.functions.dates import filter_by_year_range
from wildtally.functions.labels import is_declared_introduced
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.plans.reports.timeline import filter_timeline_sightings
from wildtally.sources.tables import read_table

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def species_detection_gaps(sightings: DataFrame) -> DataFrame:
    """Return the date span, longest gap and longest streak of consecutive years for each timeline species.

    Only species seen on at least two distinct days are included.
    """
    date_window = Window.partitionBy("scientific_name").orderBy("seen_on")
    sighting_dates = filter_timeline_sightings(
        sightings.withColumn("introduced", is_declared_introduced())
    ).select("scientific_name", "seen_on")
    year_streaks = (
        sighting_dates.distinct()
        .withColumn("day_before", lag("seen_on").over(date_window))
        .withColumn(
            "run_no",
            count_if(expr("year(seen_on) - year(day_before) > 1")).over(date_window),
        )
        .groupBy("scientific_name", "run_no")
        .agg(
            count("*").alias("days_seen"),
            *date_span(),
            expr(
                "min(struct(coalesce(datediff(day_before, seen_on), 0) AS minus_days, seen_on AS ended)) AS gap"
            ),
        )
    )
    return (
        year_streaks.groupBy("scientific_name")
        .agg(
            F.sum("days_seen").alias("days_seen"),
            *date_span("first_date", "last_date"),
            expr("-min(gap).minus_days AS longest_gap_days"),
            expr("min(gap).ended AS gap_ended"),
            expr("max(year(last_date) - year(first_date) + 1) AS longest_year_run"),
        )
        .filter("days_seen >= 2")
    )


def compute_species_seasonality(sightings: DataFrame) -> DataFrame:
    """Count sightings per species and calendar month, and find the month where its share of all sightings peaks."""
    count_columns = [f"n_{month}" for month in MONTHS]
    monthly_counts = checkpoint_with_stats(
        filter_by_year_range(sightings.filter("species IS NOT NULL"))
        .withColumn("month_no", F.month("seen_on"))
        .groupBy("species")
        .agg(
            *(
                expr(f"count_if(month_no = {month_no}) AS {name}")
                for month_no, name in enumerate(count_columns, 1)
            )
        ),
        **{name: F.sum(name) for name in count_columns},
    )
    rates = f"array({', '.join(f'{name} / {monthly_counts.figures[name] or 1}' for name in count_columns)})"
    return monthly_counts.rows.selectExpr(
        "*",
        f"int(array_position({rates}, array_max({rates}))) AS peak_month",
        f"array_max({rates}) AS peak_rate",
    )


def run_species_detection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each timeline species' date span and longest gap between sightings."""
    return species_detection_gaps(read_table(spark, data_dir, "occurrences"))


def run_species_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each species' sightings by calendar month and find its peak, normalised by survey effort."""
    return compute_species_seasonality(read_table(spark, data_dir, "occurrences"))
