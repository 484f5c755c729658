"""Profile the row counts, date range and completeness of the sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
)

from wildtally.functions.aggregates import date_span, total
from wildtally.functions.dates import FULL_ISO_8601, date_from_parts, with_event_time
from wildtally.functions.geo import is_located
from wildtally.sources.tables import read_table

# Regexes that classify date strings which cannot be parsed into an event time.
UNUSABLE_DATE_PATTERNS = {
    "impossible": FULL_ISO_8601,
    "year_only": r"^\d{4}\z",
    "month_only": r"^\d{4}-\d\d\z",
    "slashed": r"^\d\d?/\d\d?/\d{4}\z",
    "range": r"^\d{4}[^/]*/\d",
}


def profile_occurrences(sightings: DataFrame) -> DataFrame:
    """Return one row of profile metrics per source, plus a grand total row flagged ``is_total``."""
    name_stats = (
        with_event_time(sightings)
        .groupBy("data_resource_name", "scientific_name")
        .agg(
            count("*").alias("sightings"),
            count_if(isnull("seen_at")).alias("undated"),
            count_if(~is_located()).alias("unlocated"),
            *date_span(),
        )
    )
    empty_total = sightings.sparkSession.sql("SELECT true AS is_total")
    return (
        name_stats.withColumn("is_total", explode(lit([False, True])))
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy(
            "is_total",
            expr(
                "if(is_total, '', coalesce(data_resource_name, '')) AS data_resource_name"
            ),
        )
        .agg(
            total("sightings").alias("row_count"),
            count_distinct("scientific_name").alias("distinct_names"),
            total("sightings", where="scientific_name IS NULL").alias("unnamed"),
            total("undated").alias("undated"),
            total("unlocated").alias("unlocated"),
            *date_span("first_date", "last_date"),
        )
    )


def audit_event_dates(sightings: DataFrame) -> DataFrame:
    """Count sightings by source and ``event_date`` format, and check their dates against the date part columns.

    Most reports drop sightings whose format is not ``full``. ``datable_from_parts`` counts those recoverable from
    the year, month and day columns. ``contradicted`` counts full dates over a day away from complete date parts.
    """
    when_clauses = " ".join(
        f"WHEN event_date RLIKE r'{pattern}' THEN '{label}'"
        for label, pattern in UNUSABLE_DATE_PATTERNS.items()
    )
    format_expr = f"CASE WHEN seen_at IS NOT NULL THEN 'full' WHEN event_date IS NULL THEN 'missing' {when_clauses} ELSE 'other' END"
    has_complete_parts = "event_month <= 12 AND event_day <= 31"
    return (
        with_event_time(sightings)
        .withColumn("from_parts", date_from_parts())
        .groupBy(
            expr("coalesce(data_resource_name, '') AS data_resource_name"),
            expr(format_expr).alias("date_form"),
        )
        .agg(
            count("*").alias("sightings"),
            expr(
                "count_if(seen_on IS NULL AND from_parts IS NOT NULL) AS datable_from_parts"
            ),
            expr(
                f"count_if({has_complete_parts} AND abs(datediff(seen_on, from_parts)) > 1) AS contradicted"
            ),
        )
    )


def run_event_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which sources send unparseable dates, and how many are recoverable."""
    return audit_event_dates(read_table(spark, data_dir, "occurrences"))


def run_occurrence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sightings per source and overall."""
    return profile_occurrences(read_table(spark, data_dir, "occurrences"))
