"""Consistency checks and count reconciliation across the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from wildtally.functions.aggregates import most_frequent, total
from wildtally.functions.labels import is_declared_introduced, is_exotic_mammal
from wildtally.functions.text import blank_qualifiers
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.operators.joins import flag_in_list
from wildtally.plans.reports.taxa import class_counts, order_summary, species_summary
from wildtally.session import run_concurrently
from wildtally.sources.tables import Lookups, read_table

NATIVE_RULES = ("by_order", "by_species", "by_genus", "by_means")


class ReconciliationError(RuntimeError):
    """Raised when a report's sighting total differs from the count expected from its filter rules."""


def compare_native_rules(
    sightings: DataFrame, introduced_species: DataFrame, introduced_genera: DataFrame
) -> DataFrame:
    """Count sightings and distinct names for each combination of the four non-native classification rules."""
    name_counts = sightings.groupBy(
        "scientific_name",
        "genus",
        is_exotic_mammal().alias("by_order"),
        is_declared_introduced().alias("by_means"),
    ).count()
    cleaned = name_counts.withColumn("listed_as", blank_qualifiers("scientific_name"))
    with_species_flag = flag_in_list(
        cleaned, "listed_as", introduced_species, "by_species"
    )
    return (
        flag_in_list(with_species_flag, "genus", introduced_genera, "by_genus")
        .groupBy(*NATIVE_RULES, "scientific_name")
        .agg(F.sum("count").alias("count"))
        .groupBy(*NATIVE_RULES)
        .agg(
            F.sum("count").alias("sightings"),
            count("scientific_name").alias("distinct_names"),
            most_frequent("scientific_name", "count").alias("commonest_name"),
        )
    )


def count_report_outcomes(sightings: DataFrame) -> DataFrame:
    """Count included sightings, and excluded sightings by reason, for the order, class and species reports."""
    exclusion_rules = {
        "no_name": isnull("scientific_name"),
        "no_class": isnull("taxon_class"),
        "no_order": isnull("taxon_order"),
        "exotic_mammal": is_exotic_mammal(),
        "no_common_name": isnull("vernacular_name"),
    }
    reasons_by_report = {
        "order_summary": ("no_name", "no_class", "no_order"),
        "class_summary": ("no_name", "no_class", "exotic_mammal"),
        "species_summary": ("no_name", "no_class", "no_order", "no_common_name"),
    }
    outcomes = {
        report: coalesce(
            *(when(col(reason), reason) for reason in reasons), lit("counted")
        )
        for report, reasons in reasons_by_report.items()
    }
    return (
        sightings.groupBy(
            *(condition.alias(reason) for reason, condition in exclusion_rules.items())
        )
        .count()
        .withColumns(outcomes)
        .unpivot("count", list(outcomes), "report", "outcome")
        .groupBy("report", "outcome")
        .agg(F.sum("count").alias("sightings"))
    )


def reconcile_reports(sightings: DataFrame) -> DataFrame:
    """Return the result of ``count_report_outcomes`` after validating it against each report's actual total."""
    spark = sightings.sparkSession
    introduced_species = Lookups(spark).listed("introduced_species")
    total_queries = {
        "order_summary": lambda: order_summary(sightings)
        .agg(total("total_observations"))
        .first()[0],
        "class_summary": lambda: class_counts(sightings)
        .agg(total("num_observations"))
        .first()[0],
        "species_summary": lambda: species_summary(sightings, introduced_species)
        .agg(total("num_observations"))
        .first()[0],
    }
    expected_totals = {
        name: total("sightings", where=f"report = '{name}' AND outcome = 'counted'")
        for name in total_queries
    }
    outcomes, *actual_totals = run_concurrently(
        spark,
        [
            lambda: checkpoint_with_stats(
                count_report_outcomes(sightings), **expected_totals
            ),
            *total_queries.values(),
        ],
    )
    for name, actual in zip(total_queries, actual_totals, strict=True):
        if actual != outcomes.figures[name]:
            raise ReconciliationError(
                f"{name} shows {actual:,} sightings but should show {outcomes.figures[name]:,}"
            )
    return outcomes.rows


def run_native_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure where the reports' four rules for non-native wildlife disagree."""
    lookups = Lookups(spark, data_dir)
    sightings = read_table(spark, data_dir, "occurrences")
    return compare_native_rules(
        sightings,
        lookups.listed("introduced_species"),
        lookups.listed("introduced_genera"),
    )


def run_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sighting totals of the order, class and species reports."""
    return reconcile_reports(read_table(spark, data_dir, "occurrences"))
