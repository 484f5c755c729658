"""Survey-level analyses, where a survey is one locality on one UTC day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr

from wildtally.functions.dates import filter_by_date_range, filter_by_year_range
from wildtally.operators.checkpoints import checkpoint, measure_afresh
from wildtally.operators.cooccurrence import find_frequent_pairs
from wildtally.operators.joins import flag_in_list
from wildtally.sources.tables import Lookups, read_table

SURVEY_KEY = ["locality", "seen_on"]
IS_SURVEY_RECORD = "locality IS NOT NULL AND species IS NOT NULL"


def nullify_unwatched_species(sightings: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Set ``species`` to null where it is not on the watch list. Rows are kept so they count towards survey effort."""
    flagged = flag_in_list(sightings, "species", watch_list, "watched")
    return flagged.withColumn("species", expr("if(watched, species, NULL)")).drop(
        "watched"
    )


def collect_watch_list_detections(
    dated_sightings: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """Return one row per survey with ``found``, an array of the watch-list species detected."""
    detections = nullify_unwatched_species(
        dated_sightings.filter(IS_SURVEY_RECORD), watch_list
    ).select(*SURVEY_KEY, "species")
    return (
        detections.distinct()
        .groupBy(*SURVEY_KEY)
        .agg(collect_list("species").alias("found"))
    )


def watch_list_reporting_rates(
    sightings: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """Compute the yearly and rolling five-year share of surveys that detected each watch-list species.

    Only surveys at localities where the species has been recorded are included.
    """
    survey_detections = collect_watch_list_detections(
        filter_by_year_range(sightings), watch_list
    )
    surveys = checkpoint(
        survey_detections.selectExpr(
            "locality", "year(seen_on) AS survey_year", "found"
        )
    )
    effort = surveys.groupBy("locality", "survey_year").agg(count("*").alias("surveys"))
    detections = surveys.selectExpr(
        "explode(found) AS species", "locality", "survey_year"
    )
    effort_by_species = (
        detections.select("species", "locality").distinct().join(effort, "locality")
    )
    five_year_window = (
        Window.partitionBy("species").orderBy("survey_year").rangeBetween(-4, 0)
    )
    return (
        effort_by_species.selectExpr(
            "species", "survey_year", "surveys", "0L AS detections"
        )
        .union(detections.selectExpr("species", "survey_year", "0L", "1L"))
        .groupBy("species", "survey_year")
        .agg(F.sum("surveys").alias("surveys"), F.sum("detections").alias("detections"))
        .select(
            "*",
            expr("detections / surveys AS reporting_rate"),
            (
                F.sum("detections").over(five_year_window)
                / F.sum("surveys").over(five_year_window)
            ).alias("five_year_rate"),
        )
    )


def compute_species_cooccurrence(
    sightings: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Return species pairs that co-occur in at least ``min_shared`` surveys, with their Jaccard index and lift."""
    survey_species = measure_afresh(
        filter_by_date_range(sightings.filter(IS_SURVEY_RECORD))
        .select(*SURVEY_KEY, "species")
        .distinct()
    )
    return find_frequent_pairs(
        survey_species, SURVEY_KEY, "species", min_shared
    ).selectExpr(
        "a AS species_a",
        "b AS species_b",
        "shared AS shared_surveys",
        "shared / (a_groups + b_groups - shared) AS jaccard",
        "double(shared) * all_groups / (double(a_groups) * b_groups) AS lift",
    )


def run_watch_list_reporting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the yearly share of surveys that detected each watch-list species."""
    sightings = read_table(spark, data_dir, "occurrences")
    return watch_list_reporting_rates(
        sightings, Lookups(spark, data_dir).listed("watch")
    )


def run_species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring species pairs and measure their association relative to chance."""
    return compute_species_cooccurrence(read_table(spark, data_dir, "occurrences"))
