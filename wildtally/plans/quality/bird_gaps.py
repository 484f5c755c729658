"""Data quality checks for sighted birds with incomplete coverage in the standard reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lower

from wildtally.functions.aggregates import total
from wildtally.functions.labels import BIRDS, habitat_mentions
from wildtally.functions.text import clean_name
from wildtally.operators.joins import flag_in_list
from wildtally.sources.tables import Lookups, read_tables


def _filter_bird_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.filter(f"taxon_class = '{BIRDS}' AND species IS NOT NULL")


def find_shelter_nesting_birds(
    sightings: DataFrame, nests: DataFrame, threatened: DataFrame
) -> DataFrame:
    """Return sighted birds that nest in burrows or tree hollows, with counts of matching habitat notes.

    The at-risk report infers shelter use only from notes, so it misses the birds flagged ``missed_by_notes``.
    """
    nesting_habits = nests.groupBy(col("latin_name").alias("species")).agg(
        expr("bool_or(nest_type_bu <=> 1) AS nests_in_burrows"),
        expr("bool_or(nest_type_cv <=> 1) AS nests_in_hollows"),
    )
    birds = (
        _filter_bird_sightings(sightings)
        .groupBy("species")
        .agg(
            count("*").alias("sightings"),
            count_if(habitat_mentions("burrow")).alias("burrow_notes"),
            count_if(habitat_mentions("hollow")).alias("hollow_notes"),
        )
        .join(nesting_habits.filter("nests_in_burrows OR nests_in_hollows"), "species")
    )
    is_missed = expr(
        "nests_in_burrows AND burrow_notes = 0 OR nests_in_hollows AND hollow_notes = 0"
    )
    return flag_in_list(birds, "species", threatened, "threatened").withColumn(
        "missed_by_notes", is_missed
    )


def find_bird_trait_gaps(sightings: DataFrame, traits: DataFrame) -> DataFrame:
    """Return sighted birds with missing or duplicate rows in the trait table.

    ``problem`` is ``repeated`` for duplicates, ``spelt_differently`` if an entry differs only in case, whitespace
    or a qualifier (``suggested_name`` holds that entry), and ``absent`` otherwise.
    """

    def normalise_name(column: str) -> Column:
        return lower(clean_name(column)).alias("loose_name")

    birds = (
        _filter_bird_sightings(sightings)
        .groupBy("species")
        .agg(count("*").alias("sightings"))
    )
    trait_counts = traits.groupBy("latin_name").count()
    return (
        birds.select("*", normalise_name("species"))
        .join(
            trait_counts.select("*", normalise_name("latin_name")), "loose_name", "left"
        )
        .groupBy("species", "sightings")
        .agg(
            total("count", where="latin_name = species").alias("trait_rows"),
            F.min("latin_name").alias("closest"),
        )
        .filter("trait_rows != 1")
        .selectExpr(
            "species",
            "sightings",
            "trait_rows",
            """CASE WHEN trait_rows > 1 THEN 'repeated' WHEN closest IS NULL THEN 'absent'
                    ELSE 'spelt_differently' END AS problem""",
            "if(trait_rows = 0, closest, NULL) AS suggested_name",
        )
    )


def run_shelter_nesting_birds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sighted burrow and hollow nesters, flagging those that habitat notes miss."""
    sightings, nests = read_tables(spark, data_dir, "occurrences", "bird_nests")
    return find_shelter_nesting_birds(
        sightings, nests, Lookups(spark, data_dir).threatened()
    )


def run_bird_trait_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sighted birds whose trait entry is missing, spelt differently or duplicated."""
    return find_bird_trait_gaps(
        *read_tables(spark, data_dir, "occurrences", "bird_traits")
    )
