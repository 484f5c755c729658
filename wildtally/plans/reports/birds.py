"""Reports that join bird sightings to the trait tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wildtally.files import output_folder
from wildtally.functions.aggregates import most_frequent
from wildtally.functions.columns import ascending
from wildtally.functions.dates import filter_by_date_range, utc_midnight
from wildtally.functions.labels import BIRDS, nest_labels
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.operators.joins import filter_in_list
from wildtally.rules import MAX_PLACEHOLDER_DATE
from wildtally.schema import TRAIT_COLUMNS
from wildtally.sinks.csv_files import write_sorted_csv
from wildtally.sources.tables import Lookups, read_table

SPECIALISATION_THRESHOLD = 2.0


def bird_trait_report(
    sightings: DataFrame,
    traits: DataFrame,
    nests: DataFrame,
    within: Sequence[str] = (),
    origin: Sequence[str] = (),
) -> DataFrame:
    """Return each sighted bird's most frequent common name, latest sighting date, traits and nesting habits.

    Only sightings with a valid, non-placeholder date are used. In each ``within`` group, a bird gets one row per
    combination of its trait and nest rows, so that conflicting entries stay visible. The ``origin`` lineage
    columns of both rows are appended with the prefixes ``trait_`` and ``nest_``.
    """
    birds = (
        filter_by_date_range(
            sightings.filter(f"taxon_class = '{BIRDS}' AND species IS NOT NULL")
        )
        .filter(col("seen_at") > utc_midnight(MAX_PLACEHOLDER_DATE))
        .groupBy(*within, col("species").alias("latin_name"), "vernacular_name")
        .agg(count("*").alias("sightings"), F.max("seen_on").alias("latest"))
        .groupBy(*within, "latin_name")
        .agg(
            most_frequent("vernacular_name", "sightings").alias("common_name"),
            expr("string(max(latest)) AS most_recent_date"),
        )
    )
    trait_renames, nest_renames = (
        {name: f"{prefix}_{name}" for name in origin} for prefix in ("trait", "nest")
    )
    traits = traits.select("latin_name", *TRAIT_COLUMNS, *origin).withColumnsRenamed(
        trait_renames
    )
    nests = nests.select("latin_name", *nest_labels(), *origin).withColumnsRenamed(
        nest_renames
    )
    return (
        birds.join(traits, "latin_name", "left")
        .join(nests, "latin_name", "left")
        .select(
            *birds.columns,
            *TRAIT_COLUMNS,
            "nest_type",
            "nest_site",
            *trait_renames.values(),
            *nest_renames.values(),
        )
        .withColumnRenamed("latin_name", "scientific_name")
    )


def specialist_bird_screen(
    traits: DataFrame,
    checklist: DataFrame,
    sightings: DataFrame,
    esi: float = SPECIALISATION_THRESHOLD,
) -> DataFrame:
    """Return the regional checklist birds whose specialisation index equals ``esi``, with their sighting counts."""
    specialists = filter_in_list(
        traits.filter(col("esi") == esi), "latin_name", checklist
    )
    sighting_counts = sightings.groupBy(col("species").alias("latin_name")).count()
    return specialists.join(sighting_counts, "latin_name", "left").selectExpr(
        "bird_species_id",
        "common_name",
        "latin_name AS scientific_name",
        "taxon_order",
        "taxon_family",
        "primary_habitat",
        "primary_diet",
        "esi",
        "average_mass_g",
        "realms",
        "coalesce(count, 0) AS sightings",
    )


def run_specialist_bird_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the region's most specialised birds to CSV."""
    lookups = Lookups(spark, data_dir)
    sightings = read_table(spark, data_dir, "occurrences")
    specialists = checkpoint_with_stats(
        specialist_bird_screen(
            lookups.table("bird_traits"),
            lookups.listed("regional_checklist"),
            sightings,
        )
    )
    sort_keys = ascending(
        ["taxon_order", "taxon_family", "scientific_name", "bird_species_id"]
    )
    write_sorted_csv(
        specialists,
        f"{output_folder(spark, output_dir)}/specialist_bird_screen",
        sort_keys,
    )
    return specialists.rows
