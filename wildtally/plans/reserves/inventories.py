"""Species inventories per reserve. A sighting is counted in every reserve that contains it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lead, row_number

from wildtally.files import output_folder
from wildtally.functions.aggregates import most_frequent
from wildtally.functions.columns import fill_null
from wildtally.functions.dates import filter_by_year_range
from wildtally.functions.labels import BIRDS
from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.joins import flag_in_list
from wildtally.operators.merges import get_latest_per_key
from wildtally.plans.reports.taxa import GRAND_TOTAL, class_counts, with_grand_totals
from wildtally.plans.reserves.boundaries import join_containing_reserves
from wildtally.rules import FIRST_YEAR, LAST_YEAR
from wildtally.sinks.csv_files import write_sorted_csv
from wildtally.sources.tables import read_tables

UNKNOWN_DIET = "Unknown"


def reserve_class_summary(sightings: DataFrame, reserves: DataFrame) -> DataFrame:
    """Build the class summary for every reserve, each with its own grand total."""
    counts = class_counts(
        join_containing_reserves(sightings, reserves), within=["reserve_id"]
    )
    return with_grand_totals(counts, reserves.select("reserve_id"))


def reserve_top_species(
    sightings: DataFrame, reserves: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each reserve's ``top_n`` species, with their most frequent common name and share of sightings there."""
    species_counts = checkpoint(
        join_containing_reserves(sightings.filter("species IS NOT NULL"), reserves)
        .groupBy("reserve_id", "species", "vernacular_name")
        .count()
        .groupBy("reserve_id", "species")
        .agg(
            most_frequent("vernacular_name", "count").alias("common_name"),
            F.sum("count").alias("sightings"),
        )
    )
    # Compute totals outside the window so Spark can apply the top-N limit in each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("reserve_id").orderBy(desc("sightings"), "species")
    )
    totals = species_counts.groupBy("reserve_id").agg(F.sum("sightings").alias("total"))
    return (
        species_counts.withColumn("rank_no", rank)
        .filter(f"rank_no <= {top_n}")
        .join(totals, "reserve_id")
        .selectExpr(
            "reserve_id",
            "rank_no",
            "species",
            "common_name",
            "sightings",
            "sightings / total AS share",
        )
    )


def compute_reserve_diversity(sightings: DataFrame, reserves: DataFrame) -> DataFrame:
    """Compute each reserve's observed richness, Shannon and Simpson indices, and Chao1 estimate of total richness."""
    singletons = "count_if(count = 1)"
    doubletons = "count_if(count = 2)"
    return (
        join_containing_reserves(sightings.filter("species IS NOT NULL"), reserves)
        .groupBy("reserve_id", "species")
        .count()
        .groupBy("reserve_id")
        .agg(
            F.sum("count").alias("sightings"),
            count("*").alias("richness"),
            expr(
                "(sum(count) * ln(sum(count)) - sum(count * ln(count))) / sum(count) AS shannon"
            ),
            expr("1 - sum(pow(count, 2)) / pow(sum(count), 2) AS simpson"),
            expr(
                f"count(*) + {singletons} * ({singletons} - 1) / (2 * ({doubletons} + 1)) AS estimated_richness"
            ),
        )
    )


def compute_reserve_species_accumulation(
    sightings: DataFrame,
    reserves: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute each reserve's cumulative species count for every year from its first sighting to ``last_year``."""
    reserve_sightings = join_containing_reserves(
        sightings.filter("species IS NOT NULL"), reserves
    )
    year_window = Window.partitionBy("reserve_id").orderBy("survey_year")
    surveyed_years = (
        filter_by_year_range(reserve_sightings, first_year, last_year)
        .groupBy("reserve_id", "species", "survey_year")
        .count()
        .withColumn(
            "debut",
            F.min("survey_year").over(Window.partitionBy("reserve_id", "species")),
        )
        .groupBy("reserve_id", "survey_year")
        .agg(
            F.sum("count").alias("sightings"),
            count("*").alias("species_seen"),
            expr("count_if(survey_year = debut) AS new_species"),
        )
        .select(
            "*",
            F.sum("new_species").over(year_window).alias("species_so_far"),
            lead("survey_year", default=last_year + 1)
            .over(year_window)
            .alias("next_year"),
        )
    )
    all_years = surveyed_years.selectExpr(
        "*", "explode(sequence(survey_year, next_year - 1)) AS year"
    )
    metrics = (
        f"if(year = survey_year, {name}, 0) AS {name}"
        for name in ("sightings", "species_seen", "new_species")
    )
    return all_years.selectExpr(
        "reserve_id", "year AS survey_year", *metrics, "species_so_far"
    )


def summarise_reserve_bird_guilds(
    sightings: DataFrame, reserves: DataFrame, traits: DataFrame, nests: DataFrame
) -> DataFrame:
    """Aggregate birds by reserve and diet: sighting, species and cavity-nester counts, and mean mass per sighting."""
    species_traits = traits.selectExpr(
        "latin_name AS species",
        "bird_species_id",
        "primary_diet",
        "if(average_mass_g > 0 AND NOT isnan(average_mass_g), average_mass_g, NULL) AS mass_g",
    )
    cavity_nesters = nests.filter("nest_type_cv = 1").select("latin_name")
    birds = (
        join_containing_reserves(
            sightings.filter(f"taxon_class = '{BIRDS}' AND species IS NOT NULL"),
            reserves,
        )
        .groupBy("reserve_id", "species")
        .count()
        .join(
            get_latest_per_key(species_traits, "species", ["bird_species_id"]),
            "species",
            "left",
        )
    )
    return (
        flag_in_list(birds, "species", cavity_nesters, "uses_cavities")
        .groupBy(
            "reserve_id", fill_null("primary_diet", UNKNOWN_DIET).alias("primary_diet")
        )
        .agg(
            F.sum("count").alias("sightings"),
            count("*").alias("species_count"),
            count_if("uses_cavities").alias("cavity_species"),
            expr(
                "sum(count * mass_g) / sum(count) FILTER (WHERE mass_g IS NOT NULL) AS mean_mass_g"
            ),
        )
    )


def run_reserve_class_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the class summaries for all reserves as a single report."""
    report = checkpoint_with_stats(
        reserve_class_summary(*read_tables(spark, data_dir, "occurrences", "reserves"))
    )
    sort_keys = [
        col("reserve_id"),
        col("class_display") == GRAND_TOTAL,
        col("class_display"),
    ]
    write_sorted_csv(
        report, f"{output_folder(spark, output_dir)}/reserve_class_summary", sort_keys
    )
    return report.rows


def run_reserve_top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five species in each reserve by sighting count."""
    return reserve_top_species(*read_tables(spark, data_dir, "occurrences", "reserves"))


def run_reserve_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reserves by species richness and diversity."""
    return compute_reserve_diversity(
        *read_tables(spark, data_dir, "occurrences", "reserves")
    )


def run_reserve_species_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly species accumulation curve for each reserve."""
    return compute_reserve_species_accumulation(
        *read_tables(spark, data_dir, "occurrences", "reserves")
    )


def run_reserve_bird_guilds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each reserve's birds by diet."""
    return summarise_reserve_bird_guilds(
        *read_tables(
            spark, data_dir, "occurrences", "reserves", "bird_traits", "bird_nests"
        )
    )
