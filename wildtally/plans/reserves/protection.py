"""Reserve coverage and gap analysis for threatened and watch-list species."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from wildtally.functions.aggregates import date_span, most_frequent, total
from wildtally.functions.columns import evaluate_once
from wildtally.functions.dates import recent_cutoff, with_event_time
from wildtally.functions.geo import is_located
from wildtally.functions.text import clean_name
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.operators.joins import cross_join_names, flag_in_list, filter_in_list
from wildtally.operators.set_cover import greedy_set_cover
from wildtally.plans.reserves.boundaries import (
    join_containing_reserves,
    tag_with_reserves,
)
from wildtally.rules import RELEASE_DATE
from wildtally.sources.tables import Lookups, read_tables, create_small_dataframe


def list_reserve_threatened_species(
    sightings: DataFrame, reserves: DataFrame, statuses: DataFrame, as_of: date
) -> DataFrame:
    """List each reserve's threatened species by cleaned name, with statuses, date range and mean coordinates."""
    reserve_sightings = join_containing_reserves(sightings, reserves)
    listed_sightings = reserve_sightings.withColumn(
        "scientific_name", evaluate_once(clean_name("scientific_name"))
    ).join(statuses, "scientific_name")
    return (
        with_event_time(listed_sightings)
        .groupBy("reserve_id", "scientific_name", "aus_status", "nsw_status")
        .agg(
            count("*").alias("sightings"),
            expr(
                f"count_if(seen_on >= DATE '{recent_cutoff(as_of)}') AS recent_sightings"
            ),
            *date_span(),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
        )
    )


def reserve_watch_list_gaps(
    sightings: DataFrame, reserves: DataFrame, watch_list: DataFrame, as_of: date
) -> DataFrame:
    """Classify each watch-list species in each reserve as ``recent``, ``lapsed``, ``undated`` or ``never`` seen."""
    all_pairs = cross_join_names(reserves.select("reserve_id"), "species", watch_list)
    observed_pairs = (
        with_event_time(
            join_containing_reserves(
                filter_in_list(sightings, "species", watch_list), reserves
            )
        )
        .groupBy("reserve_id", "species")
        .agg(count("*").alias("count"), F.max("seen_on").alias("last_date"))
    )
    return all_pairs.join(observed_pairs, ["reserve_id", "species"], "left").selectExpr(
        "reserve_id",
        "species",
        "coalesce(count, 0) AS sightings",
        "last_date",
        f"""CASE WHEN count IS NULL THEN 'never'
                 WHEN last_date IS NULL THEN 'undated'
                 WHEN last_date >= DATE '{recent_cutoff(as_of)}' THEN 'recent'
                 ELSE 'lapsed' END AS finding""",
    )


def species_reserve_coverage(
    sightings: DataFrame, reserves: DataFrame, threatened: DataFrame
) -> DataFrame:
    """Compute each species' share of located sightings inside any reserve, and the reserve with the most sightings."""
    located = sightings.filter(is_located()).filter("species IS NOT NULL")
    # To avoid double counting where reserves overlap, only a sighting's first reserve adds to the species totals.
    species_counts = (
        tag_with_reserves(located, reserves)
        .selectExpr(
            "species", "posexplode_outer(around.reserve_id) AS (place, reserve_id)"
        )
        .groupBy("species", "reserve_id")
        .agg(
            count("*").alias("held"),
            expr("count_if(coalesce(place, 0) = 0) AS credited"),
        )
        .groupBy("species")
        .agg(
            total("credited").alias("sightings"),
            total("credited", where="reserve_id IS NOT NULL").alias("inside_sightings"),
            count("reserve_id").alias("reserve_count"),
            most_frequent("reserve_id", "held").alias("best_reserve_id"),
        )
    )
    return flag_in_list(species_counts, "species", threatened, "threatened").selectExpr(
        "species",
        "threatened",
        "sightings",
        "inside_sightings",
        "inside_sightings / sightings AS inside_share",
        "reserve_count",
        "best_reserve_id",
    )


def rank_reserves_by_priority(
    sightings: DataFrame, reserves: DataFrame, threatened: DataFrame
) -> DataFrame:
    """Rank reserves by greedy set cover: each step selects the one that adds the most uncovered threatened species."""
    reserve_sightings = join_containing_reserves(
        filter_in_list(sightings, "species", threatened), reserves
    )
    reserve_species = checkpoint_with_stats(
        reserve_sightings.select("reserve_id", "species").distinct()
    )
    ranking, covered_count = [], 0
    for reserve_id, added_count in greedy_set_cover(
        reserve_species, "reserve_id", "species"
    ):
        covered_count += added_count
        ranking.append((len(ranking) + 1, reserve_id, added_count, covered_count))
    schema = (
        "pick_no int, reserve_id bigint, species_added bigint, species_covered bigint"
    )
    return (
        reserve_species.rows.groupBy("reserve_id")
        .agg(count("*").alias("species_held"))
        .join(
            create_small_dataframe(sightings.sparkSession, ranking, schema),
            "reserve_id",
        )
        .select(
            "pick_no", "reserve_id", "species_held", "species_added", "species_covered"
        )
    )


def run_reserve_threatened_species(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """List the threatened species recorded in each reserve."""
    sightings, reserves = read_tables(spark, data_dir, "occurrences", "reserves")
    return list_reserve_threatened_species(
        sightings, reserves, Lookups(spark, data_dir).statuses(), as_of
    )


def run_reserve_watch_list_gaps(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Show how recently, if ever, each watch-list species was recorded in each reserve."""
    sightings, reserves = read_tables(spark, data_dir, "occurrences", "reserves")
    return reserve_watch_list_gaps(
        sightings, reserves, Lookups(spark, data_dir).listed("watch"), as_of
    )


def run_species_reserve_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each species' sightings that fall inside reserves."""
    sightings, reserves = read_tables(spark, data_dir, "occurrences", "reserves")
    return species_reserve_coverage(
        sightings, reserves, Lookups(spark, data_dir).threatened()
    )


def run_reserve_priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of reserves that covers all threatened species recorded in reserves."""
    sightings, reserves = read_tables(spark, data_dir, "occurrences", "reserves")
    return rank_reserves_by_priority(
        sightings, reserves, Lookups(spark, data_dir).threatened()
    )
