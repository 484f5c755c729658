"""Recommend species to search for at a locality, based on other localities in its region and habitat type.

Localities are clustered into habitat types by their notes. A species' score is its frequency on the species
lists of the surrounding region, multiplied by its lift in that habitat type. Both are smoothed towards its
overall frequency.

Localities in the same segment (region and habitat type) share a ranking. Each takes only the top k, where k is
its recorded species count plus the number of suggestions. This avoids a cross join of localities and species.
"""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, first, row_number, sqrt

from wildtally.functions.dates import filter_by_date_range
from wildtally.functions.geo import explode_neighbour_cells
from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.clustering import assign_kmeans_clusters
from wildtally.operators.joins import join_lookup
from wildtally.operators.numbering import top_k_per_group
from wildtally.plans.models.sites import SiteSummary, summarise_sites
from wildtally.rules import LAST_YEAR
from wildtally.sources.tables import read_table

HABITAT_TYPES = 8
# Region width in grid cells. The eight neighbouring regions also contribute, at a lower weight.
REGION_CELLS = 15
# Pseudo-count, in species list entries, for smoothing local frequencies towards the overall ones.
PRIOR_ENTRIES = 300
HISTORY_END = date(LAST_YEAR - 1, 12, 31)

_UNKNOWN_HABITAT_TYPE = HABITAT_TYPES
_UNKNOWN_REGION_CELL = 1_000_000
_REGION_KEY = ["cell_x", "cell_y"]
_SEGMENT_KEY = [*_REGION_KEY, "habitat_type"]


def suggest_unrecorded_species(
    sightings: DataFrame, cutoff_date: date = HISTORY_END, num_suggestions: int = 10
) -> DataFrame:
    """Return the most likely species not recorded at each locality by ``cutoff_date``, ignoring later sightings.

    ``score`` is normalised by the top species in the locality's segment, whether or not it was recorded there.
    """
    sites = summarise_sites(
        filter_by_date_range(sightings.filter("species IS NOT NULL"), last=cutoff_date)
    )
    localities = checkpoint_with_stats(
        _settings(sites).withColumn(
            "depth", expr(f"int(species_count) + {num_suggestions}")
        ),
        entries=expr("coalesce(sum(species_count), 1)"),
        deepest=expr("coalesce(max(depth), 1)"),
    )
    presence_counts = checkpoint(
        join_lookup(sites.lists, localities, ["locality"])
        .groupBy(*_SEGMENT_KEY, "species")
        .count()
    )
    segments = localities.rows.groupBy(*_SEGMENT_KEY).agg(F.max("depth").alias("depth"))

    rankings = _rank_species(segments, presence_counts, **localities.figures)
    required_ranks = localities.rows.selectExpr(
        "locality", *_SEGMENT_KEY, "explode(sequence(1, depth)) AS place"
    )
    return (
        join_lookup(required_ranks, rankings, [*_SEGMENT_KEY, "place"])
        .join(sites.lists, ["locality", "species"], "left_anti")
        .withColumn(
            "rank_no",
            row_number().over(Window.partitionBy("locality").orderBy("place")),
        )
        .filter(f"rank_no <= {num_suggestions}")
        .select("locality", "rank_no", "species", "score")
    )


def _settings(sites: SiteSummary) -> DataFrame:
    """Assign each locality a region (``cell_x`` and ``cell_y`` on a coarser grid) and a ``habitat_type``."""
    word_weights = sites.habitats.withColumn("weight", sqrt("share"))
    clusters = assign_kmeans_clusters(
        word_weights, "locality", "word", HABITAT_TYPES, max_steps=10
    )
    return sites.profiles.rows.join(clusters, "locality", "left").selectExpr(
        "locality",
        "species_count",
        *(
            f"coalesce(int(floor({axis} / {REGION_CELLS})), {_UNKNOWN_REGION_CELL}) AS {axis}"
            for axis in _REGION_KEY
        ),
        f"coalesce(cluster, {_UNKNOWN_HABITAT_TYPE}) AS habitat_type",
    )


def _rank_species(
    segments: DataFrame, presence_counts: DataFrame, entries: int, deepest: int
) -> DataFrame:
    """Return the top ``depth`` species per segment, with their rank (``place``) and ``score``."""
    habitat_counts_sql = ", ".join(
        f"sum(if(habitat_type = {i}, count, 0))" for i in range(HABITAT_TYPES)
    )
    species = checkpoint_with_stats(
        presence_counts.groupBy("species").agg(
            expr(f"{PRIOR_ENTRIES} * sum(count) / {entries} AS prior"),
            expr(f"array({habitat_counts_sql}, 0) AS by_type"),
        )
    )
    affinities = species.rows.selectExpr(
        "species", "prior", "posexplode(by_type) AS (habitat_type, in_type)"
    )
    regional_counts = (
        presence_counts.select(
            "*", explode_neighbour_cells(list(product((-1, 0, 1), repeat=2)))
        )
        .groupBy(
            col("near_x").alias("cell_x"), col("near_y").alias("cell_y"), "species"
        )
        .agg(
            expr(
                "sum(count * pow(0.5, abs(near_x - cell_x) + abs(near_y - cell_y))) AS nearby"
            )
        )
    )
    # Species with no regional records rank by habitat alone, so only the top k per habitat type can be candidates.
    habitat_scores = affinities.selectExpr(
        "habitat_type", "species", "in_type + prior AS score", f"{deepest} AS depth"
    )
    top_by_habitat = top_k_per_group(
        habitat_scores, ["habitat_type"], "species", deepest, species.count
    ).drop("depth")
    required_ranks = segments.selectExpr("*", "explode(sequence(1, depth)) AS place")
    habitat_candidates = required_ranks.join(top_by_habitat, ["habitat_type", "place"])
    scored = (
        segments.join(regional_counts, _REGION_KEY)
        .unionByName(
            habitat_candidates.selectExpr(
                *_SEGMENT_KEY, "depth", "species", "0D AS nearby"
            )
        )
        .groupBy(*_SEGMENT_KEY, "depth", "species")
        .agg(F.max("nearby").alias("nearby"))
        .join(affinities, ["habitat_type", "species"])
        .selectExpr(
            *_SEGMENT_KEY,
            "depth",
            "species",
            "(1 + nearby / prior) * (in_type + prior) AS score",
        )
    )
    max_score = first("score").over(
        Window.partitionBy(*_SEGMENT_KEY).orderBy(desc("score"), "species")
    )
    ranked = top_k_per_group(scored, _SEGMENT_KEY, "species", deepest, species.count)
    return ranked.select(
        *_SEGMENT_KEY, "species", "place", (col("score") / max_score).alias("score")
    )


def run_likely_unrecorded_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten species to search for at each locality, using sightings from before this year."""
    return suggest_unrecorded_species(read_table(spark, data_dir, "occurrences"))
