"""Cluster localities into community types by species composition.

A locality's profile is the square root of each species' share of its sightings (the Hellinger transform).
That makes Euclidean distance, and so k-means, meaningful for species counts.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from wildtally.files import output_folder
from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
)
from wildtally.operators.clustering import assign_kmeans_clusters
from wildtally.operators.joins import join_lookup
from wildtally.sinks.tables import write_table
from wildtally.sources.tables import read_table


def cluster_locality_communities(
    sightings: DataFrame, num_clusters: int = 8, min_species: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return each locality's community type and distance to its centroid, along with the centroids."""
    valid_sightings = sightings.filter("locality IS NOT NULL AND species IS NOT NULL")
    counts = checkpoint(valid_sightings.groupBy("locality", "species").count())
    sites = checkpoint_with_stats(
        counts.groupBy("locality")
        .agg(count("*").alias("species_count"), F.sum("count").alias("sightings"))
        .filter(f"species_count >= {min_species}")
    )
    profiles = join_lookup(counts, sites, ["locality"]).withColumn(
        "weight", expr("sqrt(count / sightings)")
    )
    clusters = assign_kmeans_clusters(profiles, "locality", "species", num_clusters)
    assignments = clusters.withColumnRenamed("cluster", "community_type")

    while True:
        members = checkpoint_with_stats(
            assignments,
            **{
                f"size_{i}": expr(f"count_if(community_type = {i})")
                for i in range(num_clusters)
            },
        )
        cluster_sizes = [members.figures[f"size_{i}"] for i in range(num_clusters)]
        distances, centroids = _compute_distances_and_centroids(
            profiles, members, cluster_sizes
        )
        # K-means can leave a cluster empty. Reseed it with the locality farthest from its own centroid.
        if all(cluster_sizes) or not (farthest := _find_farthest_locality(distances)):
            return distances, centroids
        updated_type = when(
            col("locality") == farthest.locality, cluster_sizes.index(0)
        ).otherwise(col("community_type"))
        assignments = members.rows.withColumn("community_type", updated_type)


def _find_farthest_locality(distances: DataFrame) -> Row | None:
    return (
        distances.filter("centre_distance > 0")
        .orderBy(desc("centre_distance"), "locality")
        .first()
    )


def _compute_distances_and_centroids(
    profiles: DataFrame, members: MeasuredFrame, cluster_sizes: list[int]
) -> tuple[DataFrame, DataFrame]:
    def cluster_lookup_sql(values: list[float]) -> str:
        return f"array({', '.join(f'{value}D' for value in values)})[community_type]"

    clustered_profiles = join_lookup(profiles, members, ["locality"])
    centroids = checkpoint_with_stats(
        clustered_profiles.groupBy("community_type", "species").agg(
            expr(f"sum(weight) / {cluster_lookup_sql(cluster_sizes)} AS mean_weight")
        ),
        **{
            f"norm_{i}": expr(f"sum(if(community_type = {i}, pow(mean_weight, 2), 0))")
            for i in range(len(cluster_sizes))
        },
    )
    squared_norm_sql = cluster_lookup_sql(
        [centroids.figures[f"norm_{i}"] or 0 for i in range(len(cluster_sizes))]
    )
    # Round because the last digits of a floating-point sum depend on row order.
    distance_sql = f"sqrt(greatest(round({squared_norm_sql} + sum(weight * (weight - 2 * mean_weight)), 11), 0))"
    distances = (
        join_lookup(clustered_profiles, centroids, ["community_type", "species"])
        .groupBy("locality", "community_type")
        .agg(
            count("*").alias("species_count"),
            expr(distance_sql).alias("centre_distance"),
        )
        .select("locality", "species_count", "community_type", "centre_distance")
    )
    return distances, centroids.rows


def run_locality_community_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group localities into eight community types, and write each type's mean profile."""
    localities, centroids = cluster_locality_communities(
        read_table(spark, data_dir, "occurrences")
    )
    write_table(
        centroids, f"{output_folder(spark, output_dir)}/community_type_profiles"
    )
    return localities
