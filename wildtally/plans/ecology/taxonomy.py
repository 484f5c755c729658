"""Rollup of sighting counts across the taxonomic hierarchy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from wildtally.sources.tables import read_table

TAXONOMY_LEVELS = (
    "kingdom",
    "phylum",
    "taxon_class",
    "taxon_order",
    "taxon_family",
    "genus",
)


def build_taxonomy_rollup(sightings: DataFrame) -> DataFrame:
    """Compute each taxon's sighting count, distinct name count and share of its parent, from root (0) to genus (6).

    Missing and rolled-up levels are set to ''. Sightings are pre-aggregated by name, so only the counts are
    exploded across levels.
    """
    levels = list(enumerate(TAXONOMY_LEVELS, start=1))
    taxon_path = (
        expr(f"if(level_no >= {depth}, coalesce({name}, ''), '') AS {name}")
        for depth, name in levels
    )
    parent_path = (
        expr(f"if(level_no > {depth}, {name}, '')") for depth, name in levels[:-1]
    )
    parent_window = Window.partitionBy("level_no", *parent_path)
    return (
        sightings.groupBy(*TAXONOMY_LEVELS, "scientific_name")
        .count()
        .withColumn("level_no", expr(f"explode(sequence(0, {len(TAXONOMY_LEVELS)}))"))
        .groupBy("level_no", *taxon_path)
        .agg(
            F.sum("count").alias("sightings"),
            count_distinct("scientific_name").alias("distinct_names"),
        )
        .withColumn(
            "share_of_parent", col("sightings") / F.sum("sightings").over(parent_window)
        )
    )


def run_taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings and distinct scientific names at every taxonomic level."""
    return build_taxonomy_rollup(read_table(spark, data_dir, "occurrences"))
