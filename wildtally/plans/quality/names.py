"""Detect spelling variants and taxonomy conflicts that split one species into several."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower

from wildtally.functions.aggregates import first_non_null, most_frequent, total
from wildtally.functions.columns import evaluate_once, fingerprint
from wildtally.functions.text import blank_qualifiers, clean_name, delete_qualifiers
from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.components import connected_components
from wildtally.operators.joins import join_lookup
from wildtally.operators.shaping import estimate_task_count
from wildtally.sources.tables import read_table

CONFLICT_FIELDS = ("taxon_class", "taxon_order", "taxon_family", "vernacular_name")
# Approximate number of single-wildcard patterns generated for a name of typical length.
_PATTERNS_PER_NAME = 40


def _count_raw_names(sightings: DataFrame) -> DataFrame:
    named_sightings = sightings.filter("scientific_name IS NOT NULL")
    return named_sightings.groupBy("scientific_name").agg(count("*").alias("sightings"))


def _with_clean_name(name_counts: DataFrame) -> DataFrame:
    cleaned = name_counts.withColumn(
        "clean_name", evaluate_once(clean_name("scientific_name"))
    )
    return cleaned.filter("clean_name != ''")


def name_cleaning_variants(sightings: DataFrame) -> DataFrame:
    """Apply the three name-cleaning functions to each raw name and flag whether their outputs match."""
    variants = {
        "name_deleted": delete_qualifiers("scientific_name"),
        "name_collapsed": clean_name("scientific_name"),
        "name_spaced": blank_qualifiers("scientific_name"),
    }
    all_agree = (
        "name_deleted = name_collapsed AND name_deleted = name_spaced AS all_agree"
    )
    return (
        _count_raw_names(sightings)
        .withColumns(variants)
        .selectExpr("scientific_name", *variants, all_agree, "sightings")
    )


def find_taxonomy_conflicts(sightings: DataFrame) -> DataFrame:
    """Return each cleaned name and field with conflicting values, along with its most frequent and earliest value."""
    taxonomy_counts = sightings.groupBy("scientific_name", *CONFLICT_FIELDS).agg(
        count("*").alias("sightings"), F.min("record_id").alias("first_id")
    )
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    return (
        _with_clean_name(taxonomy_counts)
        .unpivot(
            ["clean_name", "sightings", "first_id"],
            list(CONFLICT_FIELDS),
            "field_name",
            "value",
        )
        .groupBy("clean_name", "field_name", "value")
        .agg(F.sum("sightings").alias("sightings"), F.min("first_id").alias("first_id"))
        .groupBy("clean_name", "field_name")
        .agg(
            count("value").alias("distinct_values"),
            most_frequent("value", "sightings").alias("usual_value"),
            first_non_null("value", "first_id").alias("earliest_value"),
            expr(
                f"sum(sightings) {non_null_filter} - max(sightings) {non_null_filter} AS dissenting"
            ),
            total("sightings", where="value IS NULL").alias("unfilled"),
        )
        .filter("distinct_values >= 2")
    )


def find_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all ``spelling`` values within an edit distance of one.

    Patterns are generated by substituting or inserting a wildcard at each position. Two spellings are one edit
    apart if and only if they share a pattern, so linking each to the pattern's minimum spelling is sufficient.
    Patterns are shuffled as 128-bit hashes, and the alphabet size bounds the number of spellings per pattern.
    """
    split_spellings = spellings.selectExpr(
        "spelling", "explode(sequence(0, 2 * length(spelling))) AS gap"
    ).selectExpr(
        "spelling",
        "left(spelling, int(gap DIV 2)) AS head",
        "substr(spelling, int((gap + 1) DIV 2) + 1) AS tail",
    )
    patterns = split_spellings.select(
        col("spelling").alias("a"), *fingerprint("head", "tail")
    )
    min_spelling = F.min("a").over(Window.partitionBy("hash_high", "hash_low"))
    return patterns.select("a", min_spelling.alias("b")).filter("a != b")


def cluster_name_spellings(sightings: DataFrame) -> DataFrame:
    """Cluster cleaned names connected by single edits, ignoring case, and pick each cluster's most frequent name."""
    names = checkpoint_with_stats(
        _with_clean_name(_count_raw_names(sightings))
        .groupBy("clean_name")
        .agg(F.sum("sightings").alias("sightings"))
        .withColumn("node", lower("clean_name"))
    )
    num_partitions = estimate_task_count(
        sightings.sparkSession, names.count * _PATTERNS_PER_NAME
    )
    spellings = (
        names.rows.selectExpr("node AS spelling")
        .repartition(num_partitions, "spelling")
        .distinct()
    )
    clustered_names = checkpoint(
        names.rows.join(
            connected_components(find_single_edit_edges(spellings)), "node", "left"
        ).selectExpr(
            "clean_name", "sightings", "coalesce(component, node) AS component"
        )
    )
    clusters = clustered_names.groupBy("component").agg(
        most_frequent("clean_name", "sightings").alias("preferred_name"),
        count("*").alias("group_size"),
    )
    return join_lookup(clustered_names, clusters, ["component"]).drop("component")


def run_name_cleaning_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reports' three name-cleaning functions on each raw name."""
    return name_cleaning_variants(read_table(spark, data_dir, "occurrences"))


def run_taxonomy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find species recorded under multiple classes, orders, families or common names."""
    return find_taxonomy_conflicts(read_table(spark, data_dir, "occurrences"))


def run_name_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelt scientific names and suggest a canonical spelling for each cluster."""
    return cluster_name_spellings(read_table(spark, data_dir, "occurrences"))
