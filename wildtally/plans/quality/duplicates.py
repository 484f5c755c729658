"""Detect near-duplicate sightings republished by another source with slightly different coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from wildtally.functions.dates import filter_by_date_range
from wildtally.functions.geo import is_located
from wildtally.operators.checkpoints import checkpoint
from wildtally.operators.joins import join_lookup
from wildtally.operators.proximity import SPATIAL_SPLIT, NeighbourGrid, NeighbourSearch
from wildtally.operators.running_counts import count_preceding_rows
from wildtally.sources.tables import read_table

_MATCH_KEY = ["species", "seen_at"]


class _EarlierMatchSearch(NeighbourSearch):
    """Counts each probe's neighbours that have a lower id and a different source.

    A dense node entirely within the search radius is not expanded into pairs. Instead, running counts ordered by
    id give the number of members that precede the probe, and how many of those share the probe's source.
    """

    def from_pairs(self, pairs: DataFrame) -> DataFrame:
        return (
            pairs.filter("target.id < probe.id AND target.source != probe.source")
            .groupBy(col("probe.id").alias("record_id"), "target.source")
            .agg(F.min("target.id").alias("first_id"), count("*").alias("matches"))
        )

    def assess(self, probe_node_pairs: DataFrame) -> DataFrame:
        covers_dense_node = "farthest_m <= probe.reach AND NOT node.is_small"
        return probe_node_pairs.filter("node.low.id < probe.id").selectExpr(
            "*",
            f"nullif({covers_dense_node}, false) AS verdict",
            f"if({covers_dense_node}, NULL, '{SPATIAL_SPLIT}') AS split",
        )

    def from_verdicts(self, verdicts: DataFrame, members: DataFrame) -> DataFrame:
        node_members = members.selectExpr(
            "path", "target.id", "target.source", "true AS is_member"
        )
        probes = verdicts.selectExpr("path", "probe.id", "probe.source", "false")
        # The original is the node's lowest id from a source other than the probe's, so two sources per node suffice.
        first_two_sources = (
            node_members.groupBy("path", "source")
            .agg(F.min("id").alias("first_id"))
            .withColumn(
                "place", expr("row_number() OVER (PARTITION BY path ORDER BY first_id)")
            )
            .filter("place <= 2")
            .groupBy("path")
            .agg(
                expr("min(struct(first_id, source)) AS leader"),
                expr("max(struct(first_id, source)) AS next"),
            )
        )
        running_counts = count_preceding_rows(
            node_members.union(probes), "path", "id", kind="source", counted="is_member"
        )
        return join_lookup(
            running_counts.filter("NOT is_member AND earlier > earlier_of_kind"),
            first_two_sources,
            ["path"],
        ).selectExpr(
            "id AS record_id",
            "inline(array(if(leader.source = source, next, leader)))",
            "earlier - earlier_of_kind AS matches",
        )


def find_cross_source_duplicates(
    sightings: DataFrame, radius_m: float = 100
) -> DataFrame:
    """Return sightings that match an earlier record from another source on species, timestamp and location.

    ``original_id`` is the lowest matching record id and ``earlier_matches`` is the number of matches.
    """
    comparable = sightings.filter(is_located()).filter(
        "species IS NOT NULL AND data_resource_name IS NOT NULL"
    )
    points = filter_by_date_range(comparable).select(
        *_MATCH_KEY, "record_id", "data_resource_name", "latitude", "longitude"
    )
    # Most match keys occur in only one source, so they can skip the spatial search.
    multi_source_keys = (
        points.groupBy(*_MATCH_KEY)
        .agg(
            expr(
                "min(xxhash64(data_resource_name)) != max(xxhash64(data_resource_name)) AS shared"
            )
        )
        .filter("shared")
    )
    candidates = checkpoint(
        join_lookup(points, multi_source_keys, _MATCH_KEY, "left_semi")
    )
    grid = NeighbourGrid(radius_m, _MATCH_KEY)
    point_exprs = ("record_id AS id", "data_resource_name AS source")
    return (
        _EarlierMatchSearch()
        .run(
            grid.visits(candidates, *point_exprs),
            grid.members(candidates, *point_exprs),
            grid.on,
        )
        .groupBy("record_id")
        .agg(
            F.min("first_id").alias("original_id"),
            min_by("source", "first_id").alias("original_source"),
            F.sum("matches").alias("earlier_matches"),
        )
    )


def run_cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find republished sightings that exact deduplication misses."""
    return find_cross_source_duplicates(read_table(spark, data_dir, "occurrences"))
