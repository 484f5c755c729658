"""Spread of introduced species and their proximity to threatened species."""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr

from wildtally.functions.columns import fill_null
from wildtally.functions.dates import (
    MICROS_PER_DAY,
    filter_by_date_range,
    filter_by_year_range,
)
from wildtally.functions.geo import grid_cell, is_located, explode_neighbour_cells
from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
)
from wildtally.operators.joins import join_lookup, filter_in_list
from wildtally.operators.proximity import (
    SPATIAL_SPLIT,
    NeighbourGrid,
    NeighbourSearch,
    distance_sql,
)
from wildtally.operators.shaping import estimate_task_count
from wildtally.session import CELL_POINTS
from wildtally.sources.tables import Lookups, read_table

# Factor by which the initial search radius is reduced in dense cells.
_RADIUS_SHRINK_FACTOR = 4
# Above this count, even a uniformly filled cell has about six targets within the reduced radius of a point.
_DENSE_CELL_POINTS = 8 * _RADIUS_SHRINK_FACTOR**2
# Precision limit of field coordinates. Tighter clusters are mostly duplicates that no radius can separate.
_MIN_RADIUS_M = 10


def _round_metres_sql(distance_expr: str) -> str:
    return f"floor({distance_expr} + 0.5D)"


class _NearestPrecedingSearch(NeighbourSearch):
    """Find nearest-neighbour candidates within each probe's lookback window, excluding self-matches.

    A node lies within one time bucket, and a lookback window overlaps either the start or the end of that bucket.
    If any of the node's targets is in the window, its earliest or latest target must be too, which gives an upper
    bound on the nearest distance. Nodes that cannot improve on that bound are pruned without being expanded.
    """

    ranges = ("id", "time")
    witnesses = (
        "min_by(target, target.time)",
        "max_by(target, target.time)",
        "min_by(target, target.id)",
    )

    def __init__(self, radius_m: int, lookback_micros: int):
        self._within_m = radius_m
        self._since = f"probe.time - {lookback_micros}L"

    def _candidate(self, target: str, distance_expr: str) -> str:
        is_eligible = f"""{target}.id != probe.id AND {target}.time >= {self._since} AND {target}.time <= probe.time
                       AND {_round_metres_sql(distance_expr)} <= {self._within_m}"""
        candidate = (
            f"struct({_round_metres_sql(distance_expr)} AS metres, {target}.id AS id)"
        )
        return f"if({is_eligible}, {candidate}, NULL)"

    def from_pairs(self, pairs: DataFrame) -> DataFrame:
        pairs_in_window = pairs.filter(
            f"target.time >= {self._since} AND target.time <= probe.time"
        )
        return pairs_in_window.selectExpr(
            "probe.id AS asker",
            f"{self._candidate('target', 'distance_m')} AS candidate",
        )

    def assess(self, probe_nodes: DataFrame) -> DataFrame:
        representatives = (
            f"node.witnesses[{index}]" for index in range(len(self.witnesses))
        )
        candidates = (
            self._candidate(target, distance_sql("probe", target))
            for target in representatives
        )
        split_expr = f"""CASE
            WHEN best IS NOT NULL AND ({_round_metres_sql("nearest_m")}, node.low.id) >= (best.metres, best.id) THEN NULL
            WHEN {_round_metres_sql("farthest_m")} > {_round_metres_sql("nearest_m")} THEN '{SPATIAL_SPLIT}'
            WHEN node.low.time < {self._since} OR node.high.time > probe.time THEN 'time'
            ELSE 'id' END"""
        return (
            probe_nodes.filter(
                f"node.high.time >= {self._since} AND node.low.time <= probe.time"
            )
            .withColumn("candidate", expr(f"least({', '.join(candidates)})"))
            .withColumn("node", col("node").dropFields("witnesses"))
            .withColumn("best", F.min("candidate").over(Window.partitionBy("probe.id")))
            .withColumns(
                {
                    "verdict": expr(
                        "if(candidate = best, struct(probe.id AS asker, candidate), NULL)"
                    ),
                    "split": expr(split_expr),
                    "probe": col("probe").withField(
                        "reach", expr("least(probe.reach, best.metres + 0.5D)")
                    ),
                }
            )
        )


class _SearchLevel(NamedTuple):
    """One level of an expanding-radius search, with the probes that start at this level and its candidate targets."""

    radius_m: int
    grid: NeighbourGrid
    askers: DataFrame
    targets: DataFrame
    busy_cells: DataFrame


def _levels(
    probes: DataFrame, targets: DataFrame, radius_m: int
) -> Iterator[_SearchLevel]:
    """Yield search levels in ascending order of radius, up to ``radius_m``.

    Each probe starts at the largest radius where its cell is not dense.
    """
    spark = probes.sparkSession
    grid = NeighbourGrid(radius_m + 0.5, ["period"])

    def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
        checkpointed = checkpoint_with_stats(df)
        # With a single partition, one task would hold both the partial and final phases of the next aggregation.
        return checkpointed.rows.coalesce(
            max(estimate_task_count(spark, checkpointed.count), 2)
        )

    max_cell_points = min(_DENSE_CELL_POINTS, CELL_POINTS.of(spark))
    dense_cells = checkpoint_with_stats(
        grid.own_cells(targets)
        .groupBy(*grid.on)
        .count()
        .filter(f"count > {max_cell_points}")
    )
    if (
        dense_cells.count
        and (reduced_radius_m := radius_m // _RADIUS_SHRINK_FACTOR) >= _MIN_RADIUS_M
    ):
        indexed_probes = grid.own_cells(probes)
        dense_probes, probes = (
            join_lookup(indexed_probes, dense_cells, ["cell"], how).drop("cell")
            for how in ("left_semi", "left_anti")
        )
        yield from _levels(
            checkpoint_and_coalesce(dense_probes),
            checkpoint_and_coalesce(grid.around(targets, dense_cells)),
            reduced_radius_m,
        )
    yield _SearchLevel(radius_m, grid, probes, targets, dense_cells.rows)


def _build_rank_encoding(
    radius_m: int, least_id: int, greatest_id: int
) -> tuple[str, list[str]]:
    """Return SQL to encode a candidate's distance and id as one numeric sort key, ``rank``, and SQL to decode it.

    Spark uses hash aggregation for the minimum of a number, whereas the minimum of a struct requires sorting all
    of a task's candidates. Wide decimals are slow, so they are used only when the id range would overflow a bigint.
    """
    id_span = greatest_id - least_id + 1
    type_suffix = "L" if (radius_m + 1) * id_span < 2**63 else "BD"
    span_sql = f"{id_span}{type_suffix}"
    min_id_sql = f"({least_id}{type_suffix})"
    decode_exprs = [
        f"bigint(rank % {span_sql} + {min_id_sql}) AS nearest_id",
        f"rank DIV {span_sql} AS distance_m",
    ]
    return (
        f"int(candidate.metres) * {span_sql} + (candidate.id - {min_id_sql}) AS rank",
        decode_exprs,
    )


def _search_expanding_radius(
    threatened_points: DataFrame,
    introduced_points: MeasuredFrame,
    radius_m: int,
    lookback_micros: int,
) -> DataFrame:
    """Return ``record_id``, ``nearest_id`` and ``distance_m`` for each sighting that has a neighbour.

    A match within a small radius is nearer than any target outside it, so only unmatched probes advance to the
    next level. This keeps the number of candidate pairs per probe low, even in dense areas.
    """
    time_bucket = f"(time - pmod(time, {lookback_micros}L)) DIV {lookback_micros}L"
    rank_expr, decode_exprs = _build_rank_encoding(
        radius_m, **introduced_points.figures
    )

    def rank_candidates(level: _SearchLevel, probes: DataFrame) -> DataFrame:
        bucketed_probes = probes.selectExpr(
            "*", f"explode(array({time_bucket} - 1, {time_bucket})) AS period"
        )
        visits = level.grid.visits(bucketed_probes, "record_id AS id", "time")
        members = level.grid.members(level.targets, "record_id AS id", "time")
        candidates = _NearestPrecedingSearch(level.radius_m, lookback_micros).run(
            visits, members, level.grid.on, level.busy_cells
        )
        return candidates.selectExpr("asker AS record_id", rank_expr)

    def select_nearest(ranked_candidates: DataFrame) -> DataFrame:
        return (
            ranked_candidates.groupBy("record_id")
            .agg(F.min("rank").alias("rank"))
            .filter("rank IS NOT NULL")
        )

    targets = introduced_points.rows.drop("species").selectExpr(
        "*", f"{time_bucket} AS period"
    )
    levels = list(_levels(threatened_points.drop("species"), targets, radius_m))
    probes, results = levels[0].askers, []
    for level, next_level in pairwise(levels):
        matched = checkpoint_with_stats(select_nearest(rank_candidates(level, probes)))
        results.append(matched.rows)
        probes = next_level.askers.unionByName(
            checkpoint(join_lookup(probes, matched, ["record_id"], "left_anti"))
        )
    # Deduplicate across levels, since sightings that share an id may match at more than one.
    return select_nearest(
        reduce(DataFrame.unionByName, results, rank_candidates(levels[-1], probes))
    ).selectExpr("record_id", *decode_exprs)


def find_nearest_introduced_sighting(
    sightings: DataFrame,
    threatened: DataFrame,
    introduced: DataFrame,
    radius_m: int = 1000,
    lookback_days: int = 365,
) -> DataFrame:
    """For each threatened-species sighting, find the nearest introduced-species sighting in the lookback window.

    Distances are rounded to whole metres and ties are broken by smallest record id. The neighbour columns are
    null when there is no match.
    """
    lookback_micros = lookback_days * MICROS_PER_DAY

    def select_points(species_list: DataFrame) -> DataFrame:
        dated_sightings = filter_by_date_range(
            filter_in_list(sightings.filter(is_located()), "species", species_list)
        )
        return dated_sightings.selectExpr(
            "record_id",
            "species",
            "latitude",
            "longitude",
            "unix_micros(seen_at) AS time",
        )

    threatened_points = checkpoint(select_points(threatened))
    introduced_points = checkpoint_with_stats(
        select_points(introduced),
        least_id=fill_null(F.min("record_id"), 0),
        greatest_id=fill_null(F.max("record_id"), 0),
    )
    nearest = _search_expanding_radius(
        threatened_points, introduced_points, radius_m, lookback_micros
    )
    species_lookup = introduced_points.rows.groupBy(
        col("record_id").alias("nearest_id")
    ).agg(F.min("species").alias("nearest_species"))
    nearest_with_species = join_lookup(
        checkpoint(nearest), species_lookup, ["nearest_id"]
    )
    output_cols = [
        "record_id",
        "species",
        "nearest_id",
        "nearest_species",
        "distance_m",
    ]
    return threatened_points.join(nearest_with_species, "record_id", "left").select(
        *output_cols
    )


def compute_introduced_species_spread(
    sightings: DataFrame, introduced: DataFrame
) -> DataFrame:
    """Count occupied, newly occupied and jump-dispersal grid cells per species and year.

    A new cell counts as a jump if the species was not recorded in any adjacent cell in an earlier year.
    """
    join_keys = ["species", "cell_x", "cell_y"]
    occupied_cells = checkpoint(
        filter_by_year_range(
            filter_in_list(sightings.filter(is_located()), "species", introduced)
        )
        .groupBy("species", *grid_cell())
        .agg(
            collect_set("survey_year").alias("years"),
            F.min("survey_year").alias("reached"),
        )
    )
    neighbourhood_first_years = (
        occupied_cells.select(
            "species",
            "reached",
            explode_neighbour_cells(list(product((-1, 0, 1), repeat=2))),
        )
        .groupBy(
            "species", col("near_x").alias("cell_x"), col("near_y").alias("cell_y")
        )
        .agg(F.min("reached").alias("reached_nearby"))
    )
    return (
        occupied_cells.join(neighbourhood_first_years, join_keys)
        .withColumn("survey_year", explode("years"))
        .groupBy("species", "survey_year")
        .agg(
            count("*").alias("cells_occupied"),
            expr("count_if(survey_year = reached) AS new_cells"),
            expr("count_if(survey_year = reached_nearby) AS jump_cells"),
        )
        .withColumn(
            "cells_so_far",
            F.sum("new_cells").over(
                Window.partitionBy("species").orderBy("survey_year")
            ),
        )
    )


def run_nearest_introduced_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest introduced species recorded in the year before each threatened-species sighting."""
    lookups = Lookups(spark, data_dir)
    sightings = read_table(spark, data_dir, "occurrences")
    return find_nearest_introduced_sighting(
        sightings, lookups.threatened(), lookups.listed("introduced_species")
    )


def run_introduced_species_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the yearly spread of each introduced species over a grid."""
    introduced = Lookups(spark, data_dir).listed("introduced_species")
    return compute_introduced_species_spread(
        read_table(spark, data_dir, "occurrences"), introduced
    )
