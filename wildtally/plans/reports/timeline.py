"""Long-term timeline of native species, and a funnel of the rows removed by each filter."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, when

from wildtally.functions.aggregates import date_span, total
from wildtally.functions.dates import with_event_time
from wildtally.functions.labels import is_declared_introduced
from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint_with_stats,
    row_size_sql,
)
from wildtally.operators.joins import flag_in_list, join_with_size_bound
from wildtally.rules import FIRST_YEAR
from wildtally.sources.tables import Lookups, read_table

TIMELINE_NAME_COLUMNS = (
    "scientific_name",
    "vernacular_name",
    "taxon_class",
    "taxon_order",
    "taxon_family",
)
TIMELINE_ORDER = ("taxon_class", "taxon_order", "scientific_name", "event_date")
MIN_RECORDS = 2


def flag_introduced(sightings: DataFrame, introduced_genera: DataFrame) -> DataFrame:
    """Add an ``introduced`` flag from ``establishment_means`` if the column exists, otherwise from a genus lookup."""
    if "establishment_means" in sightings.columns:
        return sightings.withColumn("introduced", is_declared_introduced())
    return flag_in_list(sightings, "genus", introduced_genera, "introduced")


def _build_filters(first_year: int) -> dict[str, Column]:
    return {
        "species_rank": expr("taxon_rank = 'species'"),
        "native": expr("NOT introduced"),
        f"since_{first_year}": expr(
            f"event_year >= {first_year} AND NOT isnan(event_year)"
        ),
        "dated_named": expr("seen_at IS NOT NULL AND scientific_name IS NOT NULL"),
    }


def filter_timeline_sightings(
    flagged: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Filter to dated, named, species-rank sightings since ``first_year`` that are not flagged ``introduced``."""
    return with_event_time(flagged).filter(
        reduce(and_, _build_filters(first_year).values())
    )


def species_timeline(
    sightings: DataFrame,
    introduced_genera: DataFrame,
    first_year: int = FIRST_YEAR,
    min_records: int = MIN_RECORDS,
    within: Sequence[str] = (),
) -> MeasuredFrame:
    """Return one row per qualifying sighting, for raw names with at least ``min_records`` per ``within`` group.

    The timeline has nearly as many rows as the input, so it is not checkpointed. A single aggregation by name
    provides the eligible names and the timeline's size, ``first_date``, ``last_date`` and filter ``funnel``.
    """
    flagged = flag_introduced(sightings, introduced_genera)
    keys = [*within, "scientific_name"]
    counts = checkpoint_with_stats(
        _count_by_filter_stage(flagged, keys, first_year, min_records),
        dots=total("dots"),
        dot_bytes=total("dot_bytes", where="dots > 0"),
        first_date=expr("string(min(if(dots > 0, first_date, NULL)))"),
        last_date=expr("string(max(if(dots > 0, last_date, NULL)))"),
        funnel=_aggregate_funnel_stages(first_year),
    )
    eligible_names = counts.rows.filter("dots > 0").select(*keys)
    points = join_with_size_bound(
        filter_timeline_sightings(flagged, first_year),
        eligible_names,
        counts.size_bytes,
        keys,
        "left_semi",
    )
    timeline = points.selectExpr(
        *within, *TIMELINE_NAME_COLUMNS, "string(seen_on) AS event_date"
    )
    return MeasuredFrame(
        timeline,
        counts.figures["dots"],
        counts.figures["dot_bytes"],
        counts.figures,
        is_saved=False,
    )


def timeline_filter_funnel(
    sightings: DataFrame,
    introduced_genera: DataFrame,
    first_year: int = FIRST_YEAR,
    min_records: int = MIN_RECORDS,
) -> DataFrame:
    """Count the remaining rows, remaining names and removed rows at each filter stage, in a single scan."""
    counts = _count_by_filter_stage(
        flag_introduced(sightings, introduced_genera),
        ["scientific_name"],
        first_year,
        min_records,
    )
    return counts.select(inline(_aggregate_funnel_stages(first_year)))


def _count_by_filter_stage(
    flagged: DataFrame, keys: list[str], first_year: int, min_records: int
) -> DataFrame:
    """Count the rows remaining at each filter stage (``left_<n>``), grouped by ``keys``.

    Also computes the count (``dots``), size in bytes and date range of each group's timeline rows.
    """
    stage_filters = list(
        accumulate(_build_filters(first_year).values(), and_, initial=lit(True))
    )
    timeline_date = when(stage_filters[-1], col("seen_on"))
    row_bytes = when(
        stage_filters[-1],
        expr(row_size_sql(flagged.select(*TIMELINE_NAME_COLUMNS, "event_date"))),
    )
    return (
        with_event_time(flagged)
        .groupBy(*keys)
        .agg(
            *(
                count(when(condition, 1)).alias(f"left_{i}")
                for i, condition in enumerate(stage_filters, 1)
            ),
            F.sum(row_bytes).alias("dot_bytes"),
            *date_span(timeline_date, timeline_date),
        )
        .withColumn(
            "dots",
            expr(
                f"if(left_{len(stage_filters)} >= {min_records}, left_{len(stage_filters)}, 0)"
            ),
        )
    )


def _aggregate_funnel_stages(first_year: int) -> Column:
    """Build an expression that aggregates the per-name counts into an array with one struct per funnel stage."""
    stages = ["loaded", *_build_filters(first_year), "repeated_species"]
    count_columns = ["left_1", *(f"left_{i}" for i in range(1, len(stages))), "dots"]
    stage_structs = (
        f"""struct({i} AS stage_no,
                   '{stage}' AS stage,
                   coalesce(sum({count_columns[i]}), 0) AS rows_left,
                   coalesce(sum({count_columns[i - 1]} - {count_columns[i]}), 0) AS rows_removed,
                   count(if({count_columns[i]} > 0, scientific_name, NULL)) AS names_left)"""
        for i, stage in enumerate(stages, 1)
    )
    return expr(f"array({', '.join(stage_structs)})")


def run_timeline_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many sightings each timeline filter retains and removes."""
    genera = Lookups(spark, data_dir).listed("introduced_genera")
    return timeline_filter_funnel(read_table(spark, data_dir, "occurrences"), genera)
