"""Survey map outputs for recent sightings: point extract, preview and tile aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from wildtally.files import output_folder
from wildtally.functions.aggregates import date_span, most_frequent
from wildtally.functions.columns import ascending
from wildtally.functions.dates import filter_by_date_range, recent_cutoff, today
from wildtally.functions.geo import has_position, map_tile
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.operators.shaping import add_missing_columns
from wildtally.rules import RECENT_MONTHS, RELEASE_DATE
from wildtally.sinks.tables import store
from wildtally.sources.tables import read_table

MAP_COLUMNS = (
    "scientific_name",
    "vernacular_name",
    "taxon_class",
    "taxon_order",
    "taxon_family",
    "event_date",
    "event_year",
    "event_month",
    "event_day",
    "data_resource_name",
    "recorded_by",
    "sampling_protocol",
    "latitude",
    "longitude",
    "data_generalizations",
    "locality",
    "verbatim_locality",
)
MAP_ORDER = ("event_date", "scientific_name", "latitude", "longitude")
TILE_ZOOMS = (5, 8, 11, 14)

_CLEANING_EXPRS = {
    "event_date": "string(seen_on)",
    **{
        part: f"nanvl({part}, NULL)"
        for part in ("event_year", "event_month", "event_day")
    },
}


def select_map_rows(
    sightings: DataFrame, cutoff: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and map columns for sightings with coordinates on or after ``cutoff``, retaining duplicates."""
    recent = filter_by_date_range(
        add_missing_columns(sightings, MAP_COLUMNS, text="").filter(has_position()),
        first=cutoff,
    )
    return recent.selectExpr(
        *keep, *(f"{_CLEANING_EXPRS.get(name, name)} AS {name}" for name in MAP_COLUMNS)
    )


def survey_map(
    sightings: DataFrame,
    as_of: date | None = None,
    months: int = RECENT_MONTHS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return recent map rows, deduplicated per ``within`` group.

    The lookback window starts ``months`` before ``as_of`` (default: today). Future dates are not filtered out.
    """
    return select_map_rows(
        sightings, recent_cutoff(as_of or today(), months), keep=within
    ).distinct()


def preview_survey_map(extract: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows of a map extract in output order, each with the extract's row count and date range."""
    first_date, last_date = date_span("event_date", "event_date")
    points = checkpoint_with_stats(
        extract.select(*MAP_ORDER), first_date=first_date, last_date=last_date
    )
    sort_key = "struct(event_date, scientific_name IS NULL AS unnamed, scientific_name, latitude, longitude)"
    return (
        points.rows.orderBy(*ascending(MAP_ORDER))
        .limit(num_rows)
        .selectExpr(
            f"posexplode(sort_array(collect_list({sort_key}))) AS (position, point)"
        )
        .select(
            expr("position + 1 AS row_no"),
            *(f"point.{name}" for name in MAP_ORDER),
            lit(points.count).cast("long").alias("total_rows"),
            *(
                lit(points.figures[name]).cast("string").alias(name)
                for name in ("first_date", "last_date")
            ),
        )
    )


def survey_map_tiles(
    sightings: DataFrame, as_of: date, zooms: Sequence[int] = TILE_ZOOMS
) -> DataFrame:
    """Aggregate recent sightings per non-empty tile: sighting and species counts, top species and latest date.

    Sightings are counted once at the maximum zoom, then rolled up to the lower zoom levels.
    """
    max_zoom = max(zooms)
    in_bounds = sightings.filter(
        "latitude >= -85 AND latitude <= 85 AND longitude >= -180 AND longitude < 180"
    )
    max_zoom_counts = (
        filter_by_date_range(in_bounds, first=recent_cutoff(as_of))
        .groupBy(*map_tile(max_zoom), "species")
        .agg(count("*").alias("sightings"), F.max("seen_on").alias("last_date"))
    )
    rollup_aggs = [
        F.sum("sightings").alias("sightings"),
        F.max("last_date").alias("last_date"),
    ]
    return (
        max_zoom_counts.withColumn("zoom", explode(lit(list(zooms))))
        .withColumns(
            {
                axis: expr(f"shiftright({axis}, {max_zoom} - zoom)")
                for axis in ("tile_x", "tile_y")
            }
        )
        .groupBy("zoom", "tile_x", "tile_y", "species")
        .agg(*rollup_aggs)
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            *rollup_aggs,
            count("species").alias("species_count"),
            most_frequent("species", "sightings").alias("top_species"),
        )
        .select(
            "zoom",
            "tile_x",
            "tile_y",
            "sightings",
            "species_count",
            "top_species",
            "last_date",
        )
    )


def run_survey_map_preview(
    spark: SparkSession, data_dir: str, as_of: date = RELEASE_DATE
) -> DataFrame:
    """Show the first five rows of the map extract, with its row count and date range."""
    return preview_survey_map(
        survey_map(read_table(spark, data_dir, "occurrences"), as_of)
    )


def run_survey_map_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Write the map tiles for the past six months to a table partitioned by zoom."""
    tiles = survey_map_tiles(read_table(spark, data_dir, "occurrences"), as_of)
    return store(
        tiles,
        f"{output_folder(spark, output_dir)}/survey_map_tiles",
        partition_by=["zoom"],
    )
