"""Per-locality features shared by the models: species, position, survey days and habitat."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, expr, size, split, when

from wildtally.functions.aggregates import most_frequent
from wildtally.functions.geo import grid_cell, is_located
from wildtally.functions.text import words
from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
    measure_afresh,
)
from wildtally.operators.joins import join_lookup


@dataclass(frozen=True)
class SiteSummary:
    """Sightings aggregated by locality.

    ``lists`` has one row per ``locality`` and ``species``. ``profiles`` has one row per locality, with
    ``survey_days``, ``species_count`` and the most frequent grid cell as ``cell_x``, ``cell_y`` (outlier coordinates
    would skew a mean). ``habitats`` has every ``word`` in a locality's notes, with its term frequency as ``share``.
    """

    lists: DataFrame
    profiles: MeasuredFrame
    habitats: DataFrame


def summarise_sites(sightings: DataFrame) -> SiteSummary:
    """Summarise sightings by locality in a single scan. The input must have a ``seen_on`` column."""
    feature_exprs = {
        "species": col("species"),
        "day": expr("string(unix_date(seen_on))"),
        "cell": when(is_located(), concat_ws(" ", *grid_cell())),
        "note": col("habitat"),
    }
    value_counts = measure_afresh(
        sightings.filter("locality IS NOT NULL")
        .withColumns(feature_exprs)
        .unpivot("locality", list(feature_exprs), "kind", "value")
        .filter("value IS NOT NULL")
        .groupBy("locality", "kind", "value")
        .count()
    ).rows
    profiles = checkpoint_with_stats(
        value_counts.groupBy("locality")
        .agg(
            expr("count_if(kind = 'day') AS survey_days"),
            expr("count_if(kind = 'species') AS species_count"),
            split(most_frequent("if(kind = 'cell', value, NULL)", "count"), " ").alias(
                "cell"
            ),
            F.sum(
                when(col("kind") == "note", col("count") * size(words("value")))
            ).alias("word_count"),
        )
        .selectExpr(
            "* EXCEPT (cell)", "int(cell[0]) AS cell_x", "int(cell[1]) AS cell_y"
        )
    )
    note_words = value_counts.filter("kind = 'note'").withColumn(
        "word", explode(words("value"))
    )
    word_counts = note_words.groupBy("locality", "word").agg(
        F.sum("count").alias("uses")
    )
    share_sql = "uses / word_count AS share"
    habitats = join_lookup(word_counts, profiles, ["locality"]).selectExpr(
        "locality", "word", share_sql
    )
    species_lists = value_counts.filter("kind = 'species'").selectExpr(
        "locality", "value AS species"
    )
    return SiteSummary(species_lists, profiles, checkpoint(habitats))
