"""Score sightings for likely misidentification to prioritise the expert review queue.

Misidentified sightings follow the overall distribution of records, while correct ones follow the distribution
of the named species. The prior odds of an error come from the rate at which the observers' sightings are later
renamed. They are multiplied by a likelihood ratio (overall frequency over species frequency) for each of place,
season and habitat. Species and observer statistics are leave-one-out: they exclude the sighting being scored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, when

from wildtally.functions.aggregates import total
from wildtally.functions.dates import with_event_time
from wildtally.functions.geo import is_located
from wildtally.functions.text import observer_names, words
from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
    measure_afresh,
)
from wildtally.operators.joins import join_lookup, join_with_size_bound
from wildtally.operators.merges import get_latest_per_key
from wildtally.plans.upkeep.revisions import IS_DELETE, PRECEDENCE_COLUMNS
from wildtally.session import run_concurrently
from wildtally.sources.tables import read_tables

CONTEXT_FEATURES = ("place", "season", "habitat")
# Pseudo-counts, in sightings, for smoothing species frequencies and observer error rates towards the overall ones.
PRIOR_SPECIES_SIGHTINGS = 20
PRIOR_OBSERVER_SIGHTINGS = 200


def score_doubtful_identifications(
    sightings: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return each sighting's ``doubt_score`` from 0 to 1, its per-feature contributions and the ``main_reason``.

    Each ``*_surprise`` is an additive term in the natural log odds; it is 0 when data is missing.
    ``already_renamed`` flags sightings whose species was changed by a later revision.
    """
    records = measure_afresh(
        _extract_features(sightings, revisions), renamed=count_if("already_renamed")
    )
    base_rate = (records.figures["renamed"] + 1) / (records.count + 100)
    surprise_scores, observer_stats = run_concurrently(
        sightings.sparkSession,
        [
            lambda: _compute_surprise_scores(records.rows),
            lambda: _compute_observer_error_stats(records.rows),
        ],
    )

    enriched = join_lookup(records.rows, observer_stats, ["recorded_by"], "left")
    for feature in CONTEXT_FEATURES:
        feature_scores = (
            surprise_scores.rows.filter(f"kind = '{feature}'")
            .drop("kind")
            .toDF("taxon", feature, f"by_{feature}")
        )
        enriched = join_with_size_bound(
            enriched,
            feature_scores,
            surprise_scores.size_bytes,
            ["taxon", feature],
            "left",
        )
    observer_rate_sql = f"""(mistaken - observers * int(already_renamed) + {PRIOR_OBSERVER_SIGHTINGS * base_rate}D)
                        / (observed - observers + {PRIOR_OBSERVER_SIGHTINGS})"""
    surprise_exprs = {
        f"{feature}_surprise": f"by_{feature}" for feature in CONTEXT_FEATURES
    }
    surprise_exprs["observer_surprise"] = f"ln({observer_rate_sql} / {base_rate}D)"
    reason_exprs = (
        f"struct({name} AS weight, '{name.removesuffix('_surprise')}' AS reason)"
        for name in surprise_exprs
    )
    return (
        enriched.withColumns(
            {
                name: F.expr(f"coalesce({expr}, 0)")
                for name, expr in surprise_exprs.items()
            }
        )
        .withColumn("strongest", F.expr(f"greatest({', '.join(reason_exprs)})"))
        .selectExpr(
            "record_id",
            "taxon",
            f"1 / (1 + {(1 - base_rate) / base_rate}D * exp(-({' + '.join(surprise_exprs)}))) AS doubt_score",
            "if(strongest.weight > 0, strongest.reason, NULL) AS main_reason",
            *surprise_exprs,
            "already_renamed",
        )
    )


def _extract_features(sightings: DataFrame, revisions: DataFrame) -> DataFrame:
    species_revisions = revisions.select(
        "record_id", "change_type", "species", *PRECEDENCE_COLUMNS
    )
    latest_revisions = get_latest_per_key(
        species_revisions, "record_id", PRECEDENCE_COLUMNS
    )
    verdicts = latest_revisions.filter(f"NOT {IS_DELETE}").selectExpr(
        "record_id", "struct(species) AS verdict"
    )
    return with_event_time(sightings.join(verdicts, "record_id", "left")).select(
        "record_id",
        coalesce("species", "scientific_name").alias("taxon"),
        when(is_located(), F.expr("floor(longitude) || ' ' || floor(latitude)")).alias(
            "place"
        ),
        F.expr("string(month(seen_on)) AS season"),
        "habitat",
        "recorded_by",
        F.expr(
            "verdict IS NOT NULL AND NOT verdict.species <=> species AS already_renamed"
        ),
    )


def _compute_surprise_scores(records: DataFrame) -> MeasuredFrame:
    """Compute the log ratio of overall to within-taxon frequency per ``taxon``, feature (``kind``) and ``value``.

    A place or a month is a single token. A habitat note is tokenised into words and gets their mean score.
    """
    unpivoted = records.unpivot(
        "taxon", list(CONTEXT_FEATURES), "kind", "value"
    ).dropna()
    token_array = when(col("kind") == "habitat", words("value")).otherwise(
        array("value")
    )
    tokens = checkpoint(unpivoted.groupBy("taxon", "kind", "value").count()).withColumn(
        "clue", explode(token_array)
    )
    token_counts = checkpoint_with_stats(
        tokens.groupBy("taxon", "kind", "clue").agg(F.sum("count").alias("count")),
        **{
            feature: total("count", where=f"kind = '{feature}'")
            for feature in CONTEXT_FEATURES
        },
    )
    feature_total_cases = " ".join(
        f"WHEN '{feature}' THEN {token_counts.figures[feature]}L"
        for feature in CONTEXT_FEATURES
    )
    marginal_exprs = {
        "clue": f"sum(count) / CASE kind {feature_total_cases} END AS overall",
        "taxon": "sum(count) AS of_taxon",
    }
    frequencies = token_counts.rows
    for key, marginal_sql in marginal_exprs.items():
        totals = token_counts.rows.groupBy("kind", key).agg(F.expr(marginal_sql))
        frequencies = join_with_size_bound(
            frequencies, totals, token_counts.size_bytes, ["kind", key]
        )
    taxon_frequency_sql = f"(count - 1 + {PRIOR_SPECIES_SIGHTINGS} * overall) / (of_taxon - 1 + {PRIOR_SPECIES_SIGHTINGS})"
    token_scores = frequencies.selectExpr(
        "taxon",
        "kind",
        "clue",
        f"cast(ln(overall / ({taxon_frequency_sql})) AS decimal(8, 5)) AS surprise",
    )
    scored = join_lookup(tokens, token_scores, ["taxon", "kind", "clue"])
    return checkpoint_with_stats(
        scored.groupBy("taxon", "kind", "value").agg(
            F.expr("double(avg(surprise)) AS surprise")
        )
    )


def _compute_observer_error_stats(records: DataFrame) -> MeasuredFrame:
    """Count the ``observers`` in each ``recorded_by`` and sum their overall ``observed`` and ``mistaken`` counts."""
    team_counts = records.groupBy("recorded_by").agg(
        count("*").alias("observed"), count_if("already_renamed").alias("mistaken")
    )
    members = checkpoint(
        team_counts.withColumn("observer", explode(observer_names("recorded_by")))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("observed", "mistaken")]
    observer_totals = members.groupBy("observer").agg(*sum_exprs)
    grouped_by_team = join_lookup(
        members.select("recorded_by", "observer"), observer_totals, ["observer"]
    ).groupBy("recorded_by")
    return checkpoint_with_stats(
        grouped_by_team.agg(count("*").alias("observers"), *sum_exprs)
    )


def run_doubtful_identification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sighting for likely misidentification from its place, season, habitat and observer."""
    return score_doubtful_identifications(
        *read_tables(spark, data_dir, "occurrences", "occurrence_revisions")
    )
