"""Use expert reviews to predict errors in unreviewed identifications and to measure inter-reviewer agreement."""

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from wildtally.files import output_folder
from wildtally.functions.aggregates import total
from wildtally.functions.dates import with_event_time
from wildtally.functions.geo import is_located
from wildtally.functions.text import observer_names, words
from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
    measure_afresh,
    row_size_sql,
)
from wildtally.operators.joins import (
    join_lookup,
    join_with_size_bound,
    bloom_filtered_join,
)
from wildtally.operators.logistic import fit_logistic_regressions, predict_probability
from wildtally.operators.merges import get_latest_per_key
from wildtally.sinks.tables import store
from wildtally.sources.tables import read_table, read_tables

NUM_FOLDS = 5
CONTEXT_FEATURES = ("taxon", "region", "locality", "season", "habitat", "recorded_by")
# Pseudo-count, in reviews, for smoothing each feature value's error rate towards the base rate.
PRIOR_CHECKS = 20
IS_DECISIVE = "verdict IN ('confirmed', 'renamed')"
_FOLD_PAIRS = [set(pair) for pair in combinations(range(NUM_FOLDS), 2)]


def score_review_queue(
    sightings: DataFrame, reviews: DataFrame, model_dir: str
) -> DataFrame:
    """Return each sighting's ``error_probability``, ``main_reason`` and whether its latest decisive review ``renamed`` it.

    Each feature is target-encoded by its misidentification rate, and a logistic regression is fitted on the
    encodings. Sightings are hashed into folds, and all encodings and weights are out-of-fold to prevent leakage.
    """
    decisive_reviews = reviews.filter(IS_DECISIVE).select(
        "record_id", "reviewed_at", "review_id", "verdict"
    )
    verdicts = get_latest_per_key(
        decisive_reviews, "record_id", ["reviewed_at", "review_id"]
    )
    verdicts = checkpoint_with_stats(
        verdicts.selectExpr("record_id", "verdict = 'renamed' AS renamed")
    )
    records = measure_afresh(
        bloom_filtered_join(
            _extract_features(sightings), verdicts, ["record_id"], "left"
        ),
        usual_rate=expr("(count_if(renamed) + 1) / (count(renamed) + 2)"),
    )
    encodings = _compute_target_encodings(records)

    labelled = _add_target_encodings(
        records.rows.filter("renamed IS NOT NULL"),
        encodings,
        "training",
        _out_of_fold_encodings_sql(),
    )
    labelled = measure_afresh(labelled.drop("record_id", *CONTEXT_FEATURES)).rows
    examples = labelled.withColumn(
        "held_out", expr(f"explode(sequence(0, {NUM_FOLDS - 1}))")
    ).filter("fold != held_out")
    training_terms = [
        f"coalesce(by_{feature}[held_out], 0)" for feature in CONTEXT_FEATURES
    ]
    models = store(
        fit_logistic_regressions(examples, ["held_out"], training_terms, "renamed"),
        model_dir,
    )

    scoring_terms = [f"coalesce(by_{feature}, 0)" for feature in CONTEXT_FEATURES]
    contribution_exprs = (
        f"struct(weights[{i + 1}] * {scoring_terms[i]} AS push, '{feature}' AS kind)"
        for i, feature in enumerate(CONTEXT_FEATURES)
    )
    encoded = _add_target_encodings(records.rows, encodings, "scoring", "scoring[fold]")
    scored = join_lookup(
        encoded.withColumn("held_out", col("fold")), models, ["held_out"], "left"
    )
    return scored.withColumn(
        "strongest", expr(f"greatest({', '.join(contribution_exprs)})")
    ).select(
        "record_id",
        "taxon",
        F.round(
            coalesce(
                predict_probability(scoring_terms), lit(records.figures["usual_rate"])
            ),
            8,
        ).alias("error_probability"),
        expr("if(strongest.push > 0, strongest.kind, NULL) AS main_reason"),
        "renamed",
    )


def _extract_features(sightings: DataFrame) -> DataFrame:
    return with_event_time(sightings).select(
        "record_id",
        expr(f"int(pmod(xxhash64(record_id), {NUM_FOLDS})) AS fold"),
        coalesce("species", "scientific_name").alias("taxon"),
        when(is_located(), expr("floor(longitude) || ' ' || floor(latitude)")).alias(
            "region"
        ),
        "locality",
        expr("taxon_class || ' ' || month(seen_on) AS season"),
        "habitat",
        "recorded_by",
    )


def _compute_target_encodings(records: MeasuredFrame) -> MeasuredFrame:
    """Compute the log odds ratio of misidentification against the base rate per feature (``kind``) and ``value``.

    ``scoring`` holds one encoding per excluded fold. ``training``, set only for reviewed values, holds one per
    excluded pair in ``_FOLD_PAIRS``. The result's ``figures`` give the size in bytes of each, per feature.
    A habitat note gets the mean encoding of its words, and a team the mean encoding of its observers.
    """
    base_rate = records.figures["usual_rate"]
    conditions = {"checks": "renamed IS NOT NULL", "errors": "renamed"}
    fold_conditions = {
        f"{name}_{i}": f"fold = {i} AND {conditions[name]}"
        for name in conditions
        for i in range(NUM_FOLDS)
    }
    value_counts = (
        records.rows.unpivot(
            ["fold", "renamed"], list(CONTEXT_FEATURES), "kind", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("kind", "value")
        .agg(
            expr("count(renamed) > 0 AS checked"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in fold_conditions.items()
            ),
        )
    )
    feature = col("kind")
    token_array = when(feature == "habitat", words("value")).when(
        feature == "recorded_by", observer_names("value")
    )
    tokens = checkpoint(
        value_counts.withColumn("clue", explode(token_array.otherwise(array("value"))))
    )
    token_counts = tokens.groupBy("kind", "clue").agg(
        *(F.sum(name).alias(name) for name in fold_conditions)
    )

    def encoding_sql(excluded_folds: set[int]) -> str:
        reviews_sql, errors_sql = (
            " + ".join(
                f"{name}_{i}" for i in range(NUM_FOLDS) if i not in excluded_folds
            )
            for name in conditions
        )
        odds_sql = f"({errors_sql} + {PRIOR_CHECKS * base_rate}D) / ({reviews_sql} - ({errors_sql}) + {PRIOR_CHECKS * (1 - base_rate)}D)"
        return (
            f"round(avg(ln({odds_sql})) - {math.log(base_rate / (1 - base_rate))}D, 6)"
        )

    encodings = (
        join_lookup(tokens.drop(*fold_conditions), token_counts, ["kind", "clue"])
        .groupBy("kind", "value", "checked")
        .agg(
            expr(
                f"array({', '.join(encoding_sql({fold}) for fold in range(NUM_FOLDS))}) AS scoring"
            ),
            expr(
                f"if(checked, array({', '.join(map(encoding_sql, _FOLD_PAIRS))}), NULL) AS training"
            ),
        )
    )
    size_exprs = {
        f"{encoding_col}_{feature}": total(
            row_size_sql(encodings.select("value", encoding_col)),
            f"kind = '{feature}' AND {encoding_col} IS NOT NULL",
        )
        for encoding_col in ("scoring", "training")
        for feature in CONTEXT_FEATURES
    }
    return checkpoint_with_stats(encodings, **size_exprs)


def _out_of_fold_encodings_sql() -> str:
    """Build SQL that selects, for each other fold, the ``training`` encoding excluding that fold and the row's own."""

    def held_out_encoding_sql(held_out: int) -> str:
        pair_indices = {
            fold: _FOLD_PAIRS.index({fold, held_out})
            for fold in range(NUM_FOLDS)
            if fold != held_out
        }
        return f"CASE fold {' '.join(f'WHEN {fold} THEN training[{pair_idx}]' for fold, pair_idx in pair_indices.items())} END"

    return f"array({', '.join(map(held_out_encoding_sql, range(NUM_FOLDS)))})"


def _add_target_encodings(
    records: DataFrame, encodings: MeasuredFrame, encoding_col: str, select_sql: str
) -> DataFrame:
    """Add a ``by_<feature>`` column for each feature by evaluating ``select_sql`` against its ``encoding_col``.

    Only features with too many values to broadcast need a shuffle. They are joined first, while the rows are narrow.
    """
    size_bytes = {
        feature: encodings.figures[f"{encoding_col}_{feature}"]
        for feature in CONTEXT_FEATURES
    }
    encoded = records
    for feature in sorted(size_bytes, key=size_bytes.get, reverse=True):
        feature_encodings = encodings.rows.filter(
            f"kind = '{feature}' AND {encoding_col} IS NOT NULL"
        ).selectExpr(f"value AS {feature}", encoding_col)
        encoded = join_with_size_bound(
            encoded,
            feature_encodings,
            size_bytes[feature],
            [feature],
            "left",
            counted=records,
        )
        encoded = encoded.withColumn(f"by_{feature}", expr(select_sql)).drop(
            encoding_col
        )
    return encoded


def compute_reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """Return each named reviewer's review counts by verdict and agreement rate with others on the same sightings.

    Agreement uses each reviewer's latest decisive verdict on a sighting. Verdicts are compared with per-sighting
    totals, which avoids a pairwise self-join on heavily reviewed sightings.
    """
    distinct_reviews = checkpoint(
        reviews.filter("reviewer IS NOT NULL").drop("new_name").distinct()
    )
    latest_verdict_expr = expr(
        "max(struct(reviewed_at, review_id, verdict = 'renamed' AS renamed)).renamed AS renamed"
    )
    latest_verdicts = checkpoint(
        distinct_reviews.filter(IS_DECISIVE)
        .groupBy("record_id", "reviewer")
        .agg(latest_verdict_expr)
    )
    sighting_totals = latest_verdicts.groupBy("record_id").agg(
        count("*").alias("panel"), count_if("renamed").alias("renamers")
    )
    agreement_counts = (
        join_lookup(latest_verdicts, sighting_totals.filter("panel > 1"), ["record_id"])
        .groupBy("reviewer")
        .agg(
            total("panel - 1").alias("others"),
            total("if(renamed, renamers, panel - renamers) - 1").alias("alike"),
        )
    )
    verdict_count_exprs = (
        count_if(col("verdict") == verdict).alias(verdict)
        for verdict in ("confirmed", "renamed", "unsure")
    )
    review_counts = distinct_reviews.groupBy("reviewer").agg(
        count("*").alias("reviews"), *verdict_count_exprs
    )
    agreement_exprs = [
        "coalesce(others, 0) AS second_opinions",
        "alike / others AS agreement",
    ]
    return review_counts.join(agreement_counts, "reviewer", "left").selectExpr(
        *review_counts.columns, *agreement_exprs
    )


def run_review_queue_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on expert verdicts and predict each sighting's probability of misidentification."""
    model_dir = f"{output_folder(spark, output_dir)}/review_queue_model"
    return score_review_queue(
        *read_tables(spark, data_dir, "occurrences", "identification_reviews"),
        model_dir,
    )


def run_reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reviewer's verdict counts and agreement rate with other reviewers."""
    return compute_reviewer_agreement(
        read_table(spark, data_dir, "identification_reviews")
    )
