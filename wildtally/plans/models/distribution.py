"""Species distribution model that predicts where each watch-list species is likely to be recorded.

The model has two stages. The first computes a *lift* for each co-occurring habitat word and species:
how over-represented the word is at the species' localities. The second fits a logistic regression per species on
a locality's survey effort, position and summed lifts. Both stages are fitted once per held-out fold of
localities, and the lifts applied to a locality also exclude its own fold to prevent target leakage.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from wildtally import files
from wildtally.functions.dates import with_event_time
from wildtally.functions.geo import is_located
from wildtally.operators.checkpoints import checkpoint_with_stats, measure_afresh
from wildtally.operators.joins import (
    cross_join_names,
    join_lookup,
    join_with_size_bound,
)
from wildtally.operators.logistic import fit_logistic_regressions, predict_probability
from wildtally.operators.shaping import estimate_task_count
from wildtally.plans.ecology.surveys import nullify_unwatched_species
from wildtally.plans.models.sites import SiteSummary, summarise_sites
from wildtally.sinks.tables import store
from wildtally.sources.tables import Lookups, read_table

NUM_FOLDS = 4
FEATURE_TERMS = (
    "ln(1 + survey_days) - 2",
    "x",
    "y",
    "x * x",
    "y * y",
    "x * y",
    "habitat",
)
# Scale up the summed lifts so that the ridge penalty has a negligible effect on their coefficient.
_LIFT_SCALE = 10
_FOLD_SQL = f"int(pmod(xxhash64(locality), {NUM_FOLDS})) AS fold"
_MODEL_KEY = ["held_out", "species"]


def fit_species_distribution_model(
    sightings: DataFrame, watch_list: DataFrame, model_dir: str
) -> DataFrame:
    """Fit and save the models, then use the saved models to make out-of-fold predictions for each locality."""
    sites = summarise_sites(
        with_event_time(
            nullify_unwatched_species(sightings.where(is_located()), watch_list)
        )
    )
    scaling = _compute_position_scaling(sites.profiles.rows)
    lifts = store(_compute_word_lifts(sites), f"{model_dir}/word_lifts")
    examples = measure_afresh(_build_examples(sites, lifts, scaling)).rows
    examples = examples.selectExpr("*", "posexplode(habitats) AS (held_out, habitat)")

    models = fit_logistic_regressions(
        examples.where("fold != held_out"), _MODEL_KEY, FEATURE_TERMS, "recorded"
    )
    saved_models = store(models, f"{model_dir}/weights")
    metadata = {"terms": ["1", *FEATURE_TERMS], "centre_and_spread": scaling}
    files.write_json(
        sightings.sparkSession, f"{model_dir}/weights/_terms.json", metadata
    )
    scored = join_lookup(examples.where("fold = held_out"), saved_models, _MODEL_KEY)
    return scored.select(
        "locality",
        "species",
        "recorded",
        F.round(predict_probability(FEATURE_TERMS), 8).alias("probability"),
    )


def _compute_position_scaling(profiles: DataFrame) -> dict[str, tuple[int, float]]:
    """Compute the median and a robust spread of each axis from a histogram of at most 3,601 grid coordinates."""
    histograms = (
        profiles.selectExpr("stack(2, 'x', cell_x, 'y', cell_y) AS (axis, line)")
        .groupBy("axis", "line")
        .count()
    )
    scaling = {"x": (0, 1.0), "y": (0, 1.0)}
    for axis, bins in histograms.toArrow().to_pandas().groupby("axis"):
        low, centre, high = np.quantile(
            bins["line"],
            [0.16, 0.5, 0.84],
            weights=bins["count"],
            method="inverted_cdf",
        )
        scaling[axis] = (int(centre), max(float(high - low) / 2, 1.0))
    return scaling


def _compute_word_lifts(sites: SiteSummary) -> DataFrame:
    """Compute ``lifts``, indexed by held-out fold, per ``word``, ``species`` and ``fold`` of the target locality."""

    def sum_by_fold_sql(value_sql: str) -> str:
        return f"array({', '.join(f'sum(if(fold = {fold}, {value_sql}, 0))' for fold in range(NUM_FOLDS))})"

    def elementwise_sum_sql(array_col: str) -> str:
        return f"array({', '.join(f'coalesce(sum({array_col}[{fold}]), 0)' for fold in range(NUM_FOLDS))})"

    def lift_sql(held_out: int) -> str:
        def training_sum_sql(array_col: str) -> str:
            return f"({' + '.join(f'if(fold = {i}, 0, {array_col}[{i}])' for i in range(NUM_FOLDS) if i != held_out)})"

        ratio_sql = f"{training_sum_sql('together')} * {training_sum_sql('of_all')} / ({training_sum_sql('of_word')} * {training_sum_sql('of_species')})"
        # Subtract one standard error so that spurious lifts from many words do not outweigh a real signal.
        return f"if({training_sum_sql('hits')} > 0, round(greatest(ln({ratio_sql}) - 1 / sqrt({training_sum_sql('hits')}), 0), 6), 0)"

    word_shares = sites.habitats.selectExpr("*", _FOLD_SQL)
    word_totals = word_shares.groupBy("word").agg(
        expr(f"{sum_by_fold_sql('share')} AS of_word")
    )
    word_totals = checkpoint_with_stats(
        word_totals, of_all=expr(elementwise_sum_sql("of_word"))
    )
    cooccurrences = checkpoint_with_stats(
        join_lookup(word_shares, sites.lists, ["locality"])
        .groupBy("word", "species")
        .agg(
            expr(f"{sum_by_fold_sql('share')} AS together"),
            expr(f"{sum_by_fold_sql('1')} AS hits"),
        )
    )
    species_totals = cooccurrences.rows.groupBy("species").agg(
        expr(f"{elementwise_sum_sql('together')} AS of_species")
    )
    return (
        join_with_size_bound(
            join_lookup(cooccurrences.rows, word_totals, ["word"]),
            species_totals,
            cooccurrences.size_bytes,
            ["species"],
        )
        .withColumn("of_all", lit(list(word_totals.figures["of_all"])))
        .withColumn("fold", explode(lit(list(range(NUM_FOLDS)))))
        .selectExpr(
            "word",
            "species",
            "fold",
            f"explode(array(array({', '.join(map(lift_sql, range(NUM_FOLDS)))}))) AS lifts",
        )
        .where("array_max(lifts) > 0")
    )


def _build_examples(
    sites: SiteSummary, lifts: DataFrame, scaling: dict[str, tuple[int, float]]
) -> DataFrame:
    """Build one row per locality and species, with the ``recorded`` label and ``habitats`` scores by held-out fold.

    Inputs are repartitioned by locality before the cross join with species, so its output needs no shuffle.
    """
    species = checkpoint_with_stats(sites.lists.select("species").distinct())
    num_partitions = estimate_task_count(
        lifts.sparkSession, sites.profiles.count * species.count
    )

    def repartition_by_locality(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "locality")

    standardised_coords = (
        f"least(greatest((cell_{axis} - {centre}) / {spread}D, -3), 3) AS {axis}"
        for axis, (centre, spread) in scaling.items()
    )
    locality_features = repartition_by_locality(
        sites.profiles.rows.selectExpr("locality", "survey_days", *standardised_coords)
    )
    locality_lifts = join_lookup(
        repartition_by_locality(sites.habitats).selectExpr("*", _FOLD_SQL),
        lifts,
        ["word", "fold"],
    )
    habitat_score_exprs = (
        f"coalesce(round({_LIFT_SCALE} * sum(sqrt(share) * lifts[{i}]), 6), 0)"
        for i in range(NUM_FOLDS)
    )
    return (
        cross_join_names(locality_features, "species", species.rows)
        .unionByName(
            locality_lifts.select("locality", "species", "share", "lifts"),
            allowMissingColumns=True,
        )
        .unionByName(
            repartition_by_locality(sites.lists).withColumn("recorded", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("locality", "species")
        .agg(
            *(F.max(name).alias(name) for name in ("survey_days", *scaling)),
            expr("count(recorded) > 0 AS recorded"),
            expr(f"array({', '.join(habitat_score_exprs)}) AS habitats"),
        )
        .selectExpr("*", _FOLD_SQL)
    )


def run_species_distribution_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a distribution model for each watch-list species, and score every locality."""
    sightings = read_table(spark, data_dir, "occurrences")
    watch_list = Lookups(spark, data_dir).listed("watch")
    model_dir = f"{files.output_folder(spark, output_dir)}/distribution_models"
    return fit_species_distribution_model(sightings, watch_list, model_dir)
