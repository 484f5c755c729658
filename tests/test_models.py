"""Tests that evaluate models on held-out data or check that they converge to the expected optimum."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    with_record_ids,
    to_tuples,
    make_sightings_df,
    square,
    table,
    write_data_folder,
)
from wildtally.catalog import jobs
from wildtally.files import scratch_folder
from wildtally.operators.logistic import L2_PENALTY, fit_logistic_regressions
from wildtally.plans.models.birds import (
    impute_bird_mass,
    bird_threat_model,
    run_bird_mass_imputation,
    run_bird_threat_model,
)
from wildtally.plans.models.communities import (
    cluster_locality_communities,
    run_locality_community_types,
)
from wildtally.plans.models.distribution import (
    run_species_distribution_model,
    fit_species_distribution_model,
)
from wildtally.plans.models.doubt import (
    score_doubtful_identifications,
    run_doubtful_identification_scores,
)
from wildtally.plans.models.habitat_topics import extract_habitat_topics
from wildtally.plans.models.occupancy import run_occupancy_detection_model
from wildtally.plans.models.reviews import run_review_queue_scores
from wildtally.plans.models.suggestions import (
    suggest_unrecorded_species,
    run_likely_unrecorded_species,
)
from wildtally.plans.models.trends import run_species_trend_model
from wildtally.session import TASK_ROWS, temporary_settings
from wildtally.sources.tables import read_table, create_small_dataframe

WATCH_LIST_FILTER = (
    "species IN (SELECT taxon_name FROM species_lists WHERE list_name = 'watch')"
)


def test_trend_model_maximizes_likelihood(spark, data_dir, ask):
    counts = ask(
        """SELECT species, survey_year, count(*) AS n FROM sightings
                    WHERE species IS NOT NULL AND survey_year BETWEEN 1970 AND 2026 GROUP BY ALL"""
    ).to_pandas()
    counts = counts.pivot(index="survey_year", columns="species", values="n").fillna(0)
    totals = counts.sum(axis=1)
    decades = (counts.index.to_numpy() - 2026) / 10
    trends = to_tuples(run_species_trend_model(spark, data_dir))
    assert {row[0] for row in trends} == set(
        counts.columns[((counts > 0) & counts.lt(totals, axis=0)).sum() >= 5]
    )
    for species, sighting_count, years_seen, odds_ratio, share in trends:
        odds = share / (1 - share) * odds_ratio**decades
        residual = counts[species] - totals * odds / (1 + odds)
        assert (sighting_count, years_seen) == (
            counts[species].sum(),
            (counts[species] > 0).sum(),
        )
        assert abs(residual.sum()) < 1e-6 and abs(residual @ decades) < 1e-6


def test_occupancy_model_fits_at_least_as_well_as_grid_search(spark, data_dir, ask):
    detections = ask(
        f"SELECT DISTINCT locality, seen_on, species, {WATCH_LIST_FILTER} AS watched FROM sightings"
    )
    detections = detections.to_pandas().dropna()
    survey_counts = detections.groupby("locality").seen_on.nunique()
    fits = to_tuples(run_occupancy_detection_model(spark, data_dir))
    assert {row[0] for row in fits} == set(
        detections.species[detections.watched.astype(bool)]
    )
    for (
        species,
        locality_count,
        detected_site_count,
        occupancy,
        detection_prob,
        log_likelihood,
    ) in fits:
        detection_counts = (
            detections[detections.species == species]
            .groupby("locality")
            .size()
            .reindex(survey_counts.index, fill_value=0)
        )
        (n, k), site_counts = np.unique(
            [survey_counts, detection_counts], axis=1, return_counts=True
        )
        grid = np.geomspace(1e-4, 0.9999, 120)
        psi = np.r_[occupancy, grid][:, None, None]
        p = np.r_[detection_prob, grid][:, None]
        detected_log_prob = (
            np.log(psi) + k * np.log(p) + np.log(np.maximum(1 - p, 1e-300)) * (n - k)
        )
        surface = (
            np.where(
                k > 0,
                detected_log_prob,
                np.log(np.maximum(psi * (1 - p) ** n + 1 - psi, 1e-300)),
            )
            @ site_counts
        )
        assert (locality_count, detected_site_count) == (
            len(survey_counts),
            (detection_counts > 0).sum(),
        )
        assert (
            log_likelihood == pytest.approx(surface[0, 0])
            and log_likelihood >= surface.max() - 1e-6
        )


def test_distribution_model_outperforms_prevalence_baseline(
    spark, learning_dir, ask_learning, tmp_path
):
    ground_truth = ask_learning(
        f"SELECT DISTINCT locality, if({WATCH_LIST_FILTER}, species, NULL) AS species FROM sightings WHERE located"
    )
    scores = run_species_distribution_model(
        spark, learning_dir, str(tmp_path)
    ).toPandas()
    assert (
        len(scores)
        == ground_truth.locality.nunique() * ground_truth.dropna().species.nunique()
    )
    assert_same_rows(
        scores[scores.recorded][["locality", "species"]].to_numpy(),
        ground_truth.dropna().to_numpy(),
    )
    baseline = scores.groupby("species").recorded.transform("mean")
    assert ((scores.recorded - scores.probability) ** 2).sum() <= 0.8 * (
        (scores.recorded - baseline) ** 2
    ).sum()
    assert (tmp_path / "distribution_models" / "weights" / "_terms.json").exists()


def _word(number: int) -> str:
    return "wor" + str(number).translate(str.maketrans("0123456789", "aeioubdklm"))


def test_distribution_model_learns_from_rare_term(spark):
    rng = random.Random(1)
    common_words = [_word(i) for i in range(1_100)]
    rows = [
        {
            "locality": f"L{site}",
            "latitude": 1.0,
            "longitude": 2.0,
            "habitat": habitat,
            "species": species,
        }
        for site in range(120)
        for habitat, species in [
            (" ".join(rng.sample(common_words, 700)), None),
            *[("sphagnum", "Frog")] * (site < 24),
        ]
    ]
    watch_list_df = create_small_dataframe(spark, [("Frog",)], "name string")
    scores = fit_species_distribution_model(
        make_sightings_df(spark, rows), watch_list_df, scratch_folder(spark)
    ).toPandas()
    assert (
        scores.probability[scores.recorded].min()
        > scores.probability[~scores.recorded].max()
    )


def test_logistic_regression_optimum_is_independent_of_partitioning_and_initialization(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(
        {
            "model": np.arange(600) % 2,
            "a": rng.normal(size=600),
            "b": rng.normal(size=600),
        }
    )
    # The second model's classes are linearly separable, so only the L2 penalty keeps its weights finite.
    examples["hit"] = examples.a - 2 * examples.b > np.where(
        examples.model, 0, rng.logistic(size=600)
    )
    train_df = spark.createDataFrame(examples)
    weights_by_model = dict(
        fit_logistic_regressions(
            train_df.coalesce(1), ["model"], ["a", "b"], "hit"
        ).collect()
    )
    monkeypatch.setattr("wildtally.operators.logistic.START_ROWS", 30)
    assert (
        dict(
            fit_logistic_regressions(
                train_df.repartition(7), ["model"], ["a", "b"], "hit"
            ).collect()
        )
        == weights_by_model
    )
    for model, group in examples.groupby("model"):
        design_matrix = np.c_[np.ones(len(group)), group.a, group.b]
        weights = np.array(weights_by_model[model])
        residuals = group.hit - 1 / (1 + np.exp(-design_matrix @ weights))
        assert design_matrix.T @ residuals == pytest.approx(
            weights * [L2_PENALTY / 50, L2_PENALTY, L2_PENALTY], abs=1e-3
        )


def test_jobs_handle_large_watch_list(spark, tmp_path):
    watch_list = [
        {"list_name": "watch", "taxon_name": f"S{i}"} for i in range(6_000)
    ] * 2
    defaults = {"event_date": "2026-05-01", "latitude": 0.5, "longitude": 0.5}
    sightings = with_record_ids(
        {**defaults, "locality": f"L{site}", "species": f"S{5_998 + site % 3}"}
        for site in range(12)
    )
    reserves = [{"reserve_id": 1, "ring": square(0, 0, 1)}]
    input_dir = write_data_folder(
        tmp_path, occurrences=sightings, species_lists=watch_list, reserves=reserves
    )
    gaps_df = (
        jobs()["reserve_watch_list_gaps"](spark, input_dir).groupBy("finding").count()
    )
    assert_same_rows(gaps_df, [("recent", 2), ("never", 5_998)])
    rates_df = jobs()["watch_list_reporting_rates"](spark, input_dir)
    assert_same_rows(
        rates_df, [(name, 2026, 4, 4, 1.0, 1.0) for name in ("S5998", "S5999")]
    )
    assert run_occupancy_detection_model(spark, input_dir).count() == 2
    assert run_species_distribution_model(spark, input_dir).count() == 24


def test_threatened_birds_score_higher_when_held_out(spark, data_dir, tmp_path):
    scores = run_bird_threat_model(spark, data_dir, str(tmp_path)).toPandas()
    traits_df = read_table(spark, data_dir, "bird_traits")
    assert len(scores) == traits_df.count() and scores.risk_score.between(0, 1).all()
    positive_scores, negative_scores = (
        scores.risk_score[scores.threatened == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.8
    unlabelled = scores[scores.threatened.isna()].iloc[0]
    saved_model = PipelineModel.load(str(tmp_path / "bird_threat_model"))
    rescored = saved_model.transform(
        traits_df.where(f"bird_species_id = {unlabelled.bird_species_id}")
    ).first()
    assert rescored.probability[1] == pytest.approx(unlabelled.risk_score, abs=1e-7)


def test_threat_model_handles_minimal_training_data(spark, tmp_path):
    traits_df = table(
        spark,
        "bird_traits",
        [
            {"bird_species_id": 1, "iucn_status": "EN"},
            {"bird_species_id": 2, "esi": np.nan},
        ],
    )
    assert_same_rows(
        bird_threat_model(traits_df, str(tmp_path / "model")),
        [(1, None, True, 0.5), (2, None, None, 1.0)],
    )


def test_mass_imputation_uses_related_species_without_target_leakage(
    spark, data_dir, tmp_path
):
    masses = run_bird_mass_imputation(spark, data_dir, str(tmp_path)).toPandas()
    measured = masses.dropna()
    log_error = np.log(measured.predicted_mass_g / measured.measured_mass_g)
    assert (
        np.sqrt((log_error**2).mean()) <= 0.4 * np.log(measured.measured_mass_g).std()
    )
    assert (
        masses.filled_mass_g == masses.measured_mass_g.fillna(masses.predicted_mass_g)
    ).all()
    assert pd.read_parquet(
        tmp_path / "bird_traits_filled"
    ).mass_is_imputed.sum() == len(masses) - len(measured)

    is_test_species = col("bird_species_id") == int(measured.bird_species_id.iloc[0])
    traits_df = read_table(spark, data_dir, "bird_traits")
    perturbed_df = traits_df.withColumn(
        "average_mass_g", when(is_test_species, 1e9).otherwise(col("average_mass_g"))
    )
    assert (
        impute_bird_mass(perturbed_df).where(is_test_species).first().predicted_mass_g
        == measured.predicted_mass_g.iloc[0]
    )


def test_community_clusters_are_compact_and_deterministic(
    spark, learning_dir, ask_learning, tmp_path
):
    counts = ask_learning(
        "SELECT locality, species, count(*) AS n FROM occurrences GROUP BY ALL"
    ).dropna()
    counts = counts.pivot(index="locality", columns="species", values="n").fillna(0)
    counts = counts[(counts > 0).sum(axis=1) >= 10]
    profiles = np.sqrt(counts.div(counts.sum(axis=1), axis=0))

    result_df = run_locality_community_types(spark, learning_dir, str(tmp_path))
    assignments = result_df.toPandas().set_index("locality").sort_index()
    centroids = profiles.groupby(assignments.community_type).mean()
    distances = np.array(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.to_numpy()
        ]
    ).T
    assert (
        list(centroids.index) == list(range(8))
        and (assignments.species_count == (counts > 0).sum(axis=1)).all()
    )
    assert assignments.centre_distance.to_numpy() == pytest.approx(
        distances[range(len(assignments)), assignments.community_type], abs=1e-6
    )
    assert (distances.argmin(axis=1) == assignments.community_type).mean() >= 0.97
    assert (assignments.centre_distance**2).sum() <= 0.89 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    assert (
        len(pd.read_parquet(tmp_path / "community_type_profiles"))
        == (centroids > 0).sum().sum()
    )

    repartitioned_df = read_table(spark, learning_dir, "occurrences").repartition(5)
    assert_same_rows(
        cluster_locality_communities(repartitioned_df)[0].drop("centre_distance"),
        result_df.drop("centre_distance"),
    )


def test_no_empty_clusters_when_most_localities_are_identical(spark):
    offsets = [0] * 60 + list(range(1, 8))
    rows = [
        {"locality": f"L{site}", "species": f"S{offset + i}"}
        for site, offset in enumerate(offsets)
        for i in range(10)
    ]
    assignments = cluster_locality_communities(make_sightings_df(spark, rows))[
        0
    ].toPandas()
    assert (
        assignments.community_type.nunique() == 8
        and assignments.centre_distance.max() < 1e-6
    )


def test_suggestions_outperform_popularity_baseline_on_holdout(
    spark, learning_dir, ask_learning
):
    pairs = ask_learning(
        "SELECT DISTINCT locality, species, survey_year < 2026 AS known FROM sightings"
    ).dropna()
    train_pairs = pairs[pairs.known.astype(bool)]
    holdout_pairs = set(
        pairs.drop(train_pairs.index)[["locality", "species"]].itertuples(
            index=False, name=None
        )
    )
    species_by_locality = train_pairs.groupby("locality").species.apply(set)
    popular_species = (
        train_pairs.groupby("species")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        (locality, species)
        for locality, known in species_by_locality.items()
        for species in [
            name for name in popular_species[: len(known) + 10] if name not in known
        ][:10]
    }

    suggestions = (
        run_likely_unrecorded_species(spark, learning_dir)
        .toPandas()
        .sort_values("rank_no")
    )
    assert set(suggestions.locality) == set(species_by_locality.index) and set(
        suggestions.species
    ) <= set(train_pairs.species)
    for locality, rows in suggestions.groupby("locality"):
        assert (
            list(rows.rank_no) == list(range(1, 11))
            and rows.score.is_monotonic_decreasing
        )
        assert len(set(rows.species) - species_by_locality[locality]) == 10
    assert len(
        holdout_pairs & set(zip(suggestions.locality, suggestions.species, strict=True))
    ) >= 1.2 * len(holdout_pairs & baseline)


def test_suggestions_are_unchanged_when_species_exceed_task_row_limit(spark):
    rng = random.Random(5)
    base_rows = (
        {"locality": f"L{rng.randrange(12)}", "event_date": "2020-01-01"}
        for _ in range(600)
    )
    sightings_df = make_sightings_df(
        spark, [{**row, "species": f"S{int(150 ** rng.random())}"} for row in base_rows]
    )
    expected = to_tuples(suggest_unrecorded_species(sightings_df))
    with temporary_settings(spark, {TASK_ROWS.key: 30}):
        assert_same_rows(suggest_unrecorded_species(sightings_df), expected)


def test_suggestions_ignore_sightings_after_cutoff_and_handle_few_candidates(spark):
    rows = [
        ("A", "x", "2020-01-01"),
        ("B", "x", "2020-01-01"),
        ("B", "y", "2025-12-31"),
        ("A", "z", "2026-01-01"),
    ]
    sightings_df = make_sightings_df(
        spark,
        (
            {"locality": site, "species": name, "event_date": day}
            for site, name, day in rows
        ),
    )
    assert to_tuples(suggest_unrecorded_species(sightings_df).drop("score")) == [
        ("A", 1, "y")
    ]


def test_injected_misidentifications_get_highest_doubt_scores(spark):
    rng = random.Random(2)
    profiles = {
        "Alpine": (-36.5, "01", "snow gum"),
        "Coastal": (-30.5, "07", "salt marsh"),
    }

    def make_sighting(reported_species: str, true_species: str, observer: str) -> dict:
        latitude, month, habitat = profiles[true_species]
        location = {
            "latitude": latitude,
            "longitude": rng.uniform(148, 151),
            "habitat": habitat,
        }
        return {
            "species": reported_species,
            "event_date": f"2020-{month}-15",
            "recorded_by": observer,
            **location,
        }

    rows = [
        make_sighting("Alpine", "Coastal", "careful"),
        make_sighting("Coastal", "Alpine", "careful"),
        {},
    ]
    rows += [
        make_sighting(name, name, observer)
        for observer in ("hasty", "careful")
        for name in profiles
        for _ in range(100)
    ]
    revisions = (
        {"revision_id": i, "record_id": i, "change_type": "upsert", "species": "Other"}
        for i in range(10, 50)
    )
    scores_df = score_doubtful_identifications(
        make_sightings_df(spark, rows), table(spark, "occurrence_revisions", revisions)
    )
    doubt_scores = scores_df.toPandas().set_index("record_id").doubt_score.sort_index()
    assert set(doubt_scores.nlargest(2).index) == {1, 2}
    assert doubt_scores.loc[104:203].min() > doubt_scores.loc[304:].max()


def test_expert_corrected_identifications_score_higher_when_held_out(
    spark, learning_dir, ask_learning
):
    verdicts = ask_learning(
        """SELECT record_id, arg_max(verdict, (reviewed_at, review_id)) = 'renamed'
                               FROM identification_reviews JOIN occurrences USING (record_id)
                               WHERE verdict IN ('confirmed', 'renamed') GROUP BY 1"""
    )
    scores = run_review_queue_scores(spark, learning_dir).toPandas()
    assert (
        scores.record_id.is_unique
        and len(scores) == read_table(spark, learning_dir, "occurrences").count()
    )
    assert_same_rows(
        scores[["record_id", "renamed"]].dropna().to_numpy(), verdicts.to_numpy()
    )
    positive_scores, negative_scores = (
        scores.error_probability[scores.renamed == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.6
    assert scores.error_probability.mean() == pytest.approx(
        len(positive_scores) / len(verdicts), abs=0.02
    )


def test_every_sighting_gets_a_doubt_score(spark, data_dir):
    scores = run_doubtful_identification_scores(spark, data_dir).toPandas()
    assert (
        scores.record_id.is_unique
        and len(scores) == read_table(spark, data_dir, "occurrences").count()
    )
    assert scores.doubt_score.between(0, 1).all()


@pytest.mark.parametrize("commoner_words", [0, 1_100])
def test_species_with_shared_habitat_terms_get_same_topic(commoner_words, spark):
    rng = random.Random(3)
    topic_terms = [
        "reed swamp sedge bog".split(),
        "dune shell beach tide".split(),
        "fern gully moss canopy".split(),
    ]
    rows = [
        {
            "species": f"{topic}-{i}",
            "habitat": " with ".join(rng.sample(words, 2)).title(),
        }
        for topic, words in enumerate(topic_terms)
        for i in list(range(20)) * 8
    ]
    boilerplate = " ".join(map(_word, range(commoner_words)))
    rows += [
        {"species": f"{topic}-{i}", "habitat": boilerplate}
        for topic in range(3)
        for i in list(range(20)) * 2
    ]
    assignments, _ = extract_habitat_topics(
        make_sightings_df(spark, [*rows, {"species": "mute", "habitat": "?"}, {}]),
        topics=3,
    )
    assignments = assignments.collect()
    assert len(assignments) == 60
    assert all(
        set(row.topic_words.split(", ")[:4]) == set(topic_terms[int(row.species[0])])
        for row in assignments
    )
