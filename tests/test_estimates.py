"""Check that each estimate stays within its error bound of the exact result."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, make_sightings_df
from wildtally.plans.estimates import sketches
from wildtally.plans.estimates.similar_localities import (
    approx_similar_localities,
    run_approx_similar_localities,
)
from wildtally.session import temporary_settings


def _join_with_exact(estimates, exact, join_keys):
    joined = estimates.toPandas().merge(
        exact, on=join_keys, how="outer", indicator=True, validate="1:1"
    )
    assert (joined["_merge"] == "both").all()
    return joined


def test_cell_richness(spark, data_dir, ask):
    exact = ask(
        """SELECT floor(longitude * 10)::int AS cell_x, floor(latitude * 10)::int AS cell_y,
                       count(*) AS sightings, count(DISTINCT species) AS species, count(DISTINCT seen_on) AS days
                   FROM sightings WHERE located GROUP BY ALL"""
    ).to_pandas()
    cells = _join_with_exact(
        sketches.run_approx_cell_richness(spark, data_dir),
        exact,
        ["cell_x", "cell_y", "sightings"],
    )
    for name in ("species", "days"):
        error = abs(cells[f"{name}_estimate"] - cells[name])
        assert (error <= np.maximum(0.05 * cells[name], 1)).mean() >= 0.95
        assert (error <= np.maximum(0.2 * cells[name], 3)).all() and not error[
            cells[name] == 0
        ].any()


def test_large_cell_richness_is_unaffected_by_duplicates_and_partitioning(spark):
    coordinate_exprs = ["double(id % 5) AS latitude", "0D AS longitude"]
    date_expr = "string(date_from_unix_date(int(id % 2999))) AS event_date"
    sightings = spark.range(4_000, numPartitions=1).selectExpr(
        *coordinate_exprs, "string(id) AS species", date_expr
    )
    expected = sketches.approx_cell_richness(sightings).drop("sightings")
    assert_same_rows(
        sketches.approx_cell_richness(sightings.union(sightings).repartition(7)).drop(
            "sightings"
        ),
        expected,
    )


def test_richness_rollup(spark, data_dir, ask):
    exact = ask("""
        WITH seen AS (SELECT taxon_class, survey_year, scientific_name, count(*) AS n FROM sightings
                      WHERE survey_year BETWEEN 1970 AND 2026 AND scientific_name IS NOT NULL GROUP BY ALL)
        SELECT taxon_class, y.survey_year, sum(n) FILTER (seen.survey_year = y.survey_year)::bigint AS sightings,
            count(DISTINCT scientific_name) FILTER (seen.survey_year = y.survey_year) AS in_year,
            count(DISTINCT scientific_name) FILTER (seen.survey_year > y.survey_year - 10) AS in_decade,
            count(DISTINCT scientific_name) AS so_far
        FROM (SELECT DISTINCT taxon_class, survey_year FROM seen) y JOIN seen USING (taxon_class)
        WHERE seen.survey_year <= y.survey_year GROUP BY ALL""").to_pandas()
    years = _join_with_exact(
        sketches.run_approx_richness_rollup(spark, data_dir),
        exact,
        ["taxon_class", "survey_year", "sightings"],
    )
    for period in ("in_year", "in_decade", "so_far"):
        assert (
            abs(years[f"names_{period}"] - years[period])
            <= np.maximum(0.06 * years[period], 2)
        ).all()


def test_reporting_delays(spark, data_dir, ask):
    exact = ask(
        """SELECT coalesce(data_resource_name, '') AS data_resource_name, count(*) AS sightings,
                       list_sort(list((epoch_us(loaded_at) - epoch_us(seen_at)) // 1000000)) AS delays
                   FROM sightings WHERE seen_at BETWEEN TIMESTAMP '2015-01-01' AND loaded_at GROUP BY 1"""
    ).to_pandas()
    sources = _join_with_exact(
        sketches.run_approx_reporting_delay(spark, data_dir),
        exact,
        ["data_resource_name", "sightings"],
    )
    for source in sources.itertuples():
        assert source.max_seconds == source.delays[-1]
        for quantile, estimate in (
            (0.5, source.p50_seconds),
            (0.9, source.p90_seconds),
            (0.99, source.p99_seconds),
        ):
            ranks = np.flatnonzero(source.delays == estimate) + 1
            assert (
                abs(ranks - quantile * source.sightings).min()
                <= 0.005 * source.sightings + 1
            )


def test_dominant_species_when_cardinality_exceeds_sketch_capacity(spark):
    name = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 48 = 1 THEN 'just in' WHEN id % 102 = 2 THEN 'just out'
                   ELSE string(id) END"""
    sightings = spark.range(120_000).selectExpr(
        "'Aves' AS taxon_class", f"{name} AS scientific_name"
    )
    dominant = {
        row.scientific_name: row
        for row in sketches.approx_dominant_species(sightings).collect()
    }
    assert dominant.keys() == {"third", "just in"}
    for name, count in (("third", 40_000), ("just in", 2_500)):
        assert (
            dominant[name].class_sightings == 120_000
            and abs(dominant[name].sightings_estimate - count) <= 600
        )


def test_dominant_species_on_sample_data(spark, data_dir, ask):
    shares = ask(
        """SELECT taxon_class, scientific_name,
                        count(*) / sum(count(*)) OVER (PARTITION BY taxon_class) AS share
                    FROM occurrences WHERE taxon_class IS NOT NULL AND scientific_name IS NOT NULL GROUP BY 1, 2"""
    )
    shares = shares.to_pandas().set_index(["taxon_class", "scientific_name"])["share"]
    dominant = {
        row[:2]
        for row in sketches.run_approx_dominant_species(spark, data_dir).collect()
    }
    assert (
        set(shares[shares >= 0.02].index)
        <= dominant
        <= set(shares[shares >= 0.01].index)
    )


def test_most_localities_get_near_optimal_match(spark, learning_dir, ask_learning):
    presence = ask_learning(
        "SELECT DISTINCT locality, species, 1 AS seen FROM occurrences"
    ).dropna()
    presence = presence.pivot(
        index="locality", columns="species", values="seen"
    ).fillna(0)
    presence = presence[presence.sum(axis=1) >= 10]
    intersections = presence.to_numpy() @ presence.to_numpy().T
    sizes = presence.sum(axis=1).to_numpy()
    jaccard = intersections / (sizes[:, None] + sizes - intersections) - np.eye(
        len(presence)
    )

    matches = run_approx_similar_localities(spark, learning_dir).toPandas()
    locality_idx = presence.index.get_indexer(matches.locality)
    match_idx = presence.index.get_indexer(matches.partner)
    assert (
        matches.locality.is_unique
        and (matches.species_count == sizes[locality_idx]).all()
    )
    assert matches.jaccard.to_numpy() == pytest.approx(jaccard[locality_idx, match_idx])
    actual = matches.set_index("locality").jaccard.reindex(presence.index, fill_value=0)
    best = jaccard.max(axis=1)
    assert (actual >= 0.75 * best)[best >= 0.2].mean() >= 0.95


def test_many_identical_species_lists_all_get_exact_match(spark):
    rows = [
        {"locality": f"L{site}", "species": f"S{species}"}
        for site in range(300)
        for species in range(10)
    ]
    rows += [
        {"locality": "Apart", "species": f"T{species}"} for species in range(10)
    ] + [{"locality": "Poor", "species": "S1"}]
    matches = approx_similar_localities(make_sightings_df(spark, rows)).toPandas()
    assert (
        len(matches) == 300
        and (matches.jaccard == 1).all()
        and (matches.locality != matches.partner).all()
    )


def test_finds_low_similarity_matches_across_many_runs_at_any_batch_size(spark):
    # Synthetic pairs of lists that share 14 of their 40 species, far more than they share with any other list.
    rng = np.random.default_rng(0)
    samples = (rng.choice(1_000, 66, replace=False) for _ in range(600))
    species_lists = np.array(
        [subset for sample in samples for subset in (sample[:40], sample[26:])]
    )
    columns = {
        "locality": np.repeat(np.arange(len(species_lists)), 40).astype(str),
        "species": species_lists.ravel().astype(str),
    }
    sightings = spark.createDataFrame(pd.DataFrame(columns))
    matches = approx_similar_localities(sightings, run_length=24).toArrow()
    assert (matches["jaccard"].to_numpy() >= 0.75 * 14 / 66).sum() >= 0.93 * len(
        species_lists
    )
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        "spark.sql.shuffle.partitions": 3,
    }
    with temporary_settings(spark, settings):
        assert_same_rows(approx_similar_localities(sightings, run_length=24), matches)
