"""Nearest-neighbour search uses memory and compute proportional to the number of query rows, not candidate pairs."""

import math
import random
from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, haversine_m, with_record_ids, table
from wildtally.functions.geo import METRES_PER_DEGREE
from wildtally.operators import proximity
from wildtally.plans.ecology import introduced
from wildtally.sources.tables import create_small_dataframe


def test_avoids_sort_aggregate_and_breaks_ties_with_extreme_ids(
    spark, monkeypatch, capsys, no_broadcasts
):
    points = [
        (1, "Owl", 1.0),
        (-(2**63), "Fox", 1.001),
        (5, "Cat", 1.001),
        (2, "Owl", 2.0),
        (2**63 - 1, "Cat", 2.0),
    ]
    points += [(-7, "Fox", 2.001), (3, "Owl", 3.0)]
    defaults = {"event_date": "2026-01-01", "longitude": 0.0}
    sightings = [
        {**defaults, "record_id": row_id, "species": name, "latitude": lat}
        for row_id, name, lat in points
    ]
    lookup_dfs = (
        create_small_dataframe(spark, names, "name string")
        for names in ([("Owl",)], [("Fox",), ("Cat",)])
    )
    checkpoint = introduced.checkpoint
    monkeypatch.setattr(
        introduced, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    nearest_df = introduced.find_nearest_introduced_sighting(
        table(spark, "occurrences", sightings), *lookup_dfs
    )
    nearest_df.explain()
    search_plans = [
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "probe#" in plan
    ]
    assert search_plans and not any("SortAggregate" in plan for plan in search_plans)
    expected = [
        (1, "Owl", -(2**63), "Fox", 111),
        (2, "Owl", 2**63 - 1, "Cat", 0),
        (3, "Owl", None, None, None),
    ]
    assert_same_rows(nearest_df, expected)


def _find_nearest_introduced(spark, sightings: list[dict]):
    lookup_dfs = (
        create_small_dataframe(spark, [(name,), ("Both",)], "name string")
        for name in ("Owl", "Fox")
    )
    return introduced.find_nearest_introduced_sighting(
        table(spark, "occurrences", sightings), *lookup_dfs
    )


def _make_sighting(
    species: str | None, north_m: float, east_m: float, day: int = 0
) -> dict:
    coordinates = {
        "latitude": north_m / METRES_PER_DEGREE,
        "longitude": east_m / METRES_PER_DEGREE % 360 - 180,
    }
    return {
        **coordinates,
        "species": species,
        "day": day,
        "event_date": str(date(2020, 6, 1) + timedelta(day)),
    }


def test_candidate_pairs_grow_at_most_linearly_at_dense_site(spark, monkeypatch):
    rng = random.Random(1)
    close_pairs = proximity.close_pairs

    def count_candidate_pairs(count: int) -> int:
        pair_dfs = []
        monkeypatch.setattr(
            proximity,
            "close_pairs",
            lambda *args: pair_dfs.append(close_pairs(*args)) or pair_dfs[-1],
        )
        rows = (
            _make_sighting(name, rng.uniform(100, 900), rng.uniform(100, 900))
            for name in ["Owl", "Fox"] * count
        )
        assert (
            _find_nearest_introduced(spark, with_record_ids(rows))
            .filter("nearest_id IS NOT NULL")
            .count()
            == count
        )
        return sum(df.count() for df in pair_dfs)

    assert count_candidate_pairs(500) <= 5 * count_candidate_pairs(100)


@pytest.mark.parametrize("id_step", [1, 2**52])
def test_expanding_radius_search_handles_boundaries_duplicates_and_nulls(
    id_step, spark, request
):
    if id_step > 1:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(2)

    def make_random_sighting(spread_m: int) -> dict:
        species = rng.choice(["Owl", "Fox", "Fox", "Both"])
        day = rng.choice([0, 1, 1, 2, 365, 366, 900])
        return _make_sighting(
            species, rng.gauss(500, spread_m), rng.gauss(400, spread_m), day
        )

    rows = with_record_ids(
        (make_random_sighting(spread_m) for spread_m in [450] * 700 + [2000] * 200),
        start=-400,
    )
    # Synthetic edge cases: duplicate rows, IDs from the dense site reused at a distant location, and nulls.
    rows += rows[:20] + [
        {**_make_sighting("Owl", 50_000, 3), "record_id": record_id}
        for record_id in range(30)
    ]
    rows += with_record_ids(
        [
            _make_sighting("Fox", 50_000, 0),
            _make_sighting(None, 500, 400),
            _make_sighting("Owl", 500, 400, -1),
        ],
        start=1000,
    )
    rows = [{**row, "record_id": row["record_id"] * id_step} for row in rows]
    invalid_rows = with_record_ids(
        (
            {**_make_sighting("Both", 500, 400), column: None}
            for column in ("latitude", "event_date")
        ),
        start=2000,
    )

    owls, foxes = (
        [row for row in rows if row["species"] in (name, "Both")]
        for name in ("Owl", "Fox")
    )
    neighbours = {owl["record_id"]: [] for owl in owls}
    for owl in owls:
        for fox in foxes:
            dist_m = math.floor(
                haversine_m(
                    owl["latitude"], owl["longitude"], fox["latitude"], fox["longitude"]
                )
                + 0.5
            )
            if (
                dist_m <= 1000
                and 0 <= owl["day"] - fox["day"] <= 365
                and owl["record_id"] != fox["record_id"]
            ):
                neighbours[owl["record_id"]].append(
                    (dist_m, fox["record_id"], fox["species"])
                )
    expected = [(None, "Both", None, None, None)]
    for owl in owls:
        dist_m, nearest_id, species = min(
            neighbours[owl["record_id"]], default=(None,) * 3
        )
        expected.append((owl["record_id"], owl["species"], nearest_id, species, dist_m))
    assert_same_rows(
        _find_nearest_introduced(
            spark, [*rows, *invalid_rows, _make_sighting("Both", 500, 400, 1)]
        ),
        expected,
    )


def test_finds_no_neighbour_without_introduced_sightings(spark):
    assert_same_rows(
        _find_nearest_introduced(spark, with_record_ids([_make_sighting("Owl", 0, 0)])),
        [(1, "Owl", None, None, None)],
    )
    assert_same_rows(_find_nearest_introduced(spark, []), [])
