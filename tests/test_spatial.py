"""Compare spatial and graph jobs with brute force, covering dense clusters, duplicates, the antimeridian and a pole."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    point_in_polygon,
    reference_components,
    haversine_m,
    ring,
    to_tuples,
    make_sightings_df,
    square,
    table,
)
from wildtally.catalog import sql_definitions
from wildtally.plans.ecology.introduced import find_nearest_introduced_sighting
from wildtally.plans.ecology.ranges import (
    run_species_median_centre,
    run_species_range_size,
    run_species_subpopulations,
    run_threatened_hotspots,
    find_threatened_hotspots,
)
from wildtally.plans.quality.duplicates import find_cross_source_duplicates
from wildtally.plans.quality.names import cluster_name_spellings
from wildtally.plans.reserves.boundaries import reserve_dissolve, run_reserve_dissolve
from wildtally.plans.reserves.protection import run_reserve_priority_ranking
from wildtally.sources.tables import create_small_dataframe


@pytest.fixture(params=["compared one by one", "searched through summaries"])
def either_strategy(request):
    if request.param == "searched through summaries":
        request.getfixturevalue("small_tasks")


def _generate_points(rng: random.Random, spread_m: float) -> list[dict]:
    """Generate a dense cluster, duplicate points, and sparse clusters across the antimeridian and around a pole."""
    spread_deg = spread_m / 111_195
    positions = [
        (rng.gauss(-35, spread_deg), rng.gauss(150, spread_deg)) for _ in range(350)
    ] + [(-35.0, 150.0)] * 150
    positions += [
        (rng.gauss(60, spread_deg), (rng.gauss(0, 4 * spread_deg) % 360) - 180)
        for _ in range(60)
    ]
    positions += [
        (90 - abs(rng.gauss(0, 2 * spread_deg)), rng.uniform(-180, 180))
        for _ in range(60)
    ]
    rng.shuffle(positions)
    return [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in positions
    ]


def _distance_m(a: dict, b: dict) -> float:
    return haversine_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def _make_names_df(spark, *names: str):
    return create_small_dataframe(spark, [(name,) for name in names], "name string")


def _reference_hotspots(points: dict[int, dict]) -> list[tuple]:
    lat_bands = defaultdict(list)
    for record_id, point in points.items():
        for offset in (-1, 0, 1):
            lat_bands[point["species"], point["latitude"] // 0.003 + offset].append(
                record_id
            )
    neighbours = {
        record_id: [
            other
            for other in lat_bands[point["species"], point["latitude"] // 0.003]
            if _distance_m(point, points[other]) <= 300
        ]
        for record_id, point in points.items()
    }
    core_ids = {record_id for record_id in points if len(neighbours[record_id]) >= 5}
    clusters = reference_components(
        core_ids, ((a, b) for a in core_ids for b in neighbours[a])
    )
    cluster_ids = {
        record_id: min_id
        for cluster in clusters
        for min_id in [min(cluster)]
        for record_id in cluster
    }
    assignments = []
    for record_id, point in points.items():
        cluster_id = min(
            (
                cluster_ids[other]
                for other in neighbours[record_id]
                if other in core_ids
            ),
            default=None,
        )
        point_type = (
            "core"
            if record_id in core_ids
            else "noise" if cluster_id is None else "border"
        )
        assignments.append((record_id, point["species"], point_type, cluster_id))
    return assignments


def test_hotspots(spark, either_strategy):
    rng = random.Random(3)
    rows = [
        {**point, "species": rng.choice("AAAB")} for point in _generate_points(rng, 700)
    ]
    # Add pairs of clusters just over the neighbourhood radius apart; only their outermost points may be neighbours.
    for pair_index, side, _ in product(range(6), (0, 1), range(50)):
        north_m = side * (310 + 8 * pair_index) + rng.uniform(-15, 15)
        rows.append(
            {
                "latitude": north_m / 111_195,
                "longitude": pair_index + rng.uniform(0, 0.0003),
                "species": "A",
            }
        )
    hotspots_df = find_threatened_hotspots(
        make_sightings_df(spark, [*rows, {"species": "A"}]),
        _make_names_df(spark, "A", "B"),
    )
    expected = _reference_hotspots(dict(enumerate(rows, 1)))
    assert {row[2] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(hotspots_df, expected)


def test_hotspots_on_sample_data(spark, data_dir, ask):
    points = ask(
        """SELECT record_id, species, latitude, longitude FROM sightings
                    WHERE located AND species IN (SELECT scientific_name FROM species_statuses)"""
    ).to_pylist()
    assert_same_rows(
        run_threatened_hotspots(spark, data_dir),
        _reference_hotspots({p["record_id"]: p for p in points}),
    )


def test_cross_source_duplicates(spark, either_strategy):
    rng = random.Random(4)
    timestamps = ["2020-01-01T10:00Z", "2020-01-01T20:00:00+10:00"]
    rows = [
        {
            **point,
            "species": "A",
            "event_date": rng.choice(timestamps),
            "data_resource_name": rng.choice("XXYZ"),
        }
        for point in _generate_points(rng, 70)
    ]
    expected = []
    for record_id, row in enumerate(rows, 1):
        earlier_matches = [
            (other_id, other["data_resource_name"])
            for other_id, other in enumerate(rows[: record_id - 1], 1)
            if other["data_resource_name"] != row["data_resource_name"]
            and _distance_m(row, other) <= 100
        ]
        expected += (
            [(record_id, *earlier_matches[0], len(earlier_matches))]
            if earlier_matches
            else []
        )
    assert_same_rows(
        find_cross_source_duplicates(make_sightings_df(spark, rows)), expected
    )


def test_nearest_introduced_sightings(spark, either_strategy):
    rng = random.Random(5)
    rows = [
        {
            **point,
            "species": rng.choice(["Prey", "Fox", "Fox", "Both"]),
            "day": rng.choice([0, 1, 300, 365, 366, 700]),
        }
        for point in _generate_points(rng, 900)
    ]
    rows += [{"latitude": 1.0, "longitude": 1.0, "species": "Both", "day": 0}] * 40
    rows += [
        {
            "latitude": 2.0,
            "longitude": 2.0,
            "species": "Both",
            "day": rng.randrange(800),
        }
        for _ in range(150)
    ]
    expected = []
    for record_id, row in enumerate(rows, 1):
        candidates = [
            (math.floor(_distance_m(row, other) + 0.5), other_id, other["species"])
            for other_id, other in enumerate(rows, 1)
            if other["species"] != "Prey"
            and other_id != record_id
            and 0 <= row["day"] - other["day"] <= 365
        ]
        distance, nearest_id, species = min(
            (c for c in candidates if c[0] <= 1000), default=(None,) * 3
        )
        expected += (
            [(record_id, row["species"], nearest_id, species, distance)]
            if row["species"] != "Fox"
            else []
        )
    sightings_df = make_sightings_df(
        spark,
        (
            {**row, "event_date": str(date(1969, 6, 1) + timedelta(row["day"]))}
            for row in rows
        ),
    )
    nearest_id = find_nearest_introduced_sighting(
        sightings_df,
        _make_names_df(spark, "Prey", "Both"),
        _make_names_df(spark, "Fox", "Both"),
    )
    assert_same_rows(nearest_id, expected)


def test_dissolve_merges_only_intersecting_reserves(spark):
    rings = {
        1: square(0, 0, 10),
        2: square(4, 4, 0.001),
        3: square(10, 10, 1),
        4: ring((10.5, 9), (10.6, 9), (10.6, 12), (10.5, 12)),
        5: ring((20, 0), (24, 0), (20, 4)),
        6: ring((24, 4), (24, 1), (21, 4)),
        7: square(30, 0, 1),
        8: square(30, 0, 1),
        9: square(31, 0.25, 0.5),
        10: square(32, 0, 1),
        11: ring((0, 0), (30, 0.5), (0, 0)),
        12: [*square(0, 0, 40), {"lon": None, "lat": 1.0}],
        13: None,
    }
    reserves_df = table(
        spark,
        "reserves",
        ({"reserve_id": key, "ring": points} for key, points in rings.items()),
    )
    points = [
        (4.0005, 4.0005, "A"),
        (10.55, 10.5, "A"),
        (1.0, 1.0, None),
        (30.5, 0.5, "B"),
        (22.2, 2.2, "C"),
    ]
    sightings_df = make_sightings_df(
        spark,
        ({"longitude": x, "latitude": y, "species": name} for x, y, name in points),
    )
    expected = [(1, 4, 3, 1), (5, 1, 0, 0), (6, 1, 0, 0), (7, 3, 1, 1), (10, 1, 0, 0)]
    assert_same_rows(reserve_dissolve(sightings_df, reserves_df), expected)


def test_reserve_dissolve_on_sample_data(spark, data_dir, ask):
    rings = {
        reserve_id: boundary
        for reserve_id, boundary in to_tuples(
            ask("SELECT reserve_id, ring FROM reserves WHERE ring IS NOT NULL")
        )
        if all(
            point and np.isfinite(np.array([*point.values()], float)).all()
            for point in boundary
        )
        and len({tuple(point.values()) for point in boundary}) >= 3
    }
    vertices = {
        key: np.array([complex(point["lon"], point["lat"]) for point in rings[key]])
        for key in rings
    }
    bboxes = {
        key: [(axis.min(), axis.max()) for axis in (points.real, points.imag)]
        for key, points in vertices.items()
    }

    def straddles(a: int, b: int) -> np.ndarray:
        edges = np.roll(vertices[a], -1) - vertices[a]
        sides = np.sign(
            (edges.conj()[:, None] * (vertices[b] - vertices[a][:, None])).imag
        )
        return (sides * np.roll(sides, -1, axis=1) <= 0) & (
            abs(sides) + abs(np.roll(sides, -1, axis=1)) > 0
        )

    def intersects(a: int, b: int) -> bool:
        if any(
            left[0] > right[1] or right[0] > left[1]
            for left, right in zip(bboxes[a], bboxes[b], strict=True)
        ):
            return False
        contains_vertex = point_in_polygon(rings[a], **rings[b][0]) or point_in_polygon(
            rings[b], **rings[a][0]
        )
        return contains_vertex or (straddles(a, b) & straddles(b, a).T).any()

    spatial_join_sql = sql_definitions()["sightings_in_reserves"]
    query = f"SELECT reserve_id, record_id, species FROM ({spatial_join_sql}) JOIN occurrences"
    matched_rows = to_tuples(
        ask(f"{query} USING (record_id) WHERE reserve_id IS NOT NULL")
    )
    expected = []
    for block in reference_components(
        rings, (pair for pair in combinations(rings, 2) if intersects(*pair))
    ):
        sightings = {row[1:] for row in matched_rows if row[0] in block}
        expected.append(
            (
                min(block),
                len(block),
                len(sightings),
                len({species for _, species in sightings} - {None}),
            )
        )
    assert max(row[1] for row in expected) > 2
    assert_same_rows(run_reserve_dissolve(spark, data_dir), expected)


def test_reserve_priorities(spark, data_dir, ask):
    coverage = defaultdict(set)
    query = """SELECT reserve_id, species FROM reserve_sightings
                  WHERE species IN (SELECT scientific_name FROM species_statuses)"""
    for reserve_id, species in to_tuples(ask(query)):
        coverage[reserve_id].add(species)
    expected, covered = [], set()
    while (
        added := coverage[
            best_id := max(
                coverage,
                key=lambda reserve: (len(coverage[reserve] - covered), -reserve),
            )
        ]
        - covered
    ):
        covered |= added
        expected.append(
            (
                len(expected) + 1,
                best_id,
                len(coverage[best_id]),
                len(added),
                len(covered),
            )
        )
    assert_same_rows(run_reserve_priority_ranking(spark, data_dir), expected)


@pytest.fixture(scope="module")
def positions(ask) -> dict[str, list[tuple[float, float]]]:
    by_species = defaultdict(list)
    for species, *position in to_tuples(
        ask("SELECT species, longitude, latitude FROM sightings WHERE located")
    ):
        by_species[species].append(tuple(position))
    return {
        species: points for species, points in by_species.items() if species is not None
    }


def test_subpopulations(spark, data_dir, positions):
    expected = []
    for species, points in positions.items():
        cell_counts = Counter(
            (math.floor(lon * 10), math.floor(lat * 10)) for lon, lat in points
        )
        edges = (
            ((x, y), (x + dx, y + dy))
            for x, y in cell_counts
            for dx, dy in product((-1, 0, 1), repeat=2)
        )
        for component in reference_components(cell_counts, edges):
            sighting_count = sum(cell_counts[cell] for cell in component)
            expected.append(
                (
                    species,
                    *min(component),
                    len(component),
                    sighting_count,
                    sighting_count / len(points),
                )
            )
    assert_same_rows(run_species_subpopulations(spark, data_dir), expected)


def test_range_sizes(spark, data_dir, positions):
    def compute_half_hull_area(points: list[tuple[float, float]]) -> float:
        chain: list[complex] = []
        for point in (complex(*point) for point in points):
            while (
                len(chain) > 1
                and ((chain[-1] - chain[-2]).conjugate() * (point - chain[-2])).imag
                <= 0
            ):
                chain.pop()
            chain.append(point)
        return (
            sum(
                ((a - chain[0]).conjugate() * (b - chain[0])).imag
                for a, b in pairwise(chain)
            )
            / 2
        )

    expected = []
    for species, points in positions.items():
        projected = sorted(
            (111.195 * lon * math.cos(math.radians(lat)), 111.195 * lat)
            for lon, lat in set(points) - {(0, 0)}
        )
        occupied_area = 4 * len({(x // 2, y // 2) for x, y in projected})
        extent = max(
            compute_half_hull_area(projected) + compute_half_hull_area(projected[::-1]),
            float(occupied_area),
        )
        expected += (
            [(species, len(projected), occupied_area, extent)] if projected else []
        )
    assert_same_rows(run_species_range_size(spark, data_dir), expected)


def test_median_centre_minimises_mean_distance(spark, data_dir, positions):
    centres = to_tuples(run_species_median_centre(spark, data_dir))
    assert {row[:2] for row in centres} == {
        (species, len(points)) for species, points in positions.items()
    }
    for species, count, latitude, longitude, mean_distance in centres:
        points = positions[species]
        expected_mean, *candidate_means = (
            sum(math.dist(centre, p) for p in points) / count
            for centre in [(longitude, latitude), *points[:20]]
        )
        assert mean_distance == pytest.approx(expected_mean, abs=1e-12)
        assert mean_distance <= 1.001 * min(candidate_means)


def test_spelling_clusters(spark):
    rng = random.Random(6)
    # Use random names so that every type of single-character edit occurs.
    names = [
        "".join(rng.choices("abcdAé🐾", k=rng.randint(1, 6))) for _ in range(300)
    ] + ["x" * 300, "x" * 299 + "y"]
    counts = Counter(names)

    def is_within_one_edit(a: str, b: str) -> bool:
        a, b = sorted((a.lower(), b.lower()), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for cluster in reference_components(
            counts,
            (pair for pair in combinations(counts, 2) if is_within_one_edit(*pair)),
        )
        for name in cluster
    ]
    raw_names = [f" {name} (x)" for name in names] + [None, "(x)"]
    assert_same_rows(
        cluster_name_spellings(
            make_sightings_df(spark, ({"scientific_name": name} for name in raw_names))
        ),
        expected,
    )
