"""Force the operators' strategies for large and skewed data on small inputs and compare with brute-force results."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    reference_components,
    to_tuples,
    make_sightings_df,
)
from wildtally.operators import ConvergenceError
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.operators.components import connected_components
from wildtally.operators.cooccurrence import find_frequent_pairs
from wildtally.operators.geometric_median import compute_geometric_medians
from wildtally.operators.hulls import compute_convex_hull_areas
from wildtally.operators.joins import join_lookup
from wildtally.operators.medians import compute_exact_medians
from wildtally.operators.set_cover import greedy_set_cover
from wildtally.operators.versions import build_scd2_history
from wildtally.plans.ecology.observers import summarise_observer_effort
from wildtally.session import temporary_settings
from wildtally.sources.tables import create_small_dataframe


@pytest.fixture
def chance() -> random.Random:
    return random.Random(0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(how, spark, small_tasks, no_broadcasts):
    facts_df = spark.range(900, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key bigint, value string",
    )
    assert_same_rows(
        join_lookup(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, small_tasks, no_broadcasts
):
    skewed_df = spark.range(1600, numPartitions=16).selectExpr("0L AS key")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookup(
            skewed_df, create_small_dataframe(spark, [(0,)], "key bigint"), ["key"]
        )
        partition_sizes = Counter(to_tuples(joined_df.select(spark_partition_id())))
    assert (
        sum(partition_sizes.values()) == 1600 and max(partition_sizes.values()) <= 600
    )


def test_checkpoint_stats_do_not_double_count_retried_tasks(spark):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise InterruptedError
            yield batch

    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    result = checkpoint_with_stats(df, total=F.sum("id"))
    assert (result.count, result.figures["total"], result.rows.count()) == (
        100_000,
        sum(range(100_000)),
        100_000,
    )


def test_connected_components_of_chain_star_and_random_graphs(
    spark, small_tasks, chance
):
    graphs = {
        "chain": list(pairwise(range(300))),
        "star": [(5, leaf) for leaf in range(200)],
        "scraps": [(chance.randrange(300), chance.randrange(300)) for _ in range(140)],
    }
    edges_df = create_small_dataframe(
        spark,
        [(name, *edge) for name in graphs for edge in graphs[name]],
        "graph string, a int, b int",
    )
    labels = connected_components(edges_df, ["graph"]).toPandas()
    for name, graph in graphs.items():
        expected = reference_components(
            {node for a, b in graph if a != b for node in (a, b)}, graph
        )
        actual = labels[labels.graph == name].groupby("component").node.apply(sorted)
        assert sorted(actual) == sorted(map(sorted, expected))


def test_exact_medians_of_groups_exceeding_task_size(spark, small_tasks, chance):
    groups = {
        "even": [chance.gauss(0, 1) for _ in range(140_000)],
        "split at the middle": [chance.random() + 1000 * (i % 2) for i in range(6000)],
        "mostly one value": [7.0] * 3000 + [chance.uniform(0, 20) for _ in range(3001)],
        "one value": [1.5] * 5000,
        "small": [3.0, 1.0, 10.0, 2.0],
    }
    rows = [
        (name, value, -value) for name, values in groups.items() for value in values
    ]
    medians_df = compute_exact_medians(
        checkpoint_with_stats(
            create_small_dataframe(spark, rows, "name string, a double, b double")
        ),
        "name",
        ["a", "b"],
    )
    expected = [
        (name, len(values), statistics.median(values), -statistics.median(values))
        for name, values in groups.items()
    ]
    assert sorted(to_tuples(medians_df)) == sorted(expected)


def test_convex_hull_areas_of_point_sets_exceeding_task_size(
    spark, small_tasks, chance
):
    point_sets = {
        "square": [
            (0, 0),
            (0, 2),
            (2, 2),
            (2, 0),
            *((chance.uniform(0, 2), chance.uniform(0, 2)) for _ in range(400)),
        ],
        "polygon": [
            (math.cos(step * math.tau / 100), math.sin(step * math.tau / 100))
            for step in range(100)
        ],
        "grid": [(x, y) for x in range(6) for y in range(4)],
        "line": [(1, y) for y in range(5)],
        "point": [(3, 3)],
    }
    rows = [
        (name, float(x), float(y))
        for name, points in point_sets.items()
        for x, y in points
    ]
    areas_df = compute_convex_hull_areas(
        create_small_dataframe(spark, rows, "name string, x double, y double"), "name"
    )
    expected = {
        "square": 4.0,
        "polygon": 50 * math.sin(math.tau / 100),
        "grid": 15.0,
        "line": 0.0,
        "point": 0.0,
    }
    assert_same_rows(areas_df, expected.items())


def test_geometric_medians_are_near_optimal_for_edge_cases(spark, chance):
    point_sets = {
        "one place": [0.1 + 0.7j] * 3,
        "nearly balanced": [0j] * 1000 + [1 + 0j] * 1001,
        "stray": [
            complex(chance.gauss(150, 0.01), chance.gauss(-35, 0.01))
            for _ in range(3000)
        ]
        + [0j, -35 + 150j],
        "on a line": [complex(x, 2 * x) for x in (0, 1, 2, 3, 100)],
        "obtuse": [0j, 10 + 0j, -10 + 1j],
        "two clumps": [
            complex(chance.gauss(mean_x, 1e-4), chance.gauss(0, 1e-4))
            for mean_x in [0] * 40 + [9] * 41
        ],
    }
    rows = [
        (name, point.real, point.imag)
        for name, points in point_sets.items()
        for point in points
    ]
    medians = to_tuples(
        compute_geometric_medians(
            create_small_dataframe(spark, rows, "name string, x double, y double"),
            "name",
        )
    )
    assert (
        len(medians) == len(point_sets) and ("one place", 3, 0.1, 0.7, 0.0) in medians
    )
    for name, count, x, y, mean_distance in medians:
        points = np.array(point_sets[name])
        best = points.mean()
        grid = np.add.outer(np.linspace(-1, 1, 9), 1j * np.linspace(-1, 1, 9)).ravel()
        for search_radius in np.geomspace(200, 1e-8, 120):
            best = min(
                best + search_radius * grid,
                key=lambda centre, points=points: abs(points - centre).mean(),
            )
        assert count == len(points)
        assert mean_distance == pytest.approx(abs(points - complex(x, y)).mean())
        assert mean_distance <= 1.001 * abs(points - best).mean()


def test_geometric_median_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("wildtally.operators.geometric_median.MAX_PASSES", 1)
    monkeypatch.setattr("wildtally.operators.geometric_median.SECTOR_RADIANS", 100.0)
    points_df = create_small_dataframe(
        spark,
        [(1, x, x * x % 7) for x in map(float, range(20))],
        "key int, x double, y double",
    )
    with pytest.raises(ConvergenceError):
        compute_geometric_medians(points_df, "key")


def test_counts_distinct_companions_in_large_overlapping_teams(spark, chance):
    teams = [range(2_000), range(1_500, 2_500), range(2_490, 2_520)]
    teams += [chance.sample(range(2_600), 3) for _ in range(300)]
    teammates = defaultdict(set)
    for team in teams:
        for observer in team:
            teammates[str(observer)].update(team)
    effort_df = summarise_observer_effort(
        make_sightings_df(
            spark, ({"recorded_by": "|".join(map(str, team))} for team in teams)
        )
    )
    assert_same_rows(
        effort_df.select("observer", "companions"),
        [(name, len(ids) - 1) for name, ids in teammates.items()],
    )


def test_scd2_history_of_key_spanning_multiple_tasks(spark, small_tasks, chance):
    states = {
        1: [chance.choice("ab") for _ in range(200)] + ["c"] * 300 + ["a", None, None],
        2: ["a"],
        3: [None] * 150,
    }
    rows = [
        (key, time, (state,))
        for key in states
        for time, state in enumerate(states[key])
    ]
    events_df = create_small_dataframe(
        spark, rows, "key int, valid_from int, state struct<name: string>"
    )
    expected = []
    for key, history in states.items():
        starts = [
            next(run)[0]
            for _, run in groupby(enumerate(history), key=lambda event: event[1])
        ]
        expected += [
            (key, version, history[start], start, end)
            for version, (start, end) in enumerate(pairwise([*starts, None]), 1)
        ]
    versions_df = build_scd2_history(events_df, "key", ["valid_from"])
    assert_same_rows(
        versions_df.select("key", "version_no", "state.name", "valid_from", "valid_to"),
        expected,
    )


def test_frequent_pairs_with_several_large_groups(spark, chance):
    groups = [
        chance.sample(range(400), size) for size in [390, 350, 300, 280, 1, *[5] * 60]
    ]
    rows = [(group_id, item) for group_id, items in enumerate(groups) for item in items]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b], len(groups))
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]
    assert_same_rows(
        find_frequent_pairs(
            checkpoint_with_stats(
                create_small_dataframe(spark, rows, "no int, item int")
            ),
            ["no"],
            "item",
            3,
        ),
        expected,
    )


def test_greedy_set_cover_starts_in_spark_and_finishes_locally(
    spark, small_tasks, chance
):
    item_sets = {set_id: set(chance.sample(range(40), 9)) for set_id in range(15)}
    rows = [(set_id, item) for set_id in item_sets for item in item_sets[set_id]]
    expected, uncovered = [], set().union(*item_sets.values())
    while uncovered:
        best_set_id = max(
            item_sets, key=lambda set_id: (len(item_sets[set_id] & uncovered), -set_id)
        )
        expected.append((best_set_id, len(item_sets[best_set_id] & uncovered)))
        uncovered -= item_sets[best_set_id]
    assert (
        list(
            greedy_set_cover(
                checkpoint_with_stats(
                    create_small_dataframe(spark, rows, "holder int, item int")
                ),
                "holder",
                "item",
            )
        )
        == expected
    )
