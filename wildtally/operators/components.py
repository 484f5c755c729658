"""Connected components of a graph of any size and any diameter."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint_with_stats,
    measure_afresh,
)
from wildtally.operators.joins import join_lookup
from wildtally.operators.shaping import get_max_group_size, repartition_by_keys
from wildtally.session import TASK_ROWS


def connected_components(
    input_edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``within`` columns, ``node`` and ``component`` for every node with an edge to another node.

    Each edge has endpoints ``a`` and ``b``, and the ``within`` columns partition the edges into independent
    graphs. A component is labelled by one of its nodes.

    While any graph has too many edges for one task, each node is contracted into the neighbour with the lowest
    hash. This shrinks even a long chain by a constant factor per iteration. The remaining graphs are solved
    locally in tasks, and the labels are propagated back through the contractions.
    """
    within = list(within)
    max_edges = TASK_ROWS.of(input_edges.sparkSession)
    edges = checkpoint_with_stats(input_edges.select(*within, "a", "b").where("a != b"))
    mappings = []
    while (
        edges.count > max_edges and get_max_group_size(edges.rows, within) > max_edges
    ):
        mappings.append(_find_min_neighbours(edges.rows, within, seed=len(mappings)))
        edges = _contract_edges(edges.rows, mappings[-1], within)

    schema = edges.rows.selectExpr(*within, "a AS node", "a AS component").schema
    labels = repartition_by_keys(edges, within).mapInPandas(
        partial(_label_partition, within), schema
    )
    for mapping in reversed(mappings):
        labelled = join_lookup(
            mapping.rows,
            labels.withColumnRenamed("node", "merged"),
            [*within, "merged"],
            "left",
        )
        labels = labelled.selectExpr(
            *within, "node", "coalesce(component, merged) AS component"
        )
    return labels


def _find_min_neighbours(
    edges: DataFrame, within: list[str], seed: int
) -> MeasuredFrame:
    min_endpoint = f"least(struct(xxhash64(a, {seed}) AS luck, a AS id), struct(xxhash64(b, {seed}) AS luck, b AS id))"
    candidates = edges.selectExpr(
        *within, "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return checkpoint_with_stats(
        candidates.groupBy(*within, "node").agg(expr("min(offer).id AS merged"))
    )


def _contract_edges(
    edges: DataFrame, mapping: MeasuredFrame, within: list[str]
) -> MeasuredFrame:
    for endpoint in ("a", "b"):
        remapped = join_lookup(
            edges.withColumnRenamed(endpoint, "node"), mapping, [*within, "node"]
        )
        edges = remapped.drop("node").withColumnRenamed("merged", endpoint)
    undirected = edges.where("a != b").selectExpr(
        *within, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return measure_afresh(undirected.distinct())


def _label_partition(
    within: list[str], frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    batches = list(frames)
    if not batches:
        return
    edges = pd.concat(batches)
    endpoints = pd.concat(
        [
            edges[[*within, endpoint]].rename(columns={endpoint: "node"})
            for endpoint in ("a", "b")
        ]
    )
    node_indices = (
        endpoints.groupby([*within, "node"], sort=False, dropna=False)
        .ngroup()
        .to_numpy()
    )
    nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
    a, b = np.split(node_indices, 2)

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield nodes.assign(component=nodes["node"].to_numpy()[root])
