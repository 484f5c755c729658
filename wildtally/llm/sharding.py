"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018), using only DataFrame operations.

Keys and the virtual nodes of all shards are hashed onto one ring and numbered in ring order. The keys between two
nodes then form a contiguous offset range, so overflow is computed on one row per node regardless of the key count.
In each round, every pending range moves clockwise to the next node whose shard has spare capacity, and each shard
accepts as many keys as fit. Any round that leaves keys pending has filled a shard, which guarantees termination.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, lit, xxhash64

from wildtally.llm.tables import prepare_join_side, with_unique_key, save_sorted
from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.numbering import with_offsets

VIRTUAL_NODES = 512
_RING_END = (1 << 63) - 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a ``slot``, numbered consecutively from 0 within the shard.

    No shard gets more than ``ceil((1 + slack) * num_rows / num_shards)`` rows. With no slack, shard sizes differ
    by at most one; with more, fewer rows move when shards or rows are added. Only ``doc_id`` is hashed, so texts
    may be null, duplicated or of any length. Rows that share an id, including null, hash to the same ring position
    and overflow from there. Existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Expected at least one shard and virtual node, and no negative slack"
        )
    table = with_unique_key(docs)
    keys = table.select(xxhash64("doc_id").alias("point"))
    nodes = build_hash_ring(docs.sparkSession, num_shards, virtual_nodes)
    # End the ring with a sentinel node that has no shard, so that the keys before it wrap around.
    sentinel = docs.sparkSession.range(1).select(lit(_RING_END).alias("point"))
    ring_entries = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [keys, nodes, sentinel]
    )
    ring = save_sorted(
        ring_entries, ["point", asc_nulls_last("row"), asc_nulls_last("shard")]
    )
    numbered = with_offsets(ring.rows)

    num_nodes = num_shards * virtual_nodes + 1
    num_rows = ring.count - num_nodes
    balanced_capacity_sql = (
        f"{num_rows // num_shards}L + int(shard < {num_rows % num_shards})"
    )
    capacity_sql = (
        f"{math.ceil((1 + slack) * num_rows / num_shards)}L"
        if slack
        else balanced_capacity_sql
    )
    ranges = _allocate_key_ranges(numbered.filter("row IS NULL"), capacity_sql)

    # Bin the offsets to turn the range join into an equi-join. There are at most a few range rows per node.
    stride = ring.count // num_nodes + 1
    bins = ranges.selectExpr(
        "*",
        f"explode(sequence(start DIV {stride}, (start + admitted - 1) DIV {stride})) AS cell",
    )
    binned_keys = numbered.filter("row IS NOT NULL").selectExpr(
        "row", "offset", f"offset DIV {stride} AS cell"
    )
    matched = binned_keys.join(broadcast(bins), "cell").filter(
        "offset >= start AND offset < start + admitted"
    )
    assignments = matched.selectExpr(
        "row", "target AS shard", "first_slot + offset - start AS slot"
    )
    return table.extended(prepare_join_side(assignments), "inner")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet to a new ``output_dir``, partitioned by shard and sorted by slot, and read it back."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Return the ``point`` and ``shard`` of each virtual node. A shard's points do not depend on ``num_shards``."""
    nodes = spark.range(0, num_shards * virtual_nodes, numPartitions=1)
    shard_sql = f"int(id DIV {virtual_nodes})"
    return nodes.selectExpr(
        f"xxhash64('node', {shard_sql}, id % {virtual_nodes}) AS point",
        f"{shard_sql} AS shard",
    )


def _allocate_key_ranges(nodes: DataFrame, capacity_sql: str) -> DataFrame:
    """Return ranges of ``admitted`` keys from offset ``start``, each with its ``target`` shard and ``first_slot``."""
    arcs = nodes.selectExpr(
        "offset", "shard", "lag(offset, 1, -1) OVER (ORDER BY offset) + 1 AS start"
    )
    node_capacity_sql = f"if(shard IS NULL, 0, {capacity_sql}) AS capacity"
    arcs = checkpoint(
        arcs.selectExpr(
            "*", "offset - start AS waiting", node_capacity_sql, "0L AS load"
        )
    )
    allocations = []
    while True:
        round_result = checkpoint_with_stats(
            _allocate_round(arcs), left=expr("sum(waiting - admitted)")
        )
        allocations.append(
            round_result.rows.filter("admitted > 0").select(
                "start", "admitted", "target", "first_slot"
            )
        )
        if not round_result.figures["left"]:
            return reduce(DataFrame.unionByName, allocations)
        added_load = (
            allocations[-1]
            .coalesce(1)
            .groupBy(col("target").alias("shard"))
            .agg(expr("sum(admitted) AS intake"))
        )
        arcs = round_result.rows.join(
            broadcast(added_load), "shard", "left"
        ).selectExpr(
            "offset",
            "shard",
            "start + admitted AS start",
            "waiting - admitted AS waiting",
            "capacity",
            "load + coalesce(intake, 0) AS load",
        )


def _allocate_round(arcs: DataFrame) -> DataFrame:
    """Run one round: find each arc's next shard with spare capacity and the number of pending keys it accepts."""
    available_sql = "if(load < capacity, struct(shard, capacity, load), NULL)"
    next_shard_sql = f"last({available_sql}, true) OVER (ORDER BY offset DESC)"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    wraparound_sql = (
        f"last({available_sql}, true) OVER (ORDER BY offset DESC {full_frame})"
    )
    routed = arcs.coalesce(1).selectExpr(
        "*", f"coalesce({next_shard_sql}, {wraparound_sql}) AS host"
    )
    first_slot_sql = "host.load + sum(waiting) OVER (PARTITION BY host.shard ORDER BY offset) - waiting"
    queued = routed.selectExpr(
        "*", "host.shard AS target", f"{first_slot_sql} AS first_slot"
    )
    return queued.selectExpr(
        "*", "greatest(0, least(waiting, host.capacity - first_slot)) AS admitted"
    ).drop("host")
