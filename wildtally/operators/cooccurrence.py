"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in every group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, count, desc, expr

from wildtally.functions.aggregates import total
from wildtally.operators.checkpoints import MeasuredFrame, checkpoint_with_stats
from wildtally.operators.joins import join_lookup, join_with_size_bound
from wildtally.operators.shaping import estimate_task_count

BLOCK_ITEMS = 128
# Counting a pair is cheap, so this many pairs count as one row when sizing tasks.
PAIRS_PER_ROW = 16


def find_frequent_pairs(
    memberships: MeasuredFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_support: int,
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` whose number of ``shared`` groups is at least ``min_support``.

    ``memberships`` must hold distinct rows of ``group_cols`` and ``item_col``. In the result, ``a_groups`` and
    ``b_groups`` count the groups containing each item, and ``all_groups`` is the total number of groups.

    Three optimisations limit the work. Items in fewer than ``min_support`` groups are pruned first. The
    ``min_support - 1`` largest groups (at most 31) are never expanded: a qualifying pair must also co-occur in
    another group, and their contribution comes from a bitmask on each item. Any other large group is split into
    blocks, whose cross products are distributed over all tasks and partially aggregated before the shuffle.
    """
    group_cols = list(group_cols)
    num_largest = min(min_support - 1, 31)
    sizes = checkpoint_with_stats(
        memberships.rows.groupBy(*group_cols).agg(count("*").alias("size"))
    )
    largest_groups = sizes.rows.orderBy(desc("size"), *group_cols).limit(num_largest)
    group_bits = largest_groups.selectExpr(
        f"posexplode(collect_list(struct({', '.join(group_cols)}))) AS (bit, giant)"
    )
    enriched = join_lookup(memberships.rows, sizes, group_cols).join(
        broadcast(group_bits.select("bit", "giant.*")), group_cols, "left"
    )
    frequent_items = checkpoint_with_stats(
        enriched.groupBy(item_col)
        .agg(
            count("*").alias("groups"),
            expr("coalesce(bit_or(shiftleft(1, bit)), 0) AS giants"),
        )
        .filter(f"groups >= {min_support}")
    )

    blocks = checkpoint_with_stats(
        join_lookup(
            enriched.filter("size > 1 AND bit IS NULL"),
            frequent_items,
            [item_col],
            "left_semi",
        )
        .withColumn("blocks", expr(f"ceil(size / {BLOCK_ITEMS})"))
        .groupBy(
            *group_cols, "blocks", expr(f"pmod(xxhash64({item_col}), blocks) AS block")
        )
        .agg(collect_list(item_col).alias("items")),
        products=total("blocks", where="blocks > 1"),
    )
    pairs = (
        _build_block_pairs(blocks, group_cols)
        .selectExpr("explode(firsts) AS a", "seconds")
        .selectExpr("a", "explode(seconds) AS b")
        .filter("a < b")
        .groupBy("a", "b")
        .count()
    )
    for side in ("a", "b"):
        item_stats = frequent_items.rows.toDF(side, f"{side}_groups", f"{side}_giants")
        pairs = join_with_size_bound(
            pairs, item_stats, frequent_items.size_bytes, [side]
        )
    return pairs.selectExpr(
        "a",
        "b",
        "count + bit_count(a_giants & b_giants) AS shared",
        "a_groups",
        "b_groups",
        f"{sizes.count}L AS all_groups",
    ).filter(f"shared >= {min_support}")


def _build_block_pairs(blocks: MeasuredFrame, group_cols: list[str]) -> DataFrame:
    """Return the item lists ``firsts`` and ``seconds`` for each ordered pair of blocks within a group."""
    single_block_pairs = blocks.rows.filter("blocks = 1").selectExpr(
        "items AS firsts", "items AS seconds"
    )
    if not blocks.figures["products"]:
        return single_block_pairs
    replicated = blocks.rows.filter("blocks > 1").withColumn(
        "partner", expr("explode(sequence(0L, blocks - 1))")
    )
    left = replicated.selectExpr(
        *group_cols, "block AS i", "partner AS j", "items AS firsts"
    )
    right = replicated.selectExpr(
        *group_cols, "partner AS i", "block AS j", "items AS seconds"
    )
    join_keys = [*group_cols, "i", "j"]
    num_tasks = estimate_task_count(
        replicated.sparkSession,
        blocks.figures["products"] * BLOCK_ITEMS**2 // PAIRS_PER_ROW,
    )
    multi_block_pairs = left.repartition(num_tasks, *join_keys).join(
        right.repartition(num_tasks, *join_keys), join_keys
    )
    return single_block_pairs.union(multi_block_pairs.select("firsts", "seconds"))
