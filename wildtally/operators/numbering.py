"""Consecutive row numbers and ranks for tables and groups that are too large for one window partition."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
)

from wildtally.functions.columns import ColumnOrName
from wildtally.operators.checkpoints import MeasuredFrame, measure_afresh
from wildtally.session import TASK_ROWS


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> MeasuredFrame:
    """Add a zero-based global row number as ``output_col``. ``order_by`` must have no ties."""
    partitioned = sort_into_partitions(df, order_by)
    return replace(
        partitioned,
        rows=with_offsets(partitioned.rows).withColumnRenamed("offset", output_col),
        is_saved=False,
    )


def sort_into_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> MeasuredFrame:
    """Sort and checkpoint ``df``, adding ``part`` (ascending partition ID) and ``seat`` (zero-based index within it).

    ``order_by`` must have no ties, which keeps the partitions balanced regardless of skew. ``df`` is read twice.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The low 33 bits of the ID are the row's index within its partition.
    row_index = monotonically_increasing_id() % (1 << 33)
    return measure_afresh(
        sorted_df.withColumns({"part": spark_partition_id(), "seat": row_index})
    )


def with_offsets(df: DataFrame, size_col: str | None = None) -> DataFrame:
    """Add ``offset`` to ``sort_into_partitions`` output: the count of preceding rows, or their ``size_col`` sum.

    Only one row per partition is collected and broadcast.
    """
    totals = df.groupBy("part").agg(expr(f"sum({size_col or 1}) AS total"))
    base_offsets = totals.selectExpr(
        "part", "sum(total) OVER (ORDER BY part) - total AS base"
    )
    local_offset = (
        f"sum({size_col}) OVER (PARTITION BY part ORDER BY seat) - {size_col}"
        if size_col
        else "seat"
    )
    result = df.join(broadcast(base_offsets), "part").withColumn(
        "offset", expr(f"base + {local_offset}")
    )
    return result.drop("part", "seat", "base")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], item_col: str, max_k: int, max_items: int
) -> DataFrame:
    """Return each group's top ``depth`` rows by descending ``score``, then ``item_col``, ranked from 1 in ``place``.

    ``depth`` must not exceed ``max_k``, which lets Spark limit each group before the shuffle. If ``max_items`` is
    too large for one task, the top rows are first selected within hash buckets of each group.
    """

    def take_top_k(candidates: DataFrame, *bucket_cols: ColumnOrName) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys, *bucket_cols).orderBy(desc("score"), item_col)
        )
        return candidates.withColumn("place", rank).filter(
            f"place <= {max_k} AND place <= depth"
        )

    num_buckets = max_items // TASK_ROWS.of(df.sparkSession) + 1
    return take_top_k(
        take_top_k(df, pmod(F.hash(item_col), num_buckets)) if num_buckets > 1 else df
    )
