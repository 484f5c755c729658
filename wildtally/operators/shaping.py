"""DataFrame transformations and partitioning helpers shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from wildtally.operators.checkpoints import MeasuredFrame, checkpoint_with_stats
from wildtally.operators.joins import join_lookup
from wildtally.schema import NUMERIC_COLUMNS
from wildtally.session import TASK_ROWS

# Minimum number of rows that justifies the overhead of a separate task.
MIN_TASK_ROWS = 10_000
# Above this many partitions, shuffle overhead outweighs the benefit of smaller tasks.
MAX_TASKS = 200_000


def add_missing_columns(
    sightings: DataFrame, columns: Sequence[str], text: str | None = None
) -> DataFrame:
    """Add any missing ``columns``, filling numeric columns with null and string columns with ``text``."""
    missing_columns = {
        name: (
            lit(None).cast("double")
            if name in NUMERIC_COLUMNS
            else lit(text).cast("string")
        )
        for name in columns
        if name not in sightings.columns
    }
    return sightings.withColumns(missing_columns) if missing_columns else sightings


def filter_by_min_key_count(
    df: DataFrame, keys: Sequence[str], min_count: int
) -> DataFrame:
    """Keep rows whose ``keys`` occur at least ``min_count`` times.

    Uses a semi join because a window would send all rows of a hot key to one task.
    """
    frequent_keys = (
        df.groupBy(*keys).count().filter(f"count >= {min_count}").select(*keys)
    )
    return join_lookup(df, frequent_keys, keys, "left_semi")


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group when grouping by ``keys``."""
    return df.groupBy(*keys).count().selectExpr("coalesce(max(count), 0)").first()[0]


def estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    """Estimate a task count for ``num_rows`` that uses the available cores without creating oversized tasks."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // MIN_TASK_ROWS)
    return min(max(parallelism, num_rows // TASK_ROWS.of(spark) + 1), MAX_TASKS)


def repartition_by_keys(table: MeasuredFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys``. The caller must ensure that every group fits in a single task."""
    df = table.rows
    return (
        df.repartition(estimate_task_count(df.sparkSession, table.count), *keys)
        if keys
        else df.coalesce(1)
    )


def assign_range_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition id as ``part``, splitting even a hot key across tasks.

    Range boundaries are sampled, so checkpoint the result before reusing it.
    """
    checkpointed = checkpoint_with_stats(df)
    partitioned = checkpointed.rows.repartitionByRange(
        estimate_task_count(df.sparkSession, checkpointed.count), *order_cols
    )
    return partitioned.withColumn("part", spark_partition_id())
