"""Running counts over groups that may be far too large for one window partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from wildtally.operators.checkpoints import checkpoint
from wildtally.operators.joins import join_lookup
from wildtally.operators.shaping import assign_range_partitions


def count_preceding_rows(
    df: DataFrame, key: str, order_col: str, kind: str, counted: str
) -> DataFrame:
    """Count each key's preceding rows by ``order_col``, overall (``earlier``) and per ``kind`` (``earlier_of_kind``).

    Only rows where the boolean column ``counted`` is true are counted, and they must be unique on ``order_col``.
    Counts are computed within evenly sized range partitions, then offset by the totals of preceding partitions.
    """

    def exclusive_sum_sql(value: str, partition_by: str, order_by: str) -> str:
        return f"sum({value}) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - {value}"

    increment = f"int({counted})"
    sort_keys = f"{order_col}, {counted}"
    local_counts = checkpoint(
        assign_range_partitions(df, [key, order_col]).selectExpr(
            "*",
            f"{exclusive_sum_sql(increment, f'{key}, part', sort_keys)} AS earlier",
            f"{exclusive_sum_sql(increment, f'{key}, part, {kind}', sort_keys)} AS earlier_of_kind",
        )
    )
    partition_offsets = (
        local_counts.groupBy(key, "part", kind)
        .agg(count_if(counted).alias("total"))
        .selectExpr(
            key,
            "part",
            kind,
            f"""coalesce(sum(total) OVER (PARTITION BY {key} ORDER BY part
                                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS carried""",
            f"{exclusive_sum_sql('total', f'{key}, {kind}', 'part')} AS carried_of_kind",
        )
    )
    return join_lookup(local_counts, partition_offsets, [key, "part", kind]).selectExpr(
        *df.columns,
        "earlier + carried AS earlier",
        "earlier_of_kind + carried_of_kind AS earlier_of_kind",
    )
