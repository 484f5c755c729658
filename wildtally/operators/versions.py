"""Build SCD Type 2 history from each key's ordered states without sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, lag, lead, max_by, row_number

from wildtally.operators.checkpoints import checkpoint
from wildtally.operators.shaping import assign_range_partitions


def build_scd2_history(
    events: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return ``key``, ``version_no``, ``state``, ``valid_from`` and ``valid_to`` for each run of identical states.

    ``events`` must have a ``state`` struct, its start time ``valid_from``, and ``order_cols`` that are unique
    within a key. Each version ends when the next begins; the current version has a null ``valid_to``.

    Changes are detected within evenly sized range partitions. A one-row summary per key and partition then
    propagates version numbers and end dates across partition boundaries.
    """
    partition_window = Window.partitionBy(key, "part").orderBy(*order_cols)
    state_runs = checkpoint(
        assign_range_partitions(events, [key, *order_cols])
        .withColumn("state_before", lag("state").over(partition_window))
        .filter("NOT state <=> state_before")
        .select(
            key,
            "part",
            "state",
            "valid_from",
            row_number().over(partition_window).alias("run_no"),
            lead("valid_from").over(partition_window).alias("valid_to"),
        )
    )

    key_window_sql = f"PARTITION BY {key} ORDER BY part"
    partition_boundaries = (
        state_runs.groupBy(key, "part")
        .agg(
            count("*").alias("runs"),
            expr("min_by(struct(state, valid_from, valid_to), run_no) AS first_run"),
            max_by("state", "run_no").alias("last_state"),
        )
        .withColumn(
            "continued",
            expr(f"int(first_run.state <=> lag(last_state) OVER ({key_window_sql}))"),
        )
        .selectExpr(
            key,
            "part",
            "continued",
            f"sum(runs - continued) OVER ({key_window_sql}) - runs AS shift",
            f"""last(if(continued = 1, first_run.valid_to, first_run.valid_from)) IGNORE NULLS
                OVER ({key_window_sql} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_change""",
        )
    )
    return (
        state_runs.join(partition_boundaries, [key, "part"])
        .filter("run_no > continued")
        .selectExpr(
            key,
            "int(run_no + shift) AS version_no",
            "state",
            "valid_from",
            "coalesce(valid_to, next_change) AS valid_to",
        )
    )
