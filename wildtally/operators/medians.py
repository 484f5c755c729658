"""Exact medians of groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, median

from wildtally.operators.checkpoints import MeasuredFrame, checkpoint_with_stats
from wildtally.operators.joins import join_lookup
from wildtally.session import TASK_ROWS

# A value that ``median`` buffers on the heap costs about as much as this many rows streamed through a task.
ROWS_PER_BUFFERED_VALUE = 10
QUANTILE_BUCKETS = 256
SKETCH_ACCURACY = 8 * QUANTILE_BUCKETS
# The new bounds are three quantile buckets apart, plus the sketch error on either side.
SHRINK_PER_PASS = QUANTILE_BUCKETS // 4


def compute_exact_medians(
    table: MeasuredFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``count`` and each column's ``median_<column>`` per ``key``. Values must be finite.

    Spark's ``median`` buffers all distinct values of a group in one task. For a large group, quantile sketches
    first find bounds guaranteed to contain the middle values. Clamping to those bounds preserves the median
    while leaving few distinct values.
    """
    max_values = max(
        TASK_ROWS.of(table.rows.sparkSession) // ROWS_PER_BUFFERED_VALUE,
        SKETCH_ACCURACY,
    )
    df = table.rows.select(key, *columns)
    if (
        table.count > max_values
        and (bounds := _find_median_bounds(df, key, columns, max_values)).count
    ):
        clamped = (
            f"least(greatest({name}, {name}_low), {name}_high) AS {name}"
            for name in columns
        )
        df = join_lookup(df, bounds, [key], "left").selectExpr(key, *clamped)
    medians = (median(name).alias(f"median_{name}") for name in columns)
    return df.groupBy(key).agg(count("*").alias("count"), *medians)


def _find_median_bounds(
    df: DataFrame, key: str, columns: Sequence[str], max_values: int
) -> MeasuredFrame:
    """For each group larger than ``max_values``, find median bounds with at most that many values between them."""
    initial_bounds = {
        f"{name}_{bound}": lit(float(value))
        for name in columns
        for bound, value in (("low", "-inf"), ("high", "inf"))
    }
    large_groups = df.groupBy(key).count().filter(f"count > {max_values}")
    bounds = checkpoint_with_stats(
        large_groups.withColumns(initial_bounds), largest=F.max("count")
    )
    values_in_bounds = bounds.figures["largest"] or 0
    while values_in_bounds > max_values:
        sketch_exprs = (_sketch(name) for name in columns)
        sketches = (
            join_lookup(df, bounds, [key])
            .groupBy(*bounds.rows.columns)
            .agg(*sketch_exprs)
        )
        bounds = checkpoint_with_stats(
            sketches.select(
                key,
                "count",
                *(
                    bound
                    for name in columns
                    for bound in _narrow_bounds(name, max_values)
                ),
            )
        )
        values_in_bounds //= SHRINK_PER_PASS
    return bounds


def _sketch(name: str) -> Column:
    in_bounds = f"{name} > {name}_low AND {name} < {name}_high"
    fractions = ", ".join(
        f"{i / QUANTILE_BUCKETS}D" for i in range(QUANTILE_BUCKETS + 1)
    )
    return expr(f"""struct(
        count_if({name} <= {name}_low) AS below,
        count_if({in_bounds}) AS inside,
        percentile_approx(if({in_bounds}, {name}, NULL), array({fractions}), {SKETCH_ACCURACY}) AS marks
    ) AS {name}_sketch""")


def _narrow_bounds(name: str, max_values: int) -> list[Column]:
    sketch = f"{name}_sketch"
    median_bucket = (
        f"floor((count / 2 - {sketch}.below) / {sketch}.inside * {QUANTILE_BUCKETS})"
    )
    bound_specs = {
        "low": (f"{median_bucket} - 1", ">= 0"),
        "high": (f"{median_bucket} + 2", f"<= {QUANTILE_BUCKETS}"),
    }
    return [
        expr(f"""CASE WHEN {sketch}.inside <= {max_values} THEN {name}_{bound}
                        WHEN {index} {range_check} THEN {sketch}.marks[int(least(greatest({index}, 0), {QUANTILE_BUCKETS}))]
                        ELSE {name}_{bound} END AS {name}_{bound}""")
        for bound, (index, range_check) in bound_specs.items()
    ]
