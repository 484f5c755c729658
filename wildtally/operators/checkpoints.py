"""Checkpoint intermediate results to shared storage, so that they are computed once and survive executor loss."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wildtally.files import scratch_folder, shared_folder

_SLOT_BYTES = 8


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame with its row count, size and other metrics. Unless ``is_saved``, it is recomputed on every use."""

    rows: DataFrame
    count: int
    size_bytes: int
    figures: dict[str, Any]
    is_saved: bool = True


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return the checkpointed DataFrame."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_stats(rows: DataFrame, **figures: Column) -> MeasuredFrame:
    """Checkpoint ``rows``, computing its row count, size and the aggregates in ``figures`` in the same pass."""
    return _materialize_with_stats(checkpoint, rows, figures)


def measure_afresh(rows: DataFrame, **figures: Column) -> MeasuredFrame:
    """Like ``checkpoint_with_stats``, but via a scratch Parquet table. Use for large results and iterative algorithms.

    Parquet supports column pruning. A checkpoint also inherits its plan's size estimate, which each join
    multiplies, so after a dozen iterations query planning would stall on computing the estimate.
    """

    def materialize(observed: DataFrame) -> DataFrame:
        path = f"{scratch_folder(rows.sparkSession)}/table"
        observed.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return _materialize_with_stats(materialize, rows, figures)


def _materialize_with_stats(
    materialize: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    figures: dict[str, Column],
) -> MeasuredFrame:
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation,
            expr("count(*) AS count"),
            expr(f"coalesce(sum({row_size_sql(rows)}), 0) AS size_bytes"),
            *(metric.alias(name) for name, metric in figures.items()),
        )
    )
    metrics = dict(observation.get)
    return MeasuredFrame(
        materialized, metrics.pop("count"), metrics.pop("size_bytes"), metrics
    )


def row_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return f"bigint({_sum([_estimate_value_bytes(f'`{field.name}`', field.dataType) for field in rows.schema])})"


def _sum(sizes: list[int | str]) -> int | str:
    """Sum ``sizes`` plus one slot of overhead. Return an int if all are fixed, otherwise a SQL expression."""
    fixed_bytes = _SLOT_BYTES + sum(size for size in sizes if isinstance(size, int))
    size_exprs = [size for size in sizes if isinstance(size, str)]
    return f"({fixed_bytes}L + {' + '.join(size_exprs)})" if size_exprs else fixed_bytes


def _estimate_value_bytes(value: str, data_type: DataType, depth: int = 0) -> int | str:
    if isinstance(data_type, StringType | BinaryType):
        return _sum([f"coalesce(octet_length({value}), 0)"])
    if isinstance(data_type, StructType):
        return _sum(
            [
                _estimate_value_bytes(f"{value}.`{field.name}`", field.dataType, depth)
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        element = f"item_{depth}"
        element_bytes = _estimate_value_bytes(element, data_type.elementType, depth + 1)
        if isinstance(element_bytes, int):
            return _sum([f"coalesce(array_size({value}), 0) * {element_bytes}L"])
        return _sum(
            [
                f"coalesce(aggregate({value}, 0L, (so_far, {element}) -> so_far + {element_bytes}), 0)"
            ]
        )
    return _SLOT_BYTES
