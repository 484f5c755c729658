"""General-purpose column helpers."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    create_map,
    explode,
    lit,
    nanvl,
    try_element_at,
)

type ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fill_null(col: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``col`` with the literal ``default``."""
    return coalesce(col, lit(default))


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null. Use before comparing or averaging: Spark orders NaN above every number."""
    return nanvl(col, lit(None))


def look_up(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null for unknown keys."""
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(
        create_map(*map(lit, chain(*mapping.items()))), as_column(key)
    )


def evaluate_once(expr: Column) -> Column:
    """Prevent Spark from re-evaluating an expensive expression in downstream filters and joins.

    Predicate pushdown duplicates a projection's expression, but filters stay above a generator.
    Use the result directly in ``select`` or ``withColumn``.
    """
    return explode(array(expr))


def fingerprint(*col_names: str) -> list[Column]:
    """Return a 128-bit hash, as ``hash_high`` and ``hash_low``, to shuffle in place of wide columns.

    Nulls compare equal, as do NaNs. Even among 10**13 rows, the collision probability is under one in 10**12.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in col_names)
    return [
        F.expr(f"xxhash64('{half}', {hash_args}) AS hash_{half}")
        for half in ("high", "low")
    ]


def ascending(col_names: Iterable[str]) -> list[Column]:
    """Return ascending sort keys, in code-point order with nulls last."""
    return [asc_nulls_last(name) for name in col_names]
