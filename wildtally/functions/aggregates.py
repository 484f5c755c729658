"""Aggregates that keep a constant amount of state per group and do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null ``value_col`` with the highest ``count_col``, breaking ties by smallest value.

    Expects one row per value. ``F.mode`` would instead hold all of a group's values in one task.
    """
    return expr(
        f"min(struct(-{count_col} AS rarity, {value_col} AS value)) FILTER (WHERE {value_col} IS NOT NULL).value"
    )


def first_non_null(value_col: str, order_by: str) -> Column:
    """Return the first non-null ``value_col`` when ordered by ``order_by``."""
    return expr(
        f"min_by({value_col}, {order_by}) FILTER (WHERE {value_col} IS NOT NULL)"
    )


def total(count_col: str, where: str = "true") -> Column:
    """Sum ``count_col`` over the rows matching a SQL predicate, returning 0 if none match."""
    return expr(f"coalesce(sum(if({where}, {count_col}, NULL)), 0L)")


def date_span(
    start_col: Column | str = "seen_on", end_col: Column | str = "seen_on"
) -> list[Column]:
    """Return a group's earliest and latest dates as ``first_date`` and ``last_date``."""
    return [F.min(start_col).alias("first_date"), F.max(end_col).alias("last_date")]
