"""Idempotent, precedence-based merges that tolerate out-of-order and duplicate deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

from wildtally.sinks.keyed_tables import KeyedTable

UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"


def get_latest_per_key(df: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``precedence`` per key, using partial aggregation before the shuffle."""
    payload = struct(*(name for name in df.columns if name != key))
    return (
        df.groupBy(key)
        .agg(max_by(payload, struct(*precedence)).alias("latest"))
        .select(key, "latest.*")
    )


def select_changes_to_apply(
    table: KeyedTable, changes: DataFrame, precedence: Sequence[str], **copied_cols: str
) -> DataFrame:
    """Return each key's latest change, with its new ``origin``, if the key is new or it supersedes the stored row.

    ``table`` has one key column, ``origin`` and the ``precedence`` columns, which are null on a row that was
    never changed. ``copied_cols`` maps additional output columns to the stored columns they are copied from.
    """
    (key,) = table.keys
    matched = table.look_up(
        changes.select(key), [*precedence, "origin", *copied_cols.values()]
    )
    copied_exprs = (
        col(source_col).alias(name) for name, source_col in copied_cols.items()
    )
    existing = matched.select(
        key, *copied_exprs, "origin", struct(*precedence).alias("_stored")
    )
    return (
        get_latest_per_key(changes, key, precedence)
        .join(existing, key, "left")
        .filter(f"_stored IS NULL OR struct({', '.join(precedence)}) > _stored")
        .withColumn(
            "origin", expr(f"if(origin != '{INSERTED}', '{UPDATED}', '{INSERTED}')")
        )
        .drop("_stored")
    )
