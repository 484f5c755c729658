"""Helpers for reading corpus tables, checkpointing to shared storage and assigning unique row keys."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from wildtally.functions.columns import ColumnOrName
from wildtally.operators.checkpoints import MeasuredFrame, measure_afresh
from wildtally.operators.joins import broadcast_if_small
from wildtally.operators.numbering import sort_into_partitions
from wildtally.session import temporary_settings
from wildtally.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "pages": "page_id bigint, url string, html string",
}

# Upstream shuffle files are not read after a table is written, so remove them without waiting for garbage collection.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def save(rows: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Checkpoint ``rows`` under ``spark.checkpoint.dir``, recording their size and the aggregates in ``metrics``."""
    with temporary_settings(rows.sparkSession, WRITE_SETTINGS):
        return measure_afresh(rows, **metrics)


def prepare_join_side(side: DataFrame | MeasuredFrame) -> DataFrame:
    """Checkpoint one side of a join with no skewed keys, and broadcast it if its measured size is small enough."""
    return broadcast_if_small(side if isinstance(side, MeasuredFrame) else save(side))


def save_sorted(rows: DataFrame, sort_keys: Sequence[ColumnOrName]) -> MeasuredFrame:
    """Run ``sort_into_partitions`` with the same write settings as ``save``."""
    with temporary_settings(rows.sparkSession, WRITE_SETTINGS):
        return sort_into_partitions(rows, sort_keys)


@dataclass(frozen=True)
class KeyedTable:
    """A table of ``columns`` with a unique, non-null ``key`` that preserves the order of the table's ids."""

    rows: DataFrame
    key: str
    columns: list[str]

    def select(self, *columns: ColumnOrName) -> DataFrame:
        """Select the key as ``row``, plus ``columns``. Other columns are omitted to avoid name collisions."""
        return self.rows.select(col(self.key).alias("row"), *columns)

    def without(self, excluded: DataFrame) -> DataFrame:
        """Anti-join the original table with ``excluded`` on ``row``."""
        return self.extended(prepare_join_side(excluded.select("row")), "left_anti")

    def extended(self, other: DataFrame, how: str) -> DataFrame:
        """Join the table to ``other`` on ``row``. Non-key columns of ``other`` replace those with the same name."""
        new_columns = [name for name in other.columns if name != "row"]
        joined = self.rows.drop(*new_columns).join(
            other.withColumnRenamed("row", self.key), self.key, how
        )
        names = dict.fromkeys(
            name for name in [*self.columns, *new_columns] if name in joined.columns
        )
        return joined.select(*(f"`{name.replace('`', '``')}`" for name in names))


def with_unique_key(
    rows: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> KeyedTable:
    """Assign a unique key to each row.

    If ``id_column`` is unique and non-null, it is used as the key. Otherwise a surrogate key is generated in a
    checkpointed copy, ordered by id (nulls last) and then by a hash of ``content_column``. Duplicate rows are kept.
    """
    id_counts = rows.groupBy(id_column).count()
    if id_counts.filter(col(id_column).isNull() | (col("count") > 1)).count() == 0:
        return KeyedTable(rows, id_column, rows.columns)
    key = f"row_{uuid.uuid4().hex}"
    sort_keys = [asc_nulls_last(id_column), xxhash64(content_column), key]
    sorted_df = (
        rows.withColumn(key, spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return KeyedTable(
        save(sorted_df.withColumn(key, monotonically_increasing_id())).rows,
        key,
        rows.columns,
    )
