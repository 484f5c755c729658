"""Parquet tables that are either fully overwritten or appended to in batches.

A batch is a folder of plain Parquet files. It becomes visible only once its commit file (receipt) is written, so
a failed job leaves the table unchanged, and a replayed batch is detected by its batch number. Committed files
are never modified or deleted. Each table supports a single writer at a time.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wildtally import files
from wildtally.operators.checkpoints import MeasuredFrame
from wildtally.session import (
    get_file_listing_settings,
    run_concurrently,
    temporary_settings,
)

BYTES_PER_WRITER = 128 << 20


def repartition_for_write(measured: MeasuredFrame, partition_column: str) -> DataFrame:
    """Repartition for a write partitioned by ``partition_column``, avoiding small files and oversized tasks."""
    if measured.size_bytes > BYTES_PER_WRITER:
        return measured.rows.hint("rebalance", partition_column)
    return measured.rows.repartition(
        measured.rows.sparkSession.sparkContext.defaultParallelism, partition_column
    )


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the table at ``path``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    write_table(rows, path, partition_by)
    return read_folders(rows.sparkSession, rows.schema, path).select(*rows.columns)


def write_with_quarantine(
    accepted_df: DataFrame,
    rejected_df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` and its quarantine table, then read back and return the accepted rows."""
    writes = [
        lambda: store(accepted_df, path, partition_by),
        lambda: write_table(rejected_df, f"{path}_quarantine"),
    ]
    return run_concurrently(accepted_df.sparkSession, writes)[0]


def read_folders(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    with temporary_settings(spark, get_file_listing_settings(spark)):
        return spark.read.schema(schema).parquet(*paths)


class BatchLog:
    """An append-only table of batches numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def next_batch(self) -> int:
        """Return the first uncommitted batch number, using binary search to avoid listing the log directory."""

        def is_uncommitted(batch_no: int) -> bool:
            return not files.exists(self.spark, self._receipt_path(batch_no))

        upper_bound = 1
        while not is_uncommitted(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def awaits(self, batch_no: int) -> bool:
        """Return True if ``batch_no`` is next, or False if it is already committed. Raise ``ValueError`` on a gap."""
        if batch_no > (expected := self.next_batch()):
            raise ValueError(f"{self.path} expects batch {expected}, not {batch_no}")
        return batch_no == expected

    def folder(self, batch_no: int) -> str:
        return f"{self.path}/{batch_no:09d}-batch"

    def receipt(self, batch_no: int) -> dict:
        return files.read_json(self.spark, self._receipt_path(batch_no))

    def finish(self, batch_no: int, **metadata: object) -> None:
        """Write the batch's commit file, making the batch visible to readers."""
        files.write_json(self.spark, self._receipt_path(batch_no), metadata)

    def append(
        self,
        batch_no: int,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: object,
    ) -> bool:
        """Write a batch and commit it with ``metadata``. Return False without writing if it is already committed."""
        if not self.awaits(batch_no):
            return False
        write_table(rows, self.folder(batch_no), partition_by)
        self.finish(batch_no, schema=rows.schema.jsonValue(), **metadata)
        return True

    def read(self, batch_nos: Sequence[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all of them by default."""
        batch_nos = range(self.next_batch()) if batch_nos is None else batch_nos
        if not batch_nos:
            raise FileNotFoundError(f"No batch has been stored in {self.path}")
        schema = StructType.fromJson(self.receipt(batch_nos[-1])["schema"])
        return read_folders(self.spark, schema, *map(self.folder, batch_nos))

    def _receipt_path(self, batch_no: int) -> str:
        return f"{self.path}/_receipts/{batch_no:09d}.json"
