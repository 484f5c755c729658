"""Parquet tables with keyed upserts whose cost scales with the batch size rather than the table size.

An upsert writes only the changed rows as a new *layer*, which is merged with older layers on read. Layers are
compacted periodically, and large compacted layers are hash-partitioned so that lookups can prune partitions.
Each batch's commit file lists the active layers; ``unused_folders`` returns those a retention job can delete.

The initial load does not shuffle full rows into hash partitions. Instead, it writes a partitioned *index* that
maps each key to its data file, and lookups read only the files matched in that index.
"""

import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from wildtally import files
from wildtally.operators.checkpoints import MeasuredFrame, checkpoint_with_stats
from wildtally.operators.joins import build_semi_join_filter, split_by_bloom_filter
from wildtally.session import BROADCAST_BYTES, SizeThreshold
from wildtally.sinks.tables import BatchLog, read_folders, write_table

# Target rows per partition of a compacted layer, and the maximum number of rows left in uncompacted batches.
PART_ROWS = SizeThreshold("spark.wildtally.partRows", 2_000_000)
REMOVED_COLUMN = "_removed"
_BATCH_NO_COLUMN = "_batch_no"
_PART_COLUMN = "_part"
_INDEX = "_index"
# CRC32 of the data file name. Files with colliding checksums are read together.
_FILE = "_file"

type _Filter = Callable[[DataFrame], DataFrame]


class _Layer(NamedTuple):
    folder: str
    rows: int
    parts: int = 1
    is_indexed: bool = False


class KeyedTable:
    """A table with a unique, non-null primary key made up of the ``keys`` columns.

    Rows are hash-partitioned by the key columns in ``located_by``, which defaults to all of ``keys``.
    """

    MERGE_AFTER_BATCHES = 16
    # A compaction also includes the next older layer once it reaches this fraction of that layer's row count.
    MERGE_AT_SHARE = 0.25
    # A batch is partitioned without a shuffle unless that would exceed this many files per partition on average.
    FILES_PER_PART = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        located_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._located_by = list(located_by or keys)
        self._log = BatchLog(spark, path)

    def next_batch(self) -> int:
        return self._log.next_batch()

    def exists(self) -> bool:
        return self.next_batch() > 0

    def most_rows(self) -> int:
        """Return an upper bound on the row count, using only commit metadata."""
        return sum(layer.rows for layer in self._state()[1]) if self.exists() else 0

    def create(self, rows: DataFrame, count: int | None = None) -> Self:
        """Write ``rows`` as batch 0 if the table does not exist. Pass ``count`` if the row count is known."""
        if not self.exists():
            if self._located_by == self.keys:
                base_layer = self._write_indexed(rows)
            else:
                base_layer = self._write_merged(
                    0, rows, rows.count() if count is None else count
                )
            self._log.finish(
                0, schema=self._marked(rows, 0).schema.jsonValue(), layers=[base_layer]
            )
        return self

    def upsert(
        self,
        changes_df: DataFrame,
        batch_no: int | None = None,
        count: int | None = None,
    ) -> bool:
        """Insert or update one row per key. A row with ``REMOVED_COLUMN`` set to true deletes its key.

        Returns False without writing if ``batch_no`` is already committed. If the changes are already
        materialized, pass their ``count`` so that a large batch can be written directly to its partitions.
        """
        batch_no = self.next_batch() if batch_no is None else batch_no
        if not self._log.awaits(batch_no):
            return False
        batch_df = self._marked(changes_df, batch_no)
        pending_layer = _Layer("", count or 0)
        layers = [*(self._state()[1] if batch_no else []), pending_layer]
        is_direct_write = bool(count) and self._due_for_merging(layers) == [
            pending_layer
        ]
        if not is_direct_write:
            layers[-1] = self._write_batch(batch_no, batch_df)
        if layers_to_compact := self._due_for_merging(layers):
            older_layers = layers[: -len(layers_to_compact)]
            max_rows = sum(layer.rows for layer in layers_to_compact)
            merged_df = (
                batch_df
                if is_direct_write
                else self._resolve(batch_df.schema, layers_to_compact)
            )
            merged_df = (
                merged_df if older_layers else merged_df.filter(f"NOT {REMOVED_COLUMN}")
            )
            layers = [
                *older_layers,
                self._write_merged(
                    batch_no, merged_df, max_rows, is_saved=len(layers_to_compact) == 1
                ),
            ]
        self._log.finish(batch_no, schema=batch_df.schema.jsonValue(), layers=layers)
        return True

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the current snapshot, optionally projected to the key columns plus ``columns``."""
        return (
            self._resolve(*self._state(columns))
            .filter(f"NOT {REMOVED_COLUMN}")
            .drop(REMOVED_COLUMN)
        )

    def look_up(
        self, keys_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but semi-joined to ``keys_df``, whose key columns must include all of ``located_by``."""
        schema, layers = self._state(columns)
        lookup_keys = checkpoint_with_stats(
            keys_df.distinct(),
            parts=collect_set(self._part(max(layer.parts for layer in layers))),
        )
        matched_df = self._resolve(
            schema,
            layers,
            lookup_keys.figures["parts"],
            build_semi_join_filter(lookup_keys),
        )
        return matched_df.filter(f"NOT {REMOVED_COLUMN}").drop(REMOVED_COLUMN)

    def unused_folders(self) -> list[str]:
        """Return the folders of committed batches that compaction has made obsolete."""
        next_batch_prefix = f"{self.next_batch():09d}"
        active_folders = {layer.folder for layer in self._state()[1]}
        names = files.list_folder(self._log.spark, self._log.path)
        return [
            f"{self._log.path}/{name}"
            for name in names
            if name < next_batch_prefix and name not in active_folders
        ]

    def _state(
        self, columns: Sequence[str] | None = None
    ) -> tuple[StructType, list[_Layer]]:
        """Return the read schema and the active layers, oldest first."""
        if not (batch_count := self.next_batch()):
            raise FileNotFoundError(f"No batch has been stored in {self._log.path}")
        commit = self._log.receipt(batch_count - 1)
        schema = StructType.fromJson(commit["schema"])
        if columns is not None:
            schema = StructType(
                [
                    schema[name]
                    for name in (*self.keys, *columns, REMOVED_COLUMN, _BATCH_NO_COLUMN)
                ]
            )
        return schema, [_Layer(*layer) for layer in commit["layers"]]

    def _resolve(
        self,
        schema: StructType,
        layers: list[_Layer],
        parts: list[int] | None = None,
        key_filter: _Filter | None = None,
    ) -> DataFrame:
        """Return the latest row per key, including tombstones, without aggregating the oldest (largest) layer."""

        def read_layers(selected_layers: list[_Layer]) -> DataFrame:
            paths = (
                path
                for layer in selected_layers
                for path in self._paths(schema, layer, parts, key_filter)
            )
            df = read_folders(self._log.spark, schema, *paths)
            return df if key_filter is None else key_filter(df)

        base_df = read_layers(layers[:1]).drop(_BATCH_NO_COLUMN)
        if len(layers) == 1:
            return base_df
        latest_df = changes_df = read_layers(layers[1:])
        if len(layers) > 2:
            value_struct = struct(
                *(name for name in base_df.columns if name not in self.keys)
            )
            latest_df = changes_df.groupBy(*self.keys).agg(
                max_by(value_struct, _BATCH_NO_COLUMN).alias("_latest")
            )
            latest_df = latest_df.select(*self.keys, "_latest.*")
        current_df = latest_df.select(*base_df.columns)
        changed_keys_df = changes_df.select(*self.keys)
        change_count = sum(layer.rows for layer in layers[1:])
        min_bytes = 8 * (len(self.keys) + 1) * change_count
        if self._keys_are_few(schema, min_bytes):
            changed_keys_df = broadcast(changed_keys_df)
        elif (
            key_filter is None and layers[0].parts > 1 and change_count < layers[0].rows
        ):
            base_df, unchanged_df = split_by_bloom_filter(
                base_df,
                MeasuredFrame(changed_keys_df, change_count, min_bytes, {}),
                self.keys,
            )
            current_df = current_df.unionByName(unchanged_df)
        return current_df.unionByName(
            base_df.join(changed_keys_df, self.keys, "left_anti")
        )

    def _keys_are_few(self, schema: StructType, min_bytes: int) -> bool:
        """Check whether keys of at least ``min_bytes`` are safe to broadcast. Spark only estimates from file sizes."""
        has_integral_keys = all(
            isinstance(schema[key].dataType, IntegralType) for key in self.keys
        )
        return has_integral_keys and min_bytes <= BROADCAST_BYTES.of(self._log.spark)

    def _paths(
        self,
        schema: StructType,
        layer: _Layer,
        parts: list[int] | None,
        key_filter: _Filter | None,
    ) -> list[str]:
        spark = self._log.spark
        folder = f"{self._log.path}/{layer.folder}"
        if layer.parts == 1 or (layer.is_indexed and key_filter is None):
            return [folder]
        if not layer.is_indexed:
            return self._part_paths(folder, layer, parts)
        index_schema = StructType([schema[name] for name in self.keys]).add(
            _FILE, "long"
        )
        index_df = read_folders(
            spark, index_schema, *self._part_paths(f"{folder}/{_INDEX}", layer, parts)
        )
        matched_checksums = set(key_filter(index_df).agg(collect_set(_FILE)).first()[0])
        file_names = (
            name
            for name in files.list_folder(spark, folder)
            if name.endswith(".parquet")
        )
        return [
            f"{folder}/{name}"
            for name in file_names
            if zlib.crc32(name.encode()) in matched_checksums
        ]

    def _part_paths(
        self, folder: str, layer: _Layer, parts: list[int] | None
    ) -> list[str]:
        existing_names = set(files.list_folder(self._log.spark, folder))
        # Partition counts are powers of two, so each partition of a finer layer maps to one in any coarser layer.
        requested_names = {
            f"{_PART_COLUMN}={part % layer.parts}"
            for part in (range(layer.parts) if parts is None else parts)
        }
        return [f"{folder}/{name}" for name in sorted(requested_names & existing_names)]

    def _part_count(self, rows: int) -> int:
        return 1 << (rows // PART_ROWS.of(self._log.spark)).bit_length()

    def _part(self, parts: int) -> Column:
        return pmod(xxhash64(*self._located_by), parts)

    def _due_for_merging(self, layers: list[_Layer]) -> list[_Layer]:
        """Return the newest layers if compaction is due, chosen so that layer sizes decrease geometrically.

        While there are few compacted layers, a batch larger than one partition is not merged into them. This
        keeps a backfill from rewriting the table on every batch.
        """
        start_index = sum(layer.folder.endswith("-merged") for layer in layers)
        row_count = sum(layer.rows for layer in layers[start_index:])
        if len(
            layers
        ) - start_index < self.MERGE_AFTER_BATCHES and row_count <= PART_ROWS.of(
            self._log.spark
        ):
            return []
        if (
            layers[-1].rows > PART_ROWS.of(self._log.spark)
            and start_index < self.MERGE_AFTER_BATCHES
        ):
            return layers[start_index:]
        while (
            start_index
            and row_count >= self.MERGE_AT_SHARE * layers[start_index - 1].rows
        ):
            start_index -= 1
            row_count += layers[start_index].rows
        return layers[start_index:]

    def _write_batch(self, batch_no: int, rows: DataFrame) -> _Layer:
        observation = Observation()
        write_table(
            rows.observe(observation, expr("count(*) AS count")),
            folder := self._log.folder(batch_no),
        )
        return _Layer(folder.rpartition("/")[2], observation.get["count"])

    def _write_indexed(self, rows: DataFrame) -> _Layer:
        """Write the base layer unshuffled, with at most ``PART_ROWS`` rows per file, plus a key index if needed."""
        spark = self._log.spark
        rows = self._marked(rows, 0)
        observation = Observation()
        folder = f"{0:09d}-merged"
        writer = rows.observe(observation, expr("count(*) AS count")).write.mode(
            "overwrite"
        )
        writer.option("maxRecordsPerFile", PART_ROWS.of(spark)).parquet(
            path := f"{self._log.path}/{folder}"
        )
        num_partitions = self._part_count(observation.get["count"])
        if num_partitions > 1:
            location_columns = [
                expr(f"crc32(_metadata.file_name) AS {_FILE}"),
                self._part(num_partitions).alias(_PART_COLUMN),
            ]
            index_df = read_folders(spark, rows.schema, path).select(
                *self.keys, *location_columns
            )
            write_table(
                index_df.hint("rebalance", _PART_COLUMN),
                f"{path}/{_INDEX}",
                [_PART_COLUMN],
            )
        return _Layer(
            folder,
            observation.get["count"],
            num_partitions,
            is_indexed=num_partitions > 1,
        )

    def _write_merged(
        self, batch_no: int, rows: DataFrame, max_rows: int, is_saved: bool = False
    ) -> _Layer:
        num_partitions = self._part_count(max_rows)
        rows = self._marked(rows, batch_no)
        observation = Observation()
        folder = f"{batch_no:09d}-merged"
        if num_partitions > 1:
            rows = rows.withColumn(_PART_COLUMN, self._part(num_partitions))
            output_files_df = rows.select(spark_partition_id(), _PART_COLUMN).distinct()
            if (
                not is_saved
                or output_files_df.count() > self.FILES_PER_PART * num_partitions
            ):
                rows = rows.hint("rebalance", _PART_COLUMN)
        observed_df = rows.observe(observation, expr("count(*) AS count"))
        write_table(
            observed_df,
            f"{self._log.path}/{folder}",
            [_PART_COLUMN] if num_partitions > 1 else [],
        )
        return _Layer(folder, observation.get["count"], num_partitions)

    @staticmethod
    def _marked(rows: DataFrame, batch_no: int) -> DataFrame:
        is_removed = (
            col(REMOVED_COLUMN) if REMOVED_COLUMN in rows.columns else lit(False)
        )
        return rows.withColumns(
            {REMOVED_COLUMN: is_removed, _BATCH_NO_COLUMN: lit(batch_no).cast("long")}
        )
