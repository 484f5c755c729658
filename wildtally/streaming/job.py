"""Base class and helpers for streaming jobs: checkpoint location, state store settings and table replay."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wildtally import files
from wildtally.session import get_file_listing_settings, temporary_settings
from wildtally.sinks.keyed_tables import KeyedTable
from wildtally.sinks.tables import BatchLog
from wildtally.sources.tables import read_table, table_path

REPLAY_BATCHES = 3
REPLAY_FILE_BYTES = 1 << 20

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STREAMING = "spark.sql.streaming"
_CLASSES = "org.apache.spark.sql.execution.streaming"
# State is never evicted, so keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_SETTINGS = {
    f"{_STREAMING}.stateStore.providerClass": f"{_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted filesystem a plain rename is atomic and much faster than the default, which spawns subprocesses.
_MOUNTED_FOLDER_SETTINGS = {
    f"{_STREAMING}.checkpointFileManagerClass": f"{_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager",
}


class StreamingJob:
    """Base class for jobs that store their tables and checkpoint in ``output_dir/<name>`` and resume from there."""

    name: str

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = f"{files.output_folder(spark, output_dir)}/{self.name}"

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the input streams to the output tables."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        """Read the job's output as of the last completed batch."""
        raise NotImplementedError

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if none is given."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with temporary_settings(self.spark, self._settings()):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the job's output."""
        with temporary_settings(self.spark, get_file_listing_settings(self.spark)):
            self.start(*streams).awaitTermination()
        return self.read()

    def replay(
        self, data_dir: str, table: str, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read a stored table as a stream of several micro-batches to backfill the job.

        A table with enough files is read in place. Otherwise it is first hash-partitioned on the first of
        ``columns`` and staged in the job's directory.
        """
        df = read_table(self.spark, data_dir, table).select(*columns)
        source_path = table_path(data_dir, table)
        if len(df.inputFiles()) < REPLAY_BATCHES:
            target_files_per_batch = (
                files.size_bytes(self.spark, source_path)
                // (REPLAY_BATCHES * REPLAY_FILE_BYTES)
                + 1
            )
            num_partitions = REPLAY_BATCHES * min(
                target_files_per_batch, self.spark.sparkContext.defaultParallelism
            )
            staging_table = BatchLog(self.spark, f"{self.folder}/replayed_{table}")
            staging_table.append(0, df.repartition(num_partitions, df.columns[0]))
            df = staging_table.read()
            source_path = staging_table.folder(0)
        files_per_batch = max(len(df.inputFiles()) // REPLAY_BATCHES, 1)
        return (
            self.spark.readStream.schema(df.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_path)
        )

    def _settings(self) -> dict[str, object]:
        """Return the query's Spark settings. State storage settings already on the session take precedence."""
        is_mounted = files.qualify_path(self.spark, self.folder).startswith("file:")
        defaults = _STATE_SETTINGS | (_MOUNTED_FOLDER_SETTINGS if is_mounted else {})
        settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        if self.spark.sparkContext.master.startswith("local"):
            # Each state store adds per-batch overhead, and local mode gains nothing from more than one per core.
            num_partitions = int(self.spark.conf.get(_SHUFFLE_PARTITIONS))
            settings[_SHUFFLE_PARTITIONS] = min(
                num_partitions, self.spark.sparkContext.defaultParallelism
            )
        return settings


def upsert_changes(aggregated: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the updated groups of a streaming aggregation after each batch."""
    return _write_updates(aggregated, table.upsert)


def append_distinct(df: DataFrame, table: BatchLog) -> DataStreamWriter:
    """Deduplicate a stream, appending each distinct row in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side first. In a stream, ``current_timestamp`` is the batch timestamp and is stable across retries.
    """
    is_new = expr("min(_batch_time) = max(_batch_time) AS _is_new")
    deduped = (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg(is_new)
    )
    return _write_updates(
        deduped.filter("_is_new").drop("_is_new"),
        lambda batch, batch_id: table.append(batch_id, batch),
    )


def _write_updates(
    aggregated: DataFrame, write_batch: Callable[[DataFrame, int], bool]
) -> DataStreamWriter:
    def process_batch(updates: DataFrame, batch_id: int) -> None:
        if not write_batch(updates, batch_id):
            # The table already has this batch, but Spark only commits its state if the batch is evaluated.
            updates.write.format("noop").mode("append").save()

    return aggregated.writeStream.outputMode("update").foreachBatch(process_batch)
