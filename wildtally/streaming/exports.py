"""Exactly-once ingestion of CSV exports from a landing directory."""

from itertools import accumulate, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date
from pyspark.sql.streaming import DataStreamWriter

from wildtally.functions.aggregates import total
from wildtally.functions.dates import utc_day
from wildtally.operators.checkpoints import (
    checkpoint,
    checkpoint_with_stats,
    measure_afresh,
)
from wildtally.operators.joins import join_lookup, join_with_size_bound
from wildtally.session import run_concurrently
from wildtally.sinks.keyed_tables import KeyedTable
from wildtally.sinks.tables import BatchLog
from wildtally.sources.exports import get_accepted_records, get_rejections, scan_exports
from wildtally.sources.folders import (
    partition_files_by_size,
    read_archive,
    read_empty_files,
    restore_files,
    stream_folder,
)
from wildtally.sources.tables import create_small_dataframe
from wildtally.streaming.job import REPLAY_BATCHES, StreamingJob

# Batch size used when ingesting a backlog of exports.
BATCH_BYTES = 64 << 30

_DEDUP_KEYS = ["digest", "file_encoding"]
_LEDGER_SCHEMA = "export_id bigint, outcome string, duplicate_of bigint, records_loaded bigint, records_rejected bigint"


class ExportIngestStream(StreamingJob):
    """Appends records from new exports to ``sightings`` and logs each file's outcome in ``ledger``.

    Files are deduplicated by content and encoding, regardless of name. Rejected files and records go to
    ``quarantine``. The ledger is written last, so every file it lists has been fully processed. Files must
    arrive atomically: copy them in under a dot-prefixed name, then rename them.
    """

    name = "export_ingest_stream"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        landing_dir: str | None = None,
        encoding: str = "utf-8",
        batch_bytes: int = BATCH_BYTES,
    ):
        super().__init__(spark, output_dir)
        self.landing_dir = landing_dir or f"{self.folder}/landing"
        self._encoding = encoding
        self._batch_bytes = batch_bytes
        self.sightings = BatchLog(spark, f"{self.folder}/sightings")
        self.quarantine = BatchLog(spark, f"{self.folder}/quarantine")
        self.ledger = KeyedTable(spark, f"{self.folder}/ledger", ["export_id"])
        self._originals = KeyedTable(spark, f"{self.folder}/originals", _DEDUP_KEYS)

    def writer(self) -> DataStreamWriter:
        file_stream = stream_folder(
            self.spark, self.landing_dir, self._encoding, self._batch_bytes
        )
        return file_stream.writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        return (
            self.ledger.read()
            if self.ledger.exists()
            else create_small_dataframe(self.spark, [], _LEDGER_SCHEMA)
        )

    def apply(self, non_empty_files: DataFrame, batch_id: int) -> None:
        if batch_id < self.ledger.next_batch():
            return
        empty_files = read_empty_files(self.spark, self.landing_dir, self._encoding)
        raw_files = non_empty_files.unionByName(empty_files)
        new_files = checkpoint_with_stats(
            self._mark_duplicates(raw_files), file_bytes=total("file_size")
        )
        raw_files = partition_files_by_size(
            raw_files, new_files.count, new_files.figures["file_bytes"]
        )
        originals = new_files.rows.filter("duplicate_of IS NULL").select(
            *_DEDUP_KEYS, "export_id"
        )
        ids_to_load = originals.selectExpr("export_id AS file_id")
        files_to_load = join_with_size_bound(
            raw_files, ids_to_load, new_files.size_bytes, ["file_id"], "left_semi"
        )
        parsed = measure_afresh(scan_exports(files_to_load)).rows
        run_concurrently(
            self.spark,
            [
                lambda: self.sightings.append(
                    batch_id, get_accepted_records(parsed).drop("header_mask")
                ),
                lambda: self.quarantine.append(batch_id, get_rejections(parsed)),
                lambda: self._originals.upsert(originals, batch_id),
            ],
        )
        load_stats = parsed.groupBy("export_id").agg(
            expr(
                "if(bool_or(record_no = 0 AND reason IS NULL), 'loaded', 'rejected') AS outcome"
            ),
            expr("count_if(record_no > 0 AND reason IS NULL) AS records_loaded"),
            expr("count_if(record_no > 0 AND reason IS NOT NULL) AS records_rejected"),
        )
        ledger_entries = (
            new_files.rows.join(load_stats, "export_id", "left")
            .fillna(
                {"outcome": "duplicate", "records_loaded": 0, "records_rejected": 0}
            )
            .select(
                "export_id",
                "outcome",
                "duplicate_of",
                "records_loaded",
                "records_rejected",
            )
        )
        self.ledger.upsert(ledger_entries, batch_id)

    def _mark_duplicates(self, raw_files: DataFrame) -> DataFrame:
        """Return files not yet in the ledger, setting ``duplicate_of`` on duplicates to the first matching export."""
        metadata_exprs = [
            "file_id AS export_id",
            "received_at",
            "sha2(file_bytes, 256) AS digest",
            "file_encoding",
        ]
        candidates = new_files = checkpoint(
            raw_files.selectExpr(*metadata_exprs, "file_size")
        )
        if self.ledger.exists():
            originals = self._originals.look_up(new_files.select(*_DEDUP_KEYS))
            new_files = new_files.join(
                self.ledger.look_up(new_files.select("export_id"), []),
                "export_id",
                "left_anti",
            )
            # Stored originals have a null received_at, so they sort before every new file.
            candidates = new_files.unionByName(originals, allowMissingColumns=True)
        first_ids = candidates.groupBy(*_DEDUP_KEYS).agg(
            expr("min(struct(received_at, export_id)).export_id AS first_id")
        )
        joined = join_lookup(new_files, first_ids, _DEDUP_KEYS)
        return joined.selectExpr(
            "export_id",
            "nullif(first_id, export_id) AS duplicate_of",
            "file_size",
            *_DEDUP_KEYS,
        )


def run_stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay archived exports through the landing directory in batches, oldest first, and return the ledger."""
    archive = read_archive(spark, data_dir, "occurrence_exports").withColumn(
        "day", unix_date(utc_day("received_at"))
    )
    bytes_by_day = dict(
        sorted(archive.groupBy("day").agg(expr("sum(file_size + 1)")).collect())
    )
    target_bytes = min(BATCH_BYTES, sum(bytes_by_day.values()) / REPLAY_BATCHES)
    byte_offsets = dict(
        zip(bytes_by_day, accumulate(bytes_by_day.values(), initial=0), strict=False)
    )
    # Files that arrive together are only ordered within a micro-batch, so each group of days must fit in one.
    job = ExportIngestStream(
        spark,
        output_dir,
        batch_bytes=BATCH_BYTES + max(bytes_by_day.values(), default=0),
    )
    for days in (
        list(days)
        for _, days in groupby(
            bytes_by_day, key=lambda day: byte_offsets[day] // target_bytes
        )
    ):
        restore_files(
            archive.filter(col("day").between(days[0], days[-1])), job.landing_dir
        )
        job.catch_up()
    return job.read()
