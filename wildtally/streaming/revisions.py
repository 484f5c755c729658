"""Streaming jobs that consume the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, count, expr
from pyspark.sql.streaming import DataStreamWriter

from wildtally.functions.dates import MICROS_PER_DAY
from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.joins import is_small, join_lookup, split_by_bloom_filter
from wildtally.plans.upkeep.revisions import IS_DELETE, SightingStore
from wildtally.session import run_concurrently
from wildtally.sinks.keyed_tables import KeyedTable
from wildtally.sinks.tables import BatchLog
from wildtally.sources.tables import read_table
from wildtally.streaming.job import StreamingJob


class RevisionUpsertStream(StreamingJob):
    """Merges each batch of revisions into a stored copy of ``sightings``.

    Only revisions that supersede the stored row are written, so batch retries are idempotent.
    """

    name = "revision_upsert_stream"

    def __init__(
        self, spark: SparkSession, output_dir: str | None, sightings: DataFrame
    ):
        super().__init__(spark, output_dir)
        self.store = SightingStore(spark, f"{self.folder}/sightings").create(sightings)

    def writer(self, revisions: DataFrame) -> DataStreamWriter:
        return revisions.writeStream.foreachBatch(
            lambda batch, _: self.store.merge(batch)
        )

    def read(self) -> DataFrame:
        """Return the current values and outcome of each revised record."""
        value_columns = ["scientific_name", "event_date", "latitude", "longitude"]
        stored = self.store.table.read(
            ["revision_id", "revised_at", "origin", "withdrawn", *value_columns]
        )
        return stored.filter("revision_id IS NOT NULL").selectExpr(
            "record_id",
            "revision_id",
            "revised_at",
            "if(withdrawn, 'withdrawn', origin) AS outcome",
            *value_columns,
        )


class EarlyCorrectionStream(StreamingJob):
    """Detects withdrawals and renames within ``days`` of a sighting's load time, so notices can be recalled.

    Either side may arrive first, with unbounded delay. A stream-stream join without a watermark would keep
    every sighting in state indefinitely and skew on heavily revised records. Instead, both sides are stored
    in time buckets of ``days``, and each new row probes only the two buckets on the other side that can match.
    """

    name = "early_correction_stream"

    def __init__(self, spark: SparkSession, output_dir: str | None, days: int = 30):
        super().__init__(spark, output_dir)
        self._most_delay = days * MICROS_PER_DAY
        record_keys = ["period", "record_id"]
        self._loaded = KeyedTable(
            spark, f"{self.folder}/loaded", record_keys, located_by=["period"]
        )
        self._revised = KeyedTable(
            spark,
            f"{self.folder}/revised",
            [*record_keys, "revision_id"],
            located_by=["period"],
        )
        self.corrections = BatchLog(spark, f"{self.folder}/corrections")

    def writer(self, sightings: DataFrame, revisions: DataFrame) -> DataStreamWriter:
        load_events = sightings.selectExpr(
            "record_id", "scientific_name", "unix_micros(loaded_at) AS micros"
        )
        revision_events = revisions.selectExpr(
            "record_id",
            "scientific_name",
            "unix_micros(revised_at) AS micros",
            "revision_id",
            "change_type",
        )
        return load_events.unionByName(
            revision_events, allowMissingColumns=True
        ).writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        return self.corrections.read()

    def apply(self, events: DataFrame, batch_id: int) -> None:
        batch = checkpoint_with_stats(
            events.withColumn("period", expr(f"micros DIV {self._most_delay + 1}L")),
            revisions=count("revision_id"),
            sightings=expr("count_if(revision_id IS NULL)"),
        )
        candidates = sightings = batch.rows.filter("revision_id IS NULL").drop(
            "revision_id", "change_type"
        )
        revisions = checkpoint(batch.rows.filter("revision_id IS NOT NULL").distinct())
        # Both join sides are upserted last so that a retried batch can still identify its new rows.
        if self.corrections.awaits(batch_id):
            max_revisions = batch.figures["revisions"] + self._revised.most_rows()
            if not is_small(batch) and batch.figures["sightings"] > max_revisions:
                candidates = self._perhaps_revised(sightings, revisions, batch_id)
            self.corrections.append(
                batch_id,
                self._corrections(self._new_pairs(candidates, revisions, batch_id)),
            )
        upsert_tasks = [
            lambda: self._loaded.upsert(
                sightings, batch_id, batch.figures["sightings"]
            ),
            lambda: self._revised.upsert(revisions, batch_id),
        ]
        run_concurrently(self.spark, upsert_tasks)

    def _perhaps_revised(
        self, sightings: DataFrame, revisions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Drop most unrevised sightings with a Bloom filter to avoid shuffling rows that cannot match."""
        revised_ids = revisions.select("record_id")
        if batch_id:
            revised_ids = revised_ids.union(
                self._revised.look_up(
                    _expand_to_adjacent_period(sightings, 1).select("period"), []
                ).select("record_id")
            )
        return checkpoint(
            split_by_bloom_filter(
                sightings, checkpoint_with_stats(revised_ids), ["record_id"]
            )[0]
        )

    def _new_pairs(
        self, sightings: DataFrame, revisions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Join revisions to sightings, keeping pairs where either side is new. Redelivered revisions are not new."""

        def union_with_stored(
            new_rows: DataFrame, table: KeyedTable, lookup_keys: DataFrame
        ) -> DataFrame:
            stored = table.look_up(lookup_keys) if batch_id else new_rows.limit(0)
            return new_rows.selectExpr("*", "true AS is_new").unionByName(
                stored.selectExpr("*", "false AS is_new")
            )

        lookup_tasks = [
            lambda: union_with_stored(
                sightings, self._loaded, _expand_to_adjacent_period(revisions, -1)
            ),
            lambda: union_with_stored(
                revisions,
                self._revised,
                _expand_to_adjacent_period(sightings, 1).union(
                    _expand_to_adjacent_period(revisions, 0)
                ),
            ),
        ]
        load_events, revision_events = run_concurrently(self.spark, lookup_tasks)
        load_events = load_events.selectExpr(
            "record_id",
            "scientific_name AS old_name",
            "micros AS loaded",
            "is_new AS is_fresh",
        )
        revision_events = revision_events.groupBy(*revisions.columns).agg(
            bool_and("is_new").alias("is_new")
        )
        return join_lookup(revision_events, load_events, ["record_id"]).filter(
            "is_new OR is_fresh"
        )

    def _corrections(self, pairs: DataFrame) -> DataFrame:
        return (
            pairs.filter(f"micros >= loaded AND micros - loaded <= {self._most_delay}L")
            .filter(f"{IS_DELETE} OR NOT scientific_name <=> old_name")
            .selectExpr(
                "revision_id",
                "record_id",
                f"if({IS_DELETE}, 'withdrawn', 'renamed') AS correction",
                "old_name",
                f"if({IS_DELETE}, NULL, scientific_name) AS new_name",
                "(micros - loaded) DIV 1000000 AS delay_seconds",
            )
        )


def _expand_to_adjacent_period(df: DataFrame, offset: int) -> DataFrame:
    """Return each row's ``record_id`` paired with both ``period`` and ``period + offset``."""
    return df.selectExpr(
        f"explode(array(period, period + {offset})) AS period", "record_id"
    )


def run_stream_revision_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the revision feed into a stored copy of the sightings."""
    job = RevisionUpsertStream(
        spark, output_dir, read_table(spark, data_dir, "occurrences")
    )
    return job.catch_up(job.replay(data_dir, "occurrence_revisions"))


def run_stream_early_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay sightings and revisions together, and return the corrections made within 30 days."""
    job = EarlyCorrectionStream(spark, output_dir)
    revision_columns = [
        "revision_id",
        "record_id",
        "change_type",
        "revised_at",
        "scientific_name",
    ]
    return job.catch_up(
        job.replay(
            data_dir, "occurrences", ["record_id", "scientific_name", "loaded_at"]
        ),
        job.replay(data_dir, "occurrence_revisions", revision_columns),
    )
