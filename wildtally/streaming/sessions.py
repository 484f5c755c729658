"""Sessionize streaming sightings to track the duration and species count of each field survey."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from wildtally.functions.dates import filter_by_date_range
from wildtally.operators.checkpoints import checkpoint
from wildtally.sinks.keyed_tables import REMOVED_COLUMN, KeyedTable
from wildtally.streaming.job import StreamingJob

_SESSION_KEYS = ["recorded_by", "locality"]


class SurveySessionStream(StreamingJob):
    """Groups timestamped sightings by team and locality into sessions with no gap longer than ``gap_minutes``.

    Spark's session windows require a watermark, beyond which a late sighting could no longer merge two sessions.
    Instead, each batch is merged into the stored sessions. Sightings are pre-aggregated into time slots of
    ``gap_minutes``, which cannot span a session boundary, and only stored sessions that overlap or adjoin those
    slots are merged. This bounds the row count for a hot key by the number of time slots, and each session's
    species array by the number of distinct species.
    """

    name = "survey_session_stream"

    def __init__(
        self, spark: SparkSession, output_dir: str | None, gap_minutes: int = 30
    ):
        super().__init__(spark, output_dir)
        self._gap_micros = gap_minutes * 60_000_000
        self.sessions = KeyedTable(
            spark,
            f"{self.folder}/sessions",
            [*_SESSION_KEYS, "started_at"],
            located_by=_SESSION_KEYS,
        )

    def writer(self, sightings: DataFrame) -> DataStreamWriter:
        return sightings.writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        return self.sessions.read(["ended_at", "sightings", "species_count"])

    def apply(self, sightings: DataFrame, batch_id: int) -> None:
        slots = checkpoint(self._slots(sightings))
        intervals = slots.drop("slot").withColumn("is_stored", lit(False))
        if self.sessions.exists():
            intervals = (
                checkpoint(self._stored_beside(slots))
                .withColumn("is_stored", lit(True))
                .unionByName(intervals)
            )
        self.sessions.upsert(self._changes(intervals), batch_id)

    def _slot(self, timestamp_column: str) -> Column:
        micros = f"unix_micros({timestamp_column})"
        gap = f"{self._gap_micros}L"
        return expr(f"({micros} - pmod({micros}, {gap})) DIV {gap}")

    def _stored_beside(self, slots: DataFrame) -> DataFrame:
        stored = self.sessions.look_up(
            slots.select(*_SESSION_KEYS), ["ended_at", "sightings", "species_seen"]
        )
        candidate_slot = explode(
            sequence(self._slot("started_at") - 1, self._slot("ended_at") + 1)
        )
        matched_keys = stored.select(
            *self.sessions.keys, candidate_slot.alias("slot")
        ).join(slots, [*_SESSION_KEYS, "slot"], "left_semi")
        return stored.join(matched_keys, self.sessions.keys, "left_semi")

    def _slots(self, sightings: DataFrame) -> DataFrame:
        timestamped = sightings.filter(
            "recorded_by IS NOT NULL AND locality IS NOT NULL AND contains(event_date, 'T')"
        )
        return (
            filter_by_date_range(timestamped)
            .groupBy(*_SESSION_KEYS, self._slot("seen_at").alias("slot"))
            .agg(
                F.min("seen_at").alias("started_at"),
                F.max("seen_at").alias("ended_at"),
                count("*").alias("sightings"),
                collect_set("species").alias("species_seen"),
            )
        )

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Return upserts for sessions containing new slots, and tombstones for the stored sessions they supersede."""
        window = Window.partitionBy(*_SESSION_KEYS).orderBy("started_at", "is_stored")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = unix_micros("started_at") - unix_micros(previous_end)
        interval_keys = [*self.sessions.keys, "is_stored"]
        # Keep the species arrays out of the window; they are joined back per interval afterwards.
        sessionized = intervals.withColumn(
            "after_pause", idle_micros > self._gap_micros
        ).select(
            *interval_keys, count_if("after_pause").over(window).alias("session_no")
        )
        merged = (
            intervals.join(sessionized, interval_keys)
            .selectExpr("*", "posexplode_outer(species_seen) AS (place, species)")
            .groupBy(*_SESSION_KEYS, "session_no")
            .agg(
                F.min("started_at").alias("start"),
                F.max("ended_at").alias("ended_at"),
                expr("sum(if(place > 0, 0, sightings)) AS sightings"),
                collect_set("species").alias("species_seen"),
                expr("collect_set(if(is_stored, started_at, NULL)) AS stored_starts"),
                bool_and("is_stored").alias("unchanged"),
            )
            .filter("NOT unchanged")
        )
        exploded = merged.selectExpr(
            "*", "explode(array_union(stored_starts, array(start))) AS started_at"
        )
        return exploded.selectExpr(
            *self.sessions.keys,
            "ended_at",
            "sightings",
            "bigint(size(species_seen)) AS species_count",
            "if(started_at = start, species_seen, NULL) AS species_seen",
            f"started_at != start AS {REMOVED_COLUMN}",
        )


def run_stream_survey_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the sightings into the streaming table of survey sessions."""
    job = SurveySessionStream(spark, output_dir)
    columns = ["record_id", *_SESSION_KEYS, "species", "event_date"]
    return job.catch_up(job.replay(data_dir, "occurrences", columns))
