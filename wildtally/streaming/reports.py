"""Streaming reports that are updated incrementally as sightings arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    expr,
    last_day,
    lit,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from wildtally.functions.dates import (
    filter_by_date_range,
    recent_cutoff,
    utc_midnight,
    with_event_time,
)
from wildtally.operators.checkpoints import checkpoint
from wildtally.plans.reports.survey_map import MAP_COLUMNS, select_map_rows
from wildtally.plans.reports.taxa import key_species
from wildtally.plans.reserves.boundaries import join_containing_reserves
from wildtally.rules import MAX_PLACEHOLDER_DATE, RELEASE_DATE
from wildtally.session import run_concurrently
from wildtally.sinks.keyed_tables import KeyedTable
from wildtally.sinks.tables import BatchLog
from wildtally.sources.tables import Lookups, read_table
from wildtally.streaming.job import StreamingJob, append_distinct, upsert_changes

# A sighting is late if it is loaded this many days or more after the end of its month.
LATE_AFTER_DAYS = 30


class KeySpeciesStream(StreamingJob):
    """Updates the watch-list report after each batch."""

    name = "key_species_stream"

    def __init__(
        self, spark: SparkSession, output_dir: str | None, watch_list: DataFrame
    ):
        super().__init__(spark, output_dir)
        self._watch_list = watch_list
        self.report = KeyedTable(
            spark,
            f"{self.folder}/report",
            ["class_display", "common_name", "scientific_name"],
        )

    def writer(self, sightings: DataFrame) -> DataStreamWriter:
        return upsert_changes(key_species(sightings, self._watch_list), self.report)

    def read(self) -> DataFrame:
        return self.report.read()


class SurveyMapStream(StreamingJob):
    """Appends rows to the survey map, deduplicating across all batches."""

    name = "survey_map_stream"

    def __init__(self, spark: SparkSession, output_dir: str | None, as_of: date):
        super().__init__(spark, output_dir)
        self._cutoff = recent_cutoff(as_of)
        self.map = BatchLog(spark, f"{self.folder}/map")

    def writer(self, sightings: DataFrame) -> DataStreamWriter:
        return append_distinct(select_map_rows(sightings, self._cutoff), self.map)

    def read(self) -> DataFrame:
        return self.map.read()


class ThreatenedAlertStream(StreamingJob):
    """Emits one alert per reserve, threatened species and recent date, in the batch where it first appears."""

    name = "threatened_alert_stream"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        reserves: DataFrame,
        statuses: DataFrame,
        as_of: date,
    ):
        super().__init__(spark, output_dir)
        self._reserves = reserves
        self._statuses = statuses.withColumnRenamed("scientific_name", "species")
        self._cutoff = recent_cutoff(as_of)
        self.alerts = BatchLog(spark, f"{self.folder}/alerts")

    def writer(self, sightings: DataFrame) -> DataStreamWriter:
        threatened = filter_by_date_range(
            sightings.join(self._statuses, "species"), first=self._cutoff
        )
        alerts = join_containing_reserves(threatened, self._reserves).selectExpr(
            "reserve_id",
            "species",
            "seen_on AS sighting_date",
            "aus_status",
            "nsw_status",
        )
        return append_distinct(alerts, self.alerts)

    def read(self) -> DataFrame:
        return self.alerts.read()


class MonthlyClassCountStream(StreamingJob):
    """Counts sightings and distinct species per event month and class. Late data can update any month.

    Distinct counts are not additive, so a second table tracks the species seen in each month. It is
    written after the monthly counts so that a retried batch can still identify its new species.
    Undated sightings are quarantined with all their columns in ``undated``, where they can be repaired.
    """

    name = "monthly_class_count_stream"

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        month_keys = ["month_start", "taxon_class"]
        self.months = KeyedTable(spark, f"{self.folder}/months", month_keys)
        self.undated = BatchLog(spark, f"{self.folder}/undated")
        self._species_seen = KeyedTable(
            spark,
            f"{self.folder}/species_seen",
            [*month_keys, "species"],
            located_by=month_keys,
        )

    def writer(self, sightings: DataFrame) -> DataStreamWriter:
        return sightings.writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        return self.months.read()

    def apply(self, sightings: DataFrame, batch_id: int) -> None:
        timestamped = with_event_time(sightings)
        undated = timestamped.filter("seen_at IS NULL").select(*sightings.columns)
        counts, _ = run_concurrently(
            self.spark,
            [
                lambda: checkpoint(self._per_species(timestamped)),
                lambda: self.undated.append(batch_id, undated),
            ],
        )
        self.months.upsert(self._changed_months(counts), batch_id)
        self._species_seen.upsert(
            counts.filter("species_count = 1").select(*self._species_seen.keys),
            batch_id,
        )

    def _per_species(self, timestamped: DataFrame) -> DataFrame:
        """Aggregate a batch by month, class and species. ``species_count`` is 1 for a species new to its month."""
        is_late = col("loaded_at") >= utc_midnight(
            date_add(last_day("seen_on"), 1 + LATE_AFTER_DAYS)
        )
        counts = checkpoint(
            timestamped.filter("seen_at IS NOT NULL AND taxon_class IS NOT NULL")
            .groupBy(
                trunc("seen_on", "month").alias("month_start"), "taxon_class", "species"
            )
            .agg(
                count("*").alias("sightings"),
                count_if(is_late).alias("late_sightings"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        keys = counts.select(*self._species_seen.keys)
        existing_keys = (
            self._species_seen.look_up(keys)
            if self._species_seen.exists()
            else keys.limit(0)
        )
        flagged = counts.join(
            existing_keys.withColumn("seen", lit(True)), keys.columns, "left"
        )
        return flagged.selectExpr(
            *counts.columns,
            "bigint(species IS NOT NULL AND seen IS NULL) AS species_count",
        )

    def _changed_months(self, counts: DataFrame) -> DataFrame:
        partial_counts = counts.drop("species")
        if self.months.exists():
            partial_counts = partial_counts.unionByName(
                self.months.look_up(counts.select(*self.months.keys))
            )
        sums = (
            F.sum(name).alias(name)
            for name in ("sightings", "species_count", "late_sightings")
        )
        return partial_counts.groupBy(*self.months.keys).agg(
            *sums, F.max("last_loaded_at").alias("last_loaded_at")
        )


class FirstRecordStream(StreamingJob):
    """Tracks the earliest record per locality and species, updating it when an older sighting arrives."""

    name = "first_record_stream"

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        self.records = KeyedTable(
            spark, f"{self.folder}/first_records", ["locality", "species"]
        )

    def writer(self, sightings: DataFrame) -> DataStreamWriter:
        first_records = (
            filter_by_date_range(
                sightings.filter("locality IS NOT NULL AND species IS NOT NULL")
            )
            .filter(col("seen_at") > utc_midnight(MAX_PLACEHOLDER_DATE))
            .groupBy("locality", "species")
            .agg(
                expr("min(struct(seen_at, record_id, recorded_by)) AS seen"),
                expr("min(struct(loaded_at, record_id)) AS reported"),
                count("*").alias("sightings"),
            )
            .selectExpr(
                "locality",
                "species",
                "seen.record_id AS first_record_id",
                "seen.seen_at AS first_seen_at",
                "seen.recorded_by",
                "reported.record_id AS first_reported_id",
                "sightings",
            )
        )
        return upsert_changes(first_records, self.records)

    def read(self) -> DataFrame:
        return self.records.read()


def run_stream_key_species(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the sightings into the streaming watch-list report."""
    job = KeySpeciesStream(spark, output_dir, Lookups(spark, data_dir).listed("watch"))
    columns = [
        "record_id",
        "scientific_name",
        "vernacular_name",
        "taxon_class",
        "taxon_order",
        "event_date",
    ]
    return job.catch_up(job.replay(data_dir, "occurrences", columns))


def run_stream_survey_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Replay the sightings into the streaming survey map."""
    job = SurveyMapStream(spark, output_dir, as_of)
    return job.catch_up(
        job.replay(data_dir, "occurrences", ["record_id", *MAP_COLUMNS])
    )


def run_stream_threatened_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Replay the sightings into the alerts for threatened species in reserves."""
    reserves = read_table(spark, data_dir, "reserves")
    statuses = Lookups(spark, data_dir).statuses()
    job = ThreatenedAlertStream(spark, output_dir, reserves, statuses, as_of)
    columns = ["record_id", "species", "event_date", "latitude", "longitude"]
    return job.catch_up(job.replay(data_dir, "occurrences", columns))


def run_stream_monthly_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the sightings into the streaming counts per month and class."""
    job = MonthlyClassCountStream(spark, output_dir)
    return job.catch_up(job.replay(data_dir, "occurrences"))


def run_stream_first_locality_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the sightings into the streaming first records per locality and species."""
    job = FirstRecordStream(spark, output_dir)
    columns = [
        "record_id",
        "locality",
        "species",
        "event_date",
        "recorded_by",
        "loaded_at",
    ]
    return job.catch_up(job.replay(data_dir, "occurrences", columns))
