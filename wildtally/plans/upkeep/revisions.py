"""Apply the revision feed of updates, inserts and deletes (withdrawals).

The latest revision of each record takes precedence, ordered by ``revised_at``, then ``revision_id``. Stored rows
track their revision and deleted records remain as tombstones, so stale and duplicate revisions have no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wildtally.files import output_folder
from wildtally.functions.dates import with_event_time
from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.joins import join_lookup
from wildtally.operators.merges import UNCHANGED, select_changes_to_apply
from wildtally.operators.versions import build_scd2_history
from wildtally.schema import SIGHTING_COLUMNS
from wildtally.session import run_concurrently
from wildtally.sinks.keyed_tables import REMOVED_COLUMN, KeyedTable
from wildtally.sinks.tables import BatchLog, store
from wildtally.sources.tables import read_tables

PRECEDENCE_COLUMNS = ("revised_at", "revision_id")
IS_DELETE = "change_type = 'delete'"
# Undated sightings are counted under this day number, which sorts before every valid date.
_NULL_DAY_SENTINEL = -(2**31)


class SightingStore:
    """A keyed table of sightings, optionally limited to ``columns``, that revisions are merged into."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = SIGHTING_COLUMNS
    ):
        self.table = KeyedTable(spark, path, ["record_id"])
        self._columns = columns

    def create(self, sightings: DataFrame) -> "SightingStore":
        """Initialise the store from ``sightings`` if it does not exist."""
        revision_defaults = [
            "bigint(NULL) AS revision_id",
            "timestamp(NULL) AS revised_at",
            f"'{UNCHANGED}' AS origin",
        ]
        self.table.create(
            sightings.selectExpr(
                "record_id",
                *self._columns,
                "loaded_at",
                *revision_defaults,
                "false AS withdrawn",
            )
        )
        return self

    def changes_from(self, revisions: DataFrame, **carry_over: str) -> DataFrame:
        """Return the rows to upsert for ``revisions``. See ``select_changes_to_apply`` for ``carry_over``."""
        value_exprs = (
            f"if({IS_DELETE}, NULL, {name}) AS {name}" for name in self._columns
        )
        incoming = revisions.selectExpr(
            "record_id", *value_exprs, *PRECEDENCE_COLUMNS, f"{IS_DELETE} AS withdrawn"
        )
        return select_changes_to_apply(
            self.table,
            incoming,
            PRECEDENCE_COLUMNS,
            loaded_at="loaded_at",
            **carry_over,
        )

    def merge(self, revisions: DataFrame) -> None:
        self.table.upsert(self.changes_from(revisions))

    def sightings(self) -> DataFrame:
        """Return the active records, each with its latest revision and its ``origin``."""
        return self.table.read().filter("NOT withdrawn").drop("withdrawn")


def _count_by_species_and_day(sightings: DataFrame, weight: str = "1L") -> DataFrame:
    timestamped = with_event_time(sightings.filter("species IS NOT NULL"))
    day = expr(f"coalesce(unix_date(seen_on), {_NULL_DAY_SENTINEL}) AS day")
    return timestamped.groupBy("species", day).agg(expr(f"sum({weight}) AS sightings"))


def _per_species(daily_counts: DataFrame) -> DataFrame:
    last_date = f"date_from_unix_date(nullif(max(if(sightings > 0, day, NULL)), {_NULL_DAY_SENTINEL})) AS last_date"
    return daily_counts.groupBy("species").agg(
        F.sum("sightings").alias("sightings"), expr(last_date)
    )


class SpeciesTotalsStore:
    """The ``sightings`` count and ``last_date`` of each species, maintained incrementally from the revision feed.

    A delete can move ``last_date`` back, which cannot be derived from the totals alone. Counts are therefore also
    stored per species and day: a revision decrements the record's old day and increments its new day.

    These deltas must be applied exactly once. Each batch is first written to a write-ahead journal and then applied
    to the tables under its batch number, so the next call can complete an interrupted batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = KeyedTable(spark, f"{folder}/species_totals", ["species"])
        self.opening_totals = BatchLog(spark, f"{folder}/species_totals_opening")
        self._days = KeyedTable(
            spark,
            f"{folder}/species_totals_days",
            ["species", "day"],
            located_by=["species"],
        )
        self._records = SightingStore(
            spark, f"{folder}/species_totals_records", ["species", "event_date"]
        )
        self._journal = BatchLog(spark, f"{folder}/species_totals_journal")

    def create(self, sightings: DataFrame) -> "SpeciesTotalsStore":
        """Initialise the totals from ``sightings`` if they do not exist."""

        def write_initial_counts() -> None:
            daily_counts = checkpoint_with_stats(_count_by_species_and_day(sightings))
            self._days.create(daily_counts.rows, daily_counts.count)
            self.opening_totals.append(0, _per_species(daily_counts.rows))

        if not self.totals.exists():
            run_concurrently(
                sightings.sparkSession,
                [write_initial_counts, lambda: self._records.create(sightings)],
            )
            self.totals.create(self.opening_totals.read())
        return self

    def apply(self, revisions: DataFrame) -> None:
        """Update the totals, reading only the partitions that hold the affected records and species."""
        self._finish_journal()
        changes = checkpoint_with_stats(
            self._records.changes_from(
                revisions, old_species="species", old_date="event_date"
            )
        )
        if changes.count:
            self._journal.append(self._journal.next_batch(), changes.rows)
            self._finish_journal()

    def unused_folders(self) -> list[str]:
        """Return the paths that a retention job can delete: merged batches and applied journal entries."""
        tables = (self.totals, self._days, self._records.table)
        applied_entries = map(
            self._journal.folder, range(self._records.table.next_batch() - 1)
        )
        return [
            *applied_entries,
            *(folder for table in tables for folder in table.unused_folders()),
        ]

    def _finish_journal(self) -> None:
        # Batch 0 of each table is its initial load, so journal entry N is applied as table batch N + 1.
        batch_no = self._journal.next_batch()
        if batch_no < self._records.table.next_batch():
            return
        changes = self._journal.read([batch_no - 1])
        delta_expr = "stack(2, old_species, old_date, -1L, species, event_date, 1L) AS (species, event_date, sign)"
        deltas = checkpoint(
            _count_by_species_and_day(
                changes.selectExpr(delta_expr), "sign"
            ).withColumn("changed", lit(True))
        )
        daily_counts = checkpoint(
            deltas.unionByName(
                self._days.look_up(deltas.select("species")), allowMissingColumns=True
            )
            .groupBy("species", "day")
            .agg(
                F.sum("sightings").alias("sightings"), F.max("changed").alias("changed")
            )
        )
        is_removed = expr("sightings = 0")
        self.totals.upsert(
            _per_species(daily_counts).withColumn(REMOVED_COLUMN, is_removed), batch_no
        )
        self._days.upsert(
            daily_counts.filter("changed")
            .drop("changed")
            .withColumn(REMOVED_COLUMN, is_removed),
            batch_no,
        )
        self._records.table.upsert(changes.drop("old_species", "old_date"), batch_no)


def identification_history(sightings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each revised record's scientific name. A delete also creates a version."""
    revised_name = f"if({IS_DELETE}, NULL, scientific_name)"
    revised = checkpoint(
        revisions.selectExpr(
            "record_id",
            "true AS is_revision",
            "revised_at AS valid_from",
            "revision_id",
            f"struct({revised_name} AS scientific_name, {IS_DELETE} AS withdrawn) AS state",
        ).distinct()
    )
    originals = join_lookup(
        sightings, revised.select("record_id").distinct(), ["record_id"], "left_semi"
    ).selectExpr(
        "record_id",
        "false AS is_revision",
        "loaded_at AS valid_from",
        "0L AS revision_id",
        "struct(scientific_name, false AS withdrawn) AS state",
    )
    versions = build_scd2_history(
        originals.union(revised),
        "record_id",
        ["is_revision", "valid_from", "revision_id"],
    )
    return versions.select(
        "record_id", "version_no", "state.*", "valid_from", "valid_to"
    )


def run_merge_occurrence_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the sightings, merge the revision feed into them, and return the merged records."""
    sightings, revisions = read_tables(
        spark, data_dir, "occurrences", "occurrence_revisions"
    )
    sighting_store = SightingStore(
        spark, f"{output_folder(spark, output_dir)}/sightings"
    ).create(sightings)
    sighting_store.merge(revisions)
    output_columns = [
        "scientific_name",
        "vernacular_name",
        "event_date",
        "latitude",
        "longitude",
    ]
    return sighting_store.sightings().select(
        "record_id", "revision_id", "origin", *output_columns
    )


def run_refresh_species_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the totals per species, apply the revision feed, and return the totals before and after."""
    sightings, revisions = read_tables(
        spark, data_dir, "occurrences", "occurrence_revisions"
    )
    totals_store = SpeciesTotalsStore(spark, output_folder(spark, output_dir)).create(
        sightings
    )
    totals_store.apply(revisions)
    before = totals_store.opening_totals.read().alias("before")
    after = totals_store.totals.read().alias("after")
    return before.join(after, "species", "full").selectExpr(
        "species",
        "coalesce(before.sightings, 0) AS sightings_before",
        "coalesce(after.sightings, 0) AS sightings_after",
        "before.last_date AS last_date_before",
        "after.last_date AS last_date_after",
    )


def run_identification_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each revised sighting's scientific name."""
    history = identification_history(
        *read_tables(spark, data_dir, "occurrences", "occurrence_revisions")
    )
    return store(history, f"{output_folder(spark, output_dir)}/identification_history")
