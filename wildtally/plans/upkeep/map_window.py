"""Maintain the survey map's rolling six-month window without rewriting retained partitions."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from wildtally import files
from wildtally.functions.aggregates import total
from wildtally.functions.dates import recent_cutoff, utc_midnight
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.plans.reports.survey_map import MAP_COLUMNS, select_map_rows
from wildtally.rules import RELEASE_DATE
from wildtally.schema import sighting_schema
from wildtally.sinks.tables import BatchLog, repartition_for_write, read_folders
from wildtally.sources.tables import read_table, create_small_dataframe


class _DayPartition(NamedTuple):
    roll_no: int
    day: str
    rows: int


class StoredSurveyMap:
    """Survey map rows, partitioned by roll (an incremental window update) and day.

    A roll writes only new rows. Its receipt is a manifest of the active partitions and their row counts,
    so new rows are added and expired days are removed in one atomic commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rolls = BatchLog(spark, path)

    def cutoff(self) -> date | None:
        """Return the window's start date, or ``None`` before the first roll."""
        roll_count = self._rolls.next_batch()
        return (
            date.fromisoformat(self._rolls.receipt(roll_count - 1)["cutoff"])
            if roll_count
            else None
        )

    def roll(self, sightings: DataFrame, as_of: date) -> None:
        """Advance the window to ``as_of`` and append new ``sightings``, reading only the partitions for their days."""
        cutoff = recent_cutoff(as_of)
        stored_cutoff = self.cutoff()
        roll_no = self._rolls.next_batch()
        if stored_cutoff and cutoff < stored_cutoff:
            raise ValueError(
                f"The map starts at {stored_cutoff} and cannot be rolled back to {cutoff}"
            )
        retained = [
            partition
            for partition in self._folders()
            if not _is_before(partition.day, cutoff)
        ]
        map_rows = select_map_rows(sightings, cutoff).distinct()
        if retained:
            incoming = checkpoint_with_stats(map_rows, days=collect_set("event_date"))
            days = set(incoming.figures["days"])
            map_rows = incoming.rows.subtract(
                self._read(
                    [partition for partition in retained if partition.day in days]
                )
            )
        added = checkpoint_with_stats(
            map_rows.withColumn("map_date", col("event_date"))
        )
        if added.count or cutoff != stored_cutoff:
            new_partitions = [
                _DayPartition(roll_no, *row)
                for row in added.rows.groupBy("map_date").count().collect()
            ]
            manifest = {"cutoff": str(cutoff), "folders": [*retained, *new_partitions]}
            self._rolls.append(
                roll_no,
                repartition_for_write(added, "map_date"),
                ["map_date"],
                **manifest,
            )

    def read(self) -> DataFrame:
        """Read the rows in the current window."""
        return self._read(self._folders())

    def last_roll(self) -> DataFrame:
        """Return daily counts of the rows kept, added and expired by the latest roll."""
        before = set(self._folders(rolls_ago=1))
        after = set(self._folders())
        by_status = {
            "kept": before & after,
            "added": after - before,
            "expired": before - after,
        }
        entries = [
            (partition.day, status, partition.rows)
            for status, partitions in by_status.items()
            for partition in partitions
        ]
        row_counts = create_small_dataframe(
            self._rolls.spark, entries, "day string, fate string, size bigint"
        )
        totals = (
            total("size", where=f"fate = '{status}'").alias(f"rows_{status}")
            for status in by_status
        )
        return row_counts.groupBy(expr("date(day) AS map_date")).agg(*totals)

    def unused_folders(self) -> list[str]:
        """Return the paths of expired partitions that a retention job can delete."""
        roll_dirs = [
            self._rolls.folder(roll_no) for roll_no in range(self._rolls.next_batch())
        ]
        active_paths = {self._path(partition) for partition in self._folders()}
        entries = (
            (roll_dir, name)
            for roll_dir in roll_dirs
            for name in files.list_folder(self._rolls.spark, roll_dir)
        )
        return sorted(
            {
                f"{roll_dir}/{name}"
                for roll_dir, name in entries
                if name.startswith("map_date=")
            }
            - active_paths
        )

    def _folders(self, rolls_ago: int = 0) -> list[_DayPartition]:
        roll_no = self._rolls.next_batch() - 1 - rolls_ago
        return (
            [_DayPartition(*entry) for entry in self._rolls.receipt(roll_no)["folders"]]
            if roll_no >= 0
            else []
        )

    def _path(self, partition: _DayPartition) -> str:
        return f"{self._rolls.folder(partition.roll_no)}/map_date={partition.day}"

    def _read(self, partitions: list[_DayPartition]) -> DataFrame:
        return read_folders(
            self._rolls.spark,
            sighting_schema(MAP_COLUMNS),
            *map(self._path, partitions),
        )


def _is_before(day: str, cutoff: date) -> bool:
    """Compare dates as strings, since a UTC offset can push a mistyped date into the year ``+10000``."""
    return not day.startswith("+") and day < str(cutoff)


def run_roll_survey_map_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Store the map as of a month earlier, advance it to ``as_of``, and count the changes per day."""
    sightings = read_table(spark, data_dir, "occurrences")
    month_ago = recent_cutoff(as_of, months=1)
    in_initial_load = col("loaded_at") < utc_midnight(month_ago + timedelta(days=1))
    survey_map = StoredSurveyMap(
        spark, f"{files.output_folder(spark, output_dir)}/rolling_survey_map"
    )
    if survey_map.cutoff() is None:
        survey_map.roll(sightings.filter(in_initial_load), month_ago)
    survey_map.roll(sightings.filter(~in_initial_load), as_of)
    return survey_map.last_roll()
