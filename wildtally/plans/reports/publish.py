"""Define the eight standard reports (query, sort order, headers and summary) and publish them as CSV."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wildtally.files import output_folder, write_text
from wildtally.functions.dates import recent_cutoff, recover_dates, today
from wildtally.operators.checkpoints import MeasuredFrame, checkpoint_with_stats
from wildtally.plans.reports.birds import bird_trait_report
from wildtally.plans.reports.risk import at_risk_species
from wildtally.plans.reports.survey_map import MAP_ORDER, survey_map
from wildtally.plans.reports.taxa import (
    GRAND_TOTAL,
    class_summary,
    key_species,
    order_summary,
    species_summary,
)
from wildtally.plans.reports.timeline import TIMELINE_ORDER, species_timeline
from wildtally.rules import RELEASE_DATE
from wildtally.schema import SIGHTING_HEADERS, require_columns
from wildtally.sinks.csv_files import write_sorted_csv
from wildtally.sinks.tables import store
from wildtally.sources.sightings import LoadResult, read_sightings
from wildtally.sources.tables import Lookups, table_path

# Written alongside a report's CSV files; Spark readers skip it because of the leading underscore.
SUMMARY_FILENAME = "_SUMMARY.txt"


@dataclass(frozen=True)
class ReportInput:
    """Inputs to a report. If ``groups`` is set, one report is built per row, from the sightings with that key."""

    sightings: DataFrame
    lookups: Lookups
    as_of: date
    groups: DataFrame | None = None

    @property
    def within(self) -> list[str]:
        return [] if self.groups is None else self.groups.columns


@dataclass(frozen=True)
class Report:
    """Definition of a standard report.

    ``order`` holds SQL expressions, sorted ascending with nulls last. ``encoding`` is the default for CSV input.
    ``observations`` is an SQL aggregate for the report's total sighting count. The summary includes the
    ``remarks`` and a preview of the first ``rows_shown`` rows.
    """

    build: Callable[[ReportInput], DataFrame | MeasuredFrame]
    order: tuple[str, ...]
    encoding: str = "utf-8"
    headers: Mapping[str, str] = field(default_factory=lambda: SIGHTING_HEADERS)
    date_column: str = "string(NULL)"
    observations: str | None = None
    remarks: Callable[[ReportInput, MeasuredFrame], str] | None = None
    rows_shown: int = 0

    def sort_keys(self) -> list[Column]:
        return [expr(key).asc_nulls_last() for key in self.order]

    def make(self, inputs: ReportInput) -> MeasuredFrame:
        """Build the report and return its rows with ``first_date`` and ``last_date`` metrics."""
        result = self.build(inputs)
        date_expr = expr(self.date_column)
        return (
            result
            if isinstance(result, MeasuredFrame)
            else checkpoint_with_stats(
                result, first_date=F.min(date_expr), last_date=F.max(date_expr)
            )
        )

    def write(self, result: MeasuredFrame, path: str) -> None:
        write_sorted_csv(result, path, self.sort_keys(), self.headers)

    def summary(self, inputs: ReportInput, result: MeasuredFrame) -> Iterator[str]:
        date_range = (
            " from {first_date} to {last_date}".format(**result.figures)
            if result.figures["last_date"]
            else ""
        )
        yield f"{result.count} rows{date_range}"
        if self.remarks:
            yield self.remarks(inputs, result)
        if self.rows_shown and result.count:
            yield _format_text_table(
                result.rows.orderBy(*self.sort_keys()).take(self.rows_shown)
            )


def _format_text_table(rows: list[Row]) -> str:
    return pd.DataFrame([row.asDict() for row in rows]).to_string(
        index=False, na_rep=""
    )


REPORTS = {
    "order_summary": Report(
        lambda inputs: order_summary(inputs.sightings, inputs.within),
        order=("-total_observations", "taxon_order", "taxon_class"),
        observations="sum(total_observations)",
    ),
    "class_summary": Report(
        lambda inputs: class_summary(inputs.sightings, groups=inputs.groups),
        order=(f"class_display = '{GRAND_TOTAL}'", "class_display"),
        encoding="latin-1",
        # The grand total row always has the maximum count.
        observations="max(num_observations)",
    ),
    "species_summary": Report(
        lambda inputs: species_summary(
            inputs.sightings, inputs.lookups.listed("introduced_species"), inputs.within
        ),
        order=(
            "class_display",
            "vernacular_name",
            "taxon_order",
            "scientific_name_clean",
        ),
        encoding="latin-1",
        headers={**SIGHTING_HEADERS, "scientific_name_clean": "scientificName_clean"},
        date_column="most_recent_date",
        observations="sum(num_observations)",
    ),
    "key_species": Report(
        lambda inputs: key_species(
            inputs.sightings, inputs.lookups.listed("watch"), inputs.within
        ),
        order=("class_display", "common_name", "scientific_name"),
        encoding="latin-1",
        headers={"class_display": "class"},
        date_column="most_recent_date",
        observations="sum(num_observations)",
    ),
    "at_risk_species": Report(
        lambda inputs: at_risk_species(
            inputs.sightings, inputs.lookups.statuses(), inputs.within
        ),
        order=("taxon_class", "taxon_order", "vernacular_name", "scientific_name"),
        encoding="cp1252",
        date_column="most_recent_observation",
        observations="sum(number_of_observations)",
        remarks=lambda _, result: f"Species at risk: {result.count}",
        rows_shown=20,
    ),
    "bird_trait_report": Report(
        lambda inputs: bird_trait_report(
            inputs.sightings,
            inputs.lookups.table("bird_traits"),
            inputs.lookups.table("bird_nests"),
            inputs.within,
        ),
        order=("scientific_name",),
        headers={},
        date_column="most_recent_date",
    ),
    "survey_map": Report(
        lambda inputs: survey_map(inputs.sightings, inputs.as_of, within=inputs.within),
        order=MAP_ORDER,
        date_column="event_date",
        remarks=lambda inputs, _: f"As of {inputs.as_of}, with a cutoff of {recent_cutoff(inputs.as_of)}",
        rows_shown=5,
    ),
    "species_timeline": Report(
        lambda inputs: species_timeline(
            inputs.sightings,
            inputs.lookups.listed("introduced_genera"),
            within=inputs.within,
        ),
        order=TIMELINE_ORDER,
        encoding="latin-1",
        date_column="event_date",
        remarks=lambda _, result: _format_text_table(result.figures["funnel"]),
    ),
}


def publish_report(
    spark: SparkSession,
    name: str,
    source: DataFrame | str,
    output_dir: str,
    lookups: Lookups | None = None,
    as_of: date | None = None,
    encoding: str | None = None,
    date_formats: Sequence[str] = (),
) -> MeasuredFrame:
    """Build one report and overwrite the CSV directory ``output_dir/name``. Print its summary and save it there too.

    ``source`` is a DataFrame of sightings or a path to Parquet or CSV files. Rejected CSV records and files go to
    the table ``<name>_quarantine``. If the input cannot be read or lacks a required column, ``InputError`` is raised
    before anything is written. ``as_of`` defaults to today in UTC. For ``date_formats`` see ``recover_dates``.
    """
    report = REPORTS[name]
    path = f"{output_dir}/{name}"
    is_path = isinstance(source, str)
    sightings, rejected = (
        read_sightings(spark, source, encoding or report.encoding)
        if is_path
        else LoadResult(source)
    )
    require_columns(name, sightings.columns)
    if date_formats and "event_date" in sightings.columns:
        sightings = recover_dates(sightings, date_formats)
    inputs = ReportInput(sightings, lookups or Lookups(spark), as_of or today())
    result = report.make(inputs)
    report.write(result, path)

    summary_lines = list(report.summary(inputs, result))
    if rejected is not None and (
        rejected_count := store(rejected, f"{path}_quarantine").count()
    ):
        summary_lines.append(
            f"Rejected records and files: {rejected_count}; see {name}_quarantine"
        )
    summary_text = f"{name}: " + "\n".join(summary_lines)
    write_text(spark, f"{path}/{SUMMARY_FILENAME}", f"{summary_text}\n")
    print(summary_text)
    return result


def _publish_from_tables(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    source = table_path(data_dir, "occurrences")
    return publish_report(
        spark,
        name,
        source,
        output_folder(spark, output_dir),
        Lookups(spark, data_dir),
        as_of,
    ).rows


def run_order_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each order's species count, sighting count, share of sightings and most frequent common name."""
    return _publish_from_tables(spark, "order_summary", data_dir, output_dir)


def run_class_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sighting and species counts per class with a grand total, excluding exotic mammals."""
    return _publish_from_tables(spark, "class_summary", data_dir, output_dir)


def run_species_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every species with its native status, sighting count and latest date."""
    return _publish_from_tables(spark, "species_summary", data_dir, output_dir)


def run_key_species(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sighting count and latest date for each watch-list species."""
    return _publish_from_tables(spark, "key_species", data_dir, output_dir)


def run_at_risk_species(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the species that are threatened, have withheld positions, or use burrows or hollows."""
    return _publish_from_tables(spark, "at_risk_species", data_dir, output_dir)


def run_bird_trait_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each sighted bird with its common name, latest date, traits and nesting habits."""
    return _publish_from_tables(spark, "bird_trait_report", data_dir, output_dir)


def run_survey_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = RELEASE_DATE,
) -> DataFrame:
    """Publish the distinct, mappable sightings of the past six months."""
    return _publish_from_tables(spark, "survey_map", data_dir, output_dir, as_of)


def run_species_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dated sightings since 1970 of native species seen at least twice."""
    return _publish_from_tables(spark, "species_timeline", data_dir, output_dir)
