"""Tests that batched per-area and per-export reports match the reference SQL run on each group's sightings."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, read_csv_text, to_tuples
from wildtally.catalog import sql_definitions, with_shared_relations
from wildtally.plans.ingest import exports, per_export, study_areas
from wildtally.plans.reports import per_area
from wildtally.plans.reports.publish import REPORTS, publish_report
from wildtally.plans.reports.suite import run_report_suite
from wildtally.rules import RELEASE_DATE
from wildtally.sources.tables import TABLE_SCHEMAS, Lookups

DEFINITIONS = sql_definitions()
COUNT_COLUMNS = {"total_observations", "num_observations", "number_of_observations"}
DATE_COLUMNS = {"most_recent_date", "most_recent_observation", "event_date"}


@pytest.fixture(scope="module")
def defined(data_dir):
    """Return a function that runs a DuckDB query with the given sightings in place of the sample occurrences."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS.keys() - {"occurrences"}:
        conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")

    def run_query(query: str, sightings: pa.Table) -> pa.Table:
        conn.register("occurrences", sightings)
        return conn.sql(query).to_arrow_table()

    return run_query


@pytest.fixture(scope="module")
def extracts(spark, data_dir, tmp_path_factory) -> dict[tuple[int, int], pa.Table]:
    output_dir = str(tmp_path_factory.mktemp("extracts"))
    areas = [
        row[:2]
        for row in to_tuples(
            study_areas.run_study_area_extracts(spark, data_dir, output_dir)
        )
    ]
    return {
        area: study_areas.read_study_area(spark, output_dir, *area).toArrow()
        for area in areas
    }


@pytest.fixture(scope="module")
def downloaded(spark, data_dir) -> pa.Table:
    records_df = exports.run_ingest_occurrence_exports(spark, data_dir)
    return records_df.selectExpr(
        "*", "export_id * 1000000 + record_no AS record_id", "now() AS loaded_at"
    ).toArrow()


def _latest(report: pa.Table) -> str | None:
    return next(
        (
            pc.max(report[column]).as_py()
            for column in DATE_COLUMNS & set(report.column_names)
        ),
        None,
    )


def _count_observations(report_name: str, report: pa.Table) -> int | None:
    if report_name == "class_summary":
        report = report.filter(pc.field("class_display") != "Grand Total")
    return next(
        (
            sum(report[column].to_pylist())
            for column in COUNT_COLUMNS & set(report.column_names)
        ),
        None,
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (per_area.run_study_area_species, "species_summary"),
        (per_area.run_study_area_at_risk_species, "at_risk_species"),
    ],
)
def test_per_area_report_matches_reference_sql(
    job, name, spark, data_dir, extracts, defined
):
    expected = [
        (*area, *row)
        for area in extracts
        for row in to_tuples(defined(DEFINITIONS[name], extracts[area]))
    ]
    assert expected
    assert_same_rows(job(spark, data_dir), expected)


def test_study_area_suite_writes_manifest_and_overwrites_reports(
    spark, data_dir, extracts, defined, tmp_path
):
    stale_partition = tmp_path / "study_area_reports/class_summary/file_id=-77"
    stale_partition.mkdir(parents=True)
    manifest_df = per_area.run_study_area_report_suite(spark, data_dir, str(tmp_path))
    reports = {
        (area, name): defined(DEFINITIONS[name], extracts[area])
        for area in extracts
        for name in REPORTS
    }
    expected = [
        (*area, name, len(rows), _count_observations(name, rows), _latest(rows))
        for (area, name), rows in reports.items()
    ]
    assert_same_rows(manifest_df, expected)
    assert (
        read_csv_text(tmp_path / "study_area_reports/manifest").count("\n")
        == len(expected) + 1
        and not stale_partition.exists()
    )

    top_area = max(extracts, key=lambda area: len(extracts[area]))
    top_area_df = spark.createDataFrame(extracts[top_area])
    for name in ("order_summary", "class_summary", "species_timeline"):
        publish_report(
            spark,
            name,
            top_area_df,
            str(tmp_path),
            Lookups(spark, data_dir),
            RELEASE_DATE,
        )
        partition_dir = Path(
            tmp_path,
            "study_area_reports",
            name,
            f"file_id={top_area[0]}",
            f"placemark_no={top_area[1]}",
        )
        assert read_csv_text(partition_dir) == read_csv_text(tmp_path / name)


def test_report_suite_matches_reference_sql_on_sample_exports(
    spark, data_dir, downloaded, defined
):
    reports = {name: defined(DEFINITIONS[name], downloaded) for name in REPORTS}
    expected = [
        (name, len(rows), rows.num_columns, _latest(rows))
        for name, rows in reports.items()
    ]
    assert_same_rows(run_report_suite(spark, data_dir), expected)


def test_per_export_reports_match_reference_sql(spark, data_dir, downloaded, defined):
    risk_flags_query = with_shared_relations("""
        SELECT coalesce(clean_name, ''), count(*) AS records, count(*) FILTER (is_sensitive) AS a,
            count(*) FILTER (habitat ILIKE '%burrow%') AS b, count(*) FILTER (habitat ILIKE '%hollow%') AS c
        FROM sightings GROUP BY 1 HAVING a + b + c > 0""")
    genera_query = (
        "SELECT taxon_name FROM species_lists WHERE list_name = 'introduced_genera'"
    )
    genus_fallback_expr = f"if(genus IN ({genera_query}), 'introduced', '')"
    expected_maps = []
    expected_timelines = []
    expected_risks = []
    for export in pq.read_table(f"{data_dir}/occurrence_exports.parquet").to_pylist():
        export_id, header = (
            export["export_id"],
            export["file_bytes"].partition(b"\n")[0],
        )
        means_expr = (
            "establishment_means"
            if b"establishmentMeans" in header
            else genus_fallback_expr
        )
        flagged_expr = "lower(trim(sensitivity)) = 'alreadygeneralised'"
        generalized_expr = "trim(data_generalizations) != ''"
        sensitive_expr = flagged_expr if b"sensitive" in header else generalized_expr
        projection = f"* REPLACE ({means_expr} AS establishment_means), {sensitive_expr} AS is_sensitive"
        sightings = defined(
            f"SELECT {projection} FROM occurrences WHERE export_id = {export_id}",
            downloaded,
        )
        map_rows = to_tuples(defined(DEFINITIONS["survey_map"], sightings))
        expected_maps += [
            (export_id, row[0] or None, row[5], *row[12:14]) for row in map_rows
        ]
        expected_timelines += [
            (export_id, *row)
            for row in to_tuples(defined(DEFINITIONS["species_timeline"], sightings))
        ]
        expected_risks += [
            (export_id, *row) for row in to_tuples(defined(risk_flags_query, sightings))
        ]
    assert expected_maps and expected_timelines and expected_risks
    map_exprs = [
        "export_id",
        "nullif(scientific_name, '')",
        "event_date",
        "latitude",
        "longitude",
    ]
    assert_same_rows(
        per_export.run_survey_map_from_exports(spark, data_dir).selectExpr(*map_exprs),
        expected_maps,
    )
    assert_same_rows(
        per_export.run_species_timeline_from_exports(spark, data_dir).drop(
            "native_rule"
        ),
        expected_timelines,
    )
    assert_same_rows(
        per_export.run_risk_flags_from_exports(spark, data_dir).drop(
            "sensitivity_rule"
        ),
        expected_risks,
    )
