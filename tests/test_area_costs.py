"""Check that spatial joins against many areas shuffle only the sightings that fall inside an area."""

from tests.costs import shuffled
from tests.support import (
    assert_same_rows,
    read_csv_text,
    to_tuples,
    make_sightings_df,
    square,
    table,
)
from wildtally.operators.areas import AreaIndex, rings_to_areas
from wildtally.operators.boxes import BoxIndex
from wildtally.plans.ingest.study_areas import (
    AREA_KEY,
    read_study_area,
    study_area_extracts,
)
from wildtally.plans.reports.per_area import publish_per_area
from wildtally.plans.reports.publish import ReportInput
from wildtally.rules import RELEASE_DATE
from wildtally.sources.tables import Lookups


def test_payload_columns_of_unmatched_points_are_not_shuffled(spark, no_broadcasts):
    reserves = table(
        spark, "reserves", [{"reserve_id": i, "ring": square(0, 0, i)} for i in (1, 2)]
    )
    notes_expr = "array_join(transform(sequence(1, 32), no -> md5(id || ' ' || no)), '') AS notes"
    points = spark.range(5_000).selectExpr(
        "id", "0.5D AS latitude", "id % 100 + 0.5D AS longitude", notes_expr
    )
    index = AreaIndex(rings_to_areas(reserves), ["reserve_id"])
    with shuffled(spark) as metrics:
        matched = to_tuples(index.match_wide(points, "id"))
    assert_same_rows(
        matched, [(*row, i) for row in to_tuples(points) for i in (1, 2) if row[2] < i]
    )
    assert 0 < metrics["bytes"] < 5_000 * 1_024 / 4


def test_extracts_with_large_index_shuffle_sightings_once(
    spark, tmp_path, no_broadcasts
):
    reserves = rings_to_areas(
        table(spark, "reserves", [{"reserve_id": 1, "ring": square(0, 0, 1)}])
    )
    areas = reserves.selectExpr(
        "reserve_id AS file_id", "1 AS placemark_no", "polygons"
    )
    notes_expr = "array_join(transform(sequence(1, 32), no -> md5(id || ' ' || no)), '') AS notes"
    exprs = [
        "0.5D AS latitude",
        "0.5D AS longitude",
        "'Owl' AS scientific_name",
        "'2020-01-02' AS event_date",
    ]
    sightings = spark.range(2_000).selectExpr("id AS record_id", *exprs, notes_expr)
    with shuffled(spark) as metrics:
        study_area_extracts(sightings, areas, str(tmp_path))
    assert_same_rows(read_study_area(spark, str(tmp_path), 1, 1), to_tuples(sightings))
    assert 0 < metrics["bytes"] < 2_000 * 1_024 * 1.5


def test_points_far_from_all_boxes_are_not_shuffled(spark, no_broadcasts):
    bbox_exprs = [
        "id + 0.4D AS min_lon",
        "id + 0.6D AS max_lon",
        "0.4D AS min_lat",
        "0.6D AS max_lat",
    ]
    index = BoxIndex(spark.range(50).selectExpr("id AS box", *bbox_exprs))
    points = spark.range(5_000).selectExpr(
        "id", "id DIV 100 + 0.5D AS latitude", "id % 100 + 0.5D AS longitude"
    )
    with shuffled(spark) as metrics:
        matched = to_tuples(index.containing(points).select("id", "box"))
    assert_same_rows(matched, [(i, i) for i in range(50)])
    assert 0 < metrics["rows"] < 5_000 / 2


def test_area_timelines_are_not_recomputed_after_write(spark, tmp_path, no_broadcasts):
    owl = {
        "scientific_name": "Owl",
        "taxon_rank": "species",
        "event_date": "2020-01-02",
        "event_year": 2020.0,
    }
    sightings = make_sightings_df(spark, [owl] * 3).selectExpr(
        "*", "1L AS file_id", "1 AS placemark_no"
    )
    report_input = ReportInput(
        sightings,
        Lookups(spark),
        RELEASE_DATE,
        groups=sightings.select(*AREA_KEY).distinct(),
    )
    timelines = publish_per_area("species_timeline", report_input, str(tmp_path))
    with shuffled(spark) as metrics:
        assert (
            to_tuples(timelines.select("scientific_name", "event_date"))
            == [("Owl", "2020-01-02")] * 3
        )
    assert (
        metrics["rows"] == 0
        and read_csv_text(tmp_path / "file_id=1/placemark_no=1").count("Owl") == 3
    )
