"""Tests that merging revisions into a large store and reading it back avoid shuffling unchanged sightings."""

from tests.costs import shuffled
from tests.support import LOADED_AT, assert_same_rows, table
from wildtally.operators.shaping import add_missing_columns
from wildtally.plans.upkeep.revisions import SightingStore
from wildtally.schema import SIGHTING_COLUMNS
from wildtally.session import temporary_settings
from wildtally.sinks.keyed_tables import PART_ROWS


def test_merge_does_not_shuffle_unchanged_sightings(spark, tmp_path):
    remarks_expr = "array_join(transform(sequence(1, 32), no -> md5(id || ' ' || no)), '') AS occurrence_remarks"
    sightings_df = spark.range(5_000).selectExpr(
        "id AS record_id", "now() AS loaded_at", remarks_expr
    )
    changes = {1: "delete", 2: "upsert", -3: "upsert"}
    revisions = [
        {
            "revision_id": key,
            "record_id": key,
            "change_type": changes[key],
            "revised_at": LOADED_AT,
        }
        for key in changes
    ]
    with temporary_settings(
        spark, {PART_ROWS.key: 500, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        with shuffled(spark) as shuffle_metrics:
            store = SightingStore(spark, str(tmp_path)).create(
                add_missing_columns(sightings_df, SIGHTING_COLUMNS)
            )
            store.merge(table(spark, "occurrence_revisions", revisions[2:]))
            store.merge(table(spark, "occurrence_revisions", revisions))
            merged = store.sightings().toArrow()
    expected = [
        (2, "updated"),
        (-3, "inserted"),
        *((key, "unchanged") for key in range(5_000) if key not in changes),
    ]
    assert_same_rows(merged.select(["record_id", "origin"]), expected)
    assert 0 < shuffle_metrics["bytes"] < 5_000 * 1_024 / 20


def test_merge_without_broadcasts_avoids_shuffling_most_sightings(
    spark, tmp_path, no_broadcasts
):
    sightings_df = add_missing_columns(
        spark.range(5_000).selectExpr("id AS record_id", "now() AS loaded_at"),
        SIGHTING_COLUMNS,
    )
    changes = {
        key: "upsert" if key % 200 else "delete" for key in range(-100, 5_000, 100)
    }
    revisions = [
        {
            "revision_id": key,
            "record_id": key,
            "change_type": changes[key],
            "revised_at": LOADED_AT,
        }
        for key in changes
    ]
    with temporary_settings(spark, {PART_ROWS.key: 500}):
        store = SightingStore(spark, str(tmp_path)).create(sightings_df)
        with shuffled(spark) as shuffle_metrics:
            store.merge(table(spark, "occurrence_revisions", revisions))
            merged = store.sightings().toArrow()
    expected = [
        (key, "updated" if key in changes else "unchanged")
        for key in range(5_000)
        if key % 200
    ]
    assert_same_rows(
        merged.select(["record_id", "origin"]), [(-100, "inserted"), *expected]
    )
    assert 0 < shuffle_metrics["rows"] < 5_000 / 4
