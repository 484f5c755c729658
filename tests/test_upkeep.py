"""Test that stored tables stay consistent across partial failures, reruns and incremental loads."""

import random
import shutil
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    file_mtimes,
    to_tuples,
    make_sightings_df,
    table,
)
from wildtally import files
from wildtally.plans.quality import consistency
from wildtally.plans.reports.survey_map import survey_map
from wildtally.plans.upkeep.curation import validate_occurrences, curate_occurrences
from wildtally.plans.upkeep.map_window import StoredSurveyMap
from wildtally.plans.upkeep.release import (
    DisclosureError,
    mask_sensitive_locations,
    publish_release,
)
from wildtally.plans.upkeep.revisions import SpeciesTotalsStore
from wildtally.session import temporary_settings
from wildtally.sinks.keyed_tables import REMOVED_COLUMN, KeyedTable
from wildtally.sources.tables import create_small_dataframe


def _changes(spark, *rows):
    return create_small_dataframe(
        spark, rows, f"key int, value string, {REMOVED_COLUMN} boolean"
    )


def _purge_folders(folders: list[str]) -> None:
    """Delete the folders to simulate a retention job."""
    for folder in folders:
        shutil.rmtree(folder, ignore_errors=True)


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    store = KeyedTable(spark, str(tmp_path), ["key"]).create(
        _changes(spark, (1, "a", False)).drop(REMOVED_COLUMN)
    )

    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", fail_write)
        store.upsert(_changes(spark, (1, "lost", False)), 1)
    assert to_tuples(store.read()) == [(1, "a")]
    assert store.upsert(_changes(spark, (1, "b", False)), 1)
    assert not store.upsert(_changes(spark, (1, "again", False)), 1)
    assert to_tuples(store.read()) == [(1, "b")]


def test_compaction_preserves_rows_and_marks_old_folders_unused(
    spark, tmp_path, small_parts
):
    rng, expected = random.Random(4), {key: "first" for key in range(70)}
    store = KeyedTable(spark, str(tmp_path), ["key"])
    store.create(
        _changes(spark, *((*row, False) for row in expected.items())).drop(
            REMOVED_COLUMN
        )
    )
    for batch in "abcdef":
        changes = [
            (key, batch, rng.random() < 0.4) for key in rng.sample(range(60, 76), 6)
        ]
        store.upsert(_changes(spark, *changes))
        expected |= {key: None if removed else value for key, value, removed in changes}
        _purge_folders(store.unused_folders())
        assert_same_rows(store.read(), [row for row in expected.items() if row[1]])
    assert not (tmp_path / "000000000-merged").exists()
    matched_df = store.look_up(spark.range(55, 80).selectExpr("int(id) AS key"))
    assert_same_rows(
        matched_df, [row for row in expected.items() if row[1] and row[0] >= 55]
    )


def test_lookup_reads_only_matching_partition(spark, tmp_path, small_parts):
    store = KeyedTable(spark, str(tmp_path), ["id"]).create(
        spark.range(100).selectExpr("id", "-id AS value")
    )
    matched_df = store.look_up(spark.range(7, 8))
    assert to_tuples(matched_df) == [(7, -7)]
    assert len(matched_df.inputFiles()) == 1 and len(store.read().inputFiles()) > 10


def test_species_totals_handle_out_of_order_batches_failures_and_retention(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MERGE_AFTER_BATCHES", 1)

    def make_revision(revision_id, record_id, change_type, **values):
        revised_at = datetime(2026, 1, revision_id, tzinfo=UTC)
        return {
            "revision_id": revision_id,
            "record_id": record_id,
            "change_type": change_type,
            "revised_at": revised_at,
            **values,
        }

    rows = [("A", "2020-01-01"), ("A", "2024-01-01"), ("B", "2021-01-01"), ("C", None)]
    store = SpeciesTotalsStore(spark, str(tmp_path))
    store.create(
        make_sightings_df(
            spark, ({"species": name, "event_date": day} for name, day in rows)
        )
    )
    newer_df = table(
        spark,
        "occurrence_revisions",
        [make_revision(5, 2, "delete"), make_revision(6, 3, "upsert", species="D")],
    )
    older_df = table(
        spark,
        "occurrence_revisions",
        [
            make_revision(1, 2, "upsert", species="B"),
            make_revision(2, 9, "upsert", species="C"),
        ],
    )
    original_upsert = KeyedTable.upsert

    def fail_after_totals_upsert(keyed_table, *args):
        if keyed_table is not store.totals:
            raise InterruptedError
        return original_upsert(keyed_table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_after_totals_upsert)
        store.apply(newer_df)
    store.apply(older_df)
    _purge_folders(store.unused_folders())
    assert_same_rows(
        store.opening_totals.read().drop("last_date"), [("A", 2), ("B", 1), ("C", 1)]
    )
    assert_same_rows(
        store.totals.read(),
        [("A", 1, date(2020, 1, 1)), ("C", 2, None), ("D", 1, None)],
    )
    mtimes_before = file_mtimes(tmp_path)
    store.apply(newer_df)
    assert file_mtimes(tmp_path) == mtimes_before


def test_rolling_map_window_does_not_rewrite_existing_files(spark, tmp_path):
    def make_batch(*days):
        return make_sightings_df(
            spark,
            ({"event_date": day, "latitude": 1.0, "longitude": 2.0} for day in days),
        )

    old_df = make_batch("2026-02-01", "2026-03-01", "2026-04-01")
    new_df = make_batch("2026-02-02", "2026-03-01T10:00", "2026-08-05")
    store = StoredSurveyMap(spark, str(tmp_path))
    store.roll(old_df, date(2026, 7, 31))
    first_mtimes = file_mtimes(tmp_path)
    store.roll(new_df, date(2026, 8, 31))
    second_mtimes = file_mtimes(tmp_path)
    store.roll(new_df, date(2026, 8, 31))

    assert (
        first_mtimes.items() <= second_mtimes.items() == file_mtimes(tmp_path).items()
    )
    assert_same_rows(store.read(), survey_map(old_df.union(new_df), date(2026, 8, 31)))
    assert [path.rpartition("/")[2] for path in store.unused_folders()] == [
        "map_date=2026-02-01"
    ]
    _purge_folders(store.unused_folders())
    assert len(store.read().inputFiles()) == 3
    changes = [(date(2026, 2, 1), 0, 0, 1), (date(2026, 8, 5), 0, 1, 0)]
    assert_same_rows(
        store.last_roll(),
        changes + [(date(2026, month, 1), 1, 0, 0) for month in (3, 4)],
    )
    with pytest.raises(ValueError, match="rolled back"):
        store.roll(new_df, date(2026, 7, 31))


def test_curation_overwrites_clean_and_quarantine_tables(spark, tmp_path):
    valid_row = {
        "scientific_name": "A",
        "event_date": "2020-01-01T05:00+11:00",
        "latitude": 0.0,
        "longitude": 2.0,
    }
    curate_occurrences(
        make_sightings_df(spark, [{**valid_row, "event_date": "1999-01-01"}]),
        str(tmp_path),
    )
    curate_occurrences(
        make_sightings_df(spark, [valid_row, {**valid_row, "latitude": -0.0}, {}]),
        str(tmp_path),
    )
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/curated_occurrences/zone={zone}")
        for zone in ("clean", "quarantine")
    )
    assert to_tuples(clean_df.select("record_id", "utc_year")) == [(1, 2019)]
    assert_same_rows(
        quarantine_df.select("record_id", "verdict"), [(2, "repeat"), (3, "no_name")]
    )


def test_deduplication_spreads_skewed_key_across_tasks_and_keeps_first_record(
    spark, small_tasks
):
    rows = [{"scientific_name": str(i % 100)} for i in range(150)] + [
        {"scientific_name": "crowd"}
    ] * 400
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        validated_rows = (
            validate_occurrences(make_sightings_df(spark, rows))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(
        row.record_id for row in validated_rows if row.verdict != "repeat"
    ) == [*range(1, 101), 151]
    assert (
        len({row.task for row in validated_rows if row.scientific_name == "crowd"}) > 2
    )


@pytest.mark.parametrize("leak", [{"locality": "Secret Creek"}, {"latitude": -36.5612}])
def test_release_leaking_sensitive_location_is_not_written(leak, spark, tmp_path):
    owl = {
        "species": "Owl",
        "sensitivity": "alreadyGeneralised",
        "latitude": -36.5612,
        "longitude": 149.4,
    }
    release_df = mask_sensitive_locations(make_sightings_df(spark, [owl])).withColumns(
        {name: lit(leak[name]) for name in leak}
    )
    with pytest.raises(DisclosureError):
        publish_release(release_df, str(tmp_path / "release"))
    assert not (tmp_path / "release").exists()


def test_reconciliation_fails_when_report_drops_sightings(spark, monkeypatch):
    original_class_counts = consistency.class_counts
    monkeypatch.setattr(
        consistency,
        "class_counts",
        lambda df: original_class_counts(df.filter("record_id > 1")),
    )
    with pytest.raises(consistency.ReconciliationError, match="class_summary shows 1"):
        consistency.reconcile_reports(
            make_sightings_df(
                spark, [{"scientific_name": "A", "taxon_class": "Aves"}] * 2
            )
        )


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with temporary_settings(spark, {files.CHECKPOINT_SETTING: tmp_path}):
            assert files.scratch_folder(spark).startswith(f"file:{tmp_path}/")
