"""Test that streaming jobs recover from a crash between writing a batch and committing it to the checkpoint."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LOADED_AT,
    arrow_table,
    assert_same_rows,
    with_record_ids,
    square,
    table,
    write_data_folder,
)
from wildtally.plans.upkeep.revisions import SightingStore
from wildtally.rules import RELEASE_DATE
from wildtally.sinks import keyed_tables
from wildtally.sources.tables import TABLE_SCHEMAS, Lookups
from wildtally.streaming.exports import ExportIngestStream, run_stream_export_ingest
from wildtally.streaming.reports import (
    FirstRecordStream,
    KeySpeciesStream,
    MonthlyClassCountStream,
    SurveyMapStream,
    ThreatenedAlertStream,
    run_stream_monthly_class_counts,
)
from wildtally.streaming.revisions import EarlyCorrectionStream, RevisionUpsertStream
from wildtally.streaming.sessions import SurveySessionStream

OWL = {
    "scientific_name": "Ninox strenua",
    "species": "Ninox strenua",
    "vernacular_name": "Owl",
    "taxon_class": "Aves",
}
OWL |= {"latitude": 0.5, "longitude": 0.5, "locality": "Creek", "recorded_by": "Al"}
TIMES = ["2026-05-01T11:00Z", "2026-05-01T10:00Z", "2026-05-01T10:30Z", "unknown"]
OWLS = with_record_ids({**OWL, "event_date": time} for time in TIMES)


class FileStreamSource:
    """A streaming file source that tests write rows to, one Parquet file at a time."""

    def __init__(self, spark, folder: Path, name: str):
        self.name, self.folder = name, folder / name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            str(self.folder)
        )

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(
            arrow_table(self.name, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def _delete_last_commit(job) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the sink write and force a batch replay."""
    commits_dir = Path(job.folder) / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def _make_revision(
    revision_id: int, record_id: int, change_type: str, delay_days: float, **values
) -> dict:
    revised_at = LOADED_AT + timedelta(delay_days)
    return {
        "revision_id": revision_id,
        "record_id": record_id,
        "change_type": change_type,
        "revised_at": revised_at,
        **values,
    }


def _make_alert_stream(spark, folder):
    reserves_df = table(spark, "reserves", [{"reserve_id": 7, "ring": square(0, 0, 1)}])
    return ThreatenedAlertStream(
        spark, folder, reserves_df, Lookups(spark).statuses(), RELEASE_DATE
    )


@pytest.mark.parametrize(
    ("make_job", "columns", "expected"),
    [
        (
            lambda spark, folder: KeySpeciesStream(
                spark, folder, Lookups(spark).listed("watch")
            ),
            ["num_observations"],
            (4,),
        ),
        (
            lambda spark, folder: SurveyMapStream(spark, folder, RELEASE_DATE),
            ["event_date"],
            ("2026-05-01",),
        ),
        (_make_alert_stream, ["reserve_id", "nsw_status"], (7, "Vulnerable")),
        (MonthlyClassCountStream, ["sightings", "species_count"], (3, 1)),
        (
            FirstRecordStream,
            ["first_record_id", "first_reported_id", "sightings"],
            (2, 1, 3),
        ),
        (
            SurveySessionStream,
            ["started_at", "sightings", "species_count"],
            (datetime(2026, 5, 1, 10), 3, 1),
        ),
    ],
    ids=["key species", "map", "alerts", "months", "first records", "sessions"],
)
def test_restart_processes_sightings_exactly_once(
    make_job, columns, expected, spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "occurrences")
    job = make_job(spark, str(tmp_path))
    source.deliver(OWLS[:2])
    assert job.catch_up(source.stream).count() == (
        2 if make_job is SurveySessionStream else 1
    )
    _delete_last_commit(job)
    source.deliver(OWLS[2:])
    assert_same_rows(
        make_job(spark, str(tmp_path)).catch_up(source.stream).select(*columns),
        [expected],
    )
    assert make_job is not MonthlyClassCountStream or job.undated.read().count() == 1


def test_undated_sightings_are_quarantined_with_all_columns(spark, tmp_path):
    run_stream_monthly_class_counts(
        spark, write_data_folder(tmp_path / "data", occurrences=OWLS), str(tmp_path)
    )
    undated_df = MonthlyClassCountStream(spark, str(tmp_path)).undated.read()
    assert_same_rows(undated_df, table(spark, "occurrences", OWLS[3:]))


def test_alerts_are_unchanged_when_reserves_exceed_broadcast_threshold(
    spark, tmp_path, no_broadcasts
):
    source = FileStreamSource(spark, tmp_path, "occurrences")
    job = _make_alert_stream(spark, str(tmp_path))
    source.deliver(OWLS)
    assert_same_rows(
        job.catch_up(source.stream).select("reserve_id", "nsw_status"),
        [(7, "Vulnerable")],
    )


@pytest.mark.parametrize(
    "make_job", [SurveySessionStream, MonthlyClassCountStream, EarlyCorrectionStream]
)
def test_single_row_batch_prunes_stored_partitions(
    make_job, spark, tmp_path, small_parts, monkeypatch
):
    def make_batch(years: range):
        rows = (
            {**OWL, "locality": str(year), "event_date": f"{year}-05-01T10:00Z"}
            for year in years
        )
        sightings_df = table(
            spark, "occurrences", with_record_ids(rows, start=years.start * len(years))
        )
        if make_job is not EarlyCorrectionStream:
            return sightings_df
        null_cols = ["bigint(NULL) AS revision_id", "string(NULL) AS change_type"]
        return sightings_df.selectExpr(
            "record_id",
            "scientific_name",
            "locality * 31536000000000 AS micros",
            *null_cols,
        )

    job = make_job(spark, str(tmp_path))
    read_paths = []
    read_folders = keyed_tables.read_folders
    job.apply(make_batch(range(1950, 2020)), 0)
    monkeypatch.setattr(
        keyed_tables,
        "read_folders",
        lambda *args: read_paths.extend(args[2:]) or read_folders(*args),
    )
    job.apply(make_batch(range(2000, 2001)), 1)
    assert len(list(tmp_path.rglob("_part=*"))) >= 6
    assert sum("-merged" in path for path in read_paths) <= 2 and not any(
        path.endswith("-merged") for path in read_paths
    )


def test_stale_upsert_does_not_restore_deleted_record(spark, tmp_path):
    sightings_df = table(spark, "occurrences", OWLS)
    batches = [
        [
            _make_revision(1, 1, "delete", 5),
            _make_revision(2, 9, "upsert", 1, scientific_name="New"),
        ],
        [
            _make_revision(3, 1, "upsert", 4, scientific_name="Old"),
            _make_revision(4, 9, "upsert", 2, scientific_name="Newer"),
        ],
    ]
    source = FileStreamSource(spark, tmp_path, "occurrence_revisions")
    job = RevisionUpsertStream(spark, str(tmp_path), sightings_df)
    for batch in batches:
        source.deliver(batch)
        outcomes_df = job.catch_up(source.stream)
        _delete_last_commit(job)
    assert_same_rows(
        outcomes_df.select("record_id", "outcome", "scientific_name"),
        [(1, "withdrawn", None), (9, "inserted", "Newer")],
    )
    batch_store = SightingStore(spark, str(tmp_path / "at_once")).create(sightings_df)
    batch_store.merge(table(spark, "occurrence_revisions", batches[0] + batches[1]))
    assert_same_rows(job.store.sightings(), batch_store.sightings())


def test_corrections_are_matched_regardless_of_arrival_order(spark, tmp_path):
    sightings, revisions = (
        FileStreamSource(spark, tmp_path, name)
        for name in ("occurrences", "occurrence_revisions")
    )
    job = EarlyCorrectionStream(spark, str(tmp_path))
    first_batch = [
        _make_revision(1, 1, "delete", 30),
        _make_revision(2, 2, "upsert", 0),
    ]
    sightings.deliver(OWLS[:1])
    revisions.deliver(first_batch)
    job.catch_up(sightings.stream, revisions.stream)
    _delete_last_commit(job)
    sightings.deliver(OWLS[1:])
    revisions.deliver(
        [
            *first_batch,
            _make_revision(3, 1, "delete", 30.001),
            _make_revision(4, 1, "upsert", 1, scientific_name="Tyto"),
        ]
    )
    corrections_df = job.catch_up(sightings.stream, revisions.stream).select(
        "revision_id", "correction", "delay_seconds"
    )
    assert_same_rows(
        corrections_df,
        [(1, "withdrawn", 2_592_000), (2, "renamed", 0), (4, "renamed", 86_400)],
    )


def test_each_export_is_loaded_once(spark, tmp_path):
    csv_bytes = b"locality\na\na\nb,c\n"
    # Synthetic exports as (id, day received, encoding, bytes); one is deliberately not valid UTF-8.
    exports = [
        (9, 1, "utf-8", csv_bytes),
        (2, 1, "utf-8", b""),
        (4, 2, "latin-1", csv_bytes),
        (3, 2, "latin-1", csv_bytes),
        (1, 3, "utf-8", csv_bytes),
        (5, 4, "utf-8", b"\xff"),
        (6, 4, "utf-8", b"locality\n"),
        (7, 5, "utf-8", b""),
    ]
    export_rows = [
        {
            "export_id": export_id,
            "file_name": "a.csv",
            "received_at": datetime(2026, 1, day, tzinfo=UTC),
            "file_encoding": encoding,
            "file_bytes": content,
        }
        for export_id, day, encoding, content in exports
    ]
    run_stream_export_ingest(
        spark,
        write_data_folder(tmp_path / "data", occurrence_exports=export_rows),
        str(tmp_path),
    )
    job = ExportIngestStream(spark, str(tmp_path))
    _delete_last_commit(job)
    assert_same_rows(
        job.catch_up(),
        [
            (9, "loaded", None, 2, 1),
            (2, "rejected", None, 0, 0),
            (4, "duplicate", 3, 0, 0),
            (3, "loaded", None, 2, 1),
            (1, "duplicate", 9, 0, 0),
            (5, "rejected", None, 0, 0),
            (6, "loaded", None, 0, 0),
            (7, "duplicate", 2, 0, 0),
        ],
    )
    assert job.ledger.next_batch() == 3
    assert (job.sightings.read().count(), job.quarantine.read().count()) == (4, 4)


def test_export_backlog_is_loaded_in_bounded_batches(spark, tmp_path):
    for folder in ("2025", "2026"):
        (tmp_path / "landing" / folder).mkdir(parents=True)
        (tmp_path / "landing" / folder / "a.csv").write_text(f"locality\n{folder}\n")
    job = ExportIngestStream(
        spark, str(tmp_path), str(tmp_path / "landing"), batch_bytes=20
    )
    assert_same_rows(
        job.catch_up().select("outcome", "records_loaded"), [("loaded", 1)] * 2
    )
    assert job.ledger.next_batch() == 2
