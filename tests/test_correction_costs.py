"""Check that a backfill of early corrections shuffles each sighting about once."""

from tests.costs import shuffled
from tests.support import assert_same_rows
from wildtally.functions.dates import MICROS_PER_DAY
from wildtally.session import BROADCAST_BYTES, temporary_settings
from wildtally.sinks.keyed_tables import PART_ROWS, KeyedTable
from wildtally.streaming.revisions import EarlyCorrectionStream


def test_large_batches_do_not_reshuffle_earlier_batches(spark, tmp_path):
    job = EarlyCorrectionStream(spark, str(tmp_path))
    load_time_expr = f"id DIV 50 * {MICROS_PER_DAY}L"
    sighting_exprs = [
        "id AS record_id",
        "'Owl' AS scientific_name",
        f"{load_time_expr} AS micros",
    ]
    delete_exprs = [
        *sighting_exprs[:2],
        f"{load_time_expr} + {20 * MICROS_PER_DAY}L AS micros",
        "id AS revision_id",
    ]
    settings = {
        PART_ROWS.key: 2_000,
        BROADCAST_BYTES.key: 20_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, settings), shuffled(spark) as metrics:
        for batch_id in range(3):
            sightings = spark.range(
                batch_id * 5_000, (batch_id + 1) * 5_000
            ).selectExpr(*sighting_exprs)
            revisions = spark.range(batch_id, 15_000, 500).selectExpr(
                *delete_exprs, "'delete' AS change_type"
            )
            job.apply(
                sightings.unionByName(revisions, allowMissingColumns=True), batch_id
            )
    assert_same_rows(
        job.read().select("record_id"), [(i,) for i in range(15_000) if i % 500 < 3]
    )
    assert 0 < metrics["rows"] < 1.5 * 15_000


def _make_unrevised_sightings(spark, day_expr: str, tasks: int):
    sighting_exprs = [
        "id AS record_id",
        "'Owl' AS scientific_name",
        f"{day_expr} * {MICROS_PER_DAY}L AS micros",
    ]
    null_revision_exprs = ["bigint(NULL) AS revision_id", "string(NULL) AS change_type"]
    return spark.range(5_000, numPartitions=tasks).selectExpr(
        *sighting_exprs, *null_revision_exprs
    )


def test_large_batch_is_written_once_without_repartitioning(spark, tmp_path):
    job = EarlyCorrectionStream(spark, str(tmp_path))
    sightings = _make_unrevised_sightings(spark, "id DIV 10", tasks=4)
    deletes = sightings.filter("record_id % 500 = 0").selectExpr(
        "* EXCEPT (revision_id, change_type)",
        "record_id AS revision_id",
        "'delete' AS change_type",
    )
    with temporary_settings(
        spark, {PART_ROWS.key: 2_000, BROADCAST_BYTES.key: 20_000}
    ), shuffled(spark) as metrics:
        job.apply(sightings, 0)
        job.apply(deletes, 1)
    assert_same_rows(
        job.read().select("record_id"), [(i,) for i in range(0, 5_000, 500)]
    )
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("*/loaded/**/*.parquet"))).count()
        == 5_000
    )
    assert 0 < metrics["rows"] < 5_000 / 10


def test_batch_is_repartitioned_to_avoid_small_files(spark, tmp_path):
    sightings = _make_unrevised_sightings(
        spark, "id % 50 * 31", tasks=2 * KeyedTable.FILES_PER_PART
    )
    with temporary_settings(spark, {PART_ROWS.key: 2_000}):
        EarlyCorrectionStream(spark, str(tmp_path)).apply(sightings, 0)
    data_files = list(map(str, tmp_path.glob("*/loaded/**/*.parquet")))
    assert len(data_files) == 4 and spark.read.parquet(*data_files).count() == 5_000
