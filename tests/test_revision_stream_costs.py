"""Consuming the revision feed does not shuffle the stored sightings."""

from tests.costs import shuffled
from tests.support import to_tuples
from wildtally.operators.shaping import add_missing_columns
from wildtally.schema import SIGHTING_COLUMNS
from wildtally.session import temporary_settings
from wildtally.sinks.keyed_tables import PART_ROWS
from wildtally.streaming.revisions import RevisionUpsertStream


def test_initial_load_of_large_store_shuffles_only_keys(spark, tmp_path):
    remarks_expr = "array_join(transform(sequence(1, 32), no -> md5(id || ' ' || no)), '') AS occurrence_remarks"
    sightings_df = spark.range(5_000).selectExpr(
        "id * 7919 % 5000 AS record_id", "now() AS loaded_at", remarks_expr
    )
    with temporary_settings(spark, {PART_ROWS.key: 500}), shuffled(
        spark
    ) as shuffle_metrics:
        keyed_table = RevisionUpsertStream(
            spark, str(tmp_path), add_missing_columns(sightings_df, SIGHTING_COLUMNS)
        ).store.table
    assert 0 < shuffle_metrics["bytes"] < 5_000 * 1_024 / 20
    matched_df = keyed_table.look_up(spark.range(77, 78).toDF("record_id"), ["origin"])
    assert (
        to_tuples(matched_df) == [(77, "unchanged")]
        and len(matched_df.inputFiles()) == 1
    )
    assert (
        keyed_table.read().count() == 5_000
        and len(keyed_table.read().inputFiles()) >= 10
    )
