"""The review queue shuffles few sightings when its ratings or verdicts are too large to broadcast."""

import pytest

from tests.costs import shuffled
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    to_tuples,
    make_sightings_df,
    table,
)
from wildtally.operators import joins
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.plans.models.reviews import score_review_queue
from wildtally.session import BROADCAST_BYTES, temporary_settings


def test_only_high_cardinality_feature_requires_shuffle(spark, tmp_path):
    sightings = (
        {"species": f"S{i % 3}", "locality": f"L{i % 200}", "habitat": "wet heath"}
        for i in range(20_000)
    )
    reviews = (
        {
            "review_id": i,
            "record_id": i,
            "reviewed_at": LOADED_AT,
            "verdict": "confirmed" if i % 6 else "renamed",
        }
        for i in range(1, 20_000, 11)
    )
    args = (
        make_sightings_df(spark, sightings),
        table(spark, "identification_reviews", reviews),
        str(tmp_path / "model"),
    )
    expected = to_tuples(score_review_queue(*args))
    with temporary_settings(
        spark, {BROADCAST_BYTES.key: 5_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        with shuffled(spark) as shuffle_metrics:
            assert_same_rows(score_review_queue(*args), expected)
    assert 20_000 < shuffle_metrics["rows"] < 3 * 20_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bloom_filtered_join_handles_duplicate_and_null_keys_and_shuffles_few_rows(
    how, spark, no_broadcasts
):
    facts_df = spark.range(-5_000, 5_000).selectExpr(
        "int(nullif(id DIV 2, 3)) AS key", "id"
    )
    lookup_df = spark.range(-100, 100).selectExpr(
        "nullif(id DIV 2 * 37, 37) AS key", "id AS value"
    )
    with shuffled(spark) as shuffle_metrics:
        joined_rows = to_tuples(
            joins.bloom_filtered_join(
                facts_df, checkpoint_with_stats(lookup_df), ["key"], how
            )
        )
    assert_same_rows(joined_rows, facts_df.join(lookup_df, "key", how))
    assert 0 < shuffle_metrics["rows"] < 1_500
