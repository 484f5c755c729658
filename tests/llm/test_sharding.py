import bisect
import zlib
from collections import Counter
from itertools import takewhile

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import connect_duckdb, documents, edge_case_rows
from tests.support import assert_same_rows
from wildtally.llm.queries import run_ring_shards
from wildtally.llm.sharding import assign_shards, build_hash_ring, write_shards
from wildtally.session import temporary_settings

pytestmark = pytest.mark.usefixtures("jvm_only")


def checked_shard_sizes(rows: list) -> Counter:
    """Assert that each shard's slots are contiguous from 0 and return the row count per shard."""
    sizes = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots
    return sizes


def test_job_writes_each_document_once_to_balanced_shards(spark, corpus_dir, tmp_path):
    manifest = run_ring_shards(spark, str(corpus_dir), str(tmp_path)).collect()
    texts = (
        connect_duckdb(corpus_dir)
        .sql("SELECT doc_id, encode(coalesce(text, '')) FROM documents")
        .fetchall()
    )
    assert_same_rows(
        [row[:4] for row in manifest],
        [(doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts],
    )
    sizes = checked_shard_sizes(manifest)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 16


@pytest.mark.parametrize("slack, most", [(0, 429), (0.1, 472)])
def test_clockwise_ring_lookup_skips_only_full_shards(
    spark, no_broadcasts, slack, most
):
    docs = spark.range(3000).selectExpr(
        "if(id < 1000, 7, id) AS doc_id", "string(id) AS text"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            assign_shards(docs, 7, slack, virtual_nodes=4)
            .withColumn("point", xxhash64("doc_id"))
            .collect()
        )
    ring_hashes, ring_shards = zip(*sorted(build_hash_ring(spark, 7, 4).collect()))
    sizes = checked_shard_sizes(rows)
    overflow_count = 0
    assert sizes.total() == 3000 and max(sizes.values()) == most
    for row in rows:
        start = bisect.bisect_left(ring_hashes, row.point)
        skipped_shards = list(
            takewhile(row.shard.__ne__, ring_shards[start:] + ring_shards[:start])
        )
        assert all(sizes[shard] >= most - (slack == 0) for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert 500 < overflow_count < 1600


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text")
    before, after = (
        dict(assign_shards(docs, num_shards).select("doc_id", "shard").collect())
        for num_shards in (16, 17)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 2 * 20_000 / 17


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    docs = documents(spark, edge_case_rows())
    sharded = assign_shards(docs, 16)
    assert set(checked_shard_sizes(sharded.collect()).values()) == {1}
    assert_same_rows(sharded.drop("shard", "slot"), docs.drop("shard"))


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(
        assign_shards(documents(spark, []), 4), f"{tmp_path}/shards"
    ).isEmpty()
