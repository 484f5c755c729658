import re
from collections import defaultdict
from itertools import product

import pytest

from tests.llm.corpus import (
    connect_duckdb,
    documents,
    edge_case_rows,
    generate_text,
    extra_columns_unchanged,
)
from tests.support import assert_same_rows
from wildtally.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from wildtally.llm.queries import run_exact_dedup, sql_definition

pytestmark = pytest.mark.usefixtures("jvm_only")
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in groups.values()
        for i, doc_id in enumerate(ids)
    ]


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = (
        connect_duckdb(corpus_dir)
        .sql(sql_definition("exact_duplicates"))
        .to_arrow_table()
    )
    actual = run_exact_dedup(spark, str(corpus_dir)).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    rows = [
        (4, "a b"),
        (3, "a\t\n b"),
        (2, "a b "),
        (1, "a\nb\r"),
        (5, "A b"),
        (6, "a b"),
        (7, None),
        (8, ""),
    ]
    expected = [
        (3, 3, 2, True),
        (4, 3, 2, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]
    actual = mark_exact_duplicates(documents(spark, rows)).select(RESULT_COLUMNS)
    assert_same_rows(actual, [*expected, (7, 7, 2, True), (8, 7, 2, False)])


def test_prefixes_and_reordered_blocks_stay_distinct_when_all_blocks_are_hot_keys(
    spark, no_broadcasts, small_tasks
):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé", repeat=length)
    ]
    rows = list(enumerate([*texts, *texts[::3], *["aaéaéaa"] * 300]))
    assert_same_rows(
        mark_exact_duplicates(documents(spark, rows), block_bytes=2).select(
            RESULT_COLUMNS
        ),
        reference_dedup(rows),
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 60_000)
    rows = [*edge_case_rows(), (1, long_text.replace(" ", "\n")), (2, long_text + "s")]
    docs = documents(spark, rows)
    expected = reference_dedup(rows)
    assert_same_rows(
        mark_exact_duplicates(docs, block_bytes=1 << 16).select(RESULT_COLUMNS),
        expected,
    )
    deduped_df = drop_exact_duplicates(docs, block_bytes=1 << 18)
    assert deduped_df.columns == docs.columns and extra_columns_unchanged(
        deduped_df.collect()
    )
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
