from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    connect_duckdb,
    documents,
    edge_case_rows,
    generate_text,
    extra_columns_unchanged,
    split_on_whitespace,
)
from tests.support import assert_same_rows
from wildtally.llm.mixing import (
    MixSettings,
    capped_targets,
    mix_sources,
    permute_indices,
)
from wildtally.llm.queries import run_source_mix
from wildtally.session import temporary_settings

SMALL_SETTINGS = MixSettings(scale=1.5, max_epochs=2, block_tokens=16, shard_blocks=40)


def reference_capped_targets(sizes: list[int]) -> list[float]:
    weights, capped = [(3, 1, 2)[i % 3] for i in range(len(sizes))], set()
    while True:
        remaining_budget = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        tokens_per_weight = remaining_budget / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            2.0 * size if i in capped else tokens_per_weight * weights[i]
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        ):
            return targets
        capped |= over_cap


def test_job_meets_token_target_for_each_source(spark, corpus_dir):
    docs = (
        connect_duckdb(corpus_dir)
        .sql("SELECT doc_id, text, source FROM documents")
        .fetchall()
    )
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_on_whitespace(text))
    sources = [*sorted(sizes.keys() - {None}), None]
    targets = dict(
        zip(sources, reference_capped_targets([sizes[name] for name in sources]))
    )
    usage = run_source_mix(spark, str(corpus_dir)).collect()
    sampled_tokens = Counter()
    expected = [
        (doc_id, len(split_on_whitespace(text)), sizes[source], targets[source])
        for doc_id, text, source in docs
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=0.501)


def test_blocks_are_full_match_source_text_and_are_independent_of_partitioning(
    spark, no_broadcasts
):
    rows = [(i, generate_text(i, i % 70), "en", "aaabc"[i % 5]) for i in range(300)]
    mixture = mix_sources(
        documents(spark, rows), {"a": 2, "b": 1, "c": 3, "absent": 5}, SMALL_SETTINGS
    )
    blocks = mixture.blocks.collect()
    slots = defaultdict(list)
    sources = defaultdict(set)
    for block in blocks:
        slots[block.shard].append(block.slot)
        sources[block.shard].add(block.source)
        assert sum(piece.n_tokens for piece in block.pieces) == block.n_tokens
        for piece in block.pieces:
            assert rows[piece.doc_id][3] == block.source
            assert (
                split_on_whitespace(piece.text)
                == split_on_whitespace(rows[piece.doc_id][1])[
                    piece.start : piece.start + piece.n_tokens
                ]
            )
    assert (
        max(
            Counter(
                (block.source, block.epoch) for block in blocks if block.n_tokens < 16
            ).values()
        )
        == 1
    )
    assert all(
        sorted(slots[shard]) == list(range(40)) and len(sources[shard]) > 1
        for shard in range(len(slots) - 1)
    )
    sample_counts = Counter(
        (block.epoch, piece.doc_id, piece.start)
        for block in blocks
        for piece in block.pieces
    )
    assert set(sample_counts.values()) == {1}

    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 5},
    ):
        rerun_blocks = mix_sources(
            documents(spark, rows[::-1]), {"a": 2, "b": 1, "c": 3}, SMALL_SETTINGS
        ).blocks.collect()
    assert sorted(rerun_blocks) == sorted(blocks)


def test_two_full_epochs_return_edge_case_rows_unchanged(spark):
    docs = documents(spark, [*edge_case_rows(), (1, "\n  padded \t text\n")])
    mixed_df = mix_sources(
        docs, [1], MixSettings(scale=5, max_epochs=2, block_tokens=100)
    ).documents()
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and extra_columns_unchanged(rows)
    assert_same_rows(
        rows, [row for row in docs.collect() if split_on_whitespace(row.text)] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_input_without_tokens(spark, rows):
    usage_df = mix_sources(documents(spark, rows), [1], SMALL_SETTINGS).usage()
    assert_same_rows(usage_df, [(doc_id, 0, 0, 0.0, 0, "web") for doc_id, _ in rows])


def test_capped_targets_match_hand_computed_values():
    # Of the 900-token budget, the first source is capped at 20, then the third at 380, leaving 500 for the second.
    assert capped_targets([10, 400, 190], [3, 1, 2], 1.5, 2) == [20, 500, 380]
    assert capped_targets([10, 10], [1, 0], 1.5, 2) == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_permutations_are_complete_and_differ_by_key(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (10, 20)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 17 or (first != second).mean() > 0.7
