import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    connect_duckdb,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    extra_columns_unchanged,
    split_on_whitespace,
)
from tests.support import assert_same_rows, reference_components
from wildtally.llm import jaccard_join as jaccard_module
from wildtally.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from wildtally.llm.queries import run_jaccard_join


def brute_force_jaccard_join(
    rows: list[tuple], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    word_lists = [
        [word.lower() for word in split_on_whitespace(row[1])] for row in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        for words in word_lists
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    similarities = {
        (a, b): count / (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
        for (a, b), count in overlaps.items()
    }
    edges = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }
    match_scores = defaultdict(list)
    for pair, similarity in edges.items():
        for node in pair:
            match_scores[node].append(similarity)
    return [
        (
            rows[i][0],
            rows[min(component)][0],
            len(match_scores[i]),
            max(match_scores[i], default=None),
            i == min(component),
        )
        for component in reference_components(range(len(rows)), edges)
        for i in component
    ]


def test_job_matches_brute_force(spark, corpus_dir):
    expected = brute_force_jaccard_join(
        connect_duckdb(corpus_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert any(0.8 <= (row[3] or 0) < 1 for row in expected)
    assert_same_rows(run_jaccard_join(spark, str(corpus_dir)), expected)


def test_threshold_is_inclusive_and_clusters_are_transitive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(length, " ".join(words[:length])) for length in (104, 84, 68, 55)]
    expected = [
        (104, 68, 1, 0.8, False),
        (84, 68, 2, 0.8, False),
        (68, 68, 1, 0.8, True),
        (55, 55, 0, None, True),
    ]
    assert_same_rows(jaccard_join(documents(spark, rows)), expected)


def test_matches_near_threshold_are_counted_exactly_once_across_tiles(
    spark, no_broadcasts, small_tasks
):
    rng = random.Random(1)
    base = generate_text("base", 120)
    passage = generate_text("passage", 60)
    texts = [
        replace_words(base, *rng.sample(range(120), rng.randint(1, 3)), mark=i % 40)
        for i in range(150)
    ]
    texts += [base] * 100 + [
        f"{generate_text(i, rng.randint(2, 30))} {passage}" for i in range(80)
    ]
    texts += [
        text
        for i in range(150)
        for text in (generate_text(i, 95), replace_words(generate_text(i, 95), 20, 50))
    ]
    rows = list(enumerate(texts))
    actual = jaccard_join(documents(spark, rows), JoinSettings(block_texts=16))
    assert_same_rows(actual, brute_force_jaccard_join(rows))


def test_dedup_of_dense_clusters_and_outliers_matches_brute_force(spark):
    rng = random.Random(2)
    base = generate_text("base", 120)
    texts = [
        replace_words(
            base, *rng.sample(range(120), rng.choice([1, 1, 2, 3, 4])), mark=i
        )
        for i in range(200)
    ]
    rows = list(
        enumerate(
            texts + [replace_words(text, 119, mark="twin") for text in texts[:60]]
        )
    )
    expected = [row[:1] for row in brute_force_jaccard_join(rows) if row[4]]
    assert 20 < len(expected) < 150
    deduped_df = drop_near_duplicates(
        documents(spark, rows), JoinSettings(block_texts=8)
    )
    assert_same_rows(deduped_df.select("doc_id"), expected)


def test_dedup_cost_scales_linearly_with_cluster_size(spark, monkeypatch):
    original_tiles = jaccard_module._tiles
    member_counts = Counter()

    def spy_on_tiles(members_df):
        member_counts[cluster_size] += members_df.count()
        return original_tiles(members_df)

    monkeypatch.setattr(jaccard_module, "_tiles", spy_on_tiles)
    for cluster_size in (300, 1200):
        rows = [
            (i, replace_words(generate_text("base", 200), i % 200, mark=i))
            for i in range(cluster_size)
        ]
        assert (
            drop_near_duplicates(
                documents(spark, rows), JoinSettings(block_texts=16)
            ).count()
            == 1
        )
    assert member_counts[1200] < 4.5 * member_counts[300]


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, replace_words(generate_text("long", 60_000), 59_990)),
        (2, "one two"),
        (3, "One  two"),
        (4, "one"),
    ]
    docs = documents(spark, rows)
    expected = brute_force_jaccard_join(rows)
    assert_same_rows(jaccard_join(docs), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and extra_columns_unchanged(
        deduped_df.collect()
    )
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[4]]
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("compared", [25, 100, 175])
def test_pruning_starts_when_posterior_falls_below_tolerance(compared):
    def posterior(matches: int) -> float:
        similarity = np.linspace(0.8, 1, 20_001)
        density = (
            (compared + 1) * float(math.comb(compared, matches)) * similarity**matches
        )
        return np.trapezoid(
            density * (1 - similarity) ** (compared - matches), similarity
        )

    min_matches = JoinSettings().least_matches(compared)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)
