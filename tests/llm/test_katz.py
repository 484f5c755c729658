import math
import string
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    connect_duckdb,
    documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows
from wildtally.llm.arrays import find_row_indices, factorize_rows, argsort_rows
from wildtally.llm.id_blocks import pack_block, unpack_block
from wildtally.llm.katz import KatzModel, fit_and_score, good_turing_discounts
from wildtally.llm.queries import run_katz_scores, sql_definition

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class ReferenceKatz:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        self.having = Counter(
            (len(context), count)
            for context, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.figures = cache(self._figures)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (
            [" start"] * (self.order - 1)
            + split_on_whitespace((text or "").translate(LOWER))
            + [" end"]
        )
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def discounted(self, context: tuple, count: int) -> float:
        n_1, n_r, n_r_plus_1, n_6 = (
            self.having[len(context), r] for r in (1, count, count + 1, 6)
        )
        if count > 5 or 6 * n_6 >= n_1:
            return count
        discount = ((count + 1) * n_r_plus_1 / (count * n_r) - 6 * n_6 / n_1) / (
            1 - 6 * n_6 / n_1
        )
        return count * discount if 0 < discount < 1 else count

    def _figures(self, context: tuple) -> tuple[int, float]:
        word_counts = self.followers[context]
        discounted_total = math.fsum(
            self.discounted(context, count) for count in word_counts.values()
        )
        total = word_counts.total() + (discounted_total == word_counts.total())
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in word_counts)
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        total, backoff_weight = self.figures(context)
        if count := self.followers[context][word]:
            return self.discounted(context, count) / total
        return backoff_weight * (self.probability(context[1:], word) if context else 1)

    def score(self, text: str | None) -> float:
        return math.fsum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


def test_job_matches_sql_and_reference_model_and_beats_baseline_on_held_out_texts(
    spark, corpus_dir
):
    connection = connect_duckdb(corpus_dir)
    texts = dict(connection.sql("SELECT doc_id, text FROM documents").fetchall())
    held_out_ids = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    ]
    connection.execute(
        "CREATE TABLE held_out AS SELECT unnest(?) AS doc_id", [held_out_ids]
    )
    actual = run_katz_scores(spark, str(corpus_dir)).toArrow()
    assert_same_rows(
        actual.drop_columns("score"),
        connection.sql(sql_definition("base_scores")).to_arrow_table(),
    )

    reference = ReferenceKatz(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], order=3
    )
    expected = [(doc_id, reference.score(text)) for doc_id, text in texts.items()]
    assert_same_rows(actual.select(["doc_id", "score"]), expected)
    held_out_scores = actual.to_pandas().query("held_out")
    assert held_out_scores.score.sum() > held_out_scores.base_score.sum()


@pytest.mark.parametrize("order", [1, 2, 4])
def test_handles_edge_case_rows_and_skewed_contexts_across_many_shards(spark, order):
    rows = [
        *edge_case_rows(),
        *((i, f"of the {generate_text(i, 3)} Of The end " * 20) for i in range(200)),
    ]
    _, scores_df = fit_and_score(
        documents(spark, rows),
        expr("doc_id % 3 != 0"),
        order,
        shard_tokens=6000,
        fan_out=3,
    )
    reference = ReferenceKatz(
        [row[1] for row in rows if row[0] is not None and row[0] % 3], order
    )
    expected = [
        (row[0], len(split_on_whitespace(row[1])) + 1, reference.score(row[1]))
        for row in rows
    ]
    assert_same_rows(scores_df.select("doc_id", "n_tokens", "score"), expected)


def test_saved_model_scores_new_texts_and_is_normalized(spark, tmp_path):
    texts = [generate_text(i, 30, vocabulary=300) for i in range(100)]
    fit_and_score(
        documents(spark, enumerate(texts)),
        lit(True),
        folder=f"{tmp_path}/model",
        shard_tokens=500,
    )
    new_texts = [generate_text(-i, 20, vocabulary=600) for i in range(1, 40)]
    reference = ReferenceKatz(texts, order=3)
    scores_df = KatzModel.load(spark, f"{tmp_path}/model").score(
        documents(spark, enumerate(new_texts))
    )
    assert_same_rows(
        scores_df.select("doc_id", "score"), enumerate(map(reference.score, new_texts))
    )

    outcomes = [*reference.followers[()], "never seen"]
    for context in list(reference.followers)[::20]:
        assert math.fsum(
            reference.probability(context, word) for word in outcomes
        ) == pytest.approx(1, abs=1e-12)


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = fit_and_score(documents(spark, [(1, "a b")]), lit(False)).scores
    assert_same_rows(scores_df, [(1, False, 3, 0, 0.0, 0.0)])
    assert fit_and_score(documents(spark, []), lit(True)).scores.isEmpty()


def test_good_turing_discounts_match_hand_computed_values():
    # The cutoff correction is 6 * 10 / 1000 = 0.06, so the singleton discount is (2 * 300 / 1000 - 0.06) / 0.94.
    discounts = good_turing_discounts(np.array([0, 1000, 300, 100, 90, 0, 10]))
    assert discounts == pytest.approx([1, 0.54 / 0.94, 0.44 / 0.94, 1, 1, 1, 1])


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 3) | st.integers(0, 2**62)] * 3), min_size=1),
    st.booleans(),
)
def test_packing_sorting_and_lookup_are_exact_for_arbitrary_ids(rows, is_sorted):
    rows = sorted(rows) if is_sorted else rows
    columns = [np.array(column, np.int64) for column in zip(*rows)]
    assert np.array_equal(unpack_block(pack_block(columns, is_sorted)), columns)
    assert factorize_rows(columns).tolist() == [
        list(dict.fromkeys(rows)).index(row) for row in rows
    ]
    assert argsort_rows(columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    lookup_rows = list(dict.fromkeys(rows[::2]))
    indices = find_row_indices(
        [np.array(column, np.int64) for column in zip(*lookup_rows)], columns
    )
    assert indices.tolist() == [
        lookup_rows.index(row) if row in lookup_rows else -1 for row in rows
    ]
