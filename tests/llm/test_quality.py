import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    connect_duckdb,
    documents,
    edge_case_rows,
    generate_text,
    extra_columns_unchanged,
)
from tests.support import assert_same_rows
from wildtally.llm.quality import (
    binomial_cdf,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
)
from wildtally.llm.queries import run_quality_rules, sql_definition
from wildtally.sources.tables import create_small_dataframe

pytestmark = pytest.mark.usefixtures("jvm_only")


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id long, quality int")


def text_with_symbols(seed: int, symbols_per_word: float) -> str:
    words = generate_text(seed, 100).split()
    return " ".join(
        word + "#" * int(symbols_per_word + i / 100) for i, word in enumerate(words)
    )


def test_quality_job_matches_sql_and_rejects_low_quality_documents(spark, corpus_dir):
    conn = connect_duckdb(corpus_dir)
    evaluated = run_quality_rules(spark, str(corpus_dir)).toArrow()
    assert_same_rows(
        evaluated.select(range(7)),
        conn.sql(sql_definition("quality_signals")).to_arrow_table(),
    )
    conn.register("judged", evaluated)
    query = "SELECT quality, avg(kept::INT) FROM judged JOIN labels USING (doc_id) WHERE NOT base_failed GROUP BY 1"
    keep_rates = dict(conn.sql(query).fetchall())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
    assert conn.sql("FROM judged WHERE base_failed AND kept").fetchall() == []


def test_signals_match_hand_computed_values(spark):
    rows = [
        (1, "a b c d e #x|\n \na b c d e #x|\n \né🦜"),
        (2, "z z z z z z"),
        (3, None),
    ]
    evaluated = evaluate_quality(documents(spark, rows), make_labels_df(spark, []))
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_stutters",
    ]
    signals = evaluated.select("doc_id", *signal_columns)
    assert_same_rows(
        signals,
        [(1, 13, 18, 4, 1, 12, 0), (2, 6, 6, 0, 0, 6, 5), (3, 0, 0, 0, 0, 0, 0)],
    )


def test_per_stratum_cutoffs_bound_false_rejections_on_unlabelled_documents(spark):
    # Good code is symbol-heavy and overlaps with bad code, so only the risk bound stops its cutoff from tightening.
    rng = random.Random(5)
    ranges = {
        ("en", 1): (0, 0.1),
        ("en", 0): (0.3, 2),
        ("code", 1): (0, 1.5),
        ("code", 0): (0.5, 2),
    }
    groups = [group for group in ranges for _ in range(800)] + [("unlabelled", 0)] * 20
    rows = [
        (i, text_with_symbols(i, rng.uniform(*ranges.get(group, (1, 2)))), group[0])
        for i, group in enumerate(groups)
    ]
    docs = documents(spark, rows)
    labels = make_labels_df(spark, ((i, groups[i][1]) for i in range(0, 3200, 2)))
    unlabelled = evaluate_quality(docs, labels).filter("doc_id % 2 = 1").collect()
    rejected = Counter(groups[row.doc_id] for row in unlabelled if not row.kept)
    assert rejected["en", 1] <= 0.05 * 400 and rejected["en", 0] == 400
    assert (
        rejected["code", 1] <= 0.05 * 400
        and 0.2 * 400 < rejected["code", 0] < 0.5 * 400
    )
    assert rejected["unlabelled", 0] == 0

    code, english = calibrate_cutoffs(docs, labels).orderBy("stratum").collect()
    assert english.cutoffs.symbols < 0.3 < 1.3 < code.cutoffs.symbols
    assert max(code.p_value, english.p_value) <= 0.05 / 2


def test_calibration_pools_small_strata_and_requires_enough_labels(spark):
    docs = documents(
        spark, [(i, generate_text(i, 40), ("fr", None)[i % 2]) for i in range(100)]
    )
    # Two strata need 72 good documents, since 0.95 ** 72 < 0.05 / 2 < 0.95 ** 71.
    assert calibrate_cutoffs(
        docs,
        make_labels_df(
            spark, [(i, 1) for i in range(71)] + [(71, None), (72, 1), (72, 0)]
        ),
    ).isEmpty()
    pooled = calibrate_cutoffs(
        docs, make_labels_df(spark, [(i, 1) for i in range(72)] * 2 + [(None, 1)])
    )
    assert_same_rows(
        pooled.select("stratum", "pooled", "good"), [("", True, 72), ("fr", True, 72)]
    )


@pytest.mark.parametrize("successes, trials", [(0, 10), (3, 200), (900, 20_000)])
def test_binomial_cdf_matches_exact_value(spark, successes, trials):
    exact = Fraction(
        sum(math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)),
        20**trials,
    )
    computed = (
        spark.range(1)
        .select(binomial_cdf(lit(successes), lit(trials), 0.05))
        .first()[0]
    )
    assert computed == pytest.approx(float(exact), rel=1e-9)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, edge_case_rows())
    labels = make_labels_df(spark, [(-5, 1), (-1, 0)])
    filtered = drop_low_quality(docs, labels)
    assert filtered.columns == docs.columns and extra_columns_unchanged(
        filtered.collect()
    )
    assert_same_rows(filtered.select("doc_id"), [(-4,), *[(-5,), (None,)] * 3])
    assert drop_low_quality(documents(spark, []), labels).isEmpty()
