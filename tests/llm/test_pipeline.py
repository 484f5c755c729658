from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    extra_columns_unchanged,
    split_on_whitespace,
)
from tests.llm.test_byte_bpe import tiktoken_encoding
from tests.llm.test_exact_dedup import reference_dedup
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.support import assert_same_rows
from wildtally.llm.queries import run_quality_rules
from wildtally.llm.tables import read_corpus


def test_each_stage_consumes_full_output_of_previous_stage(spark, corpus_dir, tmp_path):
    encoded = corpus_pipeline.run(spark, str(corpus_dir), str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    docs = read_corpus(spark, str(corpus_dir))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (df.collect() for df in stage_dfs)

    def filter_by_ids(rows: list, ids: set[int]) -> list:
        assert 0.7 * len(rows) < len(ids) < len(rows)
        return [row for row in rows if row.doc_id in ids]

    passed_ids = {
        row.doc_id
        for row in run_quality_rules(spark, str(corpus_dir)).filter("kept").collect()
    }
    assert_same_rows(filtered, filter_by_ids(docs.collect(), passed_ids))
    assert_same_rows(
        exact_deduped,
        filter_by_ids(
            filtered, {row[0] for row in reference_dedup(filtered) if row[-1]}
        ),
    )
    assert_same_rows(
        near_deduped,
        filter_by_ids(
            exact_deduped,
            {row[0] for row in brute_force_jaccard_join(exact_deduped) if row[-1]},
        ),
    )

    epoch_counts = Counter(row.doc_id for row in mixed)
    assert (
        epoch_counts.keys() < {row.doc_id for row in near_deduped}
        and max(epoch_counts.values()) == 2
    )
    tokens_in, tokens_out = (
        sum(len(split_on_whitespace(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert tokens_out == pytest.approx(1.5 * tokens_in, abs=15)
    encoding = tiktoken_encoding()
    expected = [(row.doc_id, encoding.encode_ordinary(row.text), True) for row in mixed]
    assert_same_rows(
        [(row.doc_id, row.ids, row.round_trips) for row in encoded], expected
    )


@pytest.mark.parametrize(
    "name, rows_left", list(zip(dict(corpus_pipeline.STAGES), [7, 8, 7, None, 11]))
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, rows_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, edge_case_rows())
    result_df = stage(spark, docs, str(corpus_dir))
    rows = result_df.collect()
    if rows_left:
        assert len(rows) == rows_left
    else:
        tokens_in, tokens_out = (
            sum(len(split_on_whitespace(row[1])) for row in dataset)
            for dataset in (edge_case_rows(), rows)
        )
        assert tokens_out == pytest.approx(1.5 * tokens_in, abs=2)
    assert (
        name == "byte_bpe"
        or result_df.columns == docs.columns
        and extra_columns_unchanged(rows)
    )
    assert stage(spark, documents(spark, []), str(corpus_dir)).isEmpty()
