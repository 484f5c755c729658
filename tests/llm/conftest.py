from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import edge_case_rows


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory) -> Path:
    """Return a directory containing the sample corpus plus the edge-case documents, each with a unique id."""
    table_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = {
        "documents": [
            {"doc_id": -i, "text": text, "lang": lang, "source": source}
            for i, (_, text, lang, source) in enumerate(edge_case_rows(), 1)
        ],
        "labels": [{"doc_id": -1}],
        "pages": [{"page_id": -1}],
    }
    for name, rows in edge_cases.items():
        sample = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        edge_table = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_table]), table_dir / f"{name}.parquet"
        )
    return table_dir


@pytest.fixture
def jvm_only(spark, monkeypatch):
    """Fail the test if it sends Python functions to the executors."""

    def reject_python_function(*args, **kwargs):
        raise AssertionError("Python code was about to run in tasks")

    monkeypatch.setattr(
        "pyspark.core.rdd._prepare_for_python_RDD", reject_python_function
    )
