import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import edge_case_tables
from tests.support import arrow_table
from wildtally.catalog import with_shared_relations
from wildtally.session import (
    BROADCAST_BYTES,
    CELL_POINTS,
    TASK_ROWS,
    build_session,
    temporary_settings,
)
from wildtally.sinks.keyed_tables import PART_ROWS
from wildtally.sources.tables import TABLE_SCHEMAS


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR that jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark():
    """Create a session that retries failed tasks once. It is non-UTC, as results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, spark, samples, tmp_path_factory) -> str:
    """Return a directory containing the sample tables with edge-case rows appended."""
    table_dir = tmp_path_factory.mktemp("data")
    edge_cases = edge_case_tables()
    for name in TABLE_SCHEMAS:
        edge_table = arrow_table(name, edge_cases.get(name, []))
        sample = pq.read_table(
            samples / request.config.getoption("--sample") / f"{name}.parquet"
        )
        combined = pa.concat_tables(
            [sample.select(edge_table.column_names).cast(edge_table.schema), edge_table]
        )
        pq.write_table(combined, table_dir / f"{name}.parquet")
    return str(table_dir)


def _make_query_runner(table_dir: str | Path):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_dir}/{name}.parquet'"
        )
    return lambda query: connection.sql(with_shared_relations(query)).to_arrow_table()


@pytest.fixture(scope="session")
def ask(data_dir):
    """Return a function that runs DuckDB SQL against the tables in ``data_dir`` and the shared relations."""
    return _make_query_runner(data_dir)


@pytest.fixture(scope="session")
def learning_dir(request, samples) -> str:
    """Return a directory of sample tables large enough for model training."""
    return str(
        samples / request.config.getoption("--sample").replace("sf0.001", "sf0.01")
    )


@pytest.fixture(scope="session")
def ask_learning(learning_dir):
    run_query = _make_query_runner(learning_dir)
    return lambda query: run_query(query).to_pandas()


@pytest.fixture
def small_tasks(spark):
    """Lower the size limits so that a group of a few dozen rows is too large for one task or grid cell."""
    with temporary_settings(spark, {TASK_ROWS.key: 60, CELL_POINTS.key: 8}):
        yield


@pytest.fixture
def small_parts(spark):
    """Lower the partition size so that stored tables of a few dozen rows are partitioned."""
    with temporary_settings(spark, {PART_ROWS.key: 10}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    with temporary_settings(
        spark, {BROADCAST_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
