"""Check that every job with a SQL definition matches it on the sample tables and edge-case rows."""

import pytest

from tests.support import assert_same_rows
from wildtally.catalog import jobs, sql_definitions

DEFINITIONS = sql_definitions()
BATCH_EQUIVALENTS = {
    "stream_key_species": "key_species",
    "stream_survey_map": "survey_map",
}


def _columns(result) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in result.schema]


@pytest.mark.parametrize("name", [*DEFINITIONS, *BATCH_EQUIVALENTS])
def test_job_matches_sql_definition(name, spark, data_dir, ask):
    actual = jobs()[name](spark, data_dir).toArrow()
    expected = ask(DEFINITIONS[BATCH_EQUIVALENTS.get(name, name)])
    assert expected.num_rows > 0
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, expected)
