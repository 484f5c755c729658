"""Check query plan properties that only matter on large tables and are not visible in the results."""

import re

import pytest

from wildtally.catalog import jobs
from wildtally.plans.reserves.boundaries import (
    join_containing_reserves,
    sightings_in_reserves,
)
from wildtally.plans.upkeep.curation import validate_occurrences
from wildtally.session import temporary_settings
from wildtally.sources.tables import read_tables


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df) -> str:
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_reserve_join_avoids_shuffle_and_prunes_columns(spark, data_dir, plan_of):
    plan = plan_of(
        join_containing_reserves(
            *read_tables(spark, data_dir, "occurrences", "reserves")
        ).select("species")
    )
    assert not re.search(r"\bExchange|NestedLoop|Python", plan)
    assert "ReadSchema: struct<species:string,latitude:double,longitude:double>" in plan


def test_large_boundary_index_uses_salted_join(spark, data_dir, plan_of, no_broadcasts):
    plan = plan_of(
        join_containing_reserves(
            *read_tables(spark, data_dir, "occurrences", "reserves")
        )
    )
    assert len(re.findall(r"hashpartitioning\(.*_salt", plan)) == 4


def test_top_species_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(jobs()["reserve_top_species"](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["timeline_filter_funnel", "species_detection_gaps", "approx_reporting_delay"],
)
def test_scans_sightings_and_parses_dates_once(name, spark, data_dir, plan_of):
    plan = plan_of(jobs()[name](spark, data_dir))
    assert plan.count("occurrences.parquet") == plan.count("RLIKE") == 1


def _shuffle_keys(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


def test_tagging_sightings_uses_one_scan_and_no_shuffle(spark, data_dir, plan_of):
    plan = plan_of(
        sightings_in_reserves(*read_tables(spark, data_dir, "occurrences", "reserves"))
    )
    assert plan.count("occurrences.parquet") == 1 and not _shuffle_keys(plan)


@pytest.mark.parametrize(
    "name",
    [
        "species_reserve_coverage",
        "reserve_dissolve",
        "public_release",
        "species_timeline",
    ],
)
def test_sightings_are_scanned_once_and_not_shuffled_by_record_id(
    name, spark, data_dir, plan_of
):
    plan = plan_of(jobs()[name](spark, data_dir))
    assert plan.count("occurrences.parquet") == 1 and not any(
        "record_id" in keys for keys in _shuffle_keys(plan)
    )


def test_curation_shuffles_sightings_once(spark, data_dir, plan_of):
    plan = plan_of(validate_occurrences(*read_tables(spark, data_dir, "occurrences")))
    assert plan.count("occurrences.parquet") == 1 and _shuffle_keys(plan) == [
        {"year", "slice_no"}
    ]
