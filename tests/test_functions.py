import math
from datetime import date, datetime

import pytest

from tests.support import to_tuples
from wildtally.functions.dates import date_from_parts, parse_event_time, recent_cutoff
from wildtally.functions.labels import class_label, is_exotic_mammal
from wildtally.functions.text import (
    blank_qualifiers,
    clean_name,
    delete_qualifiers,
    observer_names,
)
from wildtally.sources.tables import create_small_dataframe


def _evaluate(spark, cases: dict, schema: str, *columns) -> dict:
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = to_tuples(create_small_dataframe(spark, inputs, schema).select(*columns))
    return {
        case: result if len(columns) > 1 else result[0]
        for case, result in zip(cases, results, strict=True)
    }


def test_name_cleaning_variants(spark):
    cases = {
        "Aus (Bus) cus": ("Aus cus", "Aus cus", "Aus cus"),
        "Aus(Bus)cus": ("Auscus", "Auscus", "Aus cus"),
        "Aus () cus": ("Aus cus", "Aus cus", "Aus () cus"),
        "Aus  cus": ("Aus cus", "Aus  cus", "Aus  cus"),
        "Aus (B) (C) cus": ("Aus cus", "Aus cus", "Aus  cus"),
        "Aus (B (C)) cus": ("Aus) cus", "Aus) cus", "Aus ) cus"),
        "\u3000Aus\xa0cus\t": ("Aus cus", "Aus\xa0cus", "Aus\xa0cus"),
        None: (None, None, None),
    }
    cleaned_columns = [
        clean("name") for clean in (clean_name, delete_qualifiers, blank_qualifiers)
    ]
    assert _evaluate(spark, cases, "name string", *cleaned_columns) == cases


def test_parse_event_time_accepts_only_full_iso_8601_values(spark):
    cases = {
        "2025-11-10": datetime(2025, 11, 10),
        "2025-11-10T05:07": datetime(2025, 11, 10, 5, 7),
        "2025-11-10T05:07Z": datetime(2025, 11, 10, 5, 7),
        "2025-11-10T05:07+11:00": datetime(2025, 11, 9, 18, 7),
        "2025-11-10T05:07:09": datetime(2025, 11, 10, 5, 7, 9),
        "2025-11-10T05:07:09.250": datetime(2025, 11, 10, 5, 7, 9, 250_000),
        "2025-11-10T23:07:09.250-03:30": datetime(2025, 11, 11, 2, 37, 9, 250_000),
        "1860-05-22": datetime(1860, 5, 22),
    }
    invalid = [
        "2025",
        "2025-11",
        "2025-02-30",
        "2025-1-5",
        "10/11/2025",
        "12:30:00",
        " 2025-11-10",
        "2025-11-10\n",
    ]
    invalid += [
        "2025-11-10Z",
        "2025-11-10T24:00",
        "2025-11-10T05:07:60",
        "2025-11-01/2025-11-28",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid)
    assert _evaluate(spark, cases, "text string", parse_event_time("text")) == cases


def test_partial_dates_default_to_period_midpoint(spark):
    cases = {
        (1994.0, None, None): date(1994, 6, 15),
        (1994.0, 2.0, math.nan): date(1994, 2, 15),
        (94.0, 2.0, 3.0): date(94, 2, 3),
        (1994.0, None, 31.0): None,
        (1994.5, 2.0, 3.0): None,
        (None, 2.0, 3.0): None,
        (math.nan, 2.0, 3.0): None,
        (math.inf, 2.0, 3.0): None,
    }
    schema = "event_year double, event_month double, event_day double"
    assert _evaluate(spark, cases, schema, date_from_parts()) == cases


@pytest.mark.parametrize(
    ("as_of", "cutoff"),
    [
        ("2026-08-31", "2026-02-28"),
        ("2024-08-31", "2024-02-29"),
        ("2026-06-15", "2025-12-15"),
    ],
)
def test_recent_cutoff_is_clamped_to_month_end(as_of, cutoff):
    assert str(recent_cutoff(date.fromisoformat(as_of))) == cutoff


def test_mammals_are_labelled_by_trimmed_taxon_order(spark):
    cases = {
        ("Mammalia", "\tChiroptera "): ("Mammalia_Chiroptera", False),
        ("Mammalia", None): ("Mammalia_other", False),
        ("Mammalia", "Carnivora"): ("Mammalia_other", True),
        ("Aves", "Carnivora"): ("Aves", False),
        (None, "Chiroptera"): (None, False),
    }
    schema = "taxon_class string, taxon_order string"
    assert _evaluate(spark, cases, schema, class_label(), is_exotic_mammal()) == cases


def test_observer_names_are_normalised_and_deduplicated(spark):
    cases = {"Zoë| ZOË\xa0||Al": ["zoë", "al"], " | ": [], None: None}
    assert _evaluate(spark, cases, "names string", observer_names("names")) == cases
