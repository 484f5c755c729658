"""Small synthetic test cases with hand-calculated results, complementing the SQL definition tests."""

from datetime import date

from tests.support import LOADED_AT, assert_same_rows, make_sightings_df, square, table
from wildtally.plans.ecology.observers import summarise_observer_effort
from wildtally.plans.models.reviews import compute_reviewer_agreement
from wildtally.plans.quality.bird_gaps import (
    find_bird_trait_gaps,
    find_shelter_nesting_birds,
)
from wildtally.plans.quality.positions import suggest_coordinate_repairs
from wildtally.plans.quality.profile import audit_event_dates
from wildtally.plans.reserves.boundaries import sightings_in_reserves
from wildtally.plans.reserves.protection import species_reserve_coverage
from wildtally.sources.tables import create_small_dataframe


def _records(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def _make_names_df(spark, *names: str):
    return create_small_dataframe(spark, [(name,) for name in names], "name string")


def test_coordinate_repairs(spark):
    positions = [(-36.55, 149.45)] * 5 + [
        (149.45, -36.55),
        (36.55, 149.45),
        (10.0, 10.0),
        (-36.6, 149.5),
    ]
    repairs_df = suggest_coordinate_repairs(
        make_sightings_df(
            spark, _records("latitude longitude", *positions, locality="Creek")
        )
    )
    assert_same_rows(
        repairs_df.select("record_id", "slip", "latitude", "longitude"),
        [(6, "swapped", -36.55, 149.45), (7, "latitude_sign", -36.55, 149.45)],
    )


def test_event_date_audit(spark):
    dates = [
        ("2019-07-18", 2019, 7, 19),
        ("2019-07-18", 2019, 8, 18),
        ("2019", 2019, None, None),
    ]
    dates += [
        ("2019-02-30", 2019, 2, 30),
        ("18/07/2019", None, 7, 18),
        (None, 2019, 7, None),
    ]
    audit_df = audit_event_dates(
        make_sightings_df(
            spark, _records("event_date event_year event_month event_day", *dates)
        )
    )
    expected_invalid = [
        ("year_only", 1, 1, 0),
        ("impossible", 1, 0, 0),
        ("slashed", 1, 0, 0),
        ("missing", 1, 1, 0),
    ]
    assert_same_rows(
        audit_df.drop("data_resource_name"), [("full", 2, 0, 1), *expected_invalid]
    )


def test_shelter_nesting_birds(spark):
    rows = [
        ("Owl", "in a Hollow"),
        ("Owl", None),
        ("Pardalote", "hollow log"),
        ("Wren", "burrow"),
    ]
    nests = _records(
        "latin_name nest_type_bu nest_type_cv",
        ("Owl", 0, 1),
        ("Pardalote", 1, None),
        ("Wren", 2, 0),
    )
    sightings_df = make_sightings_df(
        spark, _records("species habitat", *rows, taxon_class="Aves")
    )
    assert_same_rows(
        find_shelter_nesting_birds(
            sightings_df,
            table(spark, "bird_nests", nests),
            _make_names_df(spark, "Owl"),
        ),
        [
            ("Owl", 2, 0, 1, False, True, True, False),
            ("Pardalote", 1, 0, 1, True, False, False, True),
        ],
    )


def test_bird_trait_gaps(spark):
    sightings_df = make_sightings_df(
        spark,
        _records("species", ("A a",), ("B b",), ("C c",), ("D d",), taxon_class="Aves"),
    )
    traits_df = table(
        spark,
        "bird_traits",
        _records("latin_name", ("A a",), ("B b",), ("B b",), (" C  C",)),
    )
    assert_same_rows(
        find_bird_trait_gaps(sightings_df, traits_df),
        [
            ("B b", 1, 2, "repeated", None),
            ("C c", 1, 0, "spelt_differently", " C  C"),
            ("D d", 1, 0, "absent", None),
        ],
    )


def test_reviewer_agreement(spark):
    rows = [
        (1, 7, "Al", "renamed"),
        (2, 7, "Al", "confirmed"),
        (3, 7, "Bo", "confirmed"),
        (4, 7, "Cy", "renamed"),
    ]
    rows += [
        rows[-1],
        (5, 8, "Di", "renamed"),
        (6, 8, "Al", "unsure"),
        (7, 8, None, "renamed"),
    ]
    reviews = _records(
        "review_id record_id reviewer verdict", *rows, reviewed_at=LOADED_AT
    )
    expected = [
        ("Al", 3, 1, 1, 1, 2, 0.5),
        ("Bo", 1, 1, 0, 0, 2, 0.5),
        ("Cy", 1, 0, 1, 0, 2, 0.0),
    ]
    agreement_df = compute_reviewer_agreement(
        table(spark, "identification_reviews", reviews)
    )
    assert_same_rows(agreement_df, [*expected, ("Di", 1, 0, 1, 0, 0, None)])


def test_observer_effort(spark):
    rows = [
        ("Al| BO |al", "Owl", "2020-01-02"),
        ("bo", "Owl", "2020-03-04T01:00+11:00"),
        ("Bo|Cy|", None, None),
    ]
    first, last = date(2020, 1, 2), date(2020, 3, 3)
    assert_same_rows(
        summarise_observer_effort(
            make_sightings_df(
                spark,
                _records("recorded_by species event_date", *rows, locality="Creek"),
            )
        ),
        [
            ("al", 1, 1, 1, 1, 1, first, first),
            ("bo", 3, 1, 1, 2, 2, first, last),
            ("cy", 1, 0, 1, 1, 0, None, None),
        ],
    )


def test_overlapping_reserves(spark):
    reserve_rows = [
        (1, "West", square(0, 0, 2)),
        (2, None, square(1, 1, 2)),
        (3, "Empty", None),
    ]
    reserves_df = table(
        spark, "reserves", _records("reserve_id reserve_name ring", *reserve_rows)
    )
    sighting_rows = [
        ("Owl", 1.5, 1.5),
        ("Owl", 2.5, 2.5),
        ("Owl", 0.5, 2.5),
        ("Owl", None, 1.5),
        ("Fox", 9.0, 9.0),
    ]
    sightings_df = make_sightings_df(
        spark, _records("species latitude longitude", *sighting_rows)
    )
    assert_same_rows(
        sightings_in_reserves(sightings_df, reserves_df).drop("scientific_name"),
        [
            (1, 1, "West"),
            (1, 2, None),
            (2, 2, None),
            (3, None, None),
            (4, None, None),
            (5, None, None),
        ],
    )
    assert_same_rows(
        species_reserve_coverage(
            sightings_df, reserves_df, _make_names_df(spark, "Owl")
        ),
        [("Owl", True, 3, 2, 2 / 3, 2, 2), ("Fox", False, 1, 0, 0.0, 0, None)],
    )
