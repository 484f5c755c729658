"""Synthetic edge-case rows that the tests add to the sample tables."""

import math
import random
from datetime import timedelta

from tests.support import LOADED_AT, with_record_ids, ring, square

FIRST_ID = 10**12
EDGE_CASE_VALUES = {
    "scientific_name": [
        None,
        "",
        " ",
        "Aus cus",
        "Aus (B) cus",
        "Aus(B)cus",
        "Aus () cus",
        "\tAus\xa0 cus ",
        "(B (C))",
    ],
    "species": [None, "", "Aus cus", "Aus cus", "Bus dus", "Élan vital"],
    "vernacular_name": [None, "", "Aus", "aus", "Ünal's aus"],
    "taxon_class": [None, "", "Aves", "Mammalia", "mammalia"],
    "taxon_order": [
        None,
        "",
        "Carnivora\xa0",
        " Chiroptera",
        "Monotremata",
        "Oddiformes",
    ],
    "genus": [None, "Aus", "Bus"],
    "taxon_rank": [None, "species", "species", "Species"],
    "establishment_means": [None, None, "introduced", "Introduced"],
    "event_date": [
        None,
        "",
        "2026",
        "2026-02-30",
        "2026-03-01\n",
        "2026-03-01T24:00",
        "2026-03-01 10:00",
        "2026-02-28T09:59+10:00",
        "2026-02-27T23:30:00.500-00:30",
        "2026-02-28T00:00",
        "2026-02-28T00:30:00Z",
        "2026-02-28T01:00:01",
        "2025-02-28",
        "1970-01-01T05:00:00+11:00",
        "2027-01-01T03:00+10:00",
        "1901-01-01",
        "1901-01-01T00:01Z",
    ],
    "event_year": [None, math.nan, 1969.0, 1970.0, 2024.0, 2024.0, 2024.5, 1e18],
    "event_month": [None, math.nan, 2.0, 13.0],
    "event_day": [None, math.nan, 29.0, 31.0],
    "latitude": [
        None,
        math.nan,
        0.0,
        90.5,
        *(10.01 + step / 2500 for step in range(12)),
        9.9951,
    ],
    "longitude": [
        None,
        math.nan,
        0.0,
        -180.0,
        *(20.01 + step / 2500 for step in range(12)),
    ],
    "sensitivity": [*[None] * 150, "generalised", "\xa0ALREADYgeneralised\t"],
    "habitat": [None, "", "BURROW", "hollow log", "burrow in a Hollow"],
    "data_resource_name": [None, "", "Atlas", "Museum"],
    "recorded_by": [None, "|", "Zoë| ZOË\xa0|Al", "al", "Al|Bo|Cy", "Bo|Di"],
    "locality": [None, "", "Odd Creek"],
    "occurrence_remarks": [
        None,
        "",
        "NA",
        '"',
        "a\\",
        '\\"',
        " a,\r\nb\r",
        "#x\n",
        "\ufeffx",
    ],
}
REVISED_COLUMNS = ("scientific_name", "species", "event_date", "latitude")


def edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    rows = [
        {name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()}
        for _ in range(600)
    ]
    revisions = [
        {
            "revision_id": FIRST_ID + i,
            "record_id": FIRST_ID + rng.choice([-1, 0, 0, rng.randrange(600)]),
            "change_type": rng.choice(["upsert", "upsert", "delete"]),
            "revised_at": LOADED_AT
            + timedelta(days=rng.choice([-1, 0, 30]), microseconds=rng.randrange(2)),
            **{name: rng.choice(EDGE_CASE_VALUES[name]) for name in REVISED_COLUMNS},
        }
        for i in range(120)
    ]
    reviews = [
        {
            "review_id": FIRST_ID + i,
            "record_id": FIRST_ID + rng.choice([-1, 0, 0, 1]),
            "reviewed_at": LOADED_AT + timedelta(days=rng.randrange(3)),
            "reviewer": rng.choice([None, "", "Al", "Bo"]),
            "verdict": rng.choice([None, "confirmed", "renamed", "unsure"]),
        }
        for i in range(60)
    ]
    rings = [
        square(20, 10, 0.012_1),
        square(20, 10, 0.012_1),
        square(19, 9, 7)[::-1],
        ring((20, 10), (21, 11)),
        [],
    ]
    return {
        "occurrences": with_record_ids(rows + rows[:40], FIRST_ID),
        "occurrence_revisions": revisions + revisions[:20],
        "identification_reviews": reviews + reviews[:10],
        "reserves": [
            {"reserve_id": FIRST_ID + i, "ring": points}
            for i, points in enumerate(rings)
        ],
        "species_statuses": [
            {
                "scientific_name": "Aus cus",
                "aus_status": "Vulnerable",
                "nsw_status": "Not listed",
            }
        ],
        "species_lists": [
            {"list_name": name, "taxon_name": taxon}
            for name in ("watch", "watch", "introduced_species", "introduced_genera")
            for taxon in ("Aus cus", "Bus dus", "Bus")
        ],
    }
