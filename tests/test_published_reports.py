"""Reproduce previously published reports using sightings reconstructed from their species report.

Set PUBLISHED_REPORTS_DIR to a directory containing the order, class, species and watch-list CSV reports for one forest.
"""

import os
from pathlib import Path

import pandas as pd
import pytest

from tests.support import make_sightings_df
from wildtally.plans.reports.publish import publish_report

pytestmark = pytest.mark.skipif(
    "PUBLISHED_REPORTS_DIR" not in os.environ,
    reason="no published reports are configured",
)


def read_published_report(name: str) -> pd.DataFrame:
    (path,) = Path(os.environ["PUBLISHED_REPORTS_DIR"]).glob(
        f"{name}.csv", case_sensitive=False
    )
    return pd.read_csv(path)


@pytest.fixture(scope="module")
def sightings(spark):
    species_df = read_published_report("species_summary")
    rows = []
    for entry in species_df.itertuples():
        taxon = {
            "taxon_class": entry.class_display.partition("_")[0],
            "taxon_order": entry.order,
        }
        names = {
            "scientific_name": entry.scientificName_clean,
            "vernacular_name": entry.vernacularName,
        }
        rows += [
            {**taxon, **names, "event_date": entry.most_recent_date}
        ] * entry.num_observations
    # Sightings without a common name are counted only in the order report. Give them synthetic scientific names.
    for order, taxon_class, names, count, *_ in read_published_report(
        "order_summary"
    ).itertuples(index=False):
        listed_counts = species_df.num_observations[species_df.order == order]
        synthetic_names = (
            f"{order} {i % (names - len(listed_counts))}"
            for i in range(count - listed_counts.sum())
        )
        rows += [
            {"taxon_class": taxon_class, "taxon_order": order, "scientific_name": name}
            for name in synthetic_names
        ]
    return make_sightings_df(spark, rows)


@pytest.mark.parametrize(
    "name", ["order_summary", "class_summary", "species_summary", "key_species"]
)
def test_reproduces_published_report_row_for_row(name, spark, sightings, tmp_path):
    publish_report(spark, name, sightings, str(tmp_path))
    (part_file,) = (tmp_path / name).glob("part-*.csv")
    pd.testing.assert_frame_equal(pd.read_csv(part_file), read_published_report(name))
