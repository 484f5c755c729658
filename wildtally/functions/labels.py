"""Flags and display labels derived from a sighting or a species."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, lit, lower, nullif, when

from wildtally.functions.columns import fill_null
from wildtally.functions.text import trim
from wildtally.rules import EXOTIC_MAMMAL_ORDERS, SEPARATE_MAMMAL_ORDERS
from wildtally.schema import NEST_SITE_COLUMNS, NEST_TYPE_COLUMNS

MAMMALS = "Mammalia"
BIRDS = "Aves"


def class_label(separator: str = "_") -> Column:
    """Return the taxonomic class, with mammals subdivided by order, as in ``Mammalia_Chiroptera``."""
    taxon_order = trim("taxon_order")
    order_label = when(
        taxon_order.isin(*SEPARATE_MAMMAL_ORDERS), taxon_order
    ).otherwise("other")
    taxon_class = col("taxon_class")
    return when(
        taxon_class == MAMMALS, concat_ws(separator, taxon_class, order_label)
    ).otherwise(taxon_class)


def is_exotic_mammal(orders: Sequence[str] = EXOTIC_MAMMAL_ORDERS) -> Column:
    """Return whether the sighting is of a mammal in one of ``orders``. Never null."""
    return fill_null(
        (col("taxon_class") == MAMMALS) & trim("taxon_order").isin(*orders), False
    )


def is_declared_introduced() -> Column:
    """Return whether the publisher marked the organism as introduced. Never null."""
    return expr("establishment_means <=> 'introduced'")


def is_marked_sensitive() -> Column:
    """Return whether the publisher marked the exact coordinates as withheld. Never null."""
    return lower(trim("sensitivity")).eqNullSafe("alreadygeneralised")


def has_generalisation_note() -> Column:
    """Return whether the sighting has a note that its coordinates were generalised. Never null."""
    return fill_null(trim("data_generalizations"), "") != ""


def habitat_mentions(keyword: str) -> Column:
    """Return whether ``habitat`` contains ``keyword``, ignoring case. ``keyword`` must be lowercase. Never null."""
    return fill_null(lower("habitat").contains(keyword), False)


def _concat_indicator_labels(labels: Mapping[str, str]) -> Column:
    active_labels = [
        when(expr(f"{indicator} = 1"), label) for indicator, label in labels.items()
    ]
    return nullif(concat_ws(", ", *active_labels), lit(""))


def nest_labels() -> list[Column]:
    """Build ``nest_type`` and ``nest_site`` from the labels of indicator columns equal to 1, or null if none are."""
    return [
        _concat_indicator_labels(NEST_TYPE_COLUMNS).alias("nest_type"),
        _concat_indicator_labels(NEST_SITE_COLUMNS).alias("nest_site"),
    ]
