"""Species at risk from forestry operations: threatened, sensitive, or living in burrows or tree hollows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    when,
)

from wildtally.functions.aggregates import first_non_null
from wildtally.functions.columns import nan_to_null, fill_null
from wildtally.functions.dates import with_event_time
from wildtally.functions.labels import (
    habitat_mentions,
    has_generalisation_note,
    is_marked_sensitive,
)
from wildtally.functions.text import clean_name
from wildtally.operators.shaping import add_missing_columns
from wildtally.rules import AT_RISK_STATUSES

_TAXONOMY_COLUMNS = ("taxon_class", "taxon_order", "vernacular_name")
_COORDINATE_COLUMNS = ("latitude", "longitude")
# Maps each shelter label to its SQL predicate. Labels are concatenated per species in this order.
_SHELTER_CONDITIONS = {
    "burrow": "burrow AND NOT hollow",
    "burrow; tree hollow": "burrow AND hollow",
    "tree hollow": "hollow AND NOT burrow",
}


def at_risk_species(
    sightings: DataFrame, statuses: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return species that are listed as threatened, have generalised coordinates or use burrows or hollows.

    The result has one row per ``within`` group and cleaned scientific name. Class, order and common name
    each take the first non-null value, ordered by ``record_id``.
    """
    species = _per_species(sightings, within).join(statuses, "scientific_name", "left")
    risk_reasons = concat_ws(
        "; ",
        _format_risk_status("Aus", "aus_status"),
        _format_risk_status("NSW", "nsw_status"),
        expr("if(sensitive, 'Sensitive (generalised GPS)', NULL)"),
        expr("concat('Habitat: ', nullif(habitat_flag, ''))"),
    )
    name_columns = ("taxon_class", "taxon_order", "scientific_name", "vernacular_name")
    return species.select(
        *within,
        *(fill_null(name, "").alias(name) for name in name_columns),
        "number_of_observations",
        "most_recent_observation",
        *(fill_null(name, "").alias(name) for name in ("aus_status", "nsw_status")),
        expr("if(sensitive, 'Yes', 'No') AS sensitive_generalised_gps"),
        "habitat_flag",
        risk_reasons.alias("at_risk_status"),
        *_COORDINATE_COLUMNS,
    ).filter("at_risk_status != ''")


def _format_risk_status(authority: str, status_column: str) -> Column:
    return when(
        col(status_column).isin(*AT_RISK_STATUSES),
        concat(lit(f"{authority}: "), status_column),
    )


def _sensitivity_rule(sightings: DataFrame) -> Column:
    """Use the publisher's sensitivity flag if the column exists; otherwise check for a generalisation note."""
    if "sensitivity" in sightings.columns:
        return is_marked_sensitive()
    return (
        has_generalisation_note()
        if "data_generalizations" in sightings.columns
        else lit(False)
    )


def _per_species(sightings: DataFrame, within: Sequence[str]) -> DataFrame:
    # Pre-aggregating by the raw strings leaves only fixed-width aggregates, avoiding a sort-based aggregation.
    variant_stats = (
        with_event_time(add_missing_columns(sightings, ["habitat"]))
        .groupBy(
            *within,
            "scientific_name",
            *_TAXONOMY_COLUMNS,
            habitat_mentions("burrow").alias("burrow"),
            habitat_mentions("hollow").alias("hollow"),
        )
        .agg(
            count("*").alias("sightings"),
            F.min("record_id").alias("first_id"),
            F.max("seen_on").alias("latest"),
            bool_or(_sensitivity_rule(sightings)).alias("sensitive"),
            *(
                F.sum(nan_to_null(axis)).alias(f"{axis}_sum")
                for axis in _COORDINATE_COLUMNS
            ),
            *(
                count(nan_to_null(axis)).alias(f"{axis}_count")
                for axis in _COORDINATE_COLUMNS
            ),
        )
    )
    shelter_labels = (
        when(bool_or(expr(condition)), label)
        for label, condition in _SHELTER_CONDITIONS.items()
    )
    return variant_stats.groupBy(
        *within, clean_name("scientific_name").alias("scientific_name")
    ).agg(
        *(first_non_null(name, "first_id").alias(name) for name in _TAXONOMY_COLUMNS),
        F.sum("sightings").alias("number_of_observations"),
        expr("string(max(latest)) AS most_recent_observation"),
        bool_or("sensitive").alias("sensitive"),
        concat_ws("; ", *shelter_labels).alias("habitat_flag"),
        *(
            expr(f"try_divide(sum({axis}_sum), sum({axis}_count)) AS {axis}")
            for axis in _COORDINATE_COLUMNS
        ),
    )
