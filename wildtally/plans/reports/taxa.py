"""Sighting counts by order, class and species.

Each report pre-aggregates by the raw column values. Map-side aggregation handles the skew from dominant
species, and names are then cleaned once per distinct spelling instead of once per sighting.

With ``within``, a report is computed independently for each group of those columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
)

from wildtally.functions.aggregates import most_frequent, total
from wildtally.functions.columns import evaluate_once, look_up, fill_null
from wildtally.functions.dates import date_from_parts, with_event_time
from wildtally.functions.labels import class_label, is_exotic_mammal
from wildtally.functions.text import blank_qualifiers, delete_qualifiers
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.operators.joins import flag_in_list, join_with_size_bound, filter_in_list
from wildtally.operators.shaping import add_missing_columns
from wildtally.rules import CLASS_DESCRIPTIONS, EXOTIC_MAMMAL_ORDERS

GRAND_TOTAL = "Grand Total"
UNDESCRIBED_ORDER = "Other Species"


def order_summary(sightings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Summarise sightings by order and class.

    Each row has the distinct raw name count, the count and percentage of named sightings, and the order's
    most frequent common name.
    """
    # Scientific names are counted per order and class, common names per order. Unpivot to aggregate both together.
    stack_expr = (
        "stack(2, false, taxon_class, scientific_name, true, NULL, vernacular_name)"
    )
    group_keys = [*within, "taxon_order"]
    counts = checkpoint_with_stats(
        sightings.filter("taxon_order IS NOT NULL")
        .groupBy(*group_keys, "taxon_class", "scientific_name", "vernacular_name")
        .count()
        .selectExpr(
            *group_keys, "count", f"{stack_expr} AS (is_common, taxon_class, name)"
        )
        .groupBy(*group_keys, "is_common", "taxon_class", "name")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_keys, "is_common", "taxon_class")
        .agg(
            count("name").alias("total_species"),
            total("count", where="name IS NOT NULL").alias("total_observations"),
            most_frequent("if(is_common, name, NULL)", "count").alias("usual_name"),
        ),
        classified=total("total_observations", where="taxon_class IS NOT NULL"),
    )
    order_counts = counts.rows.filter("taxon_class IS NOT NULL").drop("usual_name")
    descriptions = counts.rows.filter("is_common").select(*group_keys, "usual_name")
    group_total_expr = (
        f"sum(total_observations) OVER (PARTITION BY {', '.join(within)})"
    )
    classified_total = group_total_expr if within else counts.figures["classified"]
    return join_with_size_bound(
        order_counts, descriptions, counts.size_bytes, group_keys
    ).selectExpr(
        *group_keys,
        "taxon_class",
        "total_species",
        "total_observations",
        f"rint(try_divide(total_observations, {classified_total}) * 100 * 10) / 10 AS proportion",
        f"coalesce(usual_name, '{UNDESCRIBED_ORDER}') AS order_description",
    )


def class_counts(
    sightings: DataFrame,
    within: Sequence[str] = (),
    exotic_orders: Sequence[str] = EXOTIC_MAMMAL_ORDERS,
) -> DataFrame:
    """Count named sightings and distinct raw names per ``within`` group and class label, excluding exotic mammals."""
    return (
        sightings.filter("taxon_class IS NOT NULL")
        .filter(~is_exotic_mammal(exotic_orders))
        .groupBy(*within, class_label().alias("class_display"))
        .agg(
            count("scientific_name").alias("num_observations"),
            count_distinct("scientific_name").alias("num_species"),
        )
    )


def with_grand_totals(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Append a total row to the ``class_counts`` output for each row of ``groups``, using 0 for empty groups.

    Both metrics are plain sums, so a name that appears under two labels is counted twice in the total.
    """
    expanded = counts.withColumn("is_total", explode(lit([False, True])))
    return (
        expanded.unionByName(
            groups.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        .withColumn(
            "class_display", expr(f"if(is_total, '{GRAND_TOTAL}', class_display)")
        )
        .groupBy(*groups.columns, "is_total", "class_display")
        .agg(
            total("num_observations").alias("num_observations"),
            total("num_species").alias("num_species"),
        )
        .drop("is_total")
    )


def class_summary(
    sightings: DataFrame,
    exotic_orders: Sequence[str] = EXOTIC_MAMMAL_ORDERS,
    descriptions: Mapping[str, str] = CLASS_DESCRIPTIONS,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Count sightings and names per class, plus a grand total. Mammals are split by order; exotic ones are excluded.

    The report is computed for each row of ``groups``, so groups with no sightings still get a total row.
    """
    groups = (
        sightings.sparkSession.range(1, numPartitions=1).select()
        if groups is None
        else groups
    )
    counts = class_counts(
        add_missing_columns(sightings, ["taxon_order"]), groups.columns, exotic_orders
    )
    description_expr = fill_null(look_up("class_display", descriptions), "")
    return with_grand_totals(counts, groups).withColumn(
        "class_description", description_expr
    )


def species_summary(
    sightings: DataFrame, introduced_species: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the native status, sighting count and latest date of each fully named species, per ``within`` group.

    This is the only report that falls back to the year, month and day columns when a sighting has no date.
    """
    name_columns = ["taxon_class", "taxon_order", "scientific_name", "vernacular_name"]
    named_sightings = add_missing_columns(
        sightings, ["event_year", "event_month", "event_day"]
    ).filter(" AND ".join(f"{name} IS NOT NULL" for name in name_columns))
    species = (
        with_event_time(named_sightings)
        .groupBy(*within, *name_columns)
        .agg(
            count("*").alias("sightings"),
            F.max(coalesce("seen_on", date_from_parts())).alias("latest"),
        )
        .groupBy(
            *within,
            class_label().alias("class_display"),
            "taxon_order",
            blank_qualifiers("scientific_name").alias("scientific_name_clean"),
            "vernacular_name",
        )
        .agg(
            F.sum("sightings").alias("num_observations"),
            F.max("latest").alias("latest"),
        )
    )
    return flag_in_list(
        species, "scientific_name_clean", introduced_species, "introduced"
    ).selectExpr(
        *within,
        "class_display",
        "taxon_order",
        "scientific_name_clean",
        "vernacular_name",
        "if(introduced, 'Introduced', 'Native') AS native_status",
        "num_observations",
        "string(latest) AS most_recent_date",
    )


def key_species(
    sightings: DataFrame, watch_list: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the sighting count and latest date per watch-list species and common name.

    Uses a single aggregation, so ``sightings`` may be a streaming DataFrame.
    """
    named_sightings = (
        add_missing_columns(sightings, ["taxon_class", "taxon_order"], text="")
        .filter("taxon_class IS NOT NULL AND vernacular_name IS NOT NULL")
        .withColumn(
            "scientific_name", evaluate_once(delete_qualifiers("scientific_name"))
        )
    )
    return (
        with_event_time(filter_in_list(named_sightings, "scientific_name", watch_list))
        .groupBy(
            *within,
            class_label(" – ").alias("class_display"),
            col("vernacular_name").alias("common_name"),
            "scientific_name",
        )
        .agg(
            count("*").alias("num_observations"),
            expr("string(max(seen_on)) AS most_recent_date"),
        )
    )
