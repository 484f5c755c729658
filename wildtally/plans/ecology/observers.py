"""Field effort metrics per observer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, count_distinct, expr, md5, unhex

from wildtally.functions.aggregates import total
from wildtally.functions.columns import evaluate_once
from wildtally.functions.dates import with_event_time
from wildtally.functions.text import observer_names
from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
)
from wildtally.operators.joins import join_lookup, join_with_size_bound
from wildtally.operators.shaping import estimate_task_count
from wildtally.sources.tables import read_table

_COUNT_COLUMNS = {
    "species": "species_count",
    "locality": "locality_count",
    "day": "field_days",
}
# Teams up to this size are expanded into observer pairs with a self-join.
MAX_SMALL_TEAM_SIZE = 16


def summarise_observer_effort(sightings: DataFrame) -> DataFrame:
    """Count each observer's sightings, species, localities, companions and field days.

    Sightings are pre-aggregated by raw ``recorded_by`` value, so only the aggregates are joined to observer names.
    """
    attributed_sightings = sightings.filter("recorded_by IS NOT NULL").withColumn(
        "spelling", unhex(md5("recorded_by"))
    )
    members = checkpoint_with_stats(
        attributed_sightings.select("spelling", "recorded_by")
        .distinct()
        .withColumn("names", evaluate_once(array_sort(observer_names("recorded_by"))))
        .selectExpr(
            "spelling",
            "names",
            "unhex(md5(array_join(names, '|'))) AS team",
            "size(names) AS team_size",
        )
        .selectExpr("spelling", "team", "team_size", "explode(names) AS observer")
    )
    # Unpivot the three dimensions so that one two-stage aggregation computes all their distinct counts.
    dimensions = with_event_time(attributed_sightings).selectExpr(
        "spelling", "species", "locality", "string(seen_on) AS day"
    )
    grouped_values = dimensions.unpivot(
        "spelling", list(_COUNT_COLUMNS), "kind", "value"
    ).groupBy("spelling", "kind", "value")
    date_expr = "if(kind = 'day', date(value), NULL)"
    effort = (
        join_lookup(grouped_values.count(), members, ["spelling"])
        .groupBy("observer", "kind", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("observer")
        .agg(
            total("count", where="kind = 'day'").alias("sightings"),
            *(
                expr(f"count(value) FILTER (WHERE kind = '{kind}') AS {name}")
                for kind, name in _COUNT_COLUMNS.items()
            ),
            expr(f"min({date_expr}) AS first_date"),
            expr(f"max({date_expr}) AS last_date"),
        )
    )
    count_cols = [
        "sightings",
        "species_count",
        "locality_count",
        "companions",
        "field_days",
    ]
    return effort.join(_count_companions(members), "observer").select(
        "observer", *count_cols, "first_date", "last_date"
    )


def _count_companions(members: MeasuredFrame) -> DataFrame:
    """Count the other observers who share a team (a distinct set of names) with each observer.

    To avoid generating all pairs in large teams, observers in exactly the same large teams are grouped into a
    cohort (``circle``) and counted by cohort size. The cost then scales with the number of distinct overlaps
    between large teams.
    """

    def join_member_data(
        df: DataFrame, member_data: DataFrame, join_key: str
    ) -> DataFrame:
        return join_with_size_bound(df, member_data, members.size_bytes, [join_key])

    teams = members.rows.drop("spelling").distinct()
    hash_exprs = (
        f"bit_xor(if(team_size > {MAX_SMALL_TEAM_SIZE}, xxhash64({salt}, team), 0))"
        for salt in (1, 2)
    )
    cohorts = checkpoint(
        teams.groupBy("observer").agg(
            expr(f"struct({', '.join(hash_exprs)}) AS circle")
        )
    )
    memberships = checkpoint(join_member_data(teams, cohorts, "observer"))
    large_teams = memberships.filter(f"team_size > {MAX_SMALL_TEAM_SIZE}")
    small_teams = memberships.filter(f"team_size <= {MAX_SMALL_TEAM_SIZE}")

    cohort_sizes = large_teams.groupBy("team", "circle").count()
    team_cohorts = cohort_sizes.drop("count").repartition(
        estimate_task_count(
            memberships.sparkSession, members.count * MAX_SMALL_TEAM_SIZE
        ),
        "circle",
    )
    cohort_pairs = checkpoint_with_stats(
        join_member_data(
            team_cohorts, cohort_sizes.toDF("team", "other", "size"), "team"
        )
        .drop("team")
        .distinct()
    )
    observer_pairs = join_member_data(
        small_teams,
        small_teams.selectExpr("team", "observer AS mate", "circle AS other"),
        "team",
    )
    small_team_counts = (
        join_lookup(observer_pairs, cohort_pairs, ["circle", "other"], "left_anti")
        .groupBy("observer")
        .agg(count_distinct("mate").alias("size"))
    )
    large_team_counts = join_member_data(
        cohorts,
        cohort_pairs.rows.groupBy("circle").agg(F.sum("size").alias("size")),
        "circle",
    )
    # Subtract the self-match, which occurs exactly once: via the cohort if in a large team, otherwise via a small team.
    return (
        small_team_counts.unionByName(large_team_counts.drop("circle"))
        .groupBy("observer")
        .agg(expr("sum(size) - 1 AS companions"))
    )


def run_observer_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sightings to individual observers and summarise their field effort."""
    return summarise_observer_effort(read_table(spark, data_dir, "occurrences"))
