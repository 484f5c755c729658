"""Model the long-term trend in each species' share of all sightings.

Using the share keeps growth in recording effort from looking like recovery. The likelihood depends only on
counts per species and year, so Spark aggregates to that grain and a vectorised UDF fits species in batches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from wildtally.functions.dates import filter_by_year_range
from wildtally.operators.checkpoints import checkpoint
from wildtally.rules import FIRST_YEAR, LAST_YEAR
from wildtally.sources.tables import read_table

MAX_NEWTON_STEPS = 200


def fit_species_trend_model(sightings: DataFrame, min_years: int = 5) -> DataFrame:
    """Fit a maximum-likelihood logistic trend for each species recorded alongside others in at least ``min_years`` years.

    An ``odds_ratio_per_decade`` below 1 means decline. The last column is the fitted share in the last year.
    """
    yearly_counts = checkpoint(
        filter_by_year_range(sightings.filter("species IS NOT NULL"))
        .groupBy("species", "survey_year")
        .count()
    )
    totals_by_year = dict(yearly_counts.groupBy("survey_year").sum("count").collect())
    totals = [totals_by_year.get(year, 0) for year in range(FIRST_YEAR, LAST_YEAR + 1)]
    year_total_sql = f"array({', '.join(f'{total}L' for total in totals)})[survey_year - {FIRST_YEAR}]"
    fit_trend_udf = arrow_udf(
        lambda counts: _fit_logistic_trend(np.array(totals), counts),
        "level double, slope double",
    )
    return (
        yearly_counts.groupBy("species")
        .agg(
            F.sum("count").alias("sightings"),
            count("*").alias("years_seen"),
            expr(f"count_if(count < {year_total_sql}) AS shared_years"),
            expr("collect_list(struct(survey_year, count)) AS counts"),
        )
        .filter(f"shared_years >= {min_years}")
        .withColumn("trend", fit_trend_udf("counts"))
        .selectExpr(
            "species",
            "sightings",
            "years_seen",
            "exp(trend.slope) AS odds_ratio_per_decade",
            f"1 / (1 + exp(-trend.level)) AS share_in_{LAST_YEAR}",
        )
    )


def _fit_logistic_trend(totals: np.ndarray, counts: pa.Array) -> pa.Array:
    """Estimate the log odds in the last year and the slope per decade, using Newton's method with step halving."""
    entries = counts.flatten()
    observed = np.zeros((len(counts), len(totals)))
    species_idx = np.repeat(np.arange(len(counts)), counts.value_lengths())
    observed[species_idx, entries.field("survey_year").to_numpy() - FIRST_YEAR] = (
        entries.field("count")
    )
    design = np.column_stack(
        [np.ones(len(totals)), np.arange(FIRST_YEAR - LAST_YEAR, 1) / 10]
    )

    def log_likelihood(weights: np.ndarray) -> np.ndarray:
        logit = weights @ design.T
        return (observed * logit - totals * np.logaddexp(0, logit)).sum(axis=1)

    share = observed.sum(axis=1) / totals.sum()
    weights = np.column_stack([np.log(share / (1 - share)), np.zeros(len(counts))])
    for _ in range(MAX_NEWTON_STEPS):
        fitted = np.exp(-np.logaddexp(0, -weights @ design.T))
        hessian = np.einsum(
            "sy,yi,yj->sij",
            totals * fitted * (1 - fitted),
            design,
            design,
            optimize=True,
        )
        step = np.linalg.solve(
            hessian, ((observed - totals * fitted) @ design)[..., None]
        )[..., 0]
        min_log_likelihood = log_likelihood(weights) * (1 + 1e-12)
        while (overshot := log_likelihood(weights + step) < min_log_likelihood).any():
            step[overshot] /= 2
        weights += step
        if abs(step).max(initial=0) < 1e-10:
            break
    return pa.StructArray.from_arrays(
        [weights[:, 0], weights[:, 1]], ["level", "slope"]
    )


def run_species_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the long-term trend in each species' share of all sightings, to flag declines."""
    return fit_species_trend_model(read_table(spark, data_dir, "occurrences"))
