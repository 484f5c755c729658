"""Estimate the share of localities that a species occupies, accounting for imperfect detection.

This is the single-season model of MacKenzie et al. (2002). Localities with the same number of surveys are
interchangeable in its likelihood, so Spark aggregates them into a histogram whose size is bounded by the date range.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildtally.functions.dates import filter_by_date_range
from wildtally.operators.checkpoints import checkpoint
from wildtally.plans.ecology.surveys import collect_watch_list_detections
from wildtally.sources.tables import Lookups, read_table

GRID_POINTS = 17
ZOOM_STEPS = 6
BISECTION_STEPS = 32
# Cap the detection probability to keep log(1 - p) finite, unless every survey detected the species.
MAX_PROBABILITY = 1 - 1e-12

_RESULT_SCHEMA = (
    "species string, localities bigint, detected_localities bigint, "
    "occupancy double, detection double, log_likelihood double"
)


def fit_occupancy_detection_model(
    sightings: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """Return the maximum-likelihood ``occupancy`` and per-survey ``detection`` probability of each detected species."""
    surveys = checkpoint(
        collect_watch_list_detections(
            filter_by_date_range(sightings), watch_list
        ).select("locality", "found")
    )
    survey_counts = surveys.groupBy("locality").agg(F.count("*").alias("surveys"))
    site_histogram = pd.Series(
        dict(survey_counts.groupBy("surveys").count().collect()), dtype="int64"
    ).sort_index()
    return (
        surveys.selectExpr("locality", "explode(found) AS species")
        .groupBy("locality", "species")
        .count()
        .join(survey_counts, "locality")
        .groupBy("species", "surveys")
        .agg(F.count("*").alias("sites"), F.sum("count").alias("detections"))
        .groupBy("species")
        .applyInPandas(
            lambda detection_counts: _fit_occupancy(site_histogram, detection_counts),
            _RESULT_SCHEMA,
        )
    )


def _fit_occupancy(
    site_histogram: pd.Series, detection_counts: pd.DataFrame
) -> pd.DataFrame:
    """Run a coarse-to-fine grid search over detection probability, solving for occupancy by bisection at each point."""
    detected_sites = detection_counts["sites"].sum()
    hits = detection_counts["detections"].sum()
    misses = detection_counts["sites"] @ detection_counts["surveys"] - hits
    undetected = site_histogram.sub(
        detection_counts.set_index("surveys")["sites"], fill_value=0
    ).loc[lambda count: count > 0]
    undetected_surveys = undetected.index.to_numpy()
    undetected_sites = undetected.to_numpy()

    # Detection probability is lowest if every locality is occupied, and highest if only those with a detection are.
    lower_bound = hits / (hits + misses + undetected_surveys @ undetected_sites)
    upper_bound = hits / (hits + misses)
    upper_bound = max(min(upper_bound, MAX_PROBABILITY), lower_bound)
    for _ in range(ZOOM_STEPS):
        detection = np.geomspace(lower_bound, upper_bound, GRID_POINTS)
        p_any_detection = 1 - (1 - detection[:, None]) ** undetected_surveys
        occupancy = np.full(GRID_POINTS, detected_sites / site_histogram.sum())
        occupancy_upper = np.ones(GRID_POINTS)
        for _ in range(BISECTION_STEPS):
            midpoint = np.sqrt(occupancy * occupancy_upper)
            is_increasing = (
                detected_sites / midpoint
                >= p_any_detection
                / (1 - midpoint[:, None] * p_any_detection)
                @ undetected_sites
            )
            occupancy = np.where(is_increasing, midpoint, occupancy)
            occupancy_upper = np.where(is_increasing, occupancy_upper, midpoint)
        log_likelihood = (
            detected_sites * np.log(occupancy)
            + hits * np.log(detection)
            + (misses * np.log1p(-detection) if misses else 0)
            + np.log1p(-occupancy[:, None] * p_any_detection) @ undetected_sites
        )
        best_idx = log_likelihood.argmax()
        lower_bound = detection[max(best_idx - 1, 0)]
        upper_bound = detection[min(best_idx + 1, GRID_POINTS - 1)]
    estimates = occupancy[best_idx], detection[best_idx], log_likelihood[best_idx]
    return pd.DataFrame(
        [
            (
                detection_counts["species"].iloc[0],
                site_histogram.sum(),
                detected_sites,
                *estimates,
            )
        ]
    )


def run_occupancy_detection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate what share of localities each watch-list species occupies."""
    sightings = read_table(spark, data_dir, "occurrences")
    return fit_occupancy_detection_model(
        sightings, Lookups(spark, data_dir).listed("watch")
    )
