"""Check that distribution models don't shuffle the locality-species cross join or scan rows of converged models."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.costs import shuffled
from tests.support import to_tuples, make_sightings_df
from wildtally.functions.dates import with_event_time
from wildtally.operators import logistic
from wildtally.operators.checkpoints import checkpoint
from wildtally.plans.models import distribution
from wildtally.plans.models.sites import summarise_sites
from wildtally.session import temporary_settings


def test_locality_species_pairs_are_not_shuffled(spark):
    base_row = {"latitude": 1.0, "longitude": 2.0, "habitat": "heath"}
    rows = [
        {**base_row, "locality": f"L{i}", "species": f"S{i % 100}"} for i in range(400)
    ]
    sites = summarise_sites(with_event_time(make_sightings_df(spark, rows)))
    lifts = checkpoint(distribution._compute_word_lifts(sites))
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), shuffled(spark) as metrics:
        examples = distribution._build_examples(
            sites, lifts, {"x": (0, 1.0), "y": (0, 1.0)}
        ).toArrow()
    pairs = to_tuples(examples.select(["locality", "species", "recorded"]))
    assert sorted(pairs) == sorted(
        (f"L{i}", f"S{j}", i % 100 == j) for i in range(400) for j in range(100)
    )
    assert 0 < metrics["rows"] < len(pairs) / 5


def test_slow_regression_reaches_optimum_after_others_converge(spark, monkeypatch):
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(
        {"model": np.minimum(np.arange(2_000) // 20, 9), "a": rng.normal(size=2_000)}
    )
    examples["hit"] = 3 * examples.a > rng.logistic(size=2_000)
    monkeypatch.setattr(logistic, "START_ROWS", 20)
    fitted = dict(
        logistic.fit_logistic_regressions(
            spark.createDataFrame(examples), ["model"], ["a"], "hit"
        ).collect()
    )
    for model, group in examples.groupby("model"):
        design = np.c_[np.ones(len(group)), group.a]
        weights = np.array(fitted[model])
        residuals = group.hit - 1 / (1 + np.exp(-design @ weights))
        assert design.T @ residuals == pytest.approx(
            weights * [logistic.L2_PENALTY / 50, logistic.L2_PENALTY], abs=1e-3
        )


def test_imbalanced_regression_converges_in_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(2)
    features = list("abcde")
    examples = pd.DataFrame(
        rng.normal(size=(300_000, len(features))), columns=features
    ).assign(model=0)
    examples["hit"] = examples.a / 2 - 8 > rng.logistic(size=len(examples))
    passes, original = [], logistic.measure_afresh
    monkeypatch.setattr(
        logistic,
        "measure_afresh",
        lambda df, **metrics: passes.append(1) or original(df, **metrics),
    )
    examples_df = checkpoint(
        spark.createDataFrame(pa.Table.from_pandas(examples)).coalesce(1)
    )
    weights = np.array(
        logistic.fit_logistic_regressions(
            examples_df, ["model"], features, "hit"
        ).first()["weights"]
    )
    design = np.c_[np.ones(len(examples)), examples[features]]
    residuals = examples.hit - 1 / (1 + np.exp(-design @ weights))
    assert design.T @ residuals == pytest.approx(
        weights * logistic._build_l2_penalties(len(weights)), abs=1e-3
    )
    assert len(passes) <= 4
