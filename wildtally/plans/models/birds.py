"""Models that impute missing extinction risk and body mass in the bird trait table."""

from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, exp, lit, when, zip_with

from wildtally.files import output_folder
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.session import run_concurrently
from wildtally.sinks.tables import store
from wildtally.sources.tables import read_table

NUM_FOLDS = 4
# Red List categories for the positive and negative classes. All other categories are unlabelled.
THREATENED_CATEGORIES = ("VU", "EN", "CR")
NON_THREATENED_CATEGORIES = ("LC", "NT")
# Prior weight, as a pseudo-count, for shrinking a taxon's mean log mass towards that of its parent taxon.
PRIOR_BIRDS = 1
# Global prior, which matters only when there are very few measured masses.
TYPICAL_MASS_G = 40

_MEASURED_MASS = "if(average_mass_g > 0 AND average_mass_g < double('infinity'), average_mass_g, NULL)"
_NUMERIC_FEATURES = {
    "log_mass": f"ln({_MEASURED_MASS} / {TYPICAL_MASS_G})",
    "specialisation": "if(abs(esi) < double('infinity'), esi - 1.5D, NULL)",
    "realm_count": "double(length(realms) - 1)",
}
_CATEGORICAL_FEATURES = ["primary_habitat", "primary_diet", "migratory"]


def _build_threat_pipeline() -> Pipeline:
    """Build a logistic regression pipeline over raw trait rows.

    Null numeric features are filled with 0 and flagged by a missing-value indicator.
    """
    numeric_exprs = {
        name: f"coalesce({expr}, 0)" for name, expr in _NUMERIC_FEATURES.items()
    }
    numeric_exprs |= {
        f"no_{name}": f"double({expr} IS NULL)"
        for name, expr in _NUMERIC_FEATURES.items()
    }
    feature_sql = ", ".join(f"{expr} AS {name}" for name, expr in numeric_exprs.items())
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
            FeatureHasher(
                inputCols=_CATEGORICAL_FEATURES,
                categoricalCols=_CATEGORICAL_FEATURES,
                outputCol="kinds",
                numFeatures=64,
            ),
            VectorAssembler(inputCols=[*numeric_exprs, "kinds"], outputCol="features"),
            LogisticRegression(regParam=0.002, maxIter=15, tol=1e-4),
        ]
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a column expression.

    ``model.transform`` would send the training summary to the tasks, including its session, which Spark
    4.1 cannot serialise once metrics have been observed.
    """
    terms = zip_with(
        vector_to_array(col("features")),
        lit(model.coefficients.toArray()),
        lambda x, w: x * w,
    )
    return F.round(
        1
        / (
            1
            + exp(-aggregate(terms, lit(model.intercept), lambda acc, term: acc + term))
        ),
        8,
    )


def bird_threat_model(traits: DataFrame, model_dir: str) -> DataFrame:
    """Return each bird's out-of-sample probability of being threatened.

    Labelled birds get out-of-fold predictions. A model trained on all labelled birds scores the rest, and is
    saved as an MLlib pipeline. With no training data, the probability defaults to 0.5.
    """
    status = col("iucn_status")
    is_threatened = when(status.isin(*THREATENED_CATEGORIES), True).when(
        status.isin(*NON_THREATENED_CATEGORIES), False
    )
    # Assign folds by name so that duplicate rows cannot leak labels across folds.
    fold_expr = f"if(threatened IS NULL, {NUM_FOLDS}, pmod(xxhash64(coalesce(latin_name, string(bird_species_id))), {NUM_FOLDS}))"
    birds = checkpoint_with_stats(
        traits.withColumn("threatened", is_threatened).selectExpr(
            "*", "double(threatened) AS label", f"{fold_expr} AS fold"
        ),
        labelled_folds=F.expr(f"collect_set(nullif(fold, {NUM_FOLDS}))"),
    )

    def score_fold(holdout_fold: int) -> DataFrame:
        holdout_rows = birds.rows.filter(f"fold = {holdout_fold}")
        risk_score = lit(0.5)
        if set(birds.figures["labelled_folds"]) - {holdout_fold}:
            model = _build_threat_pipeline().fit(
                birds.rows.filter(f"fold != {holdout_fold} AND label IS NOT NULL")
            )
            if holdout_fold == NUM_FOLDS:
                model.write().overwrite().save(model_dir)
            holdout_rows = PipelineModel(model.stages[:-1]).transform(holdout_rows)
            risk_score = _probability_expr(model.stages[-1])
        return holdout_rows.select(
            "bird_species_id",
            "latin_name",
            "threatened",
            risk_score.alias("risk_score"),
        )

    fold_jobs = [
        partial(score_fold, holdout_fold) for holdout_fold in range(NUM_FOLDS + 1)
    ]
    return reduce(DataFrame.union, run_concurrently(traits.sparkSession, fold_jobs))


def impute_bird_mass(traits: DataFrame) -> DataFrame:
    """Add ``measured_mass_g``, ``predicted_mass_g``, ``filled_mass_g`` and ``mass_is_imputed``.

    Related birds have similar masses, so the prediction uses hierarchical shrinkage: the global mean log mass
    is updated with the order, family and genus means, each weighted by its sample size. All means are
    leave-one-out, so the error on measured birds is a fair estimate of the error on imputed ones.
    """
    # Use a decimal so that a bird's own log mass can be subtracted from a sum without floating-point error.
    log_mass = f"cast(ln({_MEASURED_MASS}) AS decimal(18, 14)) AS log_mass"
    birds = checkpoint_with_stats(
        traits.selectExpr("*", f"{_MEASURED_MASS} AS measured_mass_g", log_mass),
        total=F.expr("coalesce(sum(log_mass), 0)"),
        weighed=count("log_mass"),
    )

    def smoothed_mean_sql(prior: str, log_mass_sum: str, measured_count: str) -> str:
        leave_one_out_sum = f"double({log_mass_sum} - coalesce(log_mass, 0))"
        return f"({leave_one_out_sum} + {PRIOR_BIRDS} * {prior}) / ({measured_count} - int(log_mass IS NOT NULL) + {PRIOR_BIRDS})"

    global_mean = smoothed_mean_sql(
        f"ln({TYPICAL_MASS_G})",
        f"{birds.figures['total']:f}BD",
        birds.figures["weighed"],
    )
    birds_with_genus = birds.rows.selectExpr(
        "*", r"nullif(regexp_extract(latin_name, r'\p{L}+', 0), '') AS genus"
    )
    estimates = birds_with_genus.withColumn("estimate", F.expr(global_mean))
    for taxon in ("taxon_order", "taxon_family", "genus"):
        taxon_stats = birds_with_genus.groupBy(taxon).agg(
            F.expr("sum(log_mass) AS total"), count("log_mass").alias("weighed")
        )
        updated_estimate = F.expr(
            f"coalesce({smoothed_mean_sql('estimate', 'total', 'weighed')}, estimate)"
        )
        estimates = (
            estimates.join(taxon_stats, taxon, "left")
            .withColumn("estimate", updated_estimate)
            .drop("total", "weighed")
        )
    return estimates.selectExpr(
        *traits.columns,
        "measured_mass_g",
        "exp(estimate) AS predicted_mass_g",
        "coalesce(measured_mass_g, exp(estimate)) AS filled_mass_g",
        "measured_mass_g IS NULL AS mass_is_imputed",
    )


def run_bird_threat_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an extinction risk model on bird traits, and score the birds whose status is unknown."""
    model_dir = f"{output_folder(spark, output_dir)}/bird_threat_model"
    return bird_threat_model(read_table(spark, data_dir, "bird_traits"), model_dir)


def run_bird_mass_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trait table with missing body masses imputed and flagged."""
    imputed_traits = impute_bird_mass(read_table(spark, data_dir, "bird_traits"))
    stored_traits = store(
        imputed_traits, f"{output_folder(spark, output_dir)}/bird_traits_filled"
    )
    return stored_traits.select(
        "bird_species_id", "measured_mass_g", "predicted_mass_g", "filled_mass_g"
    )
