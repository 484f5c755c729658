"""Reproducible MLlib model fitting."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit, to_json
from pyspark.sql.types import StructType

from wildtally.operators.checkpoints import checkpoint, checkpoint_with_stats
from wildtally.operators.joins import join_lookup
from wildtally.operators.numbering import add_global_row_number

SEED = 7
ROWS_PER_PARTITION = 20_000
MIN_PARTITIONS = 4


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by the unique ``key`` alone, as MLlib's sampling depends on partitioning and row order."""
    num_partitions = max(row_count // ROWS_PER_PARTITION, MIN_PARTITIONS)
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))


def assign_kmeans_clusters(
    weights: DataFrame, key: str, item_col: str, k: int, max_steps: int = 40
) -> DataFrame:
    """Assign a k-means ``cluster`` to each ``key``, given rows of ``key``, ``item_col`` and ``weight``.

    Each distinct item is one feature dimension. The vectors are sparse; only the centroids are dense.
    """
    dimensions = add_global_row_number(
        weights.select(item_col).distinct(), [item_col], "dimension"
    )
    vectors = checkpoint_with_stats(
        join_lookup(weights, dimensions, [item_col])
        .groupBy(key)
        .agg(expr("sort_array(collect_list(struct(dimension, weight))) AS bag"))
    )
    if not vectors.count:
        return vectors.rows.select(key, lit(0).alias("cluster"))
    features = _sparse_vector(dimensions.count, "bag.dimension", "bag.weight")
    dataset = repartition_deterministically(
        vectors.rows.select(key, features.alias("features")), key, vectors.count
    )
    model = KMeans(
        k=k, seed=SEED, maxIter=max_steps, tol=5e-3, predictionCol="cluster"
    ).fit(dataset)
    return model.transform(dataset).select(key, "cluster")


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build an MLlib sparse vector from sorted ``indices`` and their ``values`` without a Python worker."""
    vector_struct = expr(
        f"struct(struct(0 AS type, {size} AS size, {indices} AS indices, {values} AS values) AS v)"
    )
    return from_json(to_json(vector_struct), StructType().add("v", VectorUDT()))["v"]
