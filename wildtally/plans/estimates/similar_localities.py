"""Approximate nearest-neighbour search over localities, by Jaccard similarity of their species sets.

Each pass sorts localities by a MinHash signature, which tends to place similar sets close together. The sorted rows
are split into contiguous runs, and all pairs within a run are compared exactly. Unlike hash buckets, runs do not
skew when many sets are alike. Each species is stored once as an 8-byte hash, so the taxonomy bounds a set's size.

If a run contains every locality that shares a given locality's first d hashes, it contains a neighbour of similarity
s with probability at least s**d. This bounds each locality's probability of missing a much better match. Passes
with new signatures are added, with no iteration limit, until the mean miss probability is low enough.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, collect_list, expr, xxhash64

from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
    measure_afresh,
)
from wildtally.operators.joins import join_lookup
from wildtally.operators.numbering import add_global_row_number
from wildtally.operators.shaping import estimate_task_count
from wildtally.sources.tables import read_table

# Where a neighbour of at least MIN_SIMILARITY exists, all but MISS_RATE of localities get a match
# within APPROXIMATION_RATIO of their best possible similarity.
MIN_SIMILARITY = 0.2
APPROXIMATION_RATIO = 0.75
MISS_RATE = 0.05

RUN_LENGTH = 512
INITIAL_SORT_COUNT = 12
SIGNATURE_LENGTH = 6
_HASH_BITS = 63 // SIGNATURE_LENGTH
_DEPTHS = range(1, SIGNATURE_LENGTH + 1)
_SPECIES_BATCH_SIZE = 8_192
_PARTNER_SCHEMA = "locality string, species_count bigint, partner string, jaccard double, depth bigint"


def approx_similar_localities(
    sightings: DataFrame, min_species: int = 10, run_length: int = RUN_LENGTH
) -> DataFrame:
    """Return the best match found (``partner``) for each locality, with the pair's exact Jaccard index.

    Only localities with at least ``min_species`` species are considered.
    """
    species_sets = checkpoint_with_stats(
        sightings.filter("locality IS NOT NULL AND species IS NOT NULL")
        .selectExpr("locality", "xxhash64(species) AS species")
        .distinct()
        .groupBy("locality")
        .agg(collect_list("species").alias("species"))
        .filter(f"size(species) >= {min_species}")
    )
    num_runs = max(math.ceil(species_sets.count / run_length), 1)
    best_match_aggs = [
        expr("min_by(partner, struct(-jaccard, partner)) AS partner"),
        F.max("jaccard").alias("jaccard"),
    ]
    sort_ids = range(INITIAL_SORT_COUNT if num_runs > 1 else 1)
    best_matches = None
    while True:
        depth_indicators = (f"int(depth = {depth}) AS at_{depth}" for depth in _DEPTHS)
        candidates = _find_best_matches(species_sets, sort_ids, num_runs).selectExpr(
            "* EXCEPT (depth)", *depth_indicators
        )
        grouped = (
            candidates
            if best_matches is None
            else candidates.unionByName(best_matches.rows)
        ).groupBy("locality", "species_count")
        aggregated = grouped.agg(
            *best_match_aggs,
            *(F.sum(f"at_{depth}").alias(f"at_{depth}") for depth in _DEPTHS),
        )
        best_matches = measure_afresh(
            aggregated,
            missed=F.round(avg(_miss_probability(sort_ids.stop, num_runs)), 12),
        )
        if (estimated_miss_rate := best_matches.figures["missed"] or 0) <= MISS_RATE:
            return best_matches.rows.filter("jaccard > 0").select(
                "locality", "species_count", "partner", "jaccard"
            )
        growth_factor = min(
            1.15 * math.log(MISS_RATE) / math.log(estimated_miss_rate), 8
        )
        sort_ids = range(sort_ids.stop, math.ceil(sort_ids.stop * growth_factor))


def _miss_probability(num_sorts: int, num_runs: int) -> Column:
    """Return the probability of missing a neighbour at the similarity threshold of the approximation guarantee.

    At any depth, that neighbour is at least as likely to share the run as a random locality.
    """
    similarity = (
        f"least(greatest(jaccard / {APPROXIMATION_RATIO}D, {MIN_SIMILARITY}D), 1)"
    )
    miss_by_depth = [
        f"pow(1 - greatest(pow({similarity}, {depth}), {1 / num_runs}D), at_{depth})"
        for depth in _DEPTHS
    ]
    num_overflow_sorts = " - ".join(
        [str(num_sorts), *(f"at_{depth}" for depth in _DEPTHS)]
    )
    return expr(
        " * ".join([*miss_by_depth, f"pow({1 - 1 / num_runs}D, {num_overflow_sorts})"])
    )


def _find_best_matches(
    species_sets: MeasuredFrame, sort_ids: range, num_runs: int
) -> DataFrame:
    """Return each locality's best match in each sort pass. Species sets are joined in only after sorting."""
    minhash_udf = arrow_udf(
        lambda species: _compute_minhash_signatures(species, sort_ids), "array<bigint>"
    )
    signatures = checkpoint(
        species_sets.rows.select("locality", minhash_udf("species").alias("signatures"))
    )
    exploded = signatures.selectExpr(
        "locality", "posexplode(signatures) AS (sort_no, signature)"
    )
    sort_keys = [
        "sort_no",
        "signature",
        xxhash64(col("sort_no") + sort_ids.start, "locality"),
        "locality",
    ]
    run_assignments = (
        add_global_row_number(exploded, sort_keys, "place")
        .rows.selectExpr(
            "locality",
            "signature",
            f"floor(place / {max(species_sets.count, 1)}D * {num_runs}) AS run",
        )
        .repartition(
            estimate_task_count(
                signatures.sparkSession, species_sets.count * len(sort_ids)
            ),
            "run",
        )
        .sortWithinPartitions("run")
    )
    return (
        join_lookup(run_assignments, species_sets, ["locality"])
        .groupBy("run")
        .applyInArrow(_find_best_matches_in_run, _PARTNER_SCHEMA)
    )


def _compute_minhash_signatures(species_sets: pa.Array, sort_ids: range) -> pa.Array:
    """Return one signature per species set and sort pass, packing a few bits of each MinHash value into an integer."""
    species = species_sets.flatten().to_numpy().astype(np.uint64)
    sizes = species_sets.value_lengths().to_numpy()
    signatures = np.zeros((len(species_sets), len(sort_ids)), dtype=np.uint64)
    for signature, sort_id in zip(signatures.T, sort_ids, strict=True):
        for multiplier in (
            np.random.default_rng(sort_id).integers(
                2**64, size=SIGNATURE_LENGTH, dtype=np.uint64
            )
            | 1
        ):
            min_hashes = np.minimum.reduceat(
                species * multiplier, sizes.cumsum() - sizes
            )
            signature[:] = (
                signature << _HASH_BITS | min_hashes >> 16 & (1 << _HASH_BITS) - 1
            )
    offsets = np.arange(len(species_sets) + 1, dtype=np.int32) * len(sort_ids)
    return pa.ListArray.from_arrays(offsets, signatures.astype(np.int64).ravel())


def _find_best_matches_in_run(run: pa.Table) -> pa.Table:
    """Return each locality's best match within one run.

    ``depth`` is the length of the shortest signature prefix, in hashes, that differs from both ends of the run.
    """
    run = run.sort_by("locality")
    species_sets = run["species"].combine_chunks()
    signature = run["signature"].to_numpy()
    sizes = species_sets.value_lengths().to_numpy().astype(np.int64)
    similarity = _jaccard_matrix(species_sets.flatten(), sizes)
    np.fill_diagonal(similarity, 0)
    min_boundary_xor = np.minimum(
        signature ^ signature.min(), signature ^ signature.max()
    )
    depth = 1 + sum(
        min_boundary_xor >> _HASH_BITS * num_dropped == 0
        for num_dropped in range(SIGNATURE_LENGTH)
    )
    best_match = run["locality"].take(similarity.argmax(axis=1))
    jaccard = similarity.max(axis=1)
    columns = [run["locality"], sizes, best_match, jaccard, depth]
    return pa.table(
        columns, ["locality", "species_count", "partner", "jaccard", "depth"]
    )


def _jaccard_matrix(species: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise Jaccard similarities for sets of the given ``sizes``, flattened into ``species``.

    Only species in at least two sets need a column in the incidence matrix.
    """
    species_ids = species.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(species_ids) > 1
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared[species_ids]]
    column_indices = (is_shared.cumsum() - 1)[species_ids[is_shared[species_ids]]]
    num_columns = is_shared.sum()
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    for batch_start in range(0, num_columns, _SPECIES_BATCH_SIZE):
        in_batch = (column_indices >= batch_start) & (
            column_indices < batch_start + _SPECIES_BATCH_SIZE
        )
        incidence = np.zeros(
            (len(sizes), min(_SPECIES_BATCH_SIZE, num_columns - batch_start)),
            dtype=np.float32,
        )
        incidence[row_indices[in_batch], column_indices[in_batch] - batch_start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def run_approx_similar_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each locality's approximate nearest neighbour by species similarity."""
    return approx_similar_localities(read_table(spark, data_dir, "occurrences"))
