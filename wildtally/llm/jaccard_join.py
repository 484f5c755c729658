"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Exact duplicates are collapsed into one text with a MinHash signature.
2. Texts that match on a signature band share an LSH bucket. Oversized buckets are split into blocks, and each
   pair of blocks forms a tile.
3. Each tile compares signatures incrementally and prunes a pair as soon as its posterior probability of
   reaching the threshold falls below the tolerance (BayesLSH-Lite, Satuluri and Parthasarathy 2012).
4. Texts are fetched only for the remaining candidates, and their shingles are compared exactly.

Candidate pairs are never shuffled: each tile emits a link count per text and a spanning forest of its links. A
pair is assigned to its first matching band, so it is counted once. Counting links in a large cluster of distinct
near-duplicates takes quadratic time, but the work is split into bounded tiles that can run on any task.

Deduplication needs only cluster membership, so it stays linear on such clusters. It first compares texts within
each block, which connects most of the cluster, then compares only the remaining texts against all the others.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    least,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from wildtally.llm.arrays import (
    lengths_to_offsets,
    balanced_ranges,
    list_lengths,
    ranges,
    factorize_rows,
    hash_rows,
    split_words,
    slice_text_batches,
)
from wildtally.llm.tables import KeyedTable, prepare_join_side, with_unique_key, save
from wildtally.llm.text import to_valid_utf8
from wildtally.operators.components import connected_components
from wildtally.operators.joins import join_lookup
from wildtally.session import temporary_settings

_TILE_KEYS = ["bucket", "band", "low", "high"]
_SLICE_BYTES = 1 << 20
_SHINGLES_IN_CACHE = 1 << 15
_PAIRS_PER_BATCH = 1 << 16
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and candidate search parameters.

    ``tolerance`` bounds the probability that a pair at the threshold shares no band, and is also the posterior
    probability below which a candidate is pruned. A tile holds two blocks, each limited to about ``block_texts``
    texts and ``block_words`` words; these limits affect memory use, not results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    band_width: int = 5
    bands_per_step: int = 5
    block_texts: int = 512
    block_words: int = 400_000

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("Expected a threshold and a tolerance between 0 and 1")

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-self.threshold**self.band_width)
        )

    @cached_property
    def steps(self) -> list[tuple[int, int, int]]:
        """The start band, exclusive end band and minimum cumulative match count for each pruning step."""
        ends = [
            *range(self.bands_per_step, self.bands, self.bands_per_step),
            self.bands,
        ]
        return [
            (start, end, self.least_matches(end * self.band_width))
            for start, end in zip([0, *ends], ends)
        ]

    def least_matches(self, n_hashes: int) -> int:
        """Return the minimum matches among ``n_hashes`` values for a pair's posterior to reach ``tolerance``.

        Under a uniform prior, m matches give the posterior Beta(m + 1, n_hashes - m + 1). Its mass above the
        threshold is the probability of at most m successes in ``n_hashes + 1`` trials with p = threshold.
        """
        trials = n_hashes + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        terms = (
            math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
            for m in range(n_hashes)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(terms))


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``best_similarity`` and ``kept`` for each row of ``docs``.

    Two rows are linked if the shingle sets of their full, lowercased texts have a Jaccard similarity at or above
    the threshold. A text shorter than a shingle counts as one shingle, so null, empty and blank texts are
    duplicates of each other. ``n_links`` counts the linked rows, and ``best_similarity`` is null if there are none.

    Each connected component is a cluster whose ``class_id`` is its smallest ``doc_id``, and only that row is
    ``kept``. Null ids sort last, and repeated rows are treated as ordinary duplicates. Other columns are ignored,
    and empty input produces empty output.
    """
    return _assign_clusters(with_unique_key(docs), settings, count_links=True).drop(
        "row"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the row that ``jaccard_join`` keeps for each cluster, with all input columns unchanged."""
    table = with_unique_key(docs)
    return table.without(
        _assign_clusters(table, settings, count_links=False).where("NOT kept")
    )


def _assign_clusters(
    table: KeyedTable, settings: JoinSettings, count_links: bool
) -> DataFrame:
    docs = table.select("doc_id", to_valid_utf8("text").alias("text"))
    docs = docs.withColumns(
        {name: col(name).cast("long") for name in ("row", "doc_id")}
    )
    sketch_schema = (
        "row long, doc_id long, digest binary, n_words long, signature binary"
    )
    sketches = _map_in_arrow_and_save(docs, partial(_sketch, settings), sketch_schema)
    texts = sketches.groupBy("digest").agg(
        expr("min(row) AS node"),
        expr("min(doc_id) AS first_id"),
        expr("count(*) AS copies"),
        *(F.first(name).alias(name) for name in ("n_words", "signature")),
    )
    texts = save(texts).rows

    assignments, has_split_buckets = _assign_buckets(texts, settings)
    compare = partial(_compare_tiles, docs, texts, settings)
    if count_links or not has_split_buckets:
        results = compare(
            assignments.selectExpr("*", "0L AS meets_from", "blocks - 1 AS meets_to")
        )
    else:
        assignments = save(assignments).rows
        results = compare(
            assignments.selectExpr("*", "own AS meets_from", "own AS meets_to")
        )
        if (
            remaining := save(
                _remaining_assignments(
                    assignments.where("blocks > 1"), _find_components(results), settings
                )
            )
        ).count:
            results = results.union(compare(remaining.rows))

    clustered = join_lookup(
        sketches.select("row", "doc_id", "digest"),
        _summarise_links(texts, results),
        ["digest"],
        "left",
    )
    return clustered.selectExpr(
        "row",
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "best_similarity",
        "coalesce(row = keep_row, true) AS kept",
    )


def _map_in_arrow_and_save(
    rows: DataFrame, step: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``step`` with ``mapInArrow`` and save the result. Batches are kept small as they use off-heap memory."""
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * _SLICE_BYTES},
    ):
        return save(rows.mapInArrow(step, schema)).rows


def _assign_buckets(texts: DataFrame, settings: JoinSettings) -> tuple[DataFrame, bool]:
    """Assign each text to a block (``own``) in every LSH bucket it shares with another text.

    Return the assignments and whether any bucket was split into multiple ``blocks``.
    """
    band_bytes = 2 * settings.band_width
    hash_expr = (
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    )
    buckets_expr = f"transform(sequence(0, {settings.bands - 1}), band -> {hash_expr})"
    banded = texts.selectExpr(
        "node", "n_words", f"posexplode({buckets_expr}) AS (band, bucket)"
    )
    sizes = (
        banded.groupBy("bucket")
        .agg(expr("count(*) AS size"), expr("sum(n_words) AS words"))
        .where("size > 1")
    )
    buckets = save(
        sizes.select("bucket", _block_count(settings).alias("blocks")),
        crowded=expr("count_if(blocks > 1) > 0"),
    )
    assignments = join_lookup(banded, buckets, ["bucket"]).selectExpr(
        "*", "pmod(xxhash64(node, band), blocks) AS own"
    )
    return assignments, buckets.figures["crowded"]


def _block_count(settings: JoinSettings) -> Column:
    """Return the number of blocks needed for ``size`` texts totalling ``words`` words."""
    return expr(
        f"least(ceil(greatest(size / {settings.block_texts}, words / {settings.block_words})), size)"
    )


def _remaining_assignments(
    seats: DataFrame, components: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return block assignments covering all pairs in a bucket except those within its largest component.

    Texts outside that component are assigned to the first blocks.
    """
    labelled = seats.join(prepare_join_side(components), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    remaining = (
        labelled.groupBy("bucket", "component")
        .agg(expr("count(*) AS size"), expr("sum(n_words) AS words"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(size, words, component)) AS top"),
            *(F.sum(name).alias(name) for name in ("size", "words")),
        )
        .selectExpr(
            "bucket",
            "top.component AS largest",
            "size - top.size AS size",
            "words - top.words AS words",
        )
    )
    remaining = remaining.where("size > 0").select(
        "bucket", "largest", _block_count(settings).alias("open")
    )
    return join_lookup(labelled, remaining, ["bucket"]).selectExpr(
        "node",
        "bucket",
        "band",
        "if(component = largest, open + own, pmod(xxhash64(node), open)) AS own",
        "0L AS meets_from",
        "if(component = largest, open, open + blocks) - 1 AS meets_to",
    )


def _compare_tiles(
    docs: DataFrame, texts: DataFrame, settings: JoinSettings, seats: DataFrame
) -> DataFrame:
    """Compare each assignment's ``own`` block with blocks ``meets_from`` to ``meets_to``; return the tile results."""
    assignment_expr = "struct(bucket, band, own, meets_from, meets_to)"
    members = (
        texts.join(
            seats.groupBy("node").agg(
                expr(f"collect_list({assignment_expr}) AS seats")
            ),
            "node",
        )
        .selectExpr("node", "copies", "signature", "inline(seats)")
        .withColumn("other", expr("explode(sequence(meets_from, meets_to))"))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .select("own", "node", *_TILE_KEYS, "copies", "signature")
    )
    candidates = _map_in_arrow_and_save(
        _tiles(members), partial(_prune_candidates, settings), members.schema
    )
    candidate_texts = docs.selectExpr("row AS node", "text").join(
        prepare_join_side(candidates.select("node").distinct()), "node"
    )
    result_schema = "node long, anchor long, links long, best double"
    return _map_in_arrow_and_save(
        _tiles(candidates.join(candidate_texts, "node")),
        partial(_verify_batches, settings),
        result_schema,
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Return one row per tile, with its members sorted by block."""
    member = struct("own", *(name for name in members.columns if name != "own"))
    return members.groupBy(*_TILE_KEYS).agg(
        sort_array(collect_list(member)).alias("members")
    )


def _find_components(tile_results: DataFrame) -> DataFrame:
    return connected_components(
        tile_results.where("node != anchor")
        .selectExpr("node AS a", "anchor AS b")
        .distinct()
    )


def _summarise_links(texts: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Return the cluster and per-row link statistics for each ``digest`` with exact duplicates or links."""
    totals = tile_results.groupBy("node").agg(
        expr("sum(links) AS links"), expr("max(best) AS best")
    )
    labelled = texts.join(
        prepare_join_side(totals.join(_find_components(tile_results), "node")),
        "node",
        "left",
    )
    linked = labelled.where("copies > 1 OR links > 0").selectExpr(
        "digest",
        "node",
        "first_id",
        "coalesce(component, node) AS component",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "if(copies > 1, 1D, best) AS best_similarity",
    )
    clusters = linked.groupBy("component").agg(
        expr("min(first_id) AS class_id"), expr("min(node) AS keep_row")
    )
    return join_lookup(linked, clusters, ["component"]).drop(
        "component", "node", "first_id"
    )


def _build_shingles(
    word_lists: pa.ListArray, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, shingles as columns of 1-based word ids (0 is padding), and shingle counts per text."""
    encoded = word_lists.values.dictionary_encode()
    lengths = list_lengths(word_lists)
    counts = np.maximum(lengths - width + 1, 1)
    offsets = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(offsets[-1], np.int64)
    padded[ranges(offsets[:-1], lengths)] = encoded.indices.to_numpy() + 1
    starts = ranges(offsets[:-1], counts)
    return (
        encoded.dictionary,
        [padded[shift:][starts] for shift in range(width)],
        counts,
    )


def _sketch(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's digest and signature. MinHash values use 16 bits; collisions can only add candidates."""
    multipliers = hash_rows([np.arange(settings.bands * settings.band_width)]).astype(
        np.uint32
    ) | np.uint32(1)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        word_lists = split_words(pc.utf8_lower(batch["text"]).cast(pa.string()))
        vocab, columns, counts = _build_shingles(word_lists, settings.shingle_words)
        vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.array(
            [0, *map(xxhash.xxh3_64_intdigest, vocab_bytes)], np.uint64
        )
        hashes = hash_rows(word_hashes[column] for column in columns).astype(np.uint32)
        offsets = lengths_to_offsets(counts)
        min_hashes = np.empty((len(counts), len(multipliers)), np.uint32)
        for start, end in balanced_ranges(counts, _SHINGLES_IN_CACHE):
            chunk_hashes = hashes[offsets[start] : offsets[end]]
            chunk_offsets = offsets[start:end] - offsets[start]
            for i, multiplier in enumerate(multipliers):
                min_hashes[start:end, i] = np.minimum.reduceat(
                    chunk_hashes * multiplier, chunk_offsets
                )
        normalised_texts = pc.binary_join(word_lists, " ").cast(pa.binary()).to_pylist()
        sketch_columns = {
            "digest": [hashlib.sha256(text).digest() for text in normalised_texts],
            "n_words": list_lengths(word_lists),
            "signature": [
                values.tobytes() for values in hash_rows([min_hashes]).astype("<u2")
            ],
        }
        yield pa.record_batch(
            {"row": batch["row"], "doc_id": batch["doc_id"], **sketch_columns}
        )


def _candidate_pairs(
    settings: JoinSettings, tiles: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield member indices of the pairs that first match on their tile's band and may still reach the threshold."""
    members = tiles.flatten()
    sizes = list_lengths(tiles)
    block, band, low, high = (
        members.field(name).to_numpy() for name in ("own", "band", "low", "high")
    )
    signatures = np.frombuffer(b"".join(members.field("signature").to_pylist()), "<u2")
    signatures = signatures.reshape(len(members), settings.bands, settings.band_width)

    # Within a block, pair each member with all later ones. Across blocks, pair the lower block with the higher.
    offsets = lengths_to_offsets(sizes)
    ends = np.repeat(offsets[1:], sizes)
    high_sizes = np.repeat(
        np.add.reduceat((block == high).astype(np.int64), offsets[:-1]), sizes
    )
    pair_counts = np.where(
        low == high,
        ends - np.arange(len(members)) - 1,
        np.where(block == low, high_sizes, 0),
    )
    for first, last in balanced_ranges(pair_counts, _PAIRS_PER_BATCH):
        a = np.repeat(np.arange(first, last), pair_counts[first:last])
        b = ranges(ends[first:last] - pair_counts[first:last], pair_counts[first:last])
        matches = np.zeros(len(a), np.int32)
        for start, end, min_matches in settings.steps:
            equal = (signatures[a, start:end] == signatures[b, start:end]).view(
                np.uint8
            )
            band_matches = sum(equal[:, :, i] for i in range(settings.band_width))
            matches += band_matches.sum(axis=1, dtype=np.int32)
            step_bands = np.arange(start, end)
            tile_band = band[a, None]
            is_first_match = (
                ((band_matches == settings.band_width) == (step_bands == tile_band))
                | (step_bands > tile_band)
            ).all(axis=1)
            is_candidate = is_first_match & (matches >= min_matches)
            a = a[is_candidate]
            b = b[is_candidate]
            matches = matches[is_candidate]
        yield a, b


def _prune_candidates(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the tile members that remain in at least one candidate pair after pruning."""
    for batch in batches:
        members = batch["members"].flatten()
        is_candidate = np.zeros(len(members), bool)
        for a, b in _candidate_pairs(settings, batch["members"]):
            is_candidate[a] = is_candidate[b] = True
        yield pa.RecordBatch.from_struct_array(members.filter(is_candidate))


def _intersection_sizes(texts: pa.Array, width: int) -> np.ndarray:
    """Return the matrix of pairwise shingle set intersection sizes, with each text's set size on the diagonal."""
    _, columns, counts = _build_shingles(split_words(pc.utf8_lower(texts)), width)
    shingle_text_keys = pd.unique(
        factorize_rows(columns) * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    shingle_ids, text_ids = np.divmod(shingle_text_keys, len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    row_idx = text_ids[is_shared[shingle_ids]]
    overlaps = np.zeros((len(texts), len(texts)))
    stride = _MATRIX_CELLS // len(texts)
    n_shared = is_shared.sum()
    for start in range(0, n_shared, stride):
        in_chunk = (col_idx >= start) & (col_idx < start + stride)
        incidence = np.zeros((len(texts), min(stride, n_shared - start)), np.float32)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, np.bincount(text_ids))
    return overlaps


def _verify_tile(settings: JoinSettings, tile: pa.ListArray) -> dict[str, np.ndarray]:
    """Return the linked row count, best similarity and spanning tree root for each linked text in a tile."""
    members = tile.flatten()
    node, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
    a, b = map(np.concatenate, zip(*_candidate_pairs(settings, tile)))
    overlaps = _intersection_sizes(members.field("text"), settings.shingle_words)
    similarity = np.zeros_like(overlaps)
    similarity[a, b] = similarity[b, a] = overlaps[a, b] / (
        overlaps[a, a] + overlaps[b, b] - overlaps[a, b]
    )
    adjacency = similarity >= settings.threshold

    root = np.arange(len(node))
    while (
        (min_root := np.where(adjacency, root, root[:, None]).min(axis=1)) < root
    ).any():
        root = min_root[min_root]
    result = {
        "node": node,
        "anchor": node[root],
        "links": adjacency @ copies,
        "best": similarity.max(axis=1),
    }
    return {name: values[adjacency.any(axis=1)] for name, values in result.items()}


def _verify_batches(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _verify_tile(settings, batch["members"].slice(i, 1))
            for i in range(len(batch))
        ]
        yield pa.record_batch(
            {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
        )
