"""An n-gram language model with Good-Turing discounts and Katz backoff, over every n-gram of a corpus.

    P(w | h) = d(c(h w)) c(h w) / c(h)     if h w was seen
             = weight(h) P(w | h')         otherwise, where h' is h without its oldest word
    weight(h) = (1 - sum of P(w | h)) / (1 - sum of P(w | h')), both sums over the words seen after h

Each order is stored as a table sharded by context, so those sums are local to a shard. To limit skew, a hot
(``busy``) context is salted by word across several shards, and its sums are aggregated across them. Scoring routes
each token to the shard of its n-gram. An unseen n-gram takes the backoff weight and falls back to the next lower
order. Tasks read the partitions they need from shared storage, so any number of tasks can serve one shard.

N-grams are stored as columns of word ids: the context, most recent word first, followed by the predicted word.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, inline, lit

from wildtally import files
from wildtally.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    find_row_indices,
    to_single_row_list,
    ranges,
    hash_rows,
    factorize_sorted_rows,
)
from wildtally.llm.id_blocks import (
    BLOCK_SCHEMA,
    ROWS_PER_BATCH,
    Columns,
    ShardRouter,
    iter_shard_batches,
    pack_block,
    sum_by_key,
    unpack_block,
    unpack_blocks,
)
from wildtally.llm.tables import save
from wildtally.llm.vocabulary import (
    FIRST_WORD,
    START,
    Vocabulary,
    read_shard,
    tokenise,
    write_table,
)

# Following Katz, counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
SHARD_TOKENS = 1_000_000
FAN_OUT = 512
# A hot context must account for more than 1 / MAX_HOT_CONTEXTS of all tokens, which bounds the list sent to tasks.
MAX_HOT_CONTEXTS = 200_000

_MIN_SHARD_SIZE = 32_000
# Discounting needs the number of n-grams with each count up to MAX_DISCOUNTED + 1; higher counts share one bucket.
_COUNT_BUCKETS = MAX_DISCOUNTED + 3
# Log probabilities are summed in fixed point with this unit, so results do not depend on summation order.
_SCORE_UNIT = 2.0**-32
_SUMS_SCHEMA = "busy long, count long, grams long, tokens long, covered double"


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded unigrams: ids from ``first_ids[i]`` have ``counts[i]``. N tokens give at most sqrt(2 N) runs."""

    first_ids: np.ndarray
    counts: np.ndarray
    discounts: np.ndarray
    tokens: int
    words: int
    total: int
    unknown: float

    def entry(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, side="right") - 1

    def commoner_than(self, threshold: int) -> list[tuple[int, int]]:
        """Return the id and count of each word that occurs more than ``threshold`` times."""
        rare_first_ids = self.first_ids[1:][self.counts[1:] <= threshold]
        ids = np.arange(FIRST_WORD, rare_first_ids.min(initial=FIRST_WORD + self.words))
        return list(zip(ids, self.counts[self.entry(ids)], strict=True))

    def probabilities(self) -> np.ndarray:
        """Return the per-word probability for each run."""
        return np.where(
            self.counts > 0,
            _apply_discounts(self.discounts, self.counts) / self.total,
            self.unknown,
        )

    def probability(self, ids: np.ndarray) -> np.ndarray:
        return self.probabilities()[self.entry(ids)]


@dataclass(frozen=True)
class Ngrams:
    """A sharded n-gram table of order 2 or higher. ``busy`` holds its hot contexts as columns of word ids."""

    path: str
    shards: int
    fan_out: int
    busy: np.ndarray
    busy_parts: np.ndarray
    busy_totals: np.ndarray | None = None
    busy_weights: np.ndarray | None = None
    discounts: np.ndarray | None = None

    @property
    def route(self) -> ShardRouter:
        return ShardRouter(self.shards, self.fan_out)

    def send(self, ngrams: Columns, rows: Columns) -> pa.RecordBatch:
        """Route each of the ``rows`` to the shard of its n-gram in ``ngrams``, salting hot contexts by word."""
        hashes = hash_rows(ngrams[:-1])
        hot_indices = self.busy_number(ngrams)
        hot_rows = np.flatnonzero(hot_indices >= 0)
        hashes[hot_rows] += (
            hash_rows([ngrams[-1][hot_rows]])
            % self.busy_parts.astype(np.uint64)[hot_indices[hot_rows]]
        )
        return self.route.send(hashes % self.shards, rows)

    def busy_number(self, ngrams: Columns) -> np.ndarray:
        """Return the index of each n-gram's context among the hot contexts, or -1 if it is not hot."""
        return find_row_indices(self.busy, ngrams[:-1])

    def look_up(
        self, shard: int, ngrams: Columns
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up n-grams in one shard and return their counts, context totals and backoff weights."""
        *stored, counts, totals, weights = self._read(shard)
        is_start = is_run_start(stored[:-1])
        row_indices = find_row_indices(stored, ngrams)
        context_ids = np.append(np.cumsum(is_start) - 1, -1)[row_indices]
        if len(unseen := np.flatnonzero(row_indices < 0)):
            context_ids[unseen] = find_row_indices(
                [ids[is_start] for ids in stored[:-1]],
                [ids[unseen] for ids in ngrams[:-1]],
            )
        # Statistics are ordered as shard-local contexts, then hot contexts, then a default for unseen contexts.
        hot_indices = self.busy_number(ngrams)
        context_ids = np.where(hot_indices < 0, context_ids, len(totals) + hot_indices)
        totals = np.r_[totals, self.busy_totals, 1].astype(np.int64)
        weights = np.r_[weights, self.busy_weights, 1]
        return (
            np.append(counts, 0)[row_indices],
            totals[context_ids],
            weights[context_ids],
        )

    def _read(self, shard: int) -> Columns:
        """Read a shard's sorted n-grams and counts, followed by its context totals and backoff weights."""
        if stored := read_shard(self.path, shard):
            ngrams, totals, weights = (
                stored[name].as_buffer() for name in ("grams", "totals", "weights")
            )
            return [
                *unpack_block(ngrams),
                *unpack_block(totals),
                np.frombuffer(weights, "<f8"),
            ]
        return [np.empty(0, np.int64)] * (len(self.busy) + 4)


class ScoringResult(NamedTuple):
    model: "KatzModel"
    scores: DataFrame


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. Its ``folder`` holds the vocabulary, a table per order, and ``model.json``."""

    folder: str
    vocabulary: Vocabulary
    unigrams: Unigrams
    tables: tuple[Ngrams, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        def parse_fields(fields: dict) -> dict:
            return {
                name: np.array(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }

        folder = files.qualify_path(spark, folder)
        vocabulary, unigrams, *tables = map(
            parse_fields, files.read_json(spark, f"{folder}/model.json")
        )
        ngram_tables = (
            Ngrams(**table | {"path": _table_path(folder, order)})
            for order, table in enumerate(tables, 2)
        )
        vocabulary = Vocabulary(**vocabulary | {"path": f"{folder}/vocabulary"})
        return cls(folder, vocabulary, Unigrams(**unigrams), tuple(ngram_tables))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the same columns as ``fit_and_score``."""
        with files.passing_folder(docs.sparkSession) as temp_dir:
            tokenised = write_table(tokenise(docs, lit(False)), f"{temp_dir}/tokenised")
            chunks = _encode_chunks(tokenised, self.vocabulary)
        return _score_documents(self, chunks)


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
    fan_out: int = FAN_OUT,
) -> ScoringResult:
    """Fit a model on the rows where ``is_training`` is true, save it to a new ``folder``, and score all of ``docs``.

    Tokens are the words of the full text, with A-Z lowercased, followed by one end token; a null or empty text
    has only that token. All out-of-vocabulary words map to one unknown word, which gets the probability mass
    freed by discounting. Each output row has ``doc_id``, ``trained``, ``n_tokens``, ``n_known``, the log10
    probability ``score``, and a baseline ``base_score`` from a unigram model with add-0.5 smoothing.
    Rows with null or duplicate ids are treated like any other, and other columns are ignored. With no training rows
    both scores are 0, and empty input gives empty output. ``shard_tokens`` and ``fan_out`` do not affect results.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, files.output_folder(spark, folder))
    with files.passing_folder(spark) as temp_dir:
        tokenised = write_table(tokenise(docs, is_training), f"{temp_dir}/tokenised")
        vocabulary = Vocabulary(f"{folder}/vocabulary", tokenised.count() + 1, fan_out)
        unigrams = _fit_unigrams(vocabulary.learn(tokenised))
        chunks = _encode_chunks(tokenised, vocabulary)

    min_shards = min(
        spark.sparkContext.defaultParallelism, unigrams.tokens // _MIN_SHARD_SIZE
    )
    num_shards = max(unigrams.tokens // shard_tokens + 1, min_shards)
    hot_threshold = unigrams.tokens // min(4 * num_shards, MAX_HOT_CONTEXTS) + 1
    num_train_docs = chunks.selectExpr(
        "coalesce(sum(size(filter(trains, trains -> trains))), 0)"
    ).first()[0]
    frequent_ngrams = unigrams.commoner_than(hot_threshold)

    tables = []
    for ngram_order in range(2, order + 1):
        # Frequent lower-order n-grams are this order's hot contexts. The start-of-document context may also be hot.
        hot_contexts = [
            (word, *history, count) for *history, word, count in frequent_ngrams
        ]
        hot_contexts += [(*[START] * (ngram_order - 1), num_train_docs)] * (
            num_train_docs > hot_threshold
        )
        *hot_columns, counts = (
            np.array(hot_contexts, np.int64).reshape(-1, ngram_order).T
        )
        salt_buckets = np.minimum(counts // hot_threshold + 1, num_shards)
        layout = Ngrams(
            _table_path(folder, ngram_order),
            num_shards,
            fan_out,
            np.array(hot_columns),
            salt_buckets,
        )
        table, frequent_ngrams = _fit_ngrams(
            chunks, layout, tables[-1] if tables else unigrams, hot_threshold
        )
        tables.append(table)

    components = [asdict(component) for component in (vocabulary, unigrams, *tables)]
    metadata = [
        {name: np.asarray(value).tolist() for name, value in fields.items()}
        for fields in components
    ]
    files.write_json(spark, f"{folder}/model.json", metadata)
    model = KatzModel(folder, vocabulary, unigrams, tuple(tables))
    return ScoringResult(model, _score_documents(model, chunks))


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the Katz discount for each count up to ``MAX_DISCOUNTED + 1``, given how many n-grams have that count.

    A count is left undiscounted if the data is too sparse or irregular to give a factor between 0 and 1.
    """
    n = counts_of_counts.astype(float)
    cutoff = MAX_DISCOUNTED + 1
    counts = np.arange(1, cutoff)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = cutoff * n[cutoff] / n[1]
        factors = ((counts + 1) * n[counts + 1] / (counts * n[counts]) - correction) / (
            1 - correction
        )
    return np.concatenate(
        [
            [1.0],
            np.where((factors > 0) & (factors < 1) & (correction < 1), factors, 1.0),
            [1.0],
        ]
    )


def _table_path(folder: str, order: int) -> str:
    return f"{folder}/order-{order}"


def _apply_discounts(discounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return discounts.take(counts, mode="clip") * counts


def _reserve_unseen_mass(
    discounts: np.ndarray,
    context_ids: np.ndarray,
    counts: np.ndarray,
    token_counts: np.ndarray,
    min_length: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total count and the probability mass it reserves for unseen words.

    ``token_counts`` holds the total occurrences of the n-grams with the corresponding ``counts``. If discounting
    frees no mass for a context, its total is incremented so that unseen words do not get zero probability.
    """
    freed_mass = np.bincount(
        context_ids,
        token_counts * (1 - discounts.take(counts, mode="clip")),
        min_length,
    )
    totals = np.bincount(context_ids, token_counts, min_length).astype(np.int64) + (
        freed_mass == 0
    )
    return totals, np.where(freed_mass == 0, 1, freed_mass) / totals


def _encode_chunks(tokenised: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return write_table(
        vocabulary.translate(tokenised),
        f"{files.scratch_folder(tokenised.sparkSession)}/chunks",
    )


def _fit_unigrams(word_runs: DataFrame) -> Unigrams:
    runs = word_runs.groupBy("count").agg(F.min("first_id"), F.sum("size")).collect()
    counts, first_ids, run_sizes = np.array(
        [(0, START, 0), *sorted(runs, reverse=True)], np.int64
    ).T
    max_bucket = MAX_DISCOUNTED + 2
    discounts = good_turing_discounts(
        np.bincount(np.minimum(counts, max_bucket), run_sizes, max_bucket + 1)
    )
    (total,), (unseen_mass,) = _reserve_unseen_mass(
        discounts, np.zeros_like(counts), counts, counts * run_sizes
    )
    return Unigrams(
        first_ids,
        counts,
        discounts,
        int(counts @ run_sizes),
        int(run_sizes.sum()),
        int(total),
        float(unseen_mass),
    )


def _fit_ngrams(
    chunks: DataFrame, layout: Ngrams, lower: Ngrams | Unigrams, hot_threshold: int
) -> tuple[Ngrams, list[list[int]]]:
    """Count, discount and write one order. Return its table and the n-grams above ``hot_threshold``, with counts."""
    if isinstance(lower, Unigrams):
        blocks = chunks.mapInArrow(partial(_count_chunks, layout, None), BLOCK_SCHEMA)
    else:
        requests = lower.route.at_shards(
            chunks.mapInArrow(partial(_count_chunks, layout, lower), BLOCK_SCHEMA)
        )
        blocks = requests.mapInArrow(
            partial(_add_lower_counts, layout, lower), BLOCK_SCHEMA
        )
    schema = f"shard int, grams binary, covered binary, sums array<struct<{_SUMS_SCHEMA}>>, frequent array<array<long>>"
    by_shard = layout.route.deliver(blocks).groupBy("shard")
    merged = by_shard.applyInArrow(
        lambda shard_blocks: _merge_shard(layout, lower, hot_threshold, shard_blocks),
        schema,
    )

    with files.passing_folder(chunks.sparkSession) as temp_dir:
        shard_counts = write_table(merged, f"{temp_dir}/counts")
        sums = (
            shard_counts.select(inline("sums"))
            .groupBy("busy", "count")
            .sum("grams", "tokens", "covered")
            .toArrow()
        )
        hot_indices, counts, num_ngrams, token_counts, covered_mass = (
            column.to_numpy() for column in sums.columns
        )
        discounts = good_turing_discounts(
            np.bincount(counts, num_ngrams, MAX_DISCOUNTED + 2)
        )
        num_bins = len(layout.busy_parts) + 1
        totals, unseen_mass = _reserve_unseen_mass(
            discounts, hot_indices + 1, counts, token_counts, num_bins
        )
        weights = unseen_mass[1:] / (
            1 - np.bincount(hot_indices + 1, covered_mass, num_bins)[1:]
        )
        schema = "shard int, grams binary, totals binary, weights binary"
        weighted = shard_counts.drop("sums", "frequent").mapInArrow(
            partial(_normalise_contexts, discounts), schema
        )
        write_table(weighted, layout.path, ["shard"])
        frequent_ngrams = [
            ngram for (ngram,) in shard_counts.select(explode("frequent")).collect()
        ]
    return (
        replace(
            layout, discounts=discounts, busy_totals=totals[1:], busy_weights=weights
        ),
        frequent_ngrams,
    )


def _iter_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, training: bool
) -> Iterator[tuple[Columns, np.ndarray]]:
    """Yield the n-gram ending at each token and the token's document index, in batches of bounded size."""
    for chunk in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        (ids,), lengths = unpack_block(chunk["tokens"]), np.array(chunk["lengths"])
        starts = lengths_to_offsets(lengths)[:-1]
        padded = np.insert(ids, np.repeat(starts, order - 1), START)
        selected = (
            np.flatnonzero(chunk["trains"]) if training else np.arange(len(lengths))
        )
        ngram_starts = ranges(
            starts[selected] + selected * (order - 1), lengths[selected]
        )
        doc_indices = np.repeat(selected + chunk["chunk"], lengths[selected])
        num_batches = len(ngram_starts) // ROWS_PER_BATCH + 1
        for batch_starts, batch_docs in zip(
            np.array_split(ngram_starts, num_batches),
            np.array_split(doc_indices, num_batches),
            strict=True,
        ):
            yield [
                padded[offset:].take(batch_starts)
                for offset in (*reversed(range(order - 1)), order - 1)
            ], batch_docs


def _lower_order_ngrams(ngrams: Columns) -> Columns:
    return [*ngrams[:-2], ngrams[-1]]


def _count_chunks(
    layout: Ngrams, lower: Ngrams | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts routed to each n-gram's shard or, given ``lower``, to its lower-order n-gram's shard."""
    for ngrams, doc_indices in _iter_ngrams(
        batches, len(layout.busy) + 1, training=True
    ):
        first_indices, counts = sum_by_key(ngrams, np.ones_like(doc_indices))
        ngrams = [ids[first_indices] for ids in ngrams]
        yield (
            lower.send(_lower_order_ngrams(ngrams), [*ngrams, counts])
            if lower
            else layout.send(ngrams, [*ngrams, counts])
        )


def _add_lower_counts(
    layout: Ngrams, lower: Ngrams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, (*ngrams, counts) in iter_shard_batches(batches):
        lower_counts, lower_totals, _ = lower.look_up(
            shard, _lower_order_ngrams(ngrams)
        )
        yield layout.send(ngrams, [*ngrams, counts, lower_counts, lower_totals])


def _merge_shard(
    layout: Ngrams, lower: Ngrams | Unigrams, hot_threshold: int, blocks: pa.Table
) -> pa.Table:
    """Merge a shard's partial counts and sum the lower-order probability of each context's words into ``covered``."""
    order = len(layout.busy) + 1
    columns = unpack_blocks(blocks)
    first_indices, counts = sum_by_key(columns[:order], columns[order])
    ngrams = [ids[first_indices] for ids in columns[:order]]
    if isinstance(lower, Unigrams):
        lower_probs = lower.probability(ngrams[-1])
    else:
        lower_probs = (
            _apply_discounts(lower.discounts, columns[-2][first_indices])
            / columns[-1][first_indices]
        )

    # Aggregate by hot context (-1 for all others) and count bucket; discounts and hot-context weights need no more.
    group_keys = (layout.busy_number(ngrams) + 1) * _COUNT_BUCKETS + np.minimum(
        counts, _COUNT_BUCKETS - 1
    )
    distinct_keys = np.flatnonzero(np.bincount(group_keys))
    sums = {
        "busy": distinct_keys // _COUNT_BUCKETS - 1,
        "count": distinct_keys % _COUNT_BUCKETS,
        "grams": np.bincount(group_keys)[distinct_keys],
        "tokens": np.bincount(group_keys, counts)[distinct_keys].astype(np.int64),
        "covered": np.bincount(group_keys, lower_probs)[distinct_keys],
    }
    frequent_ngrams = np.column_stack(
        [column[counts > hot_threshold] for column in (*ngrams, counts)]
    )
    shard = {
        "shard": blocks["shard"][:1],
        "grams": [pack_block([*ngrams, counts], rising=True)],
        "covered": [
            np.bincount(factorize_sorted_rows(ngrams[:-1]), lower_probs)
            .astype("<f8")
            .tobytes()
        ],
        "sums": to_single_row_list(pa.record_batch(sums).to_struct_array()),
        "frequent": pa.array(
            [frequent_ngrams.tolist()], pa.list_(pa.list_(pa.int64()))
        ),
    }
    return pa.table(shard)


def _normalise_contexts(
    discounts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each context's total count and backoff weight, in the order the contexts appear in the sorted n-grams."""
    for shard in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        *context, _, counts = unpack_block(shard["grams"][0].as_py())
        totals, unseen_mass = _reserve_unseen_mass(
            discounts, factorize_sorted_rows(context), counts, counts
        )
        weights = unseen_mass / (1 - np.frombuffer(shard["covered"][0].as_py(), "<f8"))
        context_stats = {
            "totals": [pack_block([totals])],
            "weights": [weights.astype("<f8").tobytes()],
        }
        yield pa.record_batch(
            {"shard": shard["shard"], "grams": shard["grams"], **context_stats}
        )


def _score_documents(model: KatzModel, chunks: DataFrame) -> DataFrame:
    spark = chunks.sparkSession
    schema = "text long, doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"
    unigram_scores = chunks.mapInArrow(partial(_score_unigrams, model.unigrams), schema)
    if not model.tables:
        return unigram_scores.drop("text")

    score_router = ShardRouter(2 * chunks.count() + 1, model.tables[0].fan_out)
    with files.passing_folder(spark) as temp_dir:
        requests, partial_scores = (
            chunks.mapInArrow(partial(_ask, model.tables[-1]), BLOCK_SCHEMA),
            [],
        )
        for table, lower in zip(
            model.tables[::-1], [*model.tables[-2::-1], model.unigrams]
        ):
            apply_backoff = partial(_back_off, table, lower, score_router)
            results = table.route.at_shards(requests).mapInArrow(
                apply_backoff, f"{BLOCK_SCHEMA}, settled boolean"
            )
            results = write_table(results, f"{temp_dir}/answers-{len(partial_scores)}")
            requests = results.filter("NOT settled")
            partial_scores.append(results.filter("settled"))
        by_shard = score_router.deliver(
            reduce(DataFrame.union, partial_scores)
        ).groupBy("shard")
        scores = save(
            by_shard.applyInArrow(_sum_scores, "text long, score double")
        ).rows
    return unigram_scores.drop("score").join(scores, "text").drop("text")


def _score_unigrams(
    unigrams: Unigrams, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token counts and its baseline and discounted unigram scores."""
    for chunk in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        (ids,), lengths = (
            unpack_block(chunk["tokens"][0].as_py()),
            chunk["lengths"].flatten().to_numpy(),
        )
        run_indices = unigrams.entry(ids)
        starts = lengths_to_offsets(lengths)[:-1]
        base_log_total = math.log10(unigrams.tokens + 0.5 * (unigrams.words + 1))
        doc_stats = {
            "text": np.arange(len(lengths)) + chunk["chunk"][0].as_py(),
            "doc_id": chunk["doc_ids"].flatten(),
            "trained": chunk["trains"].flatten(),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(run_indices > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                (np.log10(unigrams.counts + 0.5) - base_log_total)[run_indices], starts
            ),
            "score": np.add.reduceat(
                np.log10(unigrams.probabilities())[run_indices], starts
            ),
        }
        yield pa.record_batch(doc_stats)


def _ask(table: Ngrams, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ngrams, doc_indices in _iter_ngrams(
        batches, len(table.busy) + 1, training=False
    ):
        yield table.send(ngrams, [*ngrams, doc_indices])


def _back_off(
    table: Ngrams,
    lower: Ngrams | Unigrams,
    adders: ShardRouter,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one backoff step, yielding per-document partial scores (flagged ``settled``) and lower-order lookups."""

    def with_settled_flag(blocks: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
        return blocks.append_column("settled", pa.array(np.full(len(blocks), settled)))

    for shard, (*ngrams, doc_indices) in iter_shard_batches(batches):
        counts, totals, weights = table.look_up(shard, ngrams)
        unseen = counts == 0
        factors = np.where(
            unseen, weights, _apply_discounts(table.discounts, counts) / totals
        )
        lower_ngrams = [ids[unseen] for ids in _lower_order_ngrams(ngrams)]
        if isinstance(lower, Unigrams):
            factors[unseen] *= lower.probability(lower_ngrams[0])
        else:
            yield with_settled_flag(
                lower.send(lower_ngrams, [*lower_ngrams, doc_indices[unseen]]), False
            )
        first_indices, score_units = sum_by_key(
            [doc_indices], np.rint(np.log10(factors) / _SCORE_UNIT).astype(np.int64)
        )
        # Route consecutive documents to the same task so that their indices pack compactly.
        yield with_settled_flag(
            adders.send(
                hash_rows([doc_indices[first_indices] >> 8]) % adders.shards,
                [doc_indices[first_indices], score_units],
            ),
            True,
        )


def _sum_scores(blocks: pa.Table) -> pa.Table:
    doc_indices, score_units = unpack_blocks(blocks)
    first_indices, sums = sum_by_key([doc_indices], score_units)
    return pa.table({"text": doc_indices[first_indices], "score": sums * _SCORE_UNIT})
