"""Block-level mixing of corpus sources to match target weights.

Each source's documents are shuffled and packed into fixed-size token blocks. Every output shard samples its block
count per source from a multinomial distribution. A source's n-th draw is mapped to a block index by a pseudorandom
permutation that changes each epoch, and blocks are joined to slots on that index. The text is shuffled once, by
block, so large sources do not cause task skew.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wildtally.llm.arrays import ranges, hash_rows
from wildtally.llm.tables import (
    KeyedTable,
    prepare_join_side,
    with_unique_key,
    save,
    save_sorted,
)
from wildtally.llm.text import SPACE, WORD, bind, words
from wildtally.operators.joins import join_lookup
from wildtally.operators.numbering import with_offsets
from wildtally.sources.tables import create_small_dataframe

# A token is a word plus its surrounding whitespace, so concatenating a document's tokens reproduces its text.
_TOKEN = rf"(?:\A{SPACE}++)?{WORD}{SPACE}*"
_FEISTEL_PASSES = 4


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``scale`` times the total input tokens, with at most ``max_epochs`` epochs per source."""

    scale: float = 1.0
    max_epochs: float = 1.0
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """The output blocks of a mix and its input documents.

    ``blocks`` has one row per ``shard`` and ``slot``, with the ``source``, its zero-based ``epoch`` and the
    ``pieces``. Each piece holds the ``text`` of ``n_tokens`` tokens of a document, beginning at token ``start``.
    ``inputs`` has one row per document, with its ``size`` and its source's ``source_size`` and ``target``.
    """

    table: KeyedTable
    inputs: DataFrame
    blocks: DataFrame

    def usage(self) -> DataFrame:
        """Return ``inputs`` with ``taken``, the number of tokens sampled from each document, including repeats."""
        token_counts = (
            self.blocks.select(inline("pieces"))
            .groupBy("row")
            .agg(expr("sum(n_tokens) AS taken"))
        )
        joined = self.inputs.join(token_counts, "row", "left")
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document for each epoch that samples from it.

        ``text`` holds the pieces sampled in that epoch, in order. Only a source's last epoch can yield partial texts.
        """
        # Repartition by row so that the aggregation and the join share one shuffle.
        pieces = self.blocks.select("epoch", inline("pieces")).repartition("row")
        text_sql = (
            "array_join(sort_array(collect_list(struct(start, text))).text, '') AS text"
        )
        return self.table.extended(
            pieces.groupBy("row", "epoch").agg(expr(text_sql)).drop("epoch"), "inner"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    settings: MixSettings = MixSettings(),
) -> Mixture:
    """Mix the full texts of ``docs`` so that each ``source`` meets its target, to the nearest token.

    ``weights`` is either a mapping, where missing sources get weight 0, or a sequence that is cycled over the
    sources in code point order. Null counts as a source and sorts last. Tokens are words, so null and empty texts
    have size 0 and are never sampled. Rows with null or duplicate ids are treated as ordinary documents. Other
    columns are ignored, and empty input produces no blocks. Only the last block of an epoch can be partial. The
    result is deterministic given the rows and settings. One row per source is collected to the driver to be
    matched with its weight.
    """
    spark = docs.sparkSession
    table = with_unique_key(docs)
    doc_sizes = save(
        table.select(
            "doc_id", "source", F.size(words("text")).cast("long").alias("size")
        )
    ).rows
    totals = doc_sizes.groupBy("source").agg(F.sum("size")).collect()
    totals = dict(
        sorted(map(tuple, totals), key=lambda item: (item[0] is None, item[0] or ""))
    )
    names, sizes = list(totals), list(totals.values())
    source_weights = (
        [weights.get(name, 0) for name in names]
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    targets = capped_targets(
        sizes,
        list(islice(source_weights, len(names))),
        settings.scale,
        settings.max_epochs,
    )

    source_offsets = np.cumsum([0, *sizes]).tolist()
    sources = create_small_dataframe(
        spark,
        list(zip(range(len(names)), names, source_offsets, sizes, map(float, targets))),
        "source_no int, name string, first_token long, source_size long, target double",
    )
    # Wrap the join key in a struct to make the join null-safe.
    sources = save(sources.withColumn("named", struct("name")))
    inputs = join_lookup(
        doc_sizes.selectExpr("*", "struct(source AS name) AS named"), sources, ["named"]
    )
    budgets = [
        min(round(target), math.floor(settings.max_epochs * size))
        for target, size in zip(targets, sizes)
    ]
    slots = _slots(
        spark, np.array(sizes, np.int64), np.array(budgets, np.int64), settings
    )
    slot_blocks = slots.join(
        _pack_blocks(table, inputs, settings), ["source_no", "block"]
    )
    blocks = join_lookup(slot_blocks, sources, ["source_no"]).select(
        "shard",
        "slot",
        col("name").alias("source"),
        "epoch",
        "n_tokens",
        _truncate_block(slot_blocks).alias("pieces"),
    )
    return Mixture(
        table, inputs.drop("named", "name", "source_no", "first_token"), blocks
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``scale * sum(sizes)`` tokens by weight, redistributing any excess over a source's ``max_epochs``."""
    caps, weights = [Fraction(max_epochs) * size for size in sizes], [
        Fraction(weight) for weight in weights
    ]
    if any(weight < 0 for weight in weights):
        raise ValueError("Expected no negative weight")
    remaining_tokens = Fraction(scale) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        targets[i] = min(caps[i], remaining_tokens * weights[i] / remaining_weight)
        remaining_tokens = remaining_tokens - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def permute_indices(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` through the pseudorandom permutation of ``range(size)`` selected by ``key``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = (np.frexp(size)[1].astype(np.int64) + 1) // 2
    result = index.copy()
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for step in range(_FEISTEL_PASSES):
            left, right = right, left ^ (
                hash_rows([key[pending] + np.uint64(step), right]).view(np.int64) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= size[pending]]
    return result


def _pack_blocks(
    table: KeyedTable, inputs: DataFrame, settings: MixSettings
) -> DataFrame:
    """Pack documents into one row of ``pieces`` per source and ``block``. ``at`` is a piece's offset in its block."""
    block_size = settings.block_tokens
    shuffled = inputs.filter("size > 0").select(
        "row", "source_no", "first_token", "size"
    )
    shuffled = save_sorted(
        shuffled, ["source_no", xxhash64(lit(settings.seed), "row"), "row"]
    ).rows
    offsets = with_offsets(shuffled, "size").selectExpr(
        "row", "source_no", "offset - first_token AS before"
    )
    docs = table.select("doc_id", "text").join(prepare_join_side(offsets), "row")

    def split_into_pieces(tokens: Column) -> Column:
        def build_piece(block: Column) -> Column:
            start = greatest(block * block_size - docs.before, lit(0)).cast("int")
            count = (
                least((block + 1) * block_size - docs.before, F.size(tokens)).cast(
                    "int"
                )
                - start
            )
            fields = {
                "block": block,
                "at": (docs.before + start - block * block_size).cast("int"),
                "start": start,
                "n_tokens": count,
                "text": concat_ws("", F.slice(tokens, start + 1, count)),
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        first, last = (
            floor(offset / block_size)
            for offset in (docs.before, docs.before + F.size(tokens) - 1)
        )
        return transform(sequence(first, last), build_piece)

    pieces = docs.select(
        "row",
        "doc_id",
        "source_no",
        inline(bind(_split_tokens(docs.text), split_into_pieces)),
    )
    sorted_pieces_sql = "sort_array(collect_list(struct(at, row, doc_id, start, n_tokens, text))) AS pieces"
    return pieces.groupBy("source_no", "block").agg(expr(sorted_pieces_sql))


def _split_tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _truncate_block(slot_blocks: DataFrame) -> Column:
    """Truncate a block's pieces to its slot's ``n_tokens``. Only a source's last draw can lose tokens."""

    def truncate_piece(piece: Column) -> Column:
        max_tokens = slot_blocks.n_tokens - piece.at
        text = concat_ws("", F.slice(_split_tokens(piece.text), 1, max_tokens))
        truncated = piece.withField("n_tokens", max_tokens).withField("text", text)
        return when(piece.n_tokens <= max_tokens, piece).otherwise(truncated)

    return transform(
        F.filter(slot_blocks.pieces, lambda piece: piece.at < slot_blocks.n_tokens),
        truncate_piece,
    )


def _slots(
    spark: SparkSession, sizes: np.ndarray, budgets: np.ndarray, settings: MixSettings
) -> DataFrame:
    """Assign a source and ``block`` to each ``shard`` and ``slot``. Each task handles one section of the shards."""
    epochs, remainder = np.divmod(budgets, np.maximum(sizes, 1))
    draws = epochs * _blocks_needed(sizes, settings) + _blocks_needed(
        remainder, settings
    )
    num_shards = math.ceil(draws.sum() / settings.shard_blocks)
    section_shards = math.isqrt(num_shards) + 1
    num_sections = math.ceil(num_shards / section_shards)
    fill_sections = partial(
        _fill_sections, settings, sizes, budgets, draws, section_shards
    )
    schema = (
        "shard long, slot long, source_no int, epoch long, block long, n_tokens int"
    )
    return spark.range(0, num_sections, numPartitions=max(num_sections, 1)).mapInArrow(
        fill_sections, schema
    )


def _blocks_needed(token_counts: np.ndarray, settings: MixSettings) -> np.ndarray:
    return -(-token_counts // settings.block_tokens)


def _sample_quota_batches(
    quotas: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sample multinomial batches until ``quotas`` are exhausted, yielding (prior draws, batch draws) per source.

    Probabilities are proportional to the remaining quotas, and excess draws are resampled, so the totals are exact.
    """
    remaining = quotas.copy()
    while remaining.any():
        counts = np.zeros_like(remaining)
        while shortfall := min(batch_size, remaining.sum()) - counts.sum():
            available = remaining - counts
            counts += np.minimum(
                rng.multinomial(shortfall, available / available.sum()), available
            )
        yield quotas - remaining, counts
        remaining = remaining - counts


def _fill_sections(
    settings: MixSettings,
    sizes: np.ndarray,
    budgets: np.ndarray,
    draws: np.ndarray,
    section_shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_size = settings.block_tokens
    for section in (
        section_id for batch in batches for section_id in batch["id"].to_pylist()
    ):
        sections = _sample_quota_batches(
            draws,
            section_shards * settings.shard_blocks,
            np.random.default_rng(settings.seed),
        )
        section_offsets, quotas = next(islice(sections, section, None))
        rng = np.random.default_rng([settings.seed, section + 1])
        shard_draws = _sample_quota_batches(quotas, settings.shard_blocks, rng)
        for shard, (shard_offsets, counts) in enumerate(
            shard_draws, section * section_shards
        ):
            source = np.repeat(np.arange(len(counts)), counts)
            size = sizes[source]
            epoch, index = np.divmod(
                ranges(section_offsets + shard_offsets, counts),
                _blocks_needed(size, settings),
            )
            # A source's trailing partial block is excluded from the permutation and comes last in each epoch.
            block = index.copy()
            is_full = index < size // block_size
            key = hash_rows([np.full_like(source, settings.seed), source, epoch])
            block[is_full] = permute_indices(
                index[is_full], size[is_full] // block_size, key[is_full]
            )
            remaining_in_epoch = (
                np.minimum(size, budgets[source] - epoch * size) - index * block_size
            )
            slots = {
                "shard": np.full_like(source, shard),
                "slot": rng.permutation(len(source)),
                "source_no": source.astype(np.int32),
                "epoch": epoch,
                "block": block,
                "n_tokens": np.minimum(remaining_in_epoch, block_size).astype(np.int32),
            }
            yield pa.record_batch(slots)
