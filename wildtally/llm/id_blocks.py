"""Pack integer columns into binary blocks, so shuffling a token costs a few bytes instead of a full Spark row."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from wildtally.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    to_single_row_list,
    argsort_rows,
)

type Columns = list[np.ndarray | pa.Array]

BLOCK_SCHEMA = "shard int, block binary"
ROWS_PER_BATCH = 1_200_000
# Id sequences rarely repeat, so minimise match searching and rely on entropy coding.
_ENTROPY_CODING = {"min_match": 7, "hash_log": 6, "window_log": 17}


def pack_block(columns: Columns, rising: bool = False) -> bytes:
    """Compress equal-length integer columns. If ``rising`` is set, delta-encode the first column.

    Each byte plane of each column is encoded separately, since the high bytes of word ids are mostly zero.
    The last column may instead be an Arrow array of words.
    """
    words = columns[-1] if isinstance(columns[-1], pa.Array) else None
    columns = columns if words is None else [*columns[:-1], pc.binary_length(words)]
    columns = [np.asarray(column, np.int64) for column in columns]
    delta_base = columns[0][0] if rising else 0
    if rising:
        columns[0] = np.diff(columns[0], prepend=delta_base)
    minimums = [column.min() for column in columns]
    shifted = [
        (column - minimum).astype("<i8", copy=False)
        for column, minimum in zip(columns, minimums)
    ]
    widths = [(int(column.max()).bit_length() + 7) // 8 for column in shifted]
    zstd_params = zstandard.ZstdCompressionParameters.from_level(1, **_ENTROPY_CODING)
    stream = zstandard.ZstdCompressor(compression_params=zstd_params).compressobj()
    header = [
        len(columns),
        len(columns[0]),
        rising,
        delta_base,
        words is not None,
        *minimums,
        *widths,
    ]
    parts = [stream.compress(np.array(header, "<i8").tobytes())]
    for column, width in zip(shifted, widths):
        for byte_index in range(width):
            parts.append(
                stream.compress(
                    np.ascontiguousarray(column.view(np.uint8)[byte_index::8])
                )
            )
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    if words is not None:
        parts.append(
            stream.compress(
                pc.binary_join(to_single_row_list(words), "")[0].as_buffer()
            )
        )
    return b"".join([*parts, stream.flush()])


def unpack_block(block: bytes) -> Columns:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(block)
    n_columns, n_rows, is_delta_encoded, delta_base, has_words = np.frombuffer(
        data, "<i8", 5
    ).tolist()
    minimums, widths = (
        np.frombuffer(data, "<i8", 2 * n_columns, offset=40)
        .reshape(2, n_columns)
        .tolist()
    )
    body = np.frombuffer(data, np.uint8, offset=40 + 16 * n_columns)
    planes_end = sum(widths) * n_rows
    planes = iter(body[:planes_end].reshape(sum(widths), n_rows))
    columns = []
    for minimum, width in zip(minimums, widths):
        column = np.zeros(n_rows, "<i8")
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8] = next(planes)
        column += minimum
        columns.append(column)
    if is_delta_encoded:
        columns[0] = np.cumsum(columns[0]) + delta_base
    if has_words:
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(columns[-1]).astype(np.int32), body[planes_end:]),
        )
        columns[-1] = pa.StringArray.from_buffers(n_rows, *buffers)
    return columns


def concat_parts(parts: Iterable[Columns]) -> Columns:
    return [
        (pa.concat_arrays if isinstance(column[0], pa.Array) else np.concatenate)(
            column
        )
        for column in zip(*parts)
    ]


def unpack_blocks(blocks: pa.Table) -> Columns:
    return concat_parts(unpack_block(block.as_py()) for block in blocks["block"])


@dataclass(frozen=True)
class ShardRouter:
    """Route rows to ``shards`` in a multi-stage shuffle, splitting at most ``fan_out`` ways per stage.

    With a single stage, every task would send a block to every shard. The block count would then grow
    quadratically with corpus size, and blocks would shrink to one row each.
    """

    shards: int
    fan_out: int

    def send(self, shard_ids: np.ndarray, columns: Columns) -> pa.RecordBatch:
        """Pack rows into first-stage blocks according to their destination ``shard_ids``."""
        return _partition_into_blocks(shard_ids, columns, self._strides()[0])

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Run the remaining shuffle stages, after which each block belongs to a single ``shard``."""
        for stride in self._strides()[1:]:
            blocks_df = _rebalance_by_shard(blocks_df).mapInArrow(
                partial(_forward_blocks, stride), BLOCK_SCHEMA
            )
        return blocks_df

    def at_shards(self, blocks_df: DataFrame) -> DataFrame:
        """Run ``deliver``, then partition and sort the blocks by shard for ``iter_shard_batches``."""
        return _rebalance_by_shard(self.deliver(blocks_df))

    def _strides(self) -> list[int]:
        """Return the number of adjacent shards that share a block at each stage."""
        n_stages = next(n for n in count(1) if self.fan_out**n >= self.shards)
        stage_fan_out = math.ceil(self.shards ** (1 / n_stages))
        return [
            stage_fan_out**remaining_stages
            for remaining_stages in reversed(range(n_stages))
        ]


def _rebalance_by_shard(blocks_df: DataFrame) -> DataFrame:
    """Partition and sort blocks by shard, allowing Spark to split skewed shards."""
    return blocks_df.hint("rebalance", "shard").sortWithinPartitions("shard")


def _forward_blocks(
    stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, (first_column, shard_ids, *other_columns) in iter_shard_batches(batches):
        yield _partition_into_blocks(shard_ids, [first_column, *other_columns], stride)


def _partition_into_blocks(
    shard_ids: np.ndarray, columns: Columns, stride: int
) -> pa.RecordBatch:
    """Pack one block per group of ``stride`` shards. Before the last stage, the second column holds the shard id."""
    group_ids = shard_ids.astype(np.int64) // stride
    order = argsort_rows([group_ids, columns[0]])
    columns = [
        column.take(order)
        for column in (columns[0], *[shard_ids] * (stride > 1), *columns[1:])
    ]
    min_group = group_ids[order[0]] if len(order) else 0
    sizes = np.bincount(group_ids - min_group)
    non_empty = np.flatnonzero(sizes)
    bounds = pairwise(lengths_to_offsets(sizes[non_empty]))
    blocks = [
        pack_block([column[start:end] for column in columns], rising=True)
        for start, end in bounds
    ]
    return pa.record_batch(
        {
            "shard": (non_empty + min_group).astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def iter_shard_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Columns]]:
    """Unpack blocks into per-shard batches of about ``ROWS_PER_BATCH`` rows. Input must be sorted by shard."""
    blocks = (
        (shard.as_py(), block)
        for batch in batches
        for shard, block in zip(batch["shard"], batch["block"])
    )
    for shard, shard_blocks in groupby(blocks, key=lambda entry: entry[0]):
        parts, n_rows = [], 0
        for _, block in shard_blocks:
            if n_rows >= ROWS_PER_BATCH:
                full_batch = concat_parts(parts)
                parts = []
                n_rows = 0
                yield shard, full_batch
            parts.append(unpack_block(block.as_py()))
            n_rows += len(parts[-1][0])
        final_batch, parts = concat_parts(parts), []
        yield shard, final_batch


def sum_by_key(keys: Columns, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index and the exact sum of integer ``values`` for each key, in key order."""
    order = argsort_rows(keys)
    starts = np.flatnonzero(is_run_start([key[order] for key in keys]))
    return order[starts], np.add.reduceat(values[order], starts)
