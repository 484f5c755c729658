"""Arrow and NumPy helpers shared by the operators' executor-side code."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def balanced_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges with near-equal sums, each at most ``max_size`` plus one item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    total_size = int(cumulative_sizes[-1]) if len(cumulative_sizes) else 0
    num_ranges = total_size // max_size + 1
    split_points = np.searchsorted(
        cumulative_sizes,
        np.arange(1, num_ranges) * total_size // num_ranges,
        side="right",
    )
    return pairwise(sorted({0, *split_points.tolist(), len(sizes)}))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with up to roughly ``max_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        for start, end in balanced_ranges(
            pc.binary_length(batch["text"]).to_numpy() + 1, max_bytes
        ):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return pa.ListArray.from_arrays(word_lists.offsets.to_numpy(), word_lists.values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap ``values`` in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def factorize_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Assign zero-based codes to the distinct rows of non-negative integer columns, in order of first occurrence."""
    key = columns[0].astype(np.int64, copy=False)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 1 << 63:
            key = pd.factorize(key)[0]
            if len(key) * radix >= 1 << 63:
                column, radix = pd.factorize(column)[0], len(key)
        key = key * radix + column
    return pd.factorize(key)[0]


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code from ``factorize_rows``."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def hash_rows(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash per row of integer columns, using the SplitMix64 finaliser."""
    state = np.uint64(seed)
    for column in columns:
        state = np.add(column, state, dtype=np.uint64, casting="unsafe")
        state += np.uint64(1)
        state *= np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state ^ (state >> np.uint64(31))


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers.

    NumPy sorts plain integers several times faster than it sorts rows, so this uses an LSD radix sort. The column
    bits are packed into digits that leave room for the row index, then sorted from the least significant digit up.
    """
    row_indices = np.arange(len(columns[0]))
    index_bits = len(row_indices).bit_length()
    digits = [np.zeros_like(row_indices)]
    used_bits = index_bits
    for column in reversed(columns):
        column_bits = int(column.max(initial=0)).bit_length()
        while column_bits > (free_bits := 63 - used_bits):
            digits[-1] |= (column & (1 << free_bits) - 1) << used_bits
            digits.append(np.zeros_like(row_indices))
            column = column >> free_bits
            column_bits = column_bits - free_bits
            used_bits = index_bits
        digits[-1] |= column << used_bits
        used_bits += column_bits
    order = None
    for digit in digits:
        keys = digit if order is None else digit.take(order)
        keys |= row_indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = keys if order is None else order[keys]
    return order


def is_run_start(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = reduce(or_, (column[1:] != column[:-1] for column in columns))
    return mask


def factorize_sorted_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the same codes as ``factorize_rows`` for rows that are already sorted."""
    return np.cumsum(is_run_start(columns)) - 1


def find_row_indices(
    build_cols: Sequence[np.ndarray], probe_cols: Sequence[np.ndarray], seed: int = 1
) -> np.ndarray:
    """Return the index of each ``probe_cols`` row among the distinct ``build_cols`` rows, or -1 if absent.

    Rows are matched through a hash table. The few that are evicted by collisions are retried with a new seed.
    """
    if not len(build_cols[0]):
        return np.full(len(probe_cols[0]), -1)
    row_indices = np.arange(len(build_cols[0]), dtype=np.int32)
    hash_bits = max(len(build_cols[0]).bit_length() + 2, 16)
    build_slots = _slots(build_cols, hash_bits, seed)
    hash_table = np.full(1 << hash_bits, -1, np.int32)
    hash_table[build_slots] = row_indices
    matches = hash_table.take(_slots(probe_cols, hash_bits, seed)).astype(np.int64)
    differs = reduce(
        or_,
        (
            build.take(matches) != probe
            for build, probe in zip(build_cols, probe_cols, strict=True)
        ),
    )
    collisions = np.flatnonzero(differs & (matches >= 0))
    if len(collisions):
        evicted = np.flatnonzero(hash_table[build_slots] != row_indices)
        retry_matches = find_row_indices(
            [c[evicted] for c in build_cols],
            [c[collisions] for c in probe_cols],
            seed + 1,
        )
        matches[collisions] = np.append(evicted, -1)[retry_matches]
    return matches


def _slots(columns: Sequence[np.ndarray], hash_bits: int, seed: int) -> np.ndarray:
    """Map each row to a hash table slot using multiply-shift hashing."""
    multipliers = hash_rows([np.arange(len(columns))], seed).view(np.int64) | 1
    state = columns[0] * multipliers[0]
    for column, multiplier in zip(columns[1:], multipliers[1:], strict=True):
        state += column
        state *= multiplier
    state >>= 64 - hash_bits
    state &= (1 << hash_bits) - 1
    return state
