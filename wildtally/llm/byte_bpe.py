"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches and without a shuffle.

The library operates on characters, so each of the 256 bytes is mapped to a printable character. Decoding inverts
that mapping. A token may contain a partial UTF-8 character, so bytes are concatenated before decoding to text.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from wildtally.llm.arrays import (
    lengths_to_offsets,
    balanced_ranges,
    list_lengths,
    slice_text_batches,
)
from wildtally.llm.tables import save
from wildtally.llm.text import to_valid_utf8
from wildtally.session import temporary_settings

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
_SLICE_BYTES = 4 << 20
_PIECES_PER_CALL = 2000

# Visible Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_CHARACTERS = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]

# Lookup table for the UTF-8 lead bytes of Unicode whitespace characters.
_IS_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def load_tokenizer(ranks_file: str | None = None) -> Tokenizer:
    """Load a tokenizer from a tiktoken rank file, defaulting to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``.

    The tokenizer uses the GPT-2 split pattern and has no special tokens. Merges are derived from the ranks: any two
    tokens that concatenate to a third form a merge, prioritised by the merged token's rank.
    """
    path = (
        Path(ranks_file)
        if ranks_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    )
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    ranks = {
        "".join(BYTE_CHARACTERS[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in entries
    }
    candidate_pairs = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    passthrough_cols: Sequence[str] = ("doc_id",),
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` of each row, returning ``passthrough_cols`` and the token ``ids``.

    With ``offsets``, token ``i`` spans the code points ``[starts[i], ends[i])``; a character split across tokens
    is included in each of their spans. With ``round_trip``, ``decoded`` holds the bytes that the ids decode to.
    Null or empty text produces no tokens. Rows are encoded independently, so null or duplicate document ids and
    empty input are supported. Passthrough columns whose names collide with an output column are dropped.
    """
    fields = [
        "ids array<int>",
        *["starts array<int>, ends array<int>"] * offsets,
        *["decoded binary"] * round_trip,
    ]
    schema = _output_schema(docs, passthrough_cols, ", ".join(fields))
    retained_cols = [
        name
        for name in passthrough_cols
        if name in schema.names[: -(1 + 2 * offsets + round_trip)]
    ]
    texts_df = docs.select(to_valid_utf8("text"), *retained_cols).toDF(
        "text", *map(str, range(len(retained_cols)))
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    return texts_df.mapInArrow(
        partial(
            _encode_batches, tokenizer_broadcast, schema.names, offsets, round_trip
        ),
        schema,
    )


def save_encoded(rows: DataFrame) -> DataFrame:
    """Materialise the output of ``encode_texts``, sending texts to Python in small Arrow batches.

    Spark's default batches hold up to 64 MiB, and an executor keeps several off-heap copies per task.
    """
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": _SLICE_BYTES * 15 // 16}
    with temporary_settings(rows.sparkSession, arrow_conf):
        return save(rows).rows


def decode_ids(
    rows: DataFrame, tokenizer: Tokenizer, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning ``passthrough_cols``, the ``decoded`` bytes and their ``text``.

    If the ids were split mid-character, ``decoded`` keeps the partial bytes so that adjacent slices can be
    concatenated, while ``text`` shows U+FFFD. A null list is treated as empty, and a null or unknown id decodes
    to U+FFFD.
    """
    schema = _output_schema(rows, passthrough_cols, "decoded binary")
    ids = coalesce(col("ids").cast("array<bigint>"), array())
    ids_df = rows.select(ids, *schema.names[:-1]).toDF(
        "ids", *map(str, range(len(schema) - 1))
    )
    tokenizer_broadcast = rows.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    decoded_df = ids_df.mapInArrow(
        partial(_decode_batches, tokenizer_broadcast, schema.names), schema
    )
    return decoded_df.withColumn("text", to_valid_utf8(col("decoded").cast("string")))


def _output_schema(
    rows: DataFrame, passthrough_cols: Sequence[str], result_ddl: str
) -> StructType:
    result_schema = StructType.fromDDL(result_ddl)
    return StructType(
        [
            *(rows.schema[c] for c in passthrough_cols if c not in result_schema.names),
            *result_schema,
        ]
    )


class _Codec:
    """A tokenizer with lookup tables indexed by token id."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_CHARACTERS)}
        vocab = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in self.tokenizer.get_vocab().items()
        }
        self.unknown = max(vocab) + 1
        tokens = [vocab.get(rank, "�".encode()) for rank in range(self.unknown + 1)]
        continuation_bytes = bytes(range(0x80, 0xC0))
        self.token_bytes = pa.array(tokens, pa.binary())
        self.byte_counts = np.array([len(token) for token in tokens], np.int32)
        self.characters_begun = np.array(
            [len(token.translate(None, continuation_bytes)) for token in tokens],
            np.int32,
        )
        self.begins_inside = np.array(
            [token[:1] in continuation_bytes for token in tokens], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece in the batch only once."""
        pieces, text_offsets = _pre_tokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        chunks = (
            distinct.slice(i, _PIECES_PER_CALL).to_pylist()
            for i in range(0, len(distinct), _PIECES_PER_CALL)
        )
        encodings = (
            self.tokenizer.encode_batch_fast([chunk], is_pretokenized=True)[0]
            for chunk in chunks
        )
        ids = np.concatenate(
            [
                np.empty(0, np.int32),
                *(np.array(encoding.ids, np.int32) for encoding in encodings),
            ]
        )
        piece_offsets = np.searchsorted(
            lengths_to_offsets(self.byte_counts[ids]),
            lengths_to_offsets(pc.binary_length(distinct).to_numpy()),
        )
        ids_per_piece = pa.ListArray.from_arrays(piece_offsets, ids).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.to_numpy()[text_offsets], ids_per_piece.values
        )

    def offsets(self, ids: pa.ListArray) -> list[pa.ListArray]:
        """Return the start and end offsets of each text's tokens, in code points."""
        flat_ids = ids.values.to_numpy()
        list_offsets = ids.offsets.to_numpy()
        char_counts = self.characters_begun[flat_ids]
        cumulative_chars = np.concatenate(
            [np.zeros(1, np.int32), np.cumsum(char_counts, dtype=np.int32)]
        )
        ends = cumulative_chars[1:] - np.repeat(
            cumulative_chars[list_offsets[:-1]], list_lengths(ids)
        )
        starts = ends - char_counts - self.begins_inside[flat_ids]
        return [
            pa.ListArray.from_arrays(list_offsets, positions)
            for positions in (starts, ends)
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        tokens = self.token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > self.unknown), self.unknown, flat_ids)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(list_lengths(ids)), tokens), b""
        )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> _Codec:
    """Return the codec cached across a worker's tasks, releasing unused memory after building it."""
    codec = _Codec(definition)
    pa.system_memory_pool().release_unused()
    return codec


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that precedes a word. Return the pieces and each text's offset into them.

    The split pattern always starts a match there, so the pieces produce the same tokens as the full text.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_split = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_split[space_indices] = ~_IS_SPACE_LEAD_BYTE[data[space_indices + 1]]
    is_split[offsets - offsets[0]] = True
    splits = np.flatnonzero(is_split) + offsets[0]
    return pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    ), np.searchsorted(splits, offsets)


def _encode_batches(
    shipped: Broadcast,
    names: list[str],
    offsets: bool,
    round_trip: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        codec = _get_codec(shipped.value)
        ids = codec.encode(batch["text"])
        result_cols = [
            ids,
            *(codec.offsets(ids) if offsets else []),
            *([codec.decode(ids)] if round_trip else []),
        ]
        yield pa.record_batch([*batch.columns[1:], *result_cols], names=names)
        pa.default_memory_pool().release_unused()


def _decode_batches(
    shipped: Broadcast, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codec = _get_codec(shipped.value)
        for start, end in balanced_ranges(
            list_lengths(batch["ids"]), _SLICE_BYTES // 4
        ):
            ids, *passthrough_cols = batch.slice(start, end - start).columns
            yield pa.record_batch([*passthrough_cols, codec.decode(ids)], names=names)
