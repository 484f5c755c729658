"""Encode documents as token id sequences using a sharded vocabulary table of any size.

Documents are tokenised in chunks of a few megabytes. Only each chunk's distinct words are shuffled to the vocabulary
shards for counting or lookup, so even the most frequent word is one row per chunk. Ids are assigned by descending
count: frequent words take few bytes, and the count of any id can be derived from one entry per distinct count.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, pmod

from wildtally.files import arrow_location, passing_folder
from wildtally.functions.columns import fill_null
from wildtally.llm.arrays import (
    list_lengths,
    to_single_row_list,
    ranges,
    split_words,
    slice_text_batches,
)
from wildtally.llm.id_blocks import (
    BLOCK_SCHEMA,
    ShardRouter,
    iter_shard_batches,
    pack_block,
    unpack_block,
    unpack_blocks,
)
from wildtally.llm.tables import WRITE_SETTINGS, save_sorted
from wildtally.llm.text import to_valid_utf8
from wildtally.operators.numbering import with_offsets
from wildtally.session import temporary_settings

START, UNKNOWN, FIRST_WORD = 0, 1, 2
# The end-of-text token is a string that cannot collide with any word.
END_OF_TEXT = "\n"
# A chunk's id is the sequence number of its first document; the remaining documents are numbered consecutively.
CHUNK_SCHEMA = "chunk long, doc_ids array<long>, trains array<boolean>, lengths array<long>, tokens binary"

_CHUNK_BYTES = 16 << 20
# Multi-megabyte rows need small row groups and a size check after every row. Values never repeat and are mostly
# compressed already, so disable dictionary encoding and use a low compression level.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table with options tuned for large rows, and read it back."""
    arrow_settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": _CHUNK_BYTES * 3 // 4
    }
    with temporary_settings(df.sparkSession, WRITE_SETTINGS | arrow_settings):
        df.write.options(**_LARGE_ROW_OPTIONS).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_shard(path: str, shard: int) -> dict[str, pa.Scalar] | None:
    """Read a shard's single row from a table partitioned by ``shard``, or return None. Runs inside a task."""
    filesystem, shard_dir = arrow_location(f"{path}/shard={shard}")
    for file_info in filesystem.get_file_info(
        arrow_fs.FileSelector(shard_dir, allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            table = pq.ParquetFile(file_info.path, filesystem=filesystem).read(
                use_threads=False
            )
            return {name: table[name][0] for name in table.column_names}
    return None


def tokenise(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenise documents into chunks whose ``tokens`` index their distinct ``words``, packed with training counts."""
    texts = docs.select(
        col("doc_id").cast("long"), fill_null(is_training, False), to_valid_utf8("text")
    )
    return texts.toDF("doc_id", "trains", "text").mapInArrow(
        _tokenise_batches, f"{CHUNK_SCHEMA}, words binary"
    )


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary table with one row per shard: ``words`` by descending count, and their ``runs`` of equal count.

    Each run stores its first word id (``first_id``), its number of words (``size``) and their shared ``count``.
    """

    path: str
    shards: int
    fan_out: int

    @property
    def route(self) -> ShardRouter:
        return ShardRouter(self.shards, self.fan_out)

    def learn(self, tokenised: DataFrame) -> DataFrame:
        """Build and write the vocabulary table from the training documents, and return all its runs."""
        blocks = self.route.deliver(
            tokenised.select("words").mapInArrow(self._send_counts, BLOCK_SCHEMA)
        )
        schema = (
            "shard int, words array<string>, runs array<struct<count long, size long>>"
        )
        with passing_folder(tokenised.sparkSession) as temp_dir:
            word_counts = write_table(
                blocks.groupBy("shard").applyInArrow(_count_words, schema),
                f"{temp_dir}/words",
            )
            runs = save_sorted(
                word_counts.select("shard", inline("runs")), [desc("count"), "shard"]
            ).rows
            runs_sql = f"sort_array(collect_list(struct(offset + {FIRST_WORD} AS first_id, size, count))) AS runs"
            shard_runs = with_offsets(runs, "size").groupBy("shard").agg(expr(runs_sql))
            vocabulary = write_table(
                word_counts.drop("runs").join(shard_runs, "shard"), self.path, ["shard"]
            )
        return vocabulary.select(inline("runs"))

    def translate(self, tokenised: DataFrame) -> DataFrame:
        """Map chunk-local ``tokens`` to vocabulary ids, cogrouping chunks and lookup responses by ``home`` shard."""
        router = ShardRouter(tokenised.count() + 1, self.fan_out)
        sharded_chunks = tokenised.withColumn(
            "home", pmod(F.hash("chunk"), router.shards)
        )
        requests = sharded_chunks.select("home", "chunk", "words").mapInArrow(
            self._ask, BLOCK_SCHEMA
        )
        responses = router.deliver(
            self.route.at_shards(requests).mapInArrow(
                partial(self._answer, router), BLOCK_SCHEMA
            )
        )
        cogrouped = (
            sharded_chunks.drop("words")
            .groupBy("home")
            .cogroup(responses.groupBy("shard"))
        )
        return cogrouped.applyInArrow(_remap_token_ids, CHUNK_SCHEMA)

    def _send_counts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for counts, hashes, words in (
            unpack_block(packed.as_py())
            for batch in batches
            for packed in batch["words"]
        ):
            nonzero = np.flatnonzero(counts)
            yield self.route.send(
                hashes[nonzero] % self.shards, [counts[nonzero], words.take(nonzero)]
            )

    def _ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            _, hashes, words = unpack_block(chunk["words"])
            reply_to = (np.full(len(words), chunk[name]) for name in ("chunk", "home"))
            yield self.route.send(
                hashes % self.shards, [np.arange(len(words)), *reply_to, words]
            )

    def _answer(
        self, router: ShardRouter, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, (local_ids, chunk_ids, home_shards, words) in iter_shard_batches(
            batches
        ):
            ids = np.full(len(words), UNKNOWN)
            if row := read_shard(self.path, shard):
                word_ids = ranges(
                    *(
                        row["runs"].values.field(name).to_numpy()
                        for name in ("first_id", "size")
                    )
                )
                ids = (
                    pa.array(word_ids)
                    .take(pc.index_in(words, row["words"].values))
                    .fill_null(UNKNOWN)
                    .to_numpy()
                )
            yield router.send(home_shards, [local_ids, chunk_ids, ids])


def _tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_id = TaskContext.get().partitionId() << 32
    for batch in slice_text_batches(batches, _CHUNK_BYTES):
        word_lists = split_words(pc.ascii_lower(batch["text"]).cast(pa.string()))
        encoded = word_lists.values.dictionary_encode()
        n_words = list_lengths(word_lists)
        words = pa.concat_arrays([encoded.dictionary, pa.array([END_OF_TEXT])])
        local_ids = np.insert(
            encoded.indices.to_numpy(), np.cumsum(n_words), len(words) - 1
        )
        is_training = batch["trains"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            local_ids[np.repeat(is_training, n_words + 1)], minlength=len(words)
        )
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        chunk = {
            "chunk": pa.array([chunk_id], pa.int64()),
            "doc_ids": to_single_row_list(batch["doc_id"]),
            "trains": to_single_row_list(batch["trains"]),
            "lengths": to_single_row_list(n_words + 1),
            "tokens": [pack_block([local_ids])],
            "words": [
                pack_block(
                    [
                        counts,
                        np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64),
                        words,
                    ]
                )
            ],
        }
        chunk_id += len(batch)
        yield pa.record_batch(chunk)


def _count_words(blocks: pa.Table) -> pa.Table:
    partial_counts, words = unpack_blocks(blocks)
    encoded = words.dictionary_encode()
    counts = np.bincount(encoded.indices.to_numpy(), partial_counts).astype(np.int64)
    distinct_counts, run_sizes = np.unique(counts, return_counts=True)
    runs = pa.StructArray.from_arrays(
        [distinct_counts[::-1], run_sizes[::-1]], ["count", "size"]
    )
    sorted_words = encoded.dictionary.take(np.argsort(-counts))
    return pa.table(
        {
            "shard": blocks["shard"][:1],
            "words": to_single_row_list(sorted_words),
            "runs": to_single_row_list(runs),
        }
    )


def _remap_token_ids(chunks: pa.Table, answers: pa.Table) -> pa.Table:
    local_ids, chunk_ids, vocabulary_ids = unpack_blocks(answers)
    tokens = []
    for chunk_id, packed in zip(
        chunks["chunk"].to_pylist(), chunks["tokens"], strict=True
    ):
        indices = np.flatnonzero(chunk_ids == chunk_id)
        id_map = np.empty(len(indices), np.int64)
        id_map[local_ids[indices]] = vocabulary_ids[indices]
        tokens.append(pack_block([id_map[unpack_block(packed.as_py())[0]]]))
    return chunks.drop_columns(["home", "tokens"]).append_column(
        "tokens", pa.array(tokens, pa.binary())
    )
