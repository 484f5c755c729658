import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import lit

from tests.llm.corpus import connect_duckdb, documents, edge_case_rows
from tests.support import assert_same_rows
from wildtally.llm.byte_bpe import (
    DEFAULT_RANKS,
    decode_ids,
    encode_texts,
    load_tokenizer,
)
from wildtally.llm.queries import run_byte_bpe
from wildtally.sources.tables import create_small_dataframe

# The GPT-2 pre-tokenization regex.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "​",
    "'s",
    "'",
    "'LL",
    "the",
    "é",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "漢",
    "🦜",
    "12",
    "٣",
    "...",
    "\x00",
    "<|endoftext|>",
    "aaaa",
    "—",
    "﻿",
    "᠎",
]


def ranks_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def tiktoken_encoding(name: str = DEFAULT_RANKS) -> tiktoken.Encoding:
    lines = Path(ranks_file(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def test_job_matches_tiktoken(spark, corpus_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests, len(text)

    encoding = tiktoken_encoding()
    rows = (
        connect_duckdb(corpus_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    assert_same_rows(
        run_byte_bpe(spark, str(corpus_dir)), [build_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_ids_offsets_and_round_trip_for_edge_case_texts(spark, name):
    rng = random.Random(3)
    encoding = tiktoken_encoding(name)
    tokenizer = load_tokenizer(ranks_file(name))
    rows = [
        *edge_case_rows(),
        (0, "ab" * 5000),
        *(
            (i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=i % 25)))
            for i in range(3000)
        ),
    ]
    encoded = encode_texts(
        documents(spark, rows), tokenizer, ["doc_id", "text", "ids"], round_trip=True
    ).collect()
    assert_same_rows([row[:2] for row in encoded], [row[:2] for row in rows])
    for row in encoded:
        text = row.text or ""
        assert row.ids == encoding.encode_ordinary(text)
        assert list(zip(row.starts, row.ends)) == tokenizer.encode(text).offsets
        assert row.decoded == text.encode()


def test_decode_preserves_bytes_of_character_split_across_slices(spark, tokenizer):
    ids = tokenizer.encode("a🦜").ids
    rows = [
        (1, ids),
        (2, ids[:2]),
        (3, ids[2:]),
        (4, None),
        (5, [ids[0], None, -1, 10**9]),
    ]
    decoded_df = decode_ids(
        create_small_dataframe(spark, rows, "doc_id long, ids array<int>"), tokenizer
    )
    full, head, tail, null_row, invalid_row = decoded_df.orderBy("doc_id").collect()
    assert (full.text, head.text, null_row.text, invalid_row.text) == (
        "a🦜",
        "a�",
        "",
        "a" + "�" * 3,
    )
    assert head.decoded + tail.decoded == full.decoded


def test_handles_all_empty_texts_invalid_utf8_and_empty_input(spark, tokenizer):
    assert [
        row.ids
        for row in encode_texts(
            documents(spark, [(1, None), (2, "")]), tokenizer
        ).collect()
    ] == [[], []]
    # Synthetic text with deliberately invalid UTF-8.
    corrupt_df = documents(spark, [(1, "")]).withColumn(
        "text", lit(b"a\xff").cast("string")
    )
    assert (
        encode_texts(corrupt_df, tokenizer, round_trip=True).first().decoded
        == "a�".encode()
    )
    assert decode_ids(
        encode_texts(documents(spark, []), tokenizer), tokenizer
    ).isEmpty()
