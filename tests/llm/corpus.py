"""Synthetic test documents covering typical inputs and edge cases."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from wildtally.sources.tables import create_small_dataframe

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "row",
    "name",
    "count",
    "value",
    "size",
    "kept",
    "shard",
    "ids",
    "score",
    "level",
    "offset",
    "a.b",
    "part",
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text from synthetic alphabetic words with a heavily skewed frequency distribution."""
    rng = random.Random(str(seed))
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "wor" + str(word_id).translate(str.maketrans("0123456789", "aeioubdklm"))
        for word_id in word_ids
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    return " ".join(
        f"new{mark}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows with nulls, duplicates, blank texts and a very long text."""
    duplicate_row = (-5, generate_text("repeated", 40), "en", "web")
    return [
        (-1, None, None, None),
        (-2, "", "en", "web"),
        (-3, " \t\r\n\x0b\x0c ", "", ""),
        (-4, generate_text("long", 60_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (-5, generate_text("same id", 40), "en", "web"),
        (None, generate_text("no id", 40), "en", None),
        (None, generate_text("no id either", 40), None, "web"),
        (None, duplicate_row[1], "en", "web"),
        (2**63 - 1, "Größe İ 漢字 🦜🦜 nul\x00byte ÉTÉ été", "de", "Web"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs = create_small_dataframe(
        spark, padded, "doc_id long, text string, lang string, source string"
    ).repartition(3)
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    return (
        docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if add_conflicting
        else docs
    )


def extra_columns_unchanged(rows: Iterable) -> bool:
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def connect_duckdb(table_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{table_dir}/{name}.parquet'")
    return connection
