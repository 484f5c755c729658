"""Read raw CSV exports, each with its own encoding and header.

Spark's CSV reader applies one header and one encoding to all files, accepts invalid bytes, cannot number records
and cannot split a file with quoted line breaks. Instead, Python tasks parse the files into string fields, which
Spark then casts. Large files are split first, so no single task has to load or parse one in full.
"""

import csv
import io
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wildtally.schema import NUMERIC_COLUMNS, SIGHTING_COLUMNS, SIGHTING_HEADERS
from wildtally.session import SizeThreshold
from wildtally.sources.csv_pieces import (
    compute_splits,
    decode,
    extract_header,
    read_split,
)
from wildtally.sources.folders import decode_files, iter_rows

EMPTY_FILE = "empty_file"
UNDECODABLE_FILE = "undecodable_file"
TOO_MANY_FIELDS = "too_many_fields"

# Missing-value markers that spreadsheets and statistics tools write to CSV.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Maximum size of a file parsed by a single task, and the split size for larger files.
WHOLE_FILE_BYTES = SizeThreshold("spark.wildtally.wholeFileBytes", 4 << 20)
_CHARACTERS_PER_BATCH = 4 << 20


def scan_exports(
    raw_files_df: DataFrame, columns: Sequence[str] = SIGHTING_COLUMNS
) -> DataFrame:
    """Return one row per record, numbered from 1 within each ``export_id``, plus a file-level row numbered 0.

    ``columns`` hold raw strings, ``reason`` is the rejection reason for a record or file, and ``header_mask`` is
    used by ``header_has_column``. The files must come from a folder so that tasks can read splits by path.
    """
    max_bytes = WHOLE_FILE_BYTES.of(raw_files_df.sparkSession)
    # This filter is pushed down to the file source, so large files are never loaded here.
    small_files_df = raw_files_df.filter(f"file_size <= {max_bytes}").select(
        "file_id", "file_encoding", "file_bytes"
    )
    splits_df = compute_splits(
        raw_files_df.filter(f"file_size > {max_bytes}"), max_bytes
    )
    inputs_df = small_files_df.unionByName(splits_df, allowMissingColumns=True)

    schema = [
        "export_id bigint, record_no bigint, header_mask bigint, reason string, raw_fields array<string>"
    ]
    schema += [f"{name} string" for name in columns]
    return inputs_df.mapInArrow(
        partial(_parse_csv_batches, list(columns)), ", ".join(schema)
    )


def scan_headers(raw_files_df: DataFrame) -> DataFrame:
    """Return the ``export_id`` and ``header_mask`` of each file, ignoring everything after the header."""
    return decode_files(
        raw_files_df, _read_header_mask, "header_mask bigint"
    ).withColumnRenamed("file_id", "export_id")


def cast_fields(df: DataFrame) -> DataFrame:
    """Cast any numeric sighting columns to double, and replace null tokens with null in the other sighting columns."""
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)

    def build_cast_expr(name: str) -> str:
        if name in NUMERIC_COLUMNS:
            return f"if({name} RLIKE r'{DECIMAL_PATTERN}', try_cast({name} AS double), NULL) AS {name}"
        if name in SIGHTING_HEADERS:
            return f"if({name} IN ({null_tokens_sql}), NULL, {name}) AS {name}"
        return name

    return df.selectExpr(*map(build_cast_expr, df.columns))


def get_accepted_records(scanned_df: DataFrame) -> DataFrame:
    """Return ``export_id``, ``record_no``, ``header_mask`` and the typed sighting columns of each valid record."""
    return cast_fields(
        scanned_df.filter("record_no > 0 AND reason IS NULL").drop(
            "reason", "raw_fields"
        )
    )


def get_rejections(scanned_df: DataFrame) -> DataFrame:
    """Return rejected records with their raw fields, and rejected files with a null ``record_no``."""
    rejected_df = scanned_df.filter("reason IS NOT NULL")
    return rejected_df.selectExpr(
        "export_id", "nullif(record_no, 0) AS record_no", "reason", "raw_fields"
    )


def header_has_column(column: str) -> Column:
    """Return a predicate that is true when the header of the row's source file contains the sighting ``column``."""
    return expr(f"getbit(header_mask, {SIGHTING_COLUMNS.index(column)}) = 1")


class _RecordChunk(NamedTuple):
    """Consecutive records from one file. Record 0 is an empty placeholder that represents the file itself."""

    export_id: int
    first_no: int
    header: list[str]
    reason: str | None
    records: list[list[str]]


def _records(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return filter(None, csv.reader(io.StringIO(text, newline="")))


def _compute_header_mask(header: list[str]) -> int:
    return sum(
        1 << bit for bit, name in enumerate(SIGHTING_HEADERS.values()) if name in header
    )


def _read_header_mask(content: bytes, encoding: str | None) -> Iterator[tuple]:
    yield (
        _compute_header_mask(
            next(
                _records(
                    decode(extract_header(content), encoding, errors="replace") or ""
                ),
                [],
            )
        ),
    )


def _parse_csv_batches(
    columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks, char_count = [], 0
    for export_id, encoding, content, path, start, end, first_no in iter_rows(batches):
        content = read_split(path, start, end) if path else content
        text = None if content is None else decode(content, encoding)
        header, *records = list(_records(text or "")) or [[]]
        reason = UNDECODABLE_FILE if text is None else None if header else EMPTY_FILE
        chunks.append(
            _RecordChunk(
                export_id,
                first_no or 0,
                header,
                reason,
                records if first_no else [[], *records],
            )
        )
        char_count += len(text or "")
        if char_count >= _CHARACTERS_PER_BATCH:
            yield _build_record_batch(columns, chunks)
            chunks, char_count = [], 0
    if chunks:
        yield _build_record_batch(columns, chunks)


def _build_record_batch(
    columns: list[str], chunks: list[_RecordChunk]
) -> pa.RecordBatch:
    """Build an Arrow batch by flattening all fields into one array and selecting each column by header position."""
    export_ids, first_record_nos, headers, reasons, records = zip(*chunks, strict=True)
    record_counts = np.array([len(chunk_records) for chunk_records in records])
    chunk_indices = np.repeat(np.arange(len(chunks)), record_counts)
    fields = pa.array(list(chain.from_iterable(records)), pa.list_(pa.string()))
    offsets = fields.offsets.to_numpy()[:-1]
    field_counts = fields.value_lengths().to_numpy()
    has_extra_fields = (
        field_counts > np.array([len(header) for header in headers])[chunk_indices]
    )
    arrays = {
        "export_id": np.array(export_ids)[chunk_indices],
        "record_no": np.arange(len(chunk_indices))
        + (np.array(first_record_nos) - (record_counts.cumsum() - record_counts))[
            chunk_indices
        ],
        "header_mask": np.array([_compute_header_mask(header) for header in headers])[
            chunk_indices
        ],
        "reason": pc.if_else(
            has_extra_fields,
            TOO_MANY_FIELDS,
            pa.array(reasons, pa.string()).take(chunk_indices),
        ),
        "raw_fields": fields.take(
            pa.array(np.arange(len(chunk_indices)), mask=~has_extra_fields)
        ),
    }
    for name in columns:
        header_name = SIGHTING_HEADERS[name]
        field_indices = np.array(
            [
                header.index(header_name) if header_name in header else len(header)
                for header in headers
            ]
        )[chunk_indices]
        arrays[name] = fields.values.take(
            pa.array(
                offsets + field_indices,
                mask=has_extra_fields | (field_indices >= field_counts),
            )
        )
    return pa.record_batch(arrays)
