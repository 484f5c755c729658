"""Split CSV files of any size at record boundaries, even when quoted fields contain line breaks.

Whether a line starts inside a quoted field depends on all preceding content. Tasks therefore scan their byte
ranges speculatively under both quote states (Ge et al., "Speculative Distributed CSV Data Parsing", 2019).
Chaining the results, one row per range, resolves the record boundaries and each split's first record number.
"""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wildtally.files import arrow_location
from wildtally.session import get_shuffle_partitions
from wildtally.sources.folders import decode_files

# In these encodings, the quote, comma and line break bytes never occur inside another character.
ENCODINGS = ("utf-8", "latin-1", "cp1252")
_CODECS = {codecs.lookup(encoding).name for encoding in ENCODINGS}

# As in the ``csv`` module, quoting can only begin at the start of a field. Blank lines belong to the next record.
_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_RECORD_PATTERN = re.compile(
    rb"[\r\n]*+(?=[^\r\n])%b(?:,%b)*+" % (_FIELD_PATTERN, _FIELD_PATTERN)
)
_READ_AHEAD_BYTES = 1 << 14
_RANGE_SCAN_SCHEMA = (
    "file_path string, file_encoding string, start bigint, end bigint, decodable boolean, "
    "readings array<struct<start bigint, records bigint, ends_quoted boolean>>"
)
_SPLIT_SCHEMA = "file_id bigint, file_encoding string, file_path string, start bigint, end bigint, first_no bigint"


def compute_splits(raw_files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return record-aligned byte ranges (``start`` to ``end``), distributed across tasks. The header is record 0.

    ``first_no`` is the split's first record number. An undecodable file yields one split with a null ``file_path``.
    """
    num_partitions = get_shuffle_partitions(raw_files_df.sparkSession)
    ranges_df = (
        raw_files_df.selectExpr(
            "*", f"explode(sequence(0, file_size - 1, {split_bytes})) AS start"
        )
        .selectExpr(
            "file_id",
            "file_path",
            "file_encoding",
            "start",
            f"least(start + {split_bytes}, file_size) AS end",
        )
        .repartition(num_partitions, "file_id", "start")
    )
    scans_df = decode_files(
        ranges_df, _scan_byte_range, _RANGE_SCAN_SCHEMA, ranges_df.columns[1:]
    )
    return (
        scans_df.groupBy("file_path")
        .applyInArrow(_resolve_split_boundaries, _SPLIT_SCHEMA)
        .repartition(num_partitions, "file_id", "start")
    )


def read_split(path: str, start: int, end: int) -> bytes:
    """Read a split as standalone CSV content, prepending the file's header if needed."""
    with _open(path) as source:
        body = source.read_at(end - start, start)
        if not start:
            return body
        buffer = b""
        while len(header := extract_header(buffer)) == len(buffer) and (
            chunk := source.read_at(_READ_AHEAD_BYTES, len(buffer))
        ):
            buffer += chunk
        return header + b"\n" + body


def extract_header(content: bytes) -> bytes:
    """Return ``content`` up to the end of its first record, or all of it if it has no records."""
    header_match = _RECORD_PATTERN.match(
        content, len(codecs.BOM_UTF8) if content.startswith(codecs.BOM_UTF8) else 0
    )
    return content[: header_match.end()] if header_match else content


def decode(content: bytes, encoding: str | None, errors: str = "strict") -> str | None:
    """Decode ``content``, stripping any UTF-8 BOM. Return ``None`` on failure or an encoding not in ``ENCODINGS``."""
    try:
        codec = codecs.lookup(encoding or "utf-8").name
        return (
            content.removeprefix(codecs.BOM_UTF8).decode(codec, errors)
            if codec in _CODECS
            else None
        )
    except (UnicodeError, LookupError):
        return None


def _open(path: str) -> pa.NativeFile:
    filesystem, fs_path = arrow_location(path)
    return filesystem.open_input_file(fs_path)


def _find_line_start(source: pa.NativeFile, offset: int) -> int:
    while offset and (chunk := source.read_at(_READ_AHEAD_BYTES, offset)):
        if line_break := re.search(rb"[\r\n]", chunk):
            return offset + line_break.end()
        offset += len(chunk)
    return offset


def _scan_byte_range(
    path: str, encoding: str | None, start: int, end: int
) -> Iterator[tuple]:
    """Scan a line-aligned byte range for records under both initial quote states: unquoted, then quoted."""
    with _open(path) as source:
        start, end = _find_line_start(source, start), _find_line_start(source, end)
        content = source.read_at(end - start, start)
    candidate_parses = []
    for in_quotes, data in enumerate(
        [content if start else content.removeprefix(codecs.BOM_UTF8), b'"' + content]
    ):
        record_ends = [match.end() for match in _RECORD_PATTERN.finditer(data)]
        candidate_parses.append(
            (
                start + record_ends[0] - 1 if in_quotes else start,
                len(record_ends) - in_quotes,
                record_ends[-1:] == [len(data)],
            )
        )
    yield path, encoding, start, end, decode(
        content, encoding
    ) is not None, candidate_parses


def _resolve_split_boundaries(surveys: pa.Table) -> pa.Table:
    range_scans = surveys.sort_by(
        [("start", "ascending"), ("end", "ascending")]
    ).to_pylist()
    is_decodable = all(scan["decodable"] for scan in range_scans)
    starts = [0]
    first_record_nos = [0]
    record_count = 0
    in_quotes = False
    for scan in range_scans if is_decodable else ():
        parse_result = scan["readings"][in_quotes]
        if record_count and parse_result["records"]:
            starts.append(parse_result["start"])
            first_record_nos.append(record_count)
        record_count = record_count + parse_result["records"]
        in_quotes = parse_result["ends_quoted"]
    file_columns = {
        name: pa.repeat(surveys[name][0], len(starts))
        for name in ("file_id", "file_encoding", "file_path")
    }
    if not is_decodable:
        file_columns["file_path"] = pa.nulls(1, surveys["file_path"].type)
    return pa.table(
        {
            **file_columns,
            "start": starts,
            "end": [*starts[1:], range_scans[-1]["end"]],
            "first_no": first_record_nos,
        }
    )
