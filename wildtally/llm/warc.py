"""Read web archives (WARC, ISO 28500): split files into records, parse them into columns and canonicalise URLs."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    instr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    unhex,
    upper,
    when,
)

from wildtally.functions.columns import ColumnOrName, evaluate_once, fill_null
from wildtally.llm.text import bind

# Query parameters used only to track traffic sources.
_TRACKING_PARAM_PATTERN = "^(?:utm_[^=]*|gclid|fbclid)(?:=|$)"
_BATCH_BYTES = 16 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, each under 2 GB, into parsed records with their source ``file``.

    For a corrupt file, records before the corruption are kept and one row with a null ``warc_type`` replaces the rest.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    return parse_records(
        files.mapInArrow(_split_warc_files, "file string, record binary")
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Replace the binary WARC ``record`` column with its parsed fields. Missing or malformed fields are null.

    ``http_headers`` holds the header lines as text, and ``payload`` the raw bytes after them. A record is
    ``truncated`` if it has a ``WARC-Truncated`` header or is shorter than its declared length.
    """
    record = col("record").cast("binary")
    warc_head = substring_index(record.cast("string"), "\r\n\r\n", 1)

    def get_header(name: str) -> Column:
        return header_value(warc_head, name)

    content_length = get_header("Content-Length").try_cast("int")
    block = substring(record, octet_length(warc_head) + 5, content_length)
    # Servers may end lines with a bare line feed.
    http_head = substring_index(
        substring_index(block.cast("string"), "\n\r\n", 1), "\n\n", 1
    )
    separator_length = when(
        substring(block, octet_length(http_head) + 2, 1) == b"\r", 2
    ).otherwise(1)
    columns = {
        "record_id": get_header("WARC-Record-ID"),
        "warc_type": lower(get_header("WARC-Type")),
        "target_uri": btrim(get_header("WARC-Target-URI"), lit("<>")),
        "captured_at": try_to_timestamp(get_header("WARC-Date")),
        "payload_digest": get_header("WARC-Payload-Digest"),
        "truncated": get_header("WARC-Truncated").isNotNull()
        | fill_null(length(block) < content_length, True),
        "http_status": regexp_extract(http_head, r"\AHTTP/\S+ +(\d{3})", 1).try_cast(
            "int"
        ),
        "http_headers": regexp_extract(http_head, r"(?s)\AHTTP/[^\n]*\n(.*)", 1),
        "payload": substr(block, octet_length(http_head) + 2 + separator_length),
    }
    return raw_records.withColumns(columns).drop("record")


def header_value(headers: ColumnOrName, name: str) -> Column:
    """Return the first value of the header ``name`` (case-insensitive), or null if it is missing or blank."""
    value = regexp_extract(
        concat(lit("\n"), headers), rf"\n(?i){name}:[ \t]*([^\r\n]*[^\s])", 1
    )
    return nullif(value, lit(""))


def header_fields(headers: ColumnOrName) -> Column:
    """Parse headers into an array of (``name``, ``value``) structs, unfolding continuation lines."""
    unfolded = regexp_replace(fill_null(headers, ""), r"\r?\n[ \t]+", " ")
    lines = F.filter(split(unfolded, "\n"), lambda line: line.contains(":"))

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t\r"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    return transform(lines, parse_field)


def with_canonical_url(df: DataFrame, url_col: str) -> DataFrame:
    """Add ``canonical_url``: the normalised form of ``url_col``, or null if it is not an absolute URL.

    Scheme and host are lowercased. User names, default ports, fragments, dot segments and tracking parameters
    are dropped. Percent-encoding is normalised as in RFC 3986, and query parameters are sorted by name.
    """
    pattern = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]+)([^?#\s]*)(?:\?([^#\s]*))?"

    def add_sort_key(param: Column, index: Column) -> Column:
        return struct(substring_index(param, "=", 1), index, param.alias("pair"))

    def canonicalise(url: Column) -> Column:
        scheme, authority, path, query = (
            regexp_extract(url, pattern, group) for group in range(1, 5)
        )
        origin = regexp_replace(
            lower(concat(scheme, lit("://"), authority)), r"\.?(:\d+|):?$", "$1"
        )
        origin = regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
        params = F.filter(
            split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
        keyed_params = transform(params, add_sort_key)
        query = nullif(array_join(sort_array(keyed_params).pair, "&"), lit(""))
        return when(
            url.rlike(pattern),
            concat_ws("?", concat(origin, _remove_dot_segments(path)), query),
        )

    escaped_url = replace(trim(url_col), lit(" "), lit("%20"))
    return df.withColumn(
        "canonical_url",
        evaluate_once(bind(_normalise_percent_encoding(escaped_url), canonicalise)),
    )


def _normalise_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalise(part: Column) -> Column:
        hex_code = upper(substring(part, 2, 2))
        suffix = substr(part, lit(4))
        is_unreserved = part.rlike(
            "(?i)^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
        )
        replacement = when(is_unreserved, unhex(hex_code).cast("string")).otherwise(
            concat(lit("%"), hex_code)
        )
        return when(
            part.rlike(r"^%\p{XDigit}{2}"), concat(replacement, suffix)
        ).otherwise(part)

    return when(
        url.contains("%"), concat_ws("", transform(split(url, "(?=%)"), normalise))
    ).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)$", "$1/"), lit(2)), "/")
    return aggregate(segments, lit(""), apply_segment)


def _split_warc_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(path: str, records: list[bytes]) -> pa.RecordBatch:
        paths = pa.array([path] * len(records), pa.string())
        return pa.record_batch(
            {"file": paths, "record": pa.array(records, pa.binary())}
        )

    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        records, size_bytes = [], 0
        for record in _records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        ):
            if size_bytes > _BATCH_BYTES:
                yield build_batch(path, records)
                records, size_bytes = [], 0
            records.append(record)
            size_bytes += len(record)
        yield build_batch(path, records)


def _records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield a file's records, split by ``Content-Length``. On corrupt input, yield an empty record and stop."""
    try:
        for line in stream:
            if not line.strip():
                continue
            header_lines = [line]
            while line.startswith(b"WARC/") and header_lines[-1].strip():
                header_lines.append(stream.readline())
            length_match = re.search(
                rb"(?i)\nContent-Length:[ \t]*(\d{1,10})\s", b"".join(header_lines)
            )
            if not length_match:
                yield b""
                return
            yield b"".join([*header_lines, stream.read(int(length_match[1]))])
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""
