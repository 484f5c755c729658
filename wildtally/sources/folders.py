"""Read raw files into DataFrames with one row per file.

The columns are ``file_id``, ``file_path``, ``file_encoding``, ``received_at``, ``file_size`` and ``file_bytes``.
A file in a landing folder may carry metadata in its name: ``<id>~<epoch microseconds>~<encoding>~<name>``. Any
other file gets a hash of its relative path as its ID, its modification time as ``received_at``, and the default
encoding.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wildtally import files
from wildtally.files import arrow_location
from wildtally.sources.tables import read_table, table_path

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
ROWS_PER_BATCH = 10_000
BYTES_PER_TASK = 32 << 20
FILES_PER_TASK = 1_000

_FILE_NAME_PATTERN = r"/(-?\d+)~(-?\d*)~([^~/]*)~[^/]*$"

# SQL expressions that map each archive table to file_id, file_encoding, received_at and file_bytes.
_ARCHIVE_COLUMNS = {
    "occurrence_exports": ("export_id", "file_encoding", "received_at", "file_bytes"),
    "trait_workbooks": ("workbook_id", "string(NULL)", "received_at", "file_bytes"),
    "boundary_files": ("file_id", "'utf-8'", "timestamp(NULL)", "binary(kml)"),
}


def read_archive(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw files stored as rows of an archive table in ``data_dir``."""
    file_id_expr, encoding_expr, received_at_expr, content_expr = _ARCHIVE_COLUMNS[
        table_name
    ]
    return read_table(spark, data_dir, table_name).selectExpr(
        f"{file_id_expr} AS file_id",
        "string(NULL) AS file_path",
        f"{encoding_expr} AS file_encoding",
        f"{received_at_expr} AS received_at",
        f"bigint(length({content_expr})) AS file_size",
        f"{content_expr} AS file_bytes",
    )


def read_repartitioned_archive(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_archive``, but repartition small tables, since decoding is slow enough to justify the shuffle."""
    archive_df = read_archive(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        files.size_bytes(spark, table_path(data_dir, table_name))
        < parallelism * BYTES_PER_TASK
    )
    return archive_df.repartition(parallelism, "file_id") if is_small else archive_df


def restore_files(raw_files_df: DataFrame, folder: str) -> None:
    """Write raw files to a landing folder, using metadata-only file names that are valid on any file system."""
    target_path = files.qualify_path(raw_files_df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_location(target_path)
        filesystem.create_dir(root)
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["file_bytes"], strict=True
            ):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    named_files_df = raw_files_df.selectExpr(
        r"""concat_ws('~', string(file_id), coalesce(string(unix_micros(received_at)), ''),
                      regexp_replace(coalesce(file_encoding, ''), r'[^\w-]', '_'), 'restored') AS name""",
        "file_bytes",
    )
    named_files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def restore_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Extract an archive table into a new scratch folder for re-ingestion and return the folder path."""
    folder = files.scratch_folder(spark)
    restore_files(read_archive(spark, data_dir, table_name), folder)
    return folder


def read_folder(
    spark: SparkSession, folder: str, default_encoding: str | None = None
) -> DataFrame:
    """Recursively read the raw files in ``folder``, including empty files. ``folder`` may also be a single file."""
    binary_files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    raw_files_df = _add_file_metadata(
        binary_files_df.unionByName(_list_empty_files(spark, folder)),
        folder,
        default_encoding,
    )
    return partition_files_by_size(
        raw_files_df, files.file_count(spark, folder), files.size_bytes(spark, folder)
    )


def stream_folder(
    spark: SparkSession, folder: str, default_encoding: str, batch_bytes: int
) -> DataFrame:
    """Stream raw files as they arrive in ``folder``, oldest first. Spark skips empty ones; see ``read_empty_files``."""
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return _add_file_metadata(
        reader.schema(BINARY_FILE_SCHEMA).load(folder), folder, default_encoding
    )


def read_empty_files(
    spark: SparkSession, folder: str, default_encoding: str | None = None
) -> DataFrame:
    """Return a row for each zero-byte file in ``folder``, since Spark's file sources skip them."""
    return _add_file_metadata(
        _list_empty_files(spark, folder), folder, default_encoding
    )


def partition_files_by_size(
    raw_files_df: DataFrame, file_count: int, size_bytes: int
) -> DataFrame:
    """Coalesce by total size and file count. By default, Spark packs only a few dozen files per task, however small."""
    parallelism = raw_files_df.sparkSession.sparkContext.defaultParallelism
    return raw_files_df.coalesce(
        max(parallelism, size_bytes // BYTES_PER_TASK, file_count // FILES_PER_TASK)
    )


def decode_files(
    raw_files_df: DataFrame,
    decoder: Callable[..., Iterable[tuple]],
    schema: str,
    arguments: Sequence[str] = ("file_bytes", "file_encoding"),
) -> DataFrame:
    """Call ``decoder`` on each file's ``arguments`` columns and return rows of ``file_id`` plus ``schema``."""
    output_schema = StructType.fromDDL(f"file_id bigint, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file_id, *row)
            for file_id, *values in iter_rows(batches)
            for row in decoder(*values)
        )
        for chunk in batched(rows, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return raw_files_df.select("file_id", *arguments).mapInArrow(
        decode_batches, output_schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-byte files in an executor task to keep the directory listing off the driver."""
    qualified_path = files.qualify_path(spark, folder)

    def find_empty_files() -> Iterator[tuple]:
        filesystem, root = arrow_location(qualified_path)
        root_info = filesystem.get_file_info(root)
        for entry in (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(arrow_fs.FileSelector(root, recursive=True))
        ):
            if entry.size == 0 and not re.search(
                "/[._]", relative_path := entry.path.removeprefix(root)
            ):
                yield qualified_path + relative_path, entry.mtime, 0, b""

    single_row_df = spark.range(1, numPartitions=1).toDF("file_id")
    return decode_files(
        single_row_df, find_empty_files, BINARY_FILE_SCHEMA, arguments=()
    ).drop("file_id")


def _add_file_metadata(
    binary_files_df: DataFrame, folder: str, default_encoding: str | None
) -> DataFrame:
    relative_path_expr = f"substring(path, {len(files.qualify_path(binary_files_df.sparkSession, folder)) + 2})"
    name_expr = (
        f"coalesce(nullif({relative_path_expr}, ''), substring_index(path, '/', -1))"
    )
    file_id_expr, micros_expr, encoding_expr = (
        f"nullif(regexp_extract(path, r'{_FILE_NAME_PATTERN}', {group}), '')"
        for group in (1, 2, 3)
    )
    return binary_files_df.select(
        expr(
            f"coalesce(try_cast({file_id_expr} AS bigint), shiftrightunsigned(xxhash64({name_expr}), 1)) AS file_id"
        ),
        expr("path AS file_path"),
        coalesce(expr(encoding_expr), lit(default_encoding)).alias("file_encoding"),
        expr(
            f"coalesce(timestamp_micros(try_cast({micros_expr} AS bigint)), modificationTime) AS received_at"
        ),
        expr("length AS file_size"),
        expr("content AS file_bytes"),
    )
