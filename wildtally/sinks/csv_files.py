"""Read and write the report CSV format: UTF-8, a header row, minimal quoting, and empty fields for nulls."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    spark_partition_id,
    struct,
    to_csv,
)
from pyspark.sql.types import IntegralType, StructType

from wildtally import files
from wildtally.functions.columns import ascending
from wildtally.operators.checkpoints import MeasuredFrame
from wildtally.session import SizeThreshold
from wildtally.sinks.tables import BYTES_PER_WRITER

# Reports up to this size are written as a single file that can be opened in a spreadsheet.
SINGLE_FILE_BYTES = SizeThreshold("spark.wildtally.singleFileBytes", 8 << 20)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_LINE_OPTIONS = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
    "emptyValue": ""
}


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the directory ``path`` with CSV files. Null, '' and NaN are all written as empty fields."""
    writer = (
        _format_for_csv(df, headers or {})
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )
    writer.options(**_CSV_OPTIONS, emptyValue="", partitionOverwriteMode="static").csv(
        path
    )


def _format_for_csv(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    fields = [
        f"{f'nanvl({name}, NULL)' if dtype == 'double' else name} AS `{headers.get(name, name)}`"
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*fields)


def write_sorted_csv(
    report: MeasuredFrame,
    path: str,
    order_by: Sequence[Column],
    headers: Mapping[str, str] | None = None,
) -> None:
    """Write a sorted report as a single file if it is small, otherwise as globally ordered part files.

    Ties are broken by the remaining columns, so the output is deterministic.
    """
    order_by = [*order_by, *ascending(report.rows.columns)]
    if report.size_bytes <= SINGLE_FILE_BYTES.of(report.rows.sparkSession):
        single_partition = (
            report.rows.coalesce(1) if report.is_saved else report.rows.repartition(1)
        )
        sorted_df = single_partition.sortWithinPartitions(*order_by)
    else:
        # Use the partition id as a final sort key so heavily duplicated rows can be spread across tasks.
        sorted_df = (
            report.rows.withColumn("_part", spark_partition_id())
            .orderBy(*order_by, "_part")
            .drop("_part")
        )
    write_csv(sorted_df, path, headers)


def write_csv_per_group(
    reports: MeasuredFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    headers: Mapping[str, str],
) -> None:
    """Write one directory per ``partition_by`` group. A large group stays sorted across its part files."""
    df = reports.rows.withColumn("_part", spark_partition_id())
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        reports.size_bytes // BYTES_PER_WRITER,
    )
    order_by = [*partition_by, *order_by, *ascending(df.columns)]
    sorted_df = (
        df.repartitionByRange(num_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .drop("_part")
    )
    _write_groups(sorted_df, path, partition_by, headers)


def _write_groups(
    sorted_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    headers: Mapping[str, str],
) -> None:
    """Overwrite ``path`` with partitioned CSV. Each input partition must already be sorted by ``partition_by``."""
    has_integer_keys = all(
        isinstance(sorted_df.schema[name].dataType, IntegralType)
        for name in partition_by
    )
    if (
        partition_by
        and has_integer_keys
        and files.qualify_path(sorted_df.sparkSession, path).startswith("file:")
    ):
        _write_partitions_directly(
            _format_for_csv(sorted_df, headers), path, partition_by
        )
    else:
        write_csv(sorted_df, path, headers, partition_by=partition_by)


def _write_partitions_directly(
    sorted_df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write partitioned CSV to a mounted filesystem, with each task writing directly to the final directories.

    On such a filesystem, Spark's writer would spawn subprocesses for every file and then move the files serially.
    """
    spark = sorted_df.sparkSession
    data_columns = [name for name in sorted_df.columns if name not in partition_by]

    def to_csv_line(fields: Iterable[Column]) -> Column:
        return concat(to_csv(struct(*fields), _CSV_LINE_OPTIONS), lit("\n")).cast(
            "binary"
        )

    no_marker_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        "partitionOverwriteMode": "static",
    }
    sorted_df.limit(0).write.mode("overwrite").partitionBy(*partition_by).options(
        **no_marker_options
    ).csv(path)
    header = (
        spark.range(1, numPartitions=1)
        .select(to_csv_line(map(lit, data_columns)))
        .first()[0]
    )
    path_segments = (
        expr(f"'{name}=' || coalesce(string({name}), '__HIVE_DEFAULT_PARTITION__')")
        for name in partition_by
    )
    lines = sorted_df.select(
        concat_ws("/", *path_segments),
        to_csv_line(col(f"`{name}`") for name in data_columns),
    ).toDF("folder", "line")
    write_partition = partial(
        _write_files, files.qualify_path(spark, path).removeprefix("file:"), header
    )
    lines.mapInArrow(write_partition, "files long").write.format("noop").mode(
        "append"
    ).save()
    files.write_text(spark, f"{path}/_SUCCESS", "")


def _write_files(
    root: str, header: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each of a task's files atomically, using deterministic names so that retries are idempotent."""
    file_name = f"part-{TaskContext.get().partitionId():06d}.csv"
    temp_name = f".{uuid.uuid4().hex}"
    file_count = 0
    chunks = (
        chunk for batch in batches for chunk in _join_lines_by_folder(*batch.columns)
    )
    for partition_path, partition_chunks in groupby(chunks, itemgetter(0)):
        (folder := Path(root, partition_path)).mkdir(parents=True, exist_ok=True)
        with (folder / temp_name).open("wb") as stream:
            stream.write(header)
            stream.writelines(map(itemgetter(1), partition_chunks))
        (folder / temp_name).replace(folder / file_name)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _join_lines_by_folder(
    folders: pa.Array, lines: pa.Array
) -> Iterator[tuple[str, bytes]]:
    """Concatenate consecutive lines for the same folder and return ``(folder, content)`` pairs."""
    runs = pc.run_end_encode(folders)
    grouped = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
    return zip(
        runs.values.to_pylist(),
        pc.binary_join(grouped, pa.scalar(b"", lines.type)).to_pylist(),
        strict=True,
    )


def write_csv_per_source(
    reports: MeasuredFrame,
    path: str,
    file_id_column: str,
    order_by: Sequence[str],
    headers: Mapping[str, str] | None = None,
    omit: Sequence[str] = (),
) -> None:
    """Write one sorted file per source file in ``file_id_column``. Each output's size is bounded by its source."""
    df = reports.rows.drop(*omit)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        reports.size_bytes // BYTES_PER_WRITER,
    )
    sort_keys = dict.fromkeys([*order_by, *df.columns])
    sorted_df = df.repartition(num_partitions, file_id_column).sortWithinPartitions(
        file_id_column, *ascending(sort_keys)
    )
    _write_groups(sorted_df, path, [file_id_column], headers or {})


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``. Only empty fields are parsed as null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
