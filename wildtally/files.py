"""File utilities for any Hadoop-compatible file system, and management of the shared working directory."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_count(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, content: object) -> None:
    write_text(spark, path, json.dumps(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a hidden temporary path and rename it, so readers never see a partial write."""
    folder, file_name = path.rsplit("/", 1)
    fs, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by another job")


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def arrow_location(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Convert a qualified path to an Arrow file system and path, for Python code running on executors."""
    if qualified_path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", qualified_path))


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if current_dir and (
        not configured_dir
        or current_dir.startswith(qualify_path(spark, configured_dir))
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if not configured_dir:
        configured_dir = f"file:{tempfile.mkdtemp(prefix='wildtally-')}"
        fs, hadoop_path = _resolve_hadoop_path(spark, configured_dir)
        fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(configured_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory for large intermediate tables and delete it when the ``with`` block exits."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return a job's output directory: ``chosen`` if given, otherwise a scratch directory for a trial run."""
    return chosen.rstrip("/") if chosen else scratch_folder(spark)
