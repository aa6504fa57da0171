"""Utilities for small files and scratch tables on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_FOLDER = f"loanloom-{uuid.uuid4().hex}"
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and folders matching a glob pattern, including hidden and empty ones."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in fs.globStatus(hadoop_path) or ()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this process's scratch folder, which is deleted when Spark exits."""
    root = f"{get_shared_folder(spark)}/{_SCRATCH_FOLDER}"
    fs, hadoop_path = _get_fs_and_path(spark, root)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{_current_scope.get() or root}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new folder and delete that folder on exit.

    This prevents a long-running stream from exhausting storage. DataFrames that read those tables
    must not be used after the block.
    """
    folder = new_scratch_path(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder: ``output`` if given, otherwise a new scratch folder."""
    return output or new_scratch_path(spark, "output")


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` inside ``folder`` and return the stored rows."""
    path = f"{folder}/{name}"
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared folder and read it back.

    Unlike a cache, the table survives executor loss and truncates the lineage. Readers also get
    column pruning and accurate size statistics, which drive join strategy selection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)
