"""Binary files that tasks write to, and read from, storage all executors share.

Every attempt of a task writes files under new names and reports the names in
its result, so a repeated or speculative attempt never touches files that a
finished task has reported.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_new(folder: str, suffix: str, parts: list[bytes]) -> str:
    """Write ``parts`` one after another to a new file in ``folder``; returns its URI."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _open(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)
    return uri


def open_for_reading(uri: str) -> pa.NativeFile:
    """The file for random access, so that readers fetch only the ranges they need."""
    system, path = _open(uri)
    return system.open_input_file(path)


def one_task_each(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """``rows`` as a DataFrame with one row per partition."""
    return spark.createDataFrame(rows, schema).coalesce(1).repartition(max(1, len(rows)))
