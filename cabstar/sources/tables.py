"""Parquet tables with appends, staged replacement and recorded marks.

A table is a folder.  Its rows live in numbered version folders
(``_v000001`` ...); the current version is the highest one whose write job
committed (Spark leaves ``_SUCCESS`` when a job commits).  An append adds files
to the current version in one write job.  A replacement (upsert, full rebuild)
writes the whole new content into the next version folder, so readers never
see a half-written table and a failed replacement leaves the old version
current.  Plain Parquet has no MERGE or DELETE, which is why upserts replace.

Each write can record a high-water mark (the greatest value of a text time
column it holds, compared as text) as the next numbered file in ``_marks``.
Incremental loads read the mark from there in constant time instead of
scanning the whole target; a table written without marks falls back to one
aggregation over its rows.  Other figures measured while writing (such as a
lookup side's size) are recorded the same way under ``_stats_<name>``.

Paths go through Hadoop's FileSystem API, so local folders and cluster
storage work alike.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "_v"
MARKS = "_marks"
# Each version stores its schema beside the data, so an empty version (a
# partitioned write of no rows leaves no data file) still reads with its
# columns, and files written before a column was added read NULL for it.
SCHEMA_FILE = "_cabstar_schema.json"
# Most bytes are ids in hex digits, which Zstandard halves and Snappy leaves as they are.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, table: str) -> list[int]:
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    jvm = spark._jvm
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        committed = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(committed) and name[len(VERSION_PREFIX):].isdigit():
            found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def _version_path(table: str, version: int) -> str:
    return f"{table}/{VERSION_PREFIX}{version:06d}"


def current_path(spark: SparkSession, table: str) -> str | None:
    versions = _versions(spark, table)
    return _version_path(table, versions[-1]) if versions else None


def table_exists(spark: SparkSession, table: str) -> bool:
    return current_path(spark, table) is not None


def read_table(spark: SparkSession, table: str, merge_schema: bool = False) -> DataFrame:
    """The current version of a table.

    ``merge_schema`` reads a table whose columns evolved: files written before
    a column existed read NULL for it.
    """
    path = current_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed table at {table}")
    stored = _read_text(spark, f"{path}/{SCHEMA_FILE}")
    if stored is not None:
        return spark.read.schema(StructType.fromJson(json.loads(stored))).parquet(path)
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    return reader.parquet(path)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _write(df: DataFrame, path: str, mode: str, mark_col: str | None,
           partition_by: list[str] | None, observe_sum: str | None = None,
           metrics: dict | None = None) -> dict:
    obs = Observation()
    observed_metrics = [F.count(F.lit(1)).alias("rows")]
    if mark_col:
        observed_metrics.append(F.max(F.col(mark_col)).alias("mark"))
    if observe_sum:
        observed_metrics.append(F.sum(F.col(observe_sum)).alias(f"sum_{observe_sum}"))
    for name, column in (metrics or {}).items():
        observed_metrics.append(column.alias(name))
    observed = df.observe(obs, *observed_metrics)
    writer = observed.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stats = obs.get
    _store_schema(df.sparkSession, path, df.schema)
    return stats


def _store_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Record the version's schema, widened by any columns it had before."""
    previous = _read_text(spark, f"{path}/{SCHEMA_FILE}")
    if previous is not None:
        old = StructType.fromJson(json.loads(previous))
        known = {f.name for f in old.fields}
        schema = StructType(list(old.fields) + [f for f in schema.fields if f.name not in known])
    _write_text(spark, f"{path}/{SCHEMA_FILE}", schema.json())


def _mark_files(spark: SparkSession, table: str, folder: str = MARKS) -> list[tuple[int, object]]:
    fs, p = _fs(spark, f"{table}/{folder}")
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("mark-") and name.endswith(".txt") and name[5:-4].isdigit():
            found.append((int(name[5:-4]), status.getPath()))
    return sorted(found, key=lambda t: t[0])


def _record_mark(spark: SparkSession, table: str, mark, keep_previous: bool,
                 folder: str = MARKS) -> None:
    """Record a new mark as the next numbered file; files are never rewritten."""
    previous = read_mark(spark, table, folder) if keep_previous else None
    values = [str(m) for m in (previous, mark) if m is not None]
    files = _mark_files(spark, table, folder)
    if not values and not files:
        return
    # "=" prefixes a mark; an empty file records that the table has none.
    text = ("=" + max(values)) if values else ""
    seq = files[-1][0] + 1 if files else 1
    fs, p = _fs(spark, f"{table}/{folder}/mark-{seq:020d}.txt")
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def append_table(df: DataFrame, table: str, mark_col: str | None = None,
                 partition_by: list[str] | None = None) -> dict:
    """Append rows in one write job; creates the table on first write.

    Duplicates stay: the table has no key.  Returns the observed row count and,
    with ``mark_col``, the greatest value written, which also advances the
    table's recorded mark.
    """
    spark = df.sparkSession
    versions = _versions(spark, table)
    version = versions[-1] if versions else 1
    stats = _write(df, _version_path(table, version), "append", mark_col, partition_by)
    if mark_col:
        _record_mark(spark, table, stats.get("mark"), keep_previous=True)
    return stats


def append_evolving(df: DataFrame, table: str, mark_col: str | None = None) -> dict:
    """Append rows whose schema may have gained columns.

    Columns new in ``df`` are added to the table; existing columns are never
    dropped or retyped: rows lacking one get NULL, and values are cast to the
    column's stored type.  Older files read NULL for the new columns (read the
    table with ``merge_schema=True``).
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        return append_table(df, table, mark_col)
    stored = read_table(spark, table, merge_schema=True).schema
    incoming = {f.name: f.dataType for f in df.schema.fields}
    cols = [(F.col(f.name).cast(f.dataType) if f.name in incoming
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in stored.fields]
    known = {f.name for f in stored.fields}
    cols += [F.col(f.name) for f in df.schema.fields if f.name not in known]
    return append_table(df.select(*cols), table, mark_col)


def replace_table(df: DataFrame, table: str, mark_col: str | None = None,
                  partition_by: list[str] | None = None, keep_mark: bool = False,
                  observe_sum: str | None = None, metrics: dict | None = None) -> dict:
    """Write ``df`` as the table's next version in one job, then make it current.

    ``df`` may read the current version: the new rows go to a new folder.
    With ``keep_mark`` the recorded mark never moves backwards.  The returned
    statistics are observed during the write (rows, mark, and the sum of
    ``observe_sum``), so no second pass is needed.
    """
    spark = df.sparkSession
    versions = _versions(spark, table)
    version = (versions[-1] + 1) if versions else 1
    stats = _write(df, _version_path(table, version), "overwrite", mark_col, partition_by,
                   observe_sum, metrics)
    if mark_col:
        _record_mark(spark, table, stats.get("mark"), keep_previous=keep_mark)
    return stats


def record_mark(spark: SparkSession, table: str, mark: str) -> None:
    """Record ``mark`` as the table's mark, replacing the previous one."""
    _record_mark(spark, table, mark, keep_previous=False)


def record_stat(spark: SparkSession, table: str, name: str, value) -> None:
    """Record a measured statistic of the table's current content (for
    example a lookup side's size), replacing the previous value."""
    _record_mark(spark, table, str(value), keep_previous=False, folder=f"_stats_{name}")


def read_stat(spark: SparkSession, table: str, name: str):
    """A statistic recorded by :func:`record_stat` (text), or None."""
    return read_mark(spark, table, f"_stats_{name}")


def read_mark(spark: SparkSession, table: str, folder: str = MARKS):
    """The table's recorded high-water mark (text), or None when none is recorded.

    Reads one small file through the FileSystem API; no Spark job runs.
    """
    files = _mark_files(spark, table, folder)
    if not files:
        return None
    text = _read_text(spark, files[-1][1].toString())
    return text[1:] if text is not None and text.startswith("=") else None
