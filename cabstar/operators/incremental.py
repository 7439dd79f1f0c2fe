"""Incremental loads driven by a high-water mark.

The mark is the greatest value of a text time column already loaded.  A load
keeps only rows **strictly** later than the mark: rows tied with it or behind
it are skipped for good (a full rebuild recovers them).  A target that does
not exist or holds no rows has no mark, and then everything loads.

The mark is read before loading and passed to the filter as a literal, so it
reaches the Parquet scan as a pushed filter instead of a nested-loop join
against the target's maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.sources import tables


def high_water_mark(spark: SparkSession, target: str, ts: str):
    """The greatest ``ts`` the target holds; None when it is missing or empty.

    The mark recorded by the last complete write only spares reading older rows.
    A load that was stopped after its data and before its mark still counts."""
    if not tables.table_exists(spark, target):
        return None
    recorded = tables.read_mark(spark, target)
    rows = tables.read_table(spark, target)
    if recorded is not None:
        rows = rows.where(F.col(ts) >= F.lit(recorded))
    newest = rows.agg(F.max(ts).alias("m")).first()["m"]
    return recorded if newest is None else newest


def filter_new_rows(df: DataFrame, ts: str, mark) -> DataFrame:
    """Rows strictly later than ``mark``; all rows when ``mark`` is None."""
    if mark is None:
        return df
    return df.where(F.col(ts) > F.lit(mark))


def join_high_water(df: DataFrame, target: str, ts: str, target_ts: str | None = None) -> DataFrame:
    """Rows of ``df`` later than the target's mark, in one call.

    The mark is read first and applied as a literal filter, so the comparison
    reaches the scan instead of planning a nested-loop join against the
    target's maximum.
    """
    return filter_new_rows(df, ts, high_water_mark(df.sparkSession, target, target_ts or ts))


def incremental_append(df: DataFrame, target: str, ts: str, source_ts: str | None = None) -> dict:
    """Append the rows past the target's mark in one write job.

    There is no key, so nothing is deduplicated; a rerun without new rows
    appends nothing because the mark has moved.
    """
    spark = df.sparkSession
    mark = high_water_mark(spark, target, ts)
    delta = filter_new_rows(df, source_ts or ts, mark)
    stats = tables.append_table(delta, target, mark_col=ts)
    stats["mark_before"] = mark
    return stats


def upsert(target_rows: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in the delta, plus every delta row.

    Copies inside the delta all survive, as a delete-then-insert does.  The
    anti join shuffles both sides on the key (or broadcasts a small delta).
    """
    keys = delta.select(F.col(key).alias("__k")).distinct()
    kept = target_rows.join(keys, target_rows[key] == keys["__k"], "left_anti")
    return kept.unionByName(delta)


def incremental_upsert(delta: DataFrame, target: str, key: str, ts: str,
                       metrics: dict | None = None) -> dict:
    """Replace the target with its upsert by ``delta``, written as one new
    version; ``metrics`` are observed over the new content while writing."""
    spark = delta.sparkSession
    if tables.table_exists(spark, target):
        merged = upsert(tables.read_table(spark, target), delta, key)
    else:
        merged = delta
    return tables.replace_table(merged, target, mark_col=ts, keep_mark=True, metrics=metrics)
