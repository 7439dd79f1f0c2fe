"""Keeping CPU-heavy row work parallel.

A small input file (one Parquet row group) is read by one task, which then
does all the JSON parsing or serialisation alone.  ``spread`` repartitions
such input round-robin across the session's cores before the heavy work.  On
a cluster, inputs already have at least as many splits as cores and
``spread`` leaves the plan unchanged, so it never adds a shuffle there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` (default: the session's cores)
    partitions; streaming DataFrames are returned unchanged.

    Apply it to input as read (a scan, possibly filtered or projected): its
    partition count then comes from the file listing without running a job.
    A plan that already shuffles has enough partitions and must not be passed,
    since asking it for its partitions would run its shuffle stages early.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if target <= 1 or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
