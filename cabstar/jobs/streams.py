"""Streaming jobs; each takes ``(spark, data_dir)``.

The stream source is the folder of input tables, read as arriving Parquet
files of one table.  Each job runs its streaming query over everything
available (a bounded replay), keeps progress in a checkpoint inside a fresh
run folder, and returns what its sink holds afterwards.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from cabstar.functions.contract import load_contract
from cabstar.plans import warehouse
from cabstar.plans.messages import late_messages
from cabstar.plans.sync import sent_changes, sync_changes
from cabstar.session import new_run_folder
from cabstar.sources import tables
from cabstar.sources.files import CONTRACT_FIELDS, TRIP_MESSAGES, TRIPS_LANDED, is_folder, read_input, table_path
from cabstar.streaming import flows as P
from cabstar.streaming import star
from cabstar.streaming.runner import (close_time_windows, final_watermark, open_sessions,
                                      run_available)
from cabstar.streaming.sources import file_stream


LOCAL_SESSION_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

# Files per micro-batch of jobs whose result doesn't depend on how the files are
# dealt; it bounds what one batch persists.  Jobs with a watermark read a finished
# table in one batch: its files are in no order of time, so rows of later batches
# would come behind the watermark and be dropped.
MAX_FILES_PER_BATCH = 1000


STAR_COLUMNS = ["trip_id", "trip_start_timestamp", "fare", "tips", "trip_total", "taxi_id", "company", "payment_type",
                "pickup_census_tract", "dropoff_census_tract", "pickup_community_area", "dropoff_community_area"]


def _contract(spark: SparkSession, data_dir: str, version: int = 1):
    return load_contract(read_input(spark, data_dir, CONTRACT_FIELDS), version)


def _table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None) -> DataFrame:
    """A table as a stream of arriving files: its folder of part files, or its one file."""
    schema, path = read_input(spark, data_dir, name).schema, table_path(data_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, schema, max_files=max_files)
    return file_stream(spark, data_dir, schema, pattern=f"{name}.parquet", max_files=max_files)


def message_stream(spark: SparkSession, data_dir: str, max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """The raw record stream: message files as they arrive."""
    return _table_stream(spark, data_dir, TRIP_MESSAGES, max_files)


def landed_stream(spark: SparkSession, data_dir: str, max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Landed trip rows as a stream of arriving files."""
    return _table_stream(spark, data_dir, TRIPS_LANDED, max_files)


def ingest_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the record stream and land valid records; rejects apart."""
    root = new_run_folder(spark, "ingest_trip_stream")
    contract = _contract(spark, data_dir)
    P.stream_ingest(message_stream(spark, data_dir), contract, f"{root}/trips_landed",
                    f"{root}/quarantine", f"{root}/_checkpoints/ingest")
    return P.read_batches(spark, f"{root}/trips_landed").select(*contract.names)


def ingest_trip_stream_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the validated record stream into a JDBC table, batch by batch.

    Uses an in-memory Derby database of this JVM (reachable by every task of a
    local session); a cluster passes a shared database's URL instead.
    """
    root = new_run_folder(spark, "ingest_trip_stream_jdbc")
    contract = _contract(spark, data_dir)
    url = f"jdbc:derby:memory:cabstar_{uuid.uuid4().hex[:10]};create=true"
    P.stream_ingest_jdbc(message_stream(spark, data_dir), contract, url, "trips_landed",
                         f"{root}/quarantine", f"{root}/_checkpoints/ingest")
    return P.read_landed_jdbc(spark, url, "trips_landed", contract)


def stream_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the star schema from the record stream; returns every fact row with the natural keys
    of its dimension members."""
    root = new_run_folder(spark, "stream_refresh_star")
    star.refresh_star(message_stream(spark, data_dir), _contract(spark, data_dir), root, f"{root}/_checkpoints/star")
    return warehouse.with_natural_keys(star.read_fact(spark, root), root).select(*STAR_COLUMNS)


def publish_contract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid records as keyed messages; read the output stream back."""
    root = new_run_folder(spark, "publish_contract_records")
    contract = _contract(spark, data_dir)
    out = f"{root}/published"
    fmt = P.publish_records(message_stream(spark, data_dir), contract, out,
                            f"{root}/_checkpoints/publish")
    back = spark.read.format(fmt).load(out).drop("batch_id")
    return back.select("message_key", *contract.names)


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one row per message identity, redeliveries dropped."""
    root = new_run_folder(spark, "stream_dedupe_messages")
    run_available(P.dedupe_messages(message_stream(spark, data_dir, max_files=None)),
                  f"{root}/_checkpoints/dedupe", f"{root}/messages")
    return spark.read.parquet(f"{root}/messages").select(
        "msg_key", "topic", "partition_id", "msg_offset", "published_at", "value")


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published more than an hour after their trip ended."""
    root = new_run_folder(spark, "stream_late_messages")
    run_available(late_messages(message_stream(spark, data_dir)),
                  f"{root}/_checkpoints/late", f"{root}/late")
    return spark.read.parquet(f"{root}/late")


def _windowed(spark: SparkSession, data_dir: str, name: str, aggregate, delay: str,
              span: dt.timedelta, keys: list[str]) -> DataFrame:
    """Run a windowed aggregation over the stream in append mode, then close
    the windows still open at the end of the replay."""
    root = new_run_folder(spark, name)
    stream = message_stream(spark, data_dir, max_files=None).withWatermark("published_at", delay)
    query = run_available(aggregate(stream), f"{root}/_checkpoints/{name}", f"{root}/emitted")
    emitted = spark.read.parquet(f"{root}/emitted")
    closed = close_time_windows(emitted, read_input(spark, data_dir, TRIP_MESSAGES),
                                "published_at", aggregate, final_watermark(query), span, keys)
    tables.replace_table(closed, f"{root}/windows")
    return tables.read_table(spark, f"{root}/windows")


def stream_trips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, tombstones and distinct keys per 15-minute window."""
    return _windowed(spark, data_dir, "stream_trips_per_window", P.feed_counts, "1 hour",
                     dt.timedelta(minutes=75), ["window_start"])


def stream_rejects_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and contract rejects per hour of publish time."""
    contract = _contract(spark, data_dir)
    return _windowed(spark, data_dir, "stream_rejects_per_window",
                     lambda df: P.reject_counts(df, contract), "1 hour",
                     dt.timedelta(hours=2), ["window_start"])


def stream_company_revenue_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per company over sliding one-hour windows every 15 minutes."""
    return _windowed(spark, data_dir, "stream_company_revenue_sliding", P.company_revenue,
                     "2 hours", dt.timedelta(hours=3), ["window_start", "company"])


def taxi_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts per taxi: session windows over trip starts with a 60-minute gap,
    read from the landing table as a stream.  Sessions closed by the watermark
    are emitted; those still open at the end are read from the state."""
    root = new_run_folder(spark, "taxi_shift_sessions")
    checkpoint = f"{root}/_checkpoints/shifts"
    starts = P.trip_starts(landed_stream(spark, data_dir, max_files=None)).withWatermark("start", "1 day")
    # Merge each task's sessions before the shuffle, so a very busy taxi sends
    # a few merged sessions instead of all its rows to one state partition.
    previous = spark.conf.get(LOCAL_SESSION_MERGE, None)
    spark.conf.set(LOCAL_SESSION_MERGE, "true")
    try:
        run_available(P.shape_shifts(P.shift_sessions(starts)), checkpoint, f"{root}/emitted")
    finally:
        if previous is None:
            spark.conf.unset(LOCAL_SESSION_MERGE)
        else:
            spark.conf.set(LOCAL_SESSION_MERGE, previous)
    emitted = spark.read.parquet(f"{root}/emitted")
    still_open = open_sessions(spark, checkpoint).toDF("taxi_id", "s", "trips")
    closed = emitted.unionByName(P.shape_shifts(still_open))
    tables.replace_table(closed, f"{root}/shifts")
    return tables.read_table(spark, f"{root}/shifts")


def stream_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the trip document table current from the record stream."""
    root = new_run_folder(spark, "stream_documents_upsert")
    table = f"{root}/trip_documents"
    P.stream_documents(message_stream(spark, data_dir), _contract(spark, data_dir), table,
                       f"{root}/_checkpoints/documents")
    return P.current_documents(spark, table).select(
        "trip_id", "trip_start_timestamp", "published_at", "trip_record")


# What the stream jobs return over a complete replay, for DuckDB over the
# tables by name (published_at is a UTC instant there too).
STREAM_DEDUPE_MESSAGES_SQL = "SELECT DISTINCT * FROM trip_messages"

STREAM_TRIPS_PER_WINDOW_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, published_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, published_at) + INTERVAL 15 MINUTE AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(DISTINCT msg_key) AS distinct_keys
FROM trip_messages GROUP BY 1, 2
"""

STREAM_LATE_MESSAGES_SQL = r"""
SELECT msg_key, partition_id, msg_offset, trip_end, published_at, delay_minutes FROM (
  SELECT msg_key, partition_id, msg_offset, trip_end, published_at,
         (epoch_us(published_at) - epoch_us(trip_end)) / 60e6 AS delay_minutes
  FROM (SELECT *, strptime(value ->> '$.trip_end_timestamp', '%Y-%m-%dT%H:%M:%S.%g')
                  AT TIME ZONE 'UTC' AS trip_end
        FROM trip_messages
        WHERE json_valid(value) AND json_type(value) = 'OBJECT'
          AND json_type(value, '$.trip_end_timestamp') = 'VARCHAR'
          AND regexp_full_match(value ->> '$.trip_end_timestamp',
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')))
WHERE delay_minutes > 60
"""

STREAM_COMPANY_REVENUE_SLIDING_SQL = r"""
WITH q AS (
  SELECT published_at,
         CASE WHEN json_type(value, '$.company') = 'VARCHAR' THEN value ->> '$.company' ELSE '' END AS company,
         CAST(json_extract_string(value, '$.trip_total') AS DOUBLE) AS total
  FROM trip_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND (json_type(value, '$.trip_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         OR (json_type(value, '$.trip_total') = 'VARCHAR'
             AND regexp_full_match(value ->> '$.trip_total',
                                   '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))),
w AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, published_at) - INTERVAL 15 MINUTE * unnest([0, 1, 2, 3]) AS window_start FROM q)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, company,
       count(*) AS messages, sum(total) AS total
FROM w GROUP BY 1, 2, 3
"""

TAXI_SHIFT_SESSIONS_SQL = """
WITH s AS (SELECT taxi_id, CAST(trip_start_timestamp AS TIMESTAMP) AS t
           FROM trips_landed WHERE trip_start_timestamp <> ''),
g AS (SELECT taxi_id, t,
             CASE WHEN t - lag(t) OVER w < INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS opens
      FROM s WINDOW w AS (PARTITION BY taxi_id ORDER BY t)),
n AS (SELECT taxi_id, t, sum(opens) OVER (PARTITION BY taxi_id ORDER BY t
                                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift
      FROM g)
SELECT taxi_id, min(t) AS shift_start, max(t) + INTERVAL 60 MINUTE AS shift_end, count(*) AS trips
FROM n GROUP BY taxi_id, shift
"""


# Mark left by the previous sync: extracted_ts of 2024-04-15T00:00:00Z.
PREVIOUS_SYNC_MARK = 1713139200.0


def sync_warehouse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed trips changed since the last sync back to the source system in
    micro-batches; returns the current row per changed trip that was sent."""
    root = new_run_folder(spark, "sync_warehouse_changes")
    sink = f"{root}/source_feed"
    sync_changes(landed_stream(spark, data_dir), sink, f"{root}/_sync_state",
                 f"{root}/_checkpoints/sync", PREVIOUS_SYNC_MARK)
    return sent_changes(spark, sink)


SYNC_WAREHOUSE_CHANGES_SQL = """
SELECT trip_id, payment_type, company, fare, tips, trip_total, extracted_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extracted_ts DESC, trip_total DESC,
         tips DESC, fare DESC, trip_end_timestamp DESC, payment_type DESC, company DESC) AS rn
  FROM trips_landed WHERE extracted_ts > 1713139200)
WHERE rn = 1
"""
