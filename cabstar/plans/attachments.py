"""Trip attachments: storage statistics and offloading of large payloads.

Large payloads move to a side store keyed by the SHA-256 of their bytes, and
the attachment keeps a pointer (``sha256:<hex>``); small payloads stay inline.
Identical payloads share one entry in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.operators.dimensional import latest_per_key
from cabstar.sources import tables

# Payloads above this many UTF-8 bytes are offloaded.
OFFLOAD_THRESHOLD_BYTES = 16384
REF_PREFIX = "sha256:"


def attachment_stats_by_kind(attachments: DataFrame) -> DataFrame:
    """Per kind: attachments, NULL payloads, payload bytes (total and largest),
    distinct trips and distinct lower-cased content types.

    Each distinct count is its own two-level aggregation over two narrow
    columns, joined on the kind, so payload text is read once and only by the
    byte statistics.
    """
    size = F.octet_length(F.col("payload"))
    stats = attachments.groupBy("kind").agg(
        F.count(F.lit(1)).alias("attachments"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.max(size).cast("bigint").alias("max_payload_bytes"))
    trips = (attachments.select("kind", "trip_id").distinct()
             .groupBy("kind").agg(F.count("trip_id").alias("trips")))
    types = (attachments.select("kind", F.lower("content_type").alias("ct"))
             .where(F.col("ct").isNotNull()).distinct()
             .groupBy("kind").agg(F.count(F.lit(1)).alias("content_types")))
    return (stats.join(trips, "kind", "left").join(types, "kind", "left")
            .select("kind", "attachments", "null_payloads", "payload_bytes", "max_payload_bytes",
                    F.coalesce("trips", F.lit(0)).alias("trips"),
                    F.coalesce("content_types", F.lit(0)).alias("content_types")))


ATTACHMENT_STATS_BY_KIND_SQL = """
SELECT kind, count(*) AS attachments, count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       CAST(coalesce(sum(octet_length(encode(payload))), 0) AS BIGINT) AS payload_bytes,
       CAST(max(octet_length(encode(payload))) AS BIGINT) AS max_payload_bytes,
       count(DISTINCT trip_id) AS trips, count(DISTINCT lower(content_type)) AS content_types
FROM trip_attachments GROUP BY kind
"""


def payload_pointers(attachments: DataFrame,
                     threshold: int = OFFLOAD_THRESHOLD_BYTES) -> DataFrame:
    """One row per attachment: payload size, the inline payload when small,
    the store reference when large (both NULL for a NULL payload)."""
    size = F.octet_length(F.col("payload")).cast("bigint")
    large = size > threshold
    ref = F.concat(F.lit(REF_PREFIX), F.sha2(F.col("payload"), 256))
    return attachments.select(
        "attachment_id", "trip_id", "kind", size.alias("payload_bytes"),
        F.when(~large, F.col("payload")).alias("inline_payload"),
        F.when(large, ref).alias("payload_ref"))


def offloaded_payloads(attachments: DataFrame,
                       threshold: int = OFFLOAD_THRESHOLD_BYTES) -> DataFrame:
    """The side store's entries: one (payload_ref, payload) per distinct large
    payload.  Duplicates collapse map-side before the shuffle."""
    size = F.octet_length(F.col("payload"))
    return (attachments.where(size > threshold)
            .select(F.concat(F.lit(REF_PREFIX), F.sha2(F.col("payload"), 256)).alias("payload_ref"),
                    "payload")
            .dropDuplicates(["payload_ref"]))


def offload_large_payloads(df: DataFrame, store: str, col: str = "payload",
                           max_bytes: int = OFFLOAD_THRESHOLD_BYTES) -> DataFrame:
    """Write the large values of ``col`` to a side store keyed by SHA-256 and
    return ``df`` with ``<col>_ref`` pointing there; small values stay inline
    in ``col``.  The store holds each distinct large value once: values that it
    has already are not written again, and rows offloaded before keep their
    reference, so a second call changes nothing."""
    size, spark = F.octet_length(F.col(col)), df.sparkSession
    ref = F.concat(F.lit(REF_PREFIX), F.sha2(F.col(col), 256))
    entries = (df.where(size > max_bytes).select(ref.alias("payload_ref"), F.col(col).alias("payload"))
               .dropDuplicates(["payload_ref"]))
    if tables.path_exists(spark, store):
        entries = entries.join(spark.read.parquet(store).select("payload_ref"), "payload_ref", "left_anti")
    entries.write.mode("append").parquet(store)
    known = F.col(f"{col}_ref") if f"{col}_ref" in df.columns else F.lit(None).cast("string")
    return (df.withColumn(f"{col}_ref", F.when(size > max_bytes, ref).otherwise(known))
            .withColumn(col, F.when(size <= max_bytes, F.col(col))))


def missing_references(offloaded: DataFrame, store: DataFrame, col: str = "payload") -> DataFrame:
    """Rows whose reference has no entry in the side store."""
    return (offloaded.where(F.col(f"{col}_ref").isNotNull())
            .join(store.select(F.col("payload_ref").alias(f"{col}_ref")), f"{col}_ref", "left_anti"))


def read_by_reference(offloaded: DataFrame, store: DataFrame, col: str = "payload") -> DataFrame:
    """``offloaded`` with every large value back in ``col``, fetched by its reference.

    A reference without a store entry is an error, never a NULL value; list such rows with
    :func:`missing_references`.  Only rows with a reference are joined to the store."""
    away = offloaded.where(F.col(f"{col}_ref").isNotNull()).drop(col)
    entries = store.select(F.col("payload_ref").alias("__ref"), F.col("payload").alias("__value"))
    found = F.coalesce("__value", F.raise_error(F.concat(F.lit("no side-store entry for "), F.col(f"{col}_ref"))))
    fetched = (away.join(entries, away[f"{col}_ref"] == entries["__ref"], "left")
               .withColumn(col, found).select(*offloaded.columns))
    return offloaded.where(F.col(f"{col}_ref").isNull()).unionByName(fetched)


def restore_payloads(pointers: DataFrame, store: DataFrame) -> DataFrame:
    """Pointers with ``payload`` restored: inline text or the store's entry."""
    entries = store.select(F.col("payload_ref").alias("__ref"), F.col("payload").alias("__p"))
    return (pointers.join(entries, pointers["payload_ref"] == entries["__ref"], "left")
            .withColumn("payload", F.coalesce(F.col("inline_payload"), F.col("__p")))
            .drop("__ref", "__p"))


CASE_TRIP_COLUMNS = ["taxi_id", "company", "trip_start_timestamp", "payment_type", "trip_total"]


def trip_case_files(attachments: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per trip with attachments: the trip's current record, NULL when it has not landed,
    and all its attachments in order of time.

    Payloads are shuffled once: they are gathered by trip, and the trips' current records, reduced
    before their own shuffle, meet them in the same partitions."""
    ordered = F.struct("created_at", "attachment_id", "kind", "content_type", "payload")
    files = (attachments.groupBy("trip_id").agg(F.array_sort(F.collect_list(ordered)).alias("files"))
             .select("trip_id", F.transform("files", lambda f: F.struct(
                 f["attachment_id"].alias("attachment_id"), f["kind"].alias("kind"), f["content_type"].alias("content_type"),
                 f["created_at"].alias("created_at"), f["payload"].alias("payload"))).alias("attachments")))
    current = latest_per_key(trips, ["trip_id"], ["extracted_ts"]).select("trip_id", *CASE_TRIP_COLUMNS)
    return files.join(current, "trip_id", "left").select("trip_id", *CASE_TRIP_COLUMNS, "attachments")


TRIP_CASE_FILES_SQL = """
WITH current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extracted_ts DESC, taxi_id DESC,
           trip_start_timestamp DESC, trip_end_timestamp DESC, trip_seconds DESC, trip_miles DESC, pickup_census_tract DESC,
           dropoff_census_tract DESC, pickup_community_area DESC, dropoff_community_area DESC, fare DESC, tips DESC,
           tolls DESC, extras DESC, trip_total DESC, payment_type DESC, company DESC) AS place FROM trips_landed)
  WHERE place = 1)
SELECT a.trip_id, t.taxi_id, t.company, t.trip_start_timestamp, t.payment_type, t.trip_total, a.attachments
FROM (SELECT trip_id, list({'attachment_id': attachment_id, 'kind': kind, 'content_type': content_type,
                            'created_at': created_at, 'payload': payload} ORDER BY created_at, attachment_id) AS attachments
      FROM trip_attachments GROUP BY trip_id) a
LEFT JOIN current t USING (trip_id)
"""

RESTORE_OFFLOADED_PAYLOADS_SQL = """
SELECT *, CASE WHEN octet_length(encode(payload)) > 16384 THEN 'sha256:' || sha256(payload) END AS payload_ref
FROM trip_attachments
"""
