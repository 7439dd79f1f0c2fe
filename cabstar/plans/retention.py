"""Deleting trips past their retention date from every table that holds something of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.columns import surrogate_key
from cabstar.operators.dimensional import BROADCAST_BUDGET_BYTES, lookup_size, lookup_size_metric, unroll_roles
from cabstar.plans import attachments as A
from cabstar.plans import warehouse
from cabstar.plans.models import DIMENSIONS
from cabstar.session import run_concurrently
from cabstar.sources import tables

LANDED, ATTACHMENTS, STORE = "trips_landed", "trip_attachments", "attachment_store"
TS = warehouse.TS


def build_all(trips: DataFrame, attachments: DataFrame, root: str) -> None:
    """The landing table, the whole warehouse, and the attachments with their side store, under ``root``."""
    run_concurrently([
        lambda: tables.replace_table(trips, f"{root}/{LANDED}"),
        lambda: warehouse.build_full(trips, root),
        lambda: tables.replace_table(A.payload_pointers(attachments), f"{root}/{ATTACHMENTS}"),
        lambda: tables.replace_table(A.offloaded_payloads(attachments), f"{root}/{STORE}")])


def aged_trips(landed: DataFrame, before: str) -> DataFrame:
    """The trips with a row that doesn't start at ``before`` or later, and whether they have ``expired``:
    their latest start, over all their rows, is a time before ``before``."""
    latest = landed.groupBy("trip_id").agg(F.max(TS).alias("latest"), F.every(_recent(before)).alias("recent"))
    expired = F.col("trip_id").isNotNull() & (F.col("latest") != "") & (F.col("latest") < before)
    return latest.where("NOT recent").select("trip_id", F.coalesce(expired, F.lit(False)).alias("expired"))


def _recent(before: str) -> Column:
    return F.coalesce(F.col(TS) >= before, F.lit(False))


def _kept(rows: DataFrame, staying: DataFrame, before: str, few: bool, gather_by: str | None = None) -> DataFrame:
    """Rows that start at ``before`` or later, and older ones of the trips that stay.

    When those trips are ``few``, they are sent to every task and the rows are read once.  Otherwise
    only older rows are shuffled to them, not the wide recent ones.  With ``gather_by``, the older
    rows left are gathered by that column."""
    ids = staying.select(F.col("trip_id").alias("__id"))
    recent, same_trip = F.col(TS) >= before, F.col("trip_id").eqNullSafe(F.col("__id"))
    if few and not gather_by:
        found = F.broadcast(ids.withColumn("__stays", F.lit(True)))
        return rows.join(found, same_trip, "left").where(recent | F.col("__stays")).drop("__id", "__stays")
    # Plain comparisons reach the scan: where files lie by time, each half skips those of the other.
    older = rows.where((F.col(TS) < before) | F.col(TS).isNull()).join(ids, same_trip, "left_semi")
    return rows.where(recent).unionByName(older.hint("rebalance", F.col(gather_by)) if gather_by else older)


def expire_trips(spark: SparkSession, root: str, before: str) -> list[tuple[str, int, int]]:
    """Delete the trips past retention, and whatever only they used; (table, removed, kept) of each table.

    Each table gets a new version without them; the folders of older versions are left to the
    storage's own cleaning.  High-water marks don't move back, so that a later refresh doesn't bring
    anything back.  The landing table, which tells who has expired, comes last: a run that was
    stopped is finished by the next.  Rows without a trip id stay.  The fact and the documents hold
    landed trips alone."""
    landed = tables.read_table(spark, f"{root}/{LANDED}")
    tables.replace_table(aged_trips(landed, before), f"{root}/_staging/aged_trips")
    aged = tables.read_table(spark, f"{root}/_staging/aged_trips")
    expired = aged.where("expired").select("trip_id")
    # A table of its own, so that its small size is known when joins are planned.
    stats = tables.replace_table(aged.where("NOT expired").select("trip_id"), f"{root}/_staging/staying_trips",
                                 metrics={"key_bytes": lookup_size_metric("trip_id")})
    staying = tables.read_table(spark, f"{root}/_staging/staying_trips")
    few = lookup_size(stats["rows"], stats["key_bytes"]) <= BROADCAST_BUDGET_BYTES
    kept = _kept(landed, staying, before, few)
    members = f"{root}/_staging/members_in_use"
    tables.replace_table(unroll_roles(kept, DIMENSIONS).select("dim", surrogate_key(F.col("key_text")).alias("sk"))
                         .distinct(), members)
    in_use = tables.read_table(spark, members)

    def shrink(name: str, rest, **layout) -> tuple[str, int, int]:
        rows = tables.read_table(spark, f"{root}/{name}")
        had = rows.count()
        left = int(tables.replace_table(rest(rows), f"{root}/{name}", keep_mark=True, **layout)["rows"])
        return name, had - left, left

    def without_expired(rows: DataFrame) -> DataFrame:
        return _kept(rows, staying, before, few)

    def shrink_dimension(spec) -> tuple[str, int, int]:
        used = in_use.where(F.col("dim") == spec.name).select(F.col("sk").alias(spec.sk))
        return shrink(spec.name, lambda rows: rows.join(used, spec.sk, "left_semi"), mark_col="last_trip_ts")

    def shrink_attachments() -> list[tuple[str, int, int]]:
        files = shrink(ATTACHMENTS, lambda rows: rows.join(expired, "trip_id", "left_anti"))
        refs = tables.read_table(spark, f"{root}/{ATTACHMENTS}").select("payload_ref")
        return [files, shrink(STORE, lambda rows: rows.join(refs, "payload_ref", "left_semi"))]

    def shrink_fact() -> tuple[str, int, int]:
        return shrink(warehouse.FACT, lambda rows: _kept(rows, staying, before, few, gather_by=warehouse.FACT_PARTITION),
                      mark_col=TS, partition_by=[warehouse.FACT_PARTITION])

    *star, files = run_concurrently(
        [(lambda s=spec: shrink_dimension(s)) for spec in DIMENSIONS]
        + [shrink_fact, lambda: shrink(warehouse.DOCUMENTS, without_expired, mark_col=TS), shrink_attachments])
    return [shrink(LANDED, without_expired), *star, *files]


EXPIRE_OLD_TRIPS_SQL = """
WITH expired AS (SELECT trip_id FROM trips_landed GROUP BY trip_id
                 HAVING max(trip_start_timestamp) <> '' AND max(trip_start_timestamp) < '2024-04-01'),
t AS (SELECT *, trip_id NOT IN (SELECT trip_id FROM expired) AS stays FROM trips_landed),
a AS (SELECT *, trip_id NOT IN (SELECT trip_id FROM expired) AS stays FROM trip_attachments),
m AS (SELECT 'trips_landed' AS table_name, count(*) AS had, count(*) FILTER (WHERE stays) AS kept FROM t
  UNION ALL SELECT 'fact_taxi_rides', count(*), count(*) FILTER (WHERE stays) FROM t
  UNION ALL SELECT 'trip_documents', count(*), count(*) FILTER (WHERE stays) FROM t
  UNION ALL SELECT 'dim_taxi', count(DISTINCT taxi_id), count(DISTINCT taxi_id) FILTER (WHERE stays) FROM t
  UNION ALL SELECT 'dim_company', count(DISTINCT company), count(DISTINCT company) FILTER (WHERE stays) FROM t
  UNION ALL SELECT 'dim_payment_types', count(DISTINCT payment_type), count(DISTINCT payment_type) FILTER (WHERE stays) FROM t
  UNION ALL SELECT 'dim_census_tracts', count(DISTINCT v), count(DISTINCT v) FILTER (WHERE stays) FROM
    (SELECT pickup_census_tract AS v, stays FROM t UNION ALL SELECT dropoff_census_tract, stays FROM t)
  UNION ALL SELECT 'dim_community_area', count(DISTINCT v), count(DISTINCT v) FILTER (WHERE stays) FROM
    (SELECT pickup_community_area AS v, stays FROM t UNION ALL SELECT dropoff_community_area, stays FROM t)
  UNION ALL SELECT 'trip_attachments', count(*), count(*) FILTER (WHERE stays) FROM a
  UNION ALL SELECT 'attachment_store', count(DISTINCT payload), count(DISTINCT payload) FILTER (WHERE stays) FROM a
    WHERE octet_length(encode(payload)) > 16384)
SELECT table_name, had - kept AS rows_removed, kept AS rows_kept FROM m
"""
