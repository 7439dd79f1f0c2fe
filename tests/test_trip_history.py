"""Corrections, case files, repairs, month statements and targets that change over time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabstar.functions.contract import load_contract
from cabstar.jobs import reports, streams, warehouse as jobs
from cabstar.plans import attachments as A
from cabstar.plans import star, warehouse
from cabstar.plans.backfill import repair_fact, replay_daily_loads
from cabstar.plans.models import FACT_COLUMNS
from cabstar.sources import tables
from cabstar.streaming import star as streaming_star
from sql_compare import assert_same_rows, duck

COMPARED = [c for c in FACT_COLUMNS if c != "_insert_ts"]


def assert_equal_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def lowest_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_corrections_match_a_plain_comparison(spark, folder, request):
    folder = request.getfixturevalue(folder)
    trips = spark.read.parquet(f"{folder}/trips_landed.parquet")
    names = [c for c in trips.columns if c not in ("trip_id", "extracted_ts")]
    versions, expected = {}, {}
    for r in trips.collect():
        row, held = tuple(r[c] for c in names), versions.setdefault(r.trip_id, {})
        held[r.extracted_ts] = max(held.get(r.extracted_ts, row), row, key=lambda v: [lowest_first(x) for x in v])
    for trip, held in versions.items():
        times = sorted(held)
        for before, at in zip(times, times[1:]):
            changed = [c for c, a, b in zip(names, held[before], held[at]) if a != b]
            if changed:
                total = names.index("trip_total")
                expected[trip, at] = (before, changed, held[at][total] - held[before][total])
    got = {(r.trip_id, r.extracted_ts): (r.previous_extracted_ts, r.changed_fields, r.total_change)
           for r in reports.trip_correction_log(spark, folder).collect()}
    assert expected and got == expected


def test_payloads_are_read_by_reference(spark, tmp_path):
    # Made-up payloads; the first two share a store entry.
    rows = spark.createDataFrame([(1, "x" * 50), (2, "x" * 50), (3, "y" * 60), (4, "short"), (5, ""), (6, None)],
                                 "id int, payload string")
    store = f"{tmp_path}/store"
    tables.replace_table(A.offload_large_payloads(rows, store, max_bytes=10), f"{tmp_path}/once")
    once = tables.read_table(spark, f"{tmp_path}/once")
    again = A.offload_large_payloads(once, store, max_bytes=10)
    assert_equal_rows(once, again)
    A.offload_large_payloads(rows, store, max_bytes=10)
    entries = spark.read.parquet(store)
    assert entries.count() == 2
    assert_equal_rows(A.read_by_reference(again, entries).drop("payload_ref"), rows)
    broken = entries.where("payload not like 'y%'")
    assert [r.id for r in A.missing_references(once, broken).collect()] == [3]
    with pytest.raises(PySparkException, match="no side-store entry"):
        A.read_by_reference(once, broken).collect()


def test_repaired_fact_equals_a_full_build(spark, small, tmp_path):
    trips = spark.read.parquet(f"{small}/trips_landed.parquet")
    days = (F.floor(F.col("extracted_ts") / 86400) % 30).alias("d")
    # A few load days are enough; exact copies must each be matched.
    trips = trips.where(days < 6)
    trips = trips.unionByName(trips.limit(5))
    root, full = f"{tmp_path}/daily", f"{tmp_path}/full"
    replay_daily_loads(trips, root)
    before = tables.read_table(spark, f"{root}/fact_taxi_rides").count()
    missing = repair_fact(trips, root)
    assert before < trips.count() and missing.count() == trips.count() - before
    warehouse.build_full(trips, full)
    fact = tables.read_table(spark, f"{root}/fact_taxi_rides").select(*COMPARED)
    assert_equal_rows(fact, tables.read_table(spark, f"{full}/fact_taxi_rides").select(*COMPARED))
    assert repair_fact(trips, root).count() == 0


def test_month_statement_reads_one_partition(spark, small, tmp_path):
    assert_same_rows(jobs.fact_month_report(spark, small).toPandas(), duck(small, star.FACT_MONTH_REPORT_SQL))
    trips, root = spark.read.parquet(f"{small}/trips_landed.parquet"), str(tmp_path)
    warehouse.write_dimensions(trips, root)
    warehouse.write_fact(trips, root)
    fact = tables.read_table(spark, f"{root}/fact_taxi_rides")
    assert {f.split("trip_month=")[1].split("/")[0] for f in fact.inputFiles()} >= {"2024-03", "2024-04", "2024-05"}
    plan = star.month_statement(fact, warehouse.read_dimensions(spark, root), "2024-04")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(trip_month" in plan and "= 2024-04)]" in plan


def star_inputs(spark, folder, path, parts):
    messages = spark.read.parquet(f"{folder}/trip_messages.parquet")
    messages.repartition(parts).write.parquet(path)
    return messages, load_contract(spark.read.parquet(f"{folder}/contract_fields.parquet"), 1)


def test_replayed_star_batches_add_nothing(spark, small, tmp_path):
    messages, contract = star_inputs(spark, small, f"{tmp_path}/in", 1)
    for _ in range(2):
        streaming_star.refresh_batch(messages, 0, contract, f"{tmp_path}/star")
    assert streaming_star.read_fact(spark, f"{tmp_path}/star").count() == streams.ingest_trip_stream(spark, small).count()
    companies = tables.read_table(spark, f"{tmp_path}/star/dim_company")
    assert companies.count() == companies.select("company").distinct().count()
    assert spark.read.parquet(f"{tmp_path}/star/quarantine").where("reason is null").count() == 0
