"""Loads and syncs that were stopped half-way, and inputs in several files."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cabstar.jobs import streams
from cabstar.operators.incremental import incremental_append
from cabstar.sources import tables
from cabstar.sources.paged import read_paged


def test_streams_read_folders_of_part_files(spark, small, tmp_path):
    for name in ("trip_messages", "trips_landed", "contract_fields"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.stream_dedupe_messages, streams.stream_trips_per_window, streams.sync_warehouse_changes):
        one, parts = job(spark, small), job(spark, str(tmp_path))
        assert one.count() > 0
        assert one.exceptAll(parts).count() == 0 and parts.exceptAll(one).count() == 0


def test_watermarks_drop_no_rows_of_finished_tables(spark, small, tmp_path):
    """Part files in no order of time, more than a micro-batch of a live stream would take."""
    for name in ("trip_messages", "trips_landed", "contract_fields"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        rows.repartition(40, F.rand(5)).write.parquet(f"{tmp_path}/{name}.parquet")
    limit, streams.MAX_FILES_PER_BATCH = streams.MAX_FILES_PER_BATCH, 7
    try:
        for job in (streams.stream_trips_per_window, streams.stream_rejects_per_window, streams.stream_dedupe_messages,
                    streams.stream_company_revenue_sliding, streams.taxi_shift_sessions):
            one, parts = job(spark, small), job(spark, str(tmp_path))
            if "total" in one.columns:
                one, parts = (d.withColumn("total", F.round("total", 6)) for d in (one, parts))
            assert one.count() > 0
            assert one.exceptAll(parts).count() == 0 and parts.exceptAll(one).count() == 0
    finally:
        streams.MAX_FILES_PER_BATCH = limit


def test_an_append_without_its_mark_is_not_repeated(spark, tmp_path):
    target = f"{tmp_path}/fact"
    rows = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "ts string, n int")
    incremental_append(rows.where("n = 1"), target, "ts")
    # As after a stop between the data and the mark.
    tables.append_table(rows.where("n = 2"), target)
    incremental_append(rows, target, "ts")
    assert tables.read_table(spark, target).count() == 2


def test_a_paged_api_is_read_to_its_end(spark, tmp_path):
    for pages in (0, 1, 6):
        folder = tmp_path / str(pages)
        folder.mkdir()
        for n in range(pages + 2):
            (folder / f"page-{n}.json").write_text(json.dumps([{"n": n}] * 3 if n < pages else []) + "\n")
        assert read_paged(spark, f"files:{folder}", page_size=3).count() == 3 * pages


def test_idle_gaps_ignore_the_session_time_zone(spark):
    from cabstar.plans.reports import taxi_idle_gaps

    times = ["2024-03-10T01:30:00.000", "2024-03-10T02:00:00.000", "2024-03-10T03:00:00"]
    trips = spark.createDataFrame([("t", t) for t in times], "taxi_id string, trip_start_timestamp string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = {r.trip_start_timestamp: r.gap_minutes for r in taxi_idle_gaps(trips).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [got[t] for t in times] == [None, 30, 60]
