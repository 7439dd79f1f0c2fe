"""Keeping tables current: expiry of old trips, the daily revenue summary, and demand forecasts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cabstar.jobs import warehouse as jobs
from cabstar.plans import demand, retention
from cabstar.sources import tables
from sql_compare import assert_same_rows, duck

DAY = 86400.0


@pytest.fixture(scope="module")
def schema(spark, small):
    return spark.read.parquet(f"{small}/trips_landed.parquet").schema


def landed(spark, schema, rows):
    """Landed rows from dicts, every other column at its default."""
    base = {f.name: 0.0 if f.dataType.typeName() in ("float", "double") else "" for f in schema.fields}
    return spark.createDataFrame([tuple((base | r)[f.name] for f in schema.fields) for r in rows], schema)


def test_expiry_counts(spark, small):
    assert_same_rows(jobs.expire_old_trips(spark, small).toPandas(), duck(small, retention.EXPIRE_OLD_TRIPS_SQL))


def test_expiry_leaves_nothing_of_a_trip(spark, schema, tmp_path):
    old, new = "2024-03-01T10:00:00.000", "2024-04-01T00:00:00.000"
    trips = landed(spark, schema, [
        {"trip_id": "gone", "taxi_id": "A", "trip_start_timestamp": old, "pickup_community_area": 5.0},
        {"trip_id": "gone", "taxi_id": "B", "trip_start_timestamp": ""},
        {"trip_id": "moved", "taxi_id": "B", "trip_start_timestamp": old, "dropoff_community_area": -0.0},
        {"trip_id": "moved", "taxi_id": "B", "trip_start_timestamp": new},
        {"trip_id": "undated", "taxi_id": "C", "trip_start_timestamp": ""}])
    shared, own = "x" * 20000, "y" * 20000
    files = spark.createDataFrame(
        [(1, "gone", "photo", shared), (2, "gone", "photo", own), (3, "moved", "photo", shared), (4, "unknown", "note", None)],
        "attachment_id bigint, trip_id string, kind string, payload string")
    root = str(tmp_path / "all")
    retention.build_all(trips, files, root)
    removed = {name: (gone, left) for name, gone, left in retention.expire_trips(spark, root, "2024-04-01")}
    assert removed["trips_landed"] == removed["fact_taxi_rides"] == removed["trip_documents"] == (2, 3)
    assert removed["dim_taxi"] == (1, 2) and removed["dim_community_area"] == (1, 1)
    assert removed["trip_attachments"] == (2, 2) and removed["attachment_store"] == (1, 1)

    def column(table, name):
        return {r[0] for r in tables.read_table(spark, f"{root}/{table}").select(name).collect()}

    for table in ("trips_landed", "fact_taxi_rides", "trip_documents"):
        assert column(table, "trip_id") == {"moved", "undated"}
    assert column("dim_taxi", "taxi_id") == {"B", "C"}
    assert column("fact_taxi_rides", "taxi_sk") == column("dim_taxi", "taxi_sk")
    assert column("trip_attachments", "payload_ref") - {None} == column("attachment_store", "payload_ref")
    assert all(gone == 0 for _, gone, _ in retention.expire_trips(spark, root, "2024-04-01"))


def test_expiry_looks_up_only_the_older_trips_that_stay(spark, schema, tmp_path):
    old, new = "2024-03-01T10:00:00.000", "2024-04-02T00:00:00.000"
    starts = [("gone", old), ("moved", old), ("moved", new), ("undated", ""), ("recent", new), (None, old)]
    trips = landed(spark, schema, [{"trip_id": i, "trip_start_timestamp": at} for i, at in starts])
    files = spark.createDataFrame([(1, "gone", "note", "x")], "attachment_id bigint, trip_id string, kind string, payload string")
    root = str(tmp_path / "all")
    retention.build_all(trips, files, root)
    retention.expire_trips(spark, root, "2024-04-01")
    ids = {r[0] for r in tables.read_table(spark, f"{root}/_staging/staying_trips").collect()}
    assert ids == {"moved", "undated", None}
    assert {r.trip_id for r in tables.read_table(spark, f"{root}/fact_taxi_rides").collect()} == {"moved", "undated", "recent", None}


@pytest.mark.parametrize("budget", [retention.BROADCAST_BUDGET_BYTES, 0])
def test_expiry_keeps_the_same_rows_however_staying_trips_are_looked_up(spark, schema, tmp_path, monkeypatch, budget):
    """With repeated rows, and rows without a trip id or a start."""
    monkeypatch.setattr(retention, "BROADCAST_BUDGET_BYTES", budget)
    old, new = "2024-03-31T23:59:59.999", "2024-04-01T00:00:00.000"
    starts = [("gone", old), ("gone", old), ("gone", None), ("moved", old), ("moved", old), ("moved", new), ("unknown", None),
              ("undated", ""), ("recent", new), ("recent", new), (None, old), (None, None), (None, new)]
    trips = landed(spark, schema, [{"trip_id": i, "trip_start_timestamp": at} for i, at in starts])
    files = spark.createDataFrame([(1, "gone", "note", "x")], "attachment_id bigint, trip_id string, kind string, payload string")
    root = str(tmp_path / "all")
    retention.build_all(trips, files, root)
    removed = {name: (gone, left) for name, gone, left in retention.expire_trips(spark, root, "2024-04-01")}
    for table in ("trips_landed", "fact_taxi_rides", "trip_documents"):
        rows = tables.read_table(spark, f"{root}/{table}").select("trip_id", "trip_start_timestamp").collect()
        assert sorted(map(str, map(tuple, rows))) == sorted(str(s) for s in starts if s[0] != "gone")
        assert removed[table] == (3, 10)
    again = retention.expire_trips(spark, root, "2024-05-01")
    assert {name: left for name, _, left in again}["trips_landed"] == 5  # no id, or no start


def test_expiry_reads_a_table_once(spark, schema, tmp_path):
    landed(spark, schema, [{"trip_id": "t"}]).write.parquet(str(tmp_path / "trips"))
    trips = spark.read.parquet(str(tmp_path / "trips"))
    kept = retention._kept(trips, spark.createDataFrame([("t",)], "trip_id string"), "2024-04-01", few=True)
    assert kept._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_forecast_beats_repeating_the_week_before(spark, data_root):
    folder, first = f"{data_root}/sf0.01", dt.date(2024, 5, 25)
    trips = spark.read.parquet(f"{folder}/trips_landed.parquet")
    areas = spark.read.parquet(f"{folder}/community_areas.parquet")
    pickups = demand.hourly_demand(trips).cache()
    model = demand.train(pickups, areas, first).cache()
    compared = demand.with_actuals(demand.forecast(model, first), pickups)
    assert compared.count() == areas.count() * 7 * 24
    assert compared.where("forecast IS NULL OR forecast < 0 OR isnan(forecast)").count() == 0
    errors = demand.squared_errors(compared, pickups).first()
    assert errors.squared_error <= 0.7 * errors.naive_squared_error
    # Neither later trips nor repeated rows change what was learnt.
    past = trips.where(F.col("trip_start_timestamp") < "2024-05-25")
    again = demand.train(demand.hourly_demand(past.unionByName(past)), areas, first)
    cell = ["area_id", "weekday", "hour"]
    assert (model.join(again.withColumnRenamed("expected", "other"), cell)
            .where("abs(expected - other) < 1e-9").count() == model.count())


def test_forecast_without_past_trips_is_zero(spark, schema, small):
    areas = spark.read.parquet(f"{small}/community_areas.parquet")
    model = demand.train(demand.hourly_demand(landed(spark, schema, [])), areas, dt.date(2024, 5, 25))
    assert model.where("expected = 0").count() == areas.count() * 7 * 24
