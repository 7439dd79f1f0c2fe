"""Two-load scenarios for the incremental models, on small built trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabstar.operators.incremental import filter_new_rows, high_water_mark
from cabstar.plans import warehouse
from cabstar.sources import tables


@pytest.fixture(scope="module")
def schema(spark, small):
    return spark.read.parquet(f"{small}/trips_landed.parquet").schema


def trips(spark, schema, rows):
    """Trip rows (trip, taxi, start) with every other column at its default."""
    base = {f.name: (0.0 if f.dataType.typeName() in ("float", "double") else "")
            for f in schema.fields}
    base["airport_fee"] = None
    out = []
    for trip, taxi, start in rows:
        r = dict(base, trip_id=trip, taxi_id=taxi, trip_start_timestamp=start,
                 pickup_centroid_location="{}", dropoff_centroid_location="{}")
        out.append(tuple(r[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


FIRST = [("a", "X", "2024-03-01T10:00:00.000"), ("b", "Y", "2024-03-01T10:15:00.000")]


@pytest.mark.parametrize("added,fact_ids,taxi_x,doc_ids", [
    ([], ["a", "b"], "2024-03-01T10:00:00.000", ["a", "b"]),
    ([("c", "X", "2024-03-01T10:30:00.000")], ["a", "b", "c"], "2024-03-01T10:30:00.000",
     ["a", "b", "c"]),
    ([("e", "Z", "2024-03-01T10:15:00.000")], ["a", "b"], "2024-03-01T10:00:00.000", ["a", "b"]),
    ([("f", "Z", "2024-03-01T09:00:00.000")], ["a", "b"], "2024-03-01T10:00:00.000", ["a", "b"]),
    ([("f", "Z", "")], ["a", "b"], "2024-03-01T10:00:00.000", ["a", "b"]),
    ([("a", "X", "2024-03-01T10:45:00.000")], ["a", "a", "b"], "2024-03-01T10:45:00.000",
     ["a", "b"]),
    ([("g", "X", "2024-03-01T10:30:00.000")] * 2, ["a", "b", "g", "g"],
     "2024-03-01T10:30:00.000", ["a", "b", "g", "g"]),
])
def test_second_load(spark, schema, tmp_path, added, fact_ids, taxi_x, doc_ids):
    root = str(tmp_path / "wh")
    warehouse.build_full(trips(spark, schema, FIRST), root)
    warehouse.refresh(trips(spark, schema, FIRST + added), root)
    fact = tables.read_table(spark, warehouse.table(root, "fact_taxi_rides"))
    assert sorted(r.trip_id for r in fact.collect()) == fact_ids
    dim = {r.taxi_id: r.last_trip_ts
           for r in tables.read_table(spark, warehouse.table(root, "dim_taxi")).collect()}
    assert dim["X"] == taxi_x
    docs = tables.read_table(spark, warehouse.table(root, "trip_documents"))
    assert sorted(r.trip_id for r in docs.collect()) == doc_ids
    if any(t == "Z" and s > "2024-03-01T10:15:00.000" for _, t, s in added):
        assert "Z" in dim


def test_rerun_adds_nothing(spark, schema, tmp_path):
    root = str(tmp_path / "wh")
    rows = trips(spark, schema, FIRST + [("c", "X", "2024-03-01T10:30:00.000")])
    warehouse.build_full(trips(spark, schema, FIRST), root)
    warehouse.refresh(rows, root)
    warehouse.refresh(rows, root)
    assert tables.read_table(spark, warehouse.table(root, "fact_taxi_rides")).count() == 3


def test_empty_first_load_then_everything(spark, schema, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.build_full(trips(spark, schema, []), root)
    assert high_water_mark(spark, warehouse.table(root, "fact_taxi_rides"),
                           "trip_start_timestamp") is None
    warehouse.refresh(trips(spark, schema, FIRST), root)
    assert tables.read_table(spark, warehouse.table(root, "fact_taxi_rides")).count() == 2


def test_split_loads_equal_full_build(spark, small, tmp_path):
    """With a clean split at a time boundary, two loads give the full build."""
    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    split, full = str(tmp_path / "split"), str(tmp_path / "full")
    warehouse.build_full(landed.where(F.col("trip_start_timestamp") < "2024-04-15"), split)
    warehouse.refresh(landed.where(F.col("trip_start_timestamp") >= "2024-04-15"), split)
    warehouse.build_full(landed.where(F.col("trip_start_timestamp") >= ""), full)
    for name in ["dim_taxi", "dim_company", "dim_census_tracts", "dim_community_area"]:
        a = tables.read_table(spark, warehouse.table(split, name))
        b = tables.read_table(spark, warehouse.table(full, name))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    a = tables.read_table(spark, warehouse.table(split, "fact_taxi_rides")).drop("_insert_ts")
    b = tables.read_table(spark, warehouse.table(full, "fact_taxi_rides")).drop("_insert_ts")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mark_is_pushed_to_the_scan(spark, small):
    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    plan = filter_new_rows(landed, "trip_start_timestamp", "2024-04-15T00:00:00.000")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThan(trip_start_timestamp" in text
