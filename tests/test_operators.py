"""Small composable operators."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cabstar.functions.columns import message_key, stamp_extracted, stamp_inserted
from cabstar.functions.contract import (coerce_types, fill_defaults, load_contract,
                                        project_contract)
from cabstar.operators.dimensional import latest_per_key, union_roles
from cabstar.operators.incremental import join_high_water
from cabstar.plans.attachments import offload_large_payloads
from cabstar.plans.models import row_to_document
from cabstar.sources import tables


def test_contract_steps(spark, small):
    contract = load_contract(spark.read.parquet(f"{small}/contract_fields.parquet"), 1)
    raw = spark.createDataFrame([('{"trip_id":"t","taxi_id":"x","fare":"9.5","extra":1}',)], "v string")
    row = fill_defaults(coerce_types(project_contract(raw, "v", contract), contract), contract).first()
    assert row.fare == 9.5 and row.tips == 0.0 and row.company == "" and "extra" not in row.asDict()


def test_union_roles_is_a_distinct_union(spark):
    df = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("a", "c", 2)], "p string, d string, t int")
    out = sorted(tuple(r) for r in union_roles(df, ["p", "d"], "k", ["t"]).collect())
    assert out == [("a", 1), ("a", 2), ("b", 1), ("c", 2)]


def test_latest_per_key_breaks_ties_by_the_other_columns(spark):
    df = spark.createDataFrame([("k", 1.0, "a"), ("k", 2.0, "a"), ("k", 2.0, "b"), ("k", 2.0, None)],
                               "id string, ts double, v string")
    assert [tuple(r) for r in latest_per_key(df, ["id"], ["ts"]).collect()] == [("k", 2.0, "b")]


def test_join_high_water(spark, tmp_path):
    target = str(tmp_path / "t")
    tables.append_table(spark.createDataFrame([("2024-03-01T10:15:00.000",)], "ts string"), target,
                        mark_col="ts")
    df = spark.createDataFrame([("2024-03-01T10:15:00.000",), ("2024-03-01T10:30:00.000",), ("",)],
                               "ts string")
    assert [r.ts for r in join_high_water(df, target, "ts").collect()] == ["2024-03-01T10:30:00.000"]
    assert join_high_water(df, str(tmp_path / "missing"), "ts").count() == 3


def test_stamps_and_keys(spark):
    df = stamp_inserted(stamp_extracted(spark.range(3), at=1.5), at="2024-01-01 00:00:00")
    df = df.withColumn("k", message_key())
    rows = df.collect()
    assert {r.extracted_ts for r in rows} == {1.5} and len({r._insert_ts for r in rows}) == 1
    assert len({r.k for r in rows}) == 3
    assert len({r.extracted_ts for r in stamp_extracted(spark.range(5)).collect()}) == 1


def test_row_to_document(spark):
    df = spark.createDataFrame([("a", None, 1.5)], "s string, n string, f float")
    assert json.loads(row_to_document(df).first().trip_record) == {"s": "a", "n": None, "f": 1.5}


def test_offload_large_payloads_round_trip(spark, tmp_path):
    big = "x" * 20000
    df = spark.createDataFrame([(1, "small"), (2, big), (3, big), (4, None)], "id int, payload string")
    store = str(tmp_path / "store")
    out = offload_large_payloads(df, store, max_bytes=16384)
    rows = {r.id: r for r in out.collect()}
    assert rows[1].payload == "small" and rows[1].payload_ref is None
    assert rows[2].payload is None and rows[2].payload_ref.startswith("sha256:")
    stored = spark.read.parquet(store)
    assert stored.count() == 1
    assert stored.where(F.col("payload_ref") == rows[2].payload_ref).first().payload == big
