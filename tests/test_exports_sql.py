"""Exports round-trip exactly; ad-hoc SQL runs queries only."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from cabstar.plans.adhoc import RefusedStatement, preview, register_tables, run_sql

ODD_TEXTS = ["", None, 'a"b,c', "  padded  ", "line\nbreak", "{}", "Ünïcode ✓", "tab\there"]


def test_sql_refuses_changes_and_keeps_the_table(spark):
    register_tables(spark, {"trips": spark.createDataFrame([(1,)], "x int")})
    for sql in ["drop table trips", "DROP VIEW trips", "insert into trips values (2)",
                "create table z as select 1"]:
        with pytest.raises(RefusedStatement):
            run_sql(spark, sql)
    assert run_sql(spark, "select count(*) as n from trips").first().n == 1


def test_sql_drops_only_a_trailing_semicolon(spark):
    assert run_sql(spark, "select 'a;b' as v;").first().v == "a;b"


def test_preview_applies_its_limit_even_with_limit_named_columns(spark):
    register_tables(spark, {"r": spark.range(20).withColumnRenamed("id", "speed_limit")})
    assert preview(spark, "select speed_limit from r order by speed_limit").count() == 7
    assert preview(spark, "select * from r limit 3").count() == 3
    assert preview(spark, "select * from r", n=None).count() == 20


def test_sql_sees_the_landing_table_and_models(spark, small, tmp_path):
    from cabstar.plans import warehouse

    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    root = str(tmp_path / "wh")
    warehouse.build_full(landed, root)
    names = warehouse.register_warehouse(spark, root, landed)
    assert set(names) == set(warehouse.TABLE_ORDER) | {"trips_landed"}
    out = run_sql(spark, """SELECT d.payment_type, count(*) AS trips
                            FROM fact_taxi_rides f JOIN dim_payment_types d USING (payment_type_sk)
                            GROUP BY d.payment_type;""")
    direct = landed.groupBy("payment_type").count()
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in direct.collect())
