"""Shapes of the plans that matter at scale."""

from __future__ import annotations

from cabstar.operators.dimensional import coded_member_times
from cabstar.plans import warehouse
from cabstar.plans.models import DIMENSIONS, build_documents, build_fact


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_uses_no_python_and_no_nested_loops(spark, small, tmp_path):
    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    root = str(tmp_path / "wh")
    warehouse.write_dimensions(landed, root)
    plan = physical(build_fact(landed, warehouse.read_dimensions(spark, root)))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 7


def test_member_aggregation_hashes(spark, small):
    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    plan = physical(coded_member_times(landed, DIMENSIONS))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_scans_read_only_needed_columns(spark, small):
    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    plan = physical(coded_member_times(landed, DIMENSIONS))
    assert "fare" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_documents_stay_in_the_jvm(spark, small):
    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    assert "EvalPython" not in physical(build_documents(landed))


def test_relationship_checks_aggregate_keys_before_joining(spark, small):
    from cabstar.operators.quality import check_relationships

    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    parent = landed.select("taxi_id").distinct()
    plan = physical(check_relationships(landed, "taxi_id", parent, "taxi_id"))
    anti = plan.index("LeftAnti")
    assert "HashAggregate" in plan[anti:]
    assert "partial_count" in plan
