"""Data-quality checks and their grading."""

from __future__ import annotations

import pytest

from cabstar.operators.quality import (Check, check_accepted_values, check_not_null,
                                       check_relationships, check_unique, grade, run_checks)


def test_not_null(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "id string")
    assert check_not_null(df, "id").count() == 1


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "id string")
    assert check_unique(df, "id").count() == 1


def test_accepted_values_exact(spark):
    df = spark.createDataFrame([("Cash",), ("cash",), ("",), ("",), (None,)], "p string")
    assert check_accepted_values(df, "p", ["Cash"]).count() == 2


def test_relationships(spark):
    child = spark.createDataFrame([("k",), ("x",), ("x",), (None,)], "fk string")
    parent = spark.createDataFrame([("k",)], "pk string")
    failing = check_relationships(child, "fk", parent, "pk")
    assert [(r.fk, r.n_records) for r in failing.collect()] == [("x", 2)]
    out = run_checks(spark, [Check("rel", failing, weight="n_records")]).first()
    assert (out.failures, out.status) == (2, "error")


@pytest.mark.parametrize("n,status", [(10, "pass"), (11, "warn"), (60000, "warn"),
                                      (60001, "error")])
def test_grading_of_duplicates(n, status):
    assert grade(n, warn_above=10, error_above=60000) == status


def test_run_checks_keeps_failures(spark, tmp_path):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    checks = [Check("nn", check_not_null(df, "id")),
              Check("uq", check_unique(df, "id"), warn_above=10, error_above=60000)]
    out = {r.check_name: (r.failures, r.status)
           for r in run_checks(spark, checks, str(tmp_path / "f")).collect()}
    assert out == {"nn": (1, "error"), "uq": (1, "pass")}
    assert spark.read.parquet(str(tmp_path / "f" / "nn")).count() == 1
    assert {r.check_name for r in run_checks(spark, checks).collect()} == {"nn", "uq"}


def test_grade_checks_on_a_dataframe(spark):
    from cabstar.operators.quality import grade_checks

    counts = spark.createDataFrame([("unique_trip_id", 11), ("unique_trip_id_b", 0),
                                    ("not_null", 1)], "check_name string, failures bigint")
    graded = {r.check_name: r.status for r in
              grade_checks(counts, {"unique_trip_id": (10, 60000)}).collect()}
    assert graded == {"unique_trip_id": "warn", "unique_trip_id_b": "pass", "not_null": "error"}
