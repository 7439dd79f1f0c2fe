"""Taxi histories on small rows made up for the tests, and against SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cabstar.jobs import warehouse as jobs
from cabstar.operators.histories import with_neighbour, with_sums_before
from cabstar.plans import taxis
from cabstar.plans.models import CANONICAL_COMPANIES_SQL
from sql_compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def events(spark):
    draw = random.Random(3)
    rows = [(draw.choice("aab"), draw.randrange(6), i, draw.randrange(9)) for i in range(60)]
    return [(k, day, day * 100 + i, v) for k, day, i, v in rows]


@pytest.mark.parametrize("ahead", [False, True])
def test_neighbours_cross_days(spark, events, ahead):
    df = spark.createDataFrame(events, "k string, day int, at int, v int")
    got = {(r.k, r.at): r.n and r.n.v for r in with_neighbour(df, "k", "day", ["at"], ["v"], "n", ahead).collect()}
    expected = {}
    for key in "ab":
        history = sorted((at, v) for k, _, at, v in events if k == key)
        values = [None] + [v for _, v in history] + [None]
        for i, (at, _) in enumerate(history):
            expected[key, at] = values[i + 2 if ahead else i]
    assert got == expected


@pytest.mark.parametrize("staged", [False, True])
def test_neighbours_leave_out_rows_without_key(spark, tmp_path, staged):
    def stage(rows):
        rows.write.parquet(str(tmp_path / "rows"))
        return spark.read.parquet(str(tmp_path / "rows"))

    df = spark.createDataFrame([("a", 1, 10, None), (None, 1, 11, 5), ("a", None, 12, 6), ("a", 2, 20, 7)],
                               "k string, day int, at int, v int")
    found = with_neighbour(df, "k", "day", ["at"], ["v"], "n", stage=stage if staged else None)
    assert found.columns == ["k", "day", "at", "v", "n"]
    assert {r.at: r.n and tuple(r.n) for r in found.collect()} == {10: None, 20: (None,)}


def test_sums_before_cross_days(spark, events):
    df = spark.createDataFrame(events, "k string, day int, at int, v int")
    for r in with_sums_before(df, "k", "day", ["at"], {"v": "before"}).collect():
        assert r.before == sum(v for k, _, at, v in events if k == r.k and at < r.at)


TRIP = ("trip_id string, taxi_id string, trip_start_timestamp string, trip_end_timestamp string, "
        "company string, extracted_ts double")


def test_trips_that_touch_do_not_overlap(spark):
    day = "2024-03-{}:00:00.000".format
    rows = [("a", "x", day("01T10"), day("01T12"), "", 1.0), ("b", "x", day("01T12"), day("01T13"), "", 1.0),
            ("c", "x", day("01T23"), day("03T01"), "", 1.0), ("d", "x", day("02T05"), day("02T06"), "", 1.0),
            ("e", "x", day("02T05"), day("02T06"), "", 1.0), ("f", "y", day("02T05"), day("02T06"), "", 1.0),
            ("g", "x", day("02T07"), day("02T07"), "", 1.0), ("h", "x", "", day("02T07"), "", 1.0),
            ("b", "x", day("01T11"), day("01T13"), "", 0.5), ("d", "x", day("02T05"), day("02T06"), "", 1.0)]
    found = taxis.overlapping_taxi_trips(spark.createDataFrame(rows, TRIP)).collect()
    assert {r.trip_id: r.overlaps for r in found} == {"c": 2, "d": 2, "e": 2}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_late_rows_correct_the_company_history(spark, folder, request, tmp_path):
    folder = request.getfixturevalue(folder)
    trips = spark.read.parquet(f"{folder}/trips_landed.parquet")
    part = F.pmod(F.xxhash64("trip_id"), F.lit(3))
    for load in (0, 1, 1, 2, 0):
        history = taxis.update_company_history(trips.where(part == load), str(tmp_path))
    assert_same_rows(history.toPandas(), duck(folder, taxis.TAXI_COMPANY_HISTORY_SQL))


def test_starts_are_shuffled_once_to_find_the_company_before(spark):
    stages = []

    def stage(rows):
        stages.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    rows = spark.createDataFrame([("a", "2024-03-01T10", 1.0, "P")], f"taxi_id string, {taxis.START} string, extracted_ts double, company string")
    periods = taxis._company_periods(taxis._company_at_starts(rows), rows.select("taxi_id"), stage)
    assert [s.count("Exchange") for s in stages] == [1]
    assert [(r.company, r.valid_from, r.valid_to) for r in periods.collect()] == [("P", "2024-03-01T10", None)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_company_text_belongs_to_one_member(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got, expected = jobs.company_canonical_dimension(spark, folder).toPandas(), duck(folder, CANONICAL_COMPANIES_SQL)
    for frame in (got, expected):
        frame["written_forms"] = frame.written_forms.map(tuple)
    assert_same_rows(got, expected)
