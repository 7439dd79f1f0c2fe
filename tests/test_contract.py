"""Judging raw records against the contract."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from cabstar.functions.contract import load_contract, split_records
from cabstar.plans.messages import judged_messages

TRIP = "a" * 40
TAXI = "b" * 128


@pytest.fixture(scope="module")
def contract(spark, small):
    return load_contract(spark.read.parquet(f"{small}/contract_fields.parquet"), 1)


def judge_one(spark, contract, text):
    df = spark.createDataFrame([(1, text)], "id int, raw string")
    valid, rejects = split_records(df, "raw", contract, keep=["id"])
    v, r = valid.collect(), rejects.collect()
    assert len(v) + len(r) == 1
    return (v[0].asDict() if v else None), (r[0].reason if r else None)


def test_contract_has_24_fields_in_order(contract):
    assert len(contract.names) == 24
    assert contract.names[:2] == ["trip_id", "taxi_id"]
    assert contract.names[-1] == "extracted_ts"
    assert [f.name for f in contract.fields if f.required] == ["trip_id", "taxi_id"]


def test_only_ids_gives_defaults(spark, contract):
    row, reason = judge_one(spark, contract, json.dumps({"trip_id": TRIP, "taxi_id": TAXI}))
    assert reason is None
    assert row["trip_start_timestamp"] == "" and row["fare"] == 0.0
    assert row["pickup_centroid_location"] == "{}" and row["extracted_ts"] == 0.0


@pytest.mark.parametrize("extra,field,value", [
    ({"trip_total": "18.25"}, "trip_total", 18.25),
    ({"fare": 9.5}, "fare", 9.5),
    ({"tips": " 2.5 "}, "tips", 2.5),
    ({"pickup_centroid_location": {"type": "Point", "coordinates": [-87.6, 41.9]}},
     "pickup_centroid_location", '{"type":"Point","coordinates":[-87.6,41.9]}'),
    ({"pickup_centroid_location": "POINT (-87.6 41.9)"}, "pickup_centroid_location",
     "POINT (-87.6 41.9)"),
    ({"dropoff_centroid_location": {}}, "dropoff_centroid_location", "{}"),
    ({"company": "  Über Cab "}, "company", "  Über Cab "),
])
def test_valid_values(spark, contract, extra, field, value):
    row, reason = judge_one(spark, contract, json.dumps({"trip_id": TRIP, "taxi_id": TAXI, **extra}))
    assert reason is None
    assert row[field] == pytest.approx(value) if isinstance(value, float) else row[field] == value


def test_unknown_field_is_dropped(spark, contract):
    row, reason = judge_one(spark, contract,
                            json.dumps({"trip_id": TRIP, "taxi_id": TAXI, "_region_code": 3}))
    assert reason is None and "_region_code" not in row


def test_float_becomes_nearest_32_bit(spark, contract):
    row, _ = judge_one(spark, contract, json.dumps({"trip_id": TRIP, "taxi_id": TAXI,
                                                    "trip_miles": "4.3"}))
    assert row["trip_miles"] == pytest.approx(4.300000190734863, abs=1e-12)


@pytest.mark.parametrize("text,reason", [
    (json.dumps({"trip_id": TRIP}), "missing_required"),
    (json.dumps({"taxi_id": TAXI}), "missing_required"),
    (json.dumps({"trip_id": TRIP, "taxi_id": TAXI, "tips": None}), "null_field"),
    (json.dumps({"trip_id": TRIP, "taxi_id": TAXI, "trip_miles": "far"}), "not_a_float"),
    (json.dumps({"trip_id": TRIP, "taxi_id": TAXI, "trip_miles": ""}), "not_a_float"),
    (json.dumps({"trip_id": TRIP, "taxi_id": TAXI, "fare": True}), "not_a_float"),
    ('{"trip_id": "' + TRIP + '", "taxi_id": "' + TAXI + '", "fare": 3', "malformed"),
    ('"just a string"', "malformed"),
    ("[1, 2]", "malformed"),
    ("{}", "missing_required"),
])
def test_rejects(spark, contract, text, reason):
    row, got = judge_one(spark, contract, text)
    assert row is None and got == reason


NUMERIC = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def python_reason(text, contract):
    """The contract's rules written plainly over Python's JSON parser."""
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if any(f.required and f.name not in obj for f in contract.fields):
        return "missing_required"
    if any(f.name in obj and obj[f.name] is None for f in contract.fields):
        return "null_field"
    for f in contract.fields:
        if f.numeric and f.name in obj:
            v = obj[f.name]
            ok = (isinstance(v, (int, float)) and not isinstance(v, bool)) or (
                isinstance(v, str) and NUMERIC.match(v))
            if not ok:
                return "not_a_float"
    return None


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_message_judged_like_python(spark, contract, folder, request):
    path = request.getfixturevalue(folder)
    msgs = spark.read.parquet(f"{path}/trip_messages.parquet")
    rows = judged_messages(msgs, contract).select("value", "reason", "record").collect()
    assert rows
    for r in rows:
        assert r.reason == python_reason(r.value, contract), r.value
        if r.reason is None:
            obj = json.loads(r.value)
            for f in contract.fields:
                if f.type == "string" and f.name in obj:
                    v = obj[f.name]
                    want = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
                    assert r.record[f.name] == want


@pytest.mark.parametrize("members,reason,fare", [
    ('"fare": 1, "fare": null', None, 1.0), ('"fare": null, "fare": 1', "null_field", None),
    ('"fare": 1, "fare": "x"', None, 1.0), ('"other": null', None, 0.0)])
def test_first_of_repeated_members_counts(spark, contract, members, reason, fare):
    """The records are made up for the test."""
    row, found = judge_one(spark, contract, f'{{"trip_id": "t", "taxi_id": "x", {members}}}')
    assert (found, row and row["fare"]) == (reason, fare)


def test_code_for_judging_is_short_enough_to_be_compiled(spark, small, contract):
    """The JVM only interprets methods of more than 8,000 bytes."""
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    messages = spark.read.parquet(f"{small}/trip_messages.parquet")
    code = split_records(messages, "value", contract)[0]._jdf.queryExecution().explainString(mode)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000


def test_valid_plus_rejected_is_input(spark, small, contract):
    msgs = spark.read.parquet(f"{small}/trip_messages.parquet").where(F.col("value").isNotNull())
    valid, rejects = split_records(msgs, "value", contract, keep=["msg_key"])
    assert valid.count() + rejects.count() == msgs.count()


def test_reject_reasons_daily_counts_like_python(spark, small, contract):
    from collections import Counter

    from cabstar.jobs.ingest import reject_reasons_daily

    msgs = spark.read.parquet(f"{small}/trip_messages.parquet").where(F.col("value").isNotNull())
    rows = msgs.select(F.date_format("published_at", "yyyy-MM-dd").alias("d"), "value").collect()
    rejects = Counter((r.d, python_reason(r.value, contract)) for r in rows)
    days = Counter(r.d for r in rows)
    out = {(str(r.publish_date), r.reason): (r.rejects, r.messages)
           for r in reject_reasons_daily(spark, small).collect()}
    want = {k: (n, days[k[0]]) for k, n in rejects.items() if k[1] is not None}
    assert out == want


def test_records_are_judged_as_python_parses_them(spark):
    """Made-up texts, well formed or not, against Python's JSON parser."""
    import json

    from pyspark.sql import functions as F

    from cabstar.functions.contract import is_json_object

    texts = ['{"a":1}', '{"a":1}\n', '\t{"a":1}\t', '{}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":1} junk}',
             "{'a':1}", '{"a":', '[1]', '[{"a":1}]', '"text"', '"{}"', '1', 'null', '', ' ', None, '{"a":{"b":[1,2]}}',
             '{"__end":"1"}', '{"a":1}]', '{"a":null}']

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except (TypeError, ValueError):
            return False

    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in rows.select("t", F.coalesce(is_json_object(F.col("t")), F.lit(False)).alias("ok")).collect()}
    assert got == {t: is_object(t) for t in texts}
