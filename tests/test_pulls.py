"""Pulling paged APIs to their end, and merging sources with different clocks."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from cabstar.functions.contract import load_contract
from cabstar.jobs import ingest
from cabstar.plans import pages as P
from cabstar.plans import pulls
from cabstar.plans.messages import json_string_member
from cabstar.sources import tables
from cabstar.sources.paged import read_paged

NUMBER = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def is_valid(record, fields) -> bool:
    """The contract, judged by a plain reading of the parsed record."""
    if not isinstance(record, dict) or "trip_id" not in record or "taxi_id" not in record:
        return False
    for name, kind in fields:
        if name in record:
            value = record[name]
            if value is None:
                return False
            if kind != "string" and (isinstance(value, (bool, dict, list)) or not NUMBER.fullmatch(str(value))):
                return False
    return True


def contract_of(spark, folder, version):
    contract = load_contract(spark.read.parquet(f"{folder}/contract_fields.parquet"), version)
    return contract, [(f.name, f.type) for f in contract.fields]


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_pulls_match_a_plain_loop(spark, folder, request):
    folder = request.getfixturevalue(folder)
    fields = contract_of(spark, folder, 1)[1]
    runs = {}
    for r in spark.read.parquet(f"{folder}/api_pages.parquet").collect():
        runs.setdefault(r.run_id, {}).setdefault(r.page_no, []).append(r)
    expected = {}
    for run, pages in runs.items():
        landed = rejected = unanswered = wave = 0
        while True:
            live = False
            for page in range(wave * 5, wave * 5 + 5):
                answers = sorted((r.fetched_at, r.fetch_id, r.body) for r in pages.get(page, []) if r.http_status == 200)
                unanswered += page in pages and not answers
                if answers:
                    records = parse(answers[0][2])
                    live |= records != []
                    if not isinstance(records, list):
                        rejected += 1
                        continue
                    good = sum(is_valid(record, fields) for record in records)
                    landed, rejected = landed + good, rejected + len(records) - good
            if not live:
                break
            wave += 1
        expected[run] = (landed, rejected, unanswered)
    got = {r.run_id: (r.landed, r.rejected, r.unanswered_pages) for r in ingest.pull_api_to_end(spark, folder).collect()}
    assert got == expected


def test_a_pull_goes_on_after_empty_and_failed_pages(spark, small, tmp_path):
    contract = contract_of(spark, small, 1)[0]
    at, rows = dt.datetime(2024, 6, 1), []

    def fetch(run, page, status, records, later=0):
        rows.append((len(rows), run, page, 2, 2 * page, at + dt.timedelta(hours=later), status,
                     records if records is None or isinstance(records, str) else json.dumps(records)))

    # Made-up records: page 3 is empty, page 4 never answers, and 6 to 11 are absent.
    good = {"trip_id": "a", "taxi_id": "b"}
    for page, records in ((0, [good]), (1, [good, 5]), (2, "[1]["), (3, []), (5, [good]), (12, [good])):
        fetch(1, page, 200, records)
    fetch(1, 0, 200, [good, good], later=1)
    fetch(1, 4, 503, None)
    fetch(2, 0, 500, None)
    pages = spark.createDataFrame(rows, "fetch_id bigint, run_id bigint, page_no bigint, page_limit int, page_offset bigint, "
                                        "fetched_at timestamp, http_status int, body string")
    # Run 1 requests pages 0-4, 5-9 and 10-14, since page 12 has a record, and then 15-19.
    got = {tuple(r) for r in pulls.land_pulls(pages, contract, f"{tmp_path}/pull").collect()}
    assert got == {(1, 4, 2, 1), (2, 0, 0, 1)}
    assert tables.read_table(spark, f"{tmp_path}/pull/trips_landed").count() == 4
    assert {tuple(r) for r in tables.read_table(spark, f"{tmp_path}/pull/unanswered_pages").collect()} == {(1, 4), (2, 0)}


def test_a_live_api_is_landed_wave_by_wave(spark, small, tmp_path):
    contract = contract_of(spark, small, 1)[0]
    good, source = {"trip_id": "a", "taxi_id": "b"}, tmp_path / "api"
    source.mkdir()
    for page in range(20):
        records = [] if page == 3 or page >= 7 else [good, "text"]
        (source / f"page-{page}.json").write_text(json.dumps(records))
    (source / "page-30.json").write_text(json.dumps([good]))
    for at_once in (1, 3):
        root = f"{tmp_path}/pulled-{at_once}"
        assert pulls.pull_api(spark, f"files:{source}", contract, root, 2, at_once) == {"landed": 6, "rejected": 6}
        assert tables.read_table(spark, f"{root}/trips_landed").count() == 6
    assert read_paged(spark, f"files:{source}", page_size=2).count() == 12


def test_page_bodies_are_judged_as_json(spark):
    bodies = {"[1]\n": True, "[]": True, ' [{"a":1,"a":2}]\t': True, "[1][2]": False, "[1],[2]": False, "['a']": False,
              "[1] x]": False, '"[1]"': False, '{"a":1}': False, "[1,2": False, "[NaN]": False, "": False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.a for r in rows.select("body", P.is_json_array(F.col("body")).alias("a")).collect()} == bodies


def test_text_members_of_odd_messages(spark):
    values = {'{"id":"a","id":"b"}': "b", '{"id":5}': None, '{"id":"s\\"x"}': 's"x', '{"id":null}': None, '{"id":""}': "",
              '{"x":{"id":"q"}}': None, '["id"]': None, '{"id":{"a":"b"}}': None, None: None}
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    assert {r.value: r.m for r in rows.select("value", json_string_member(F.col("value"), "id").alias("m")).collect()} == values


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_merged_sources_match_a_plain_merge(spark, folder, request):
    folder = request.getfixturevalue(folder)
    contract, fields = contract_of(spark, folder, 2)
    latest = {}

    def offer(trip, at, source):
        latest.setdefault(trip, []).append((at, source))

    def seconds(column):
        return (F.unix_micros(column) / 1e6).alias("at")

    for r in spark.read.parquet(f"{folder}/trips_landed.parquet").select("trip_id", "extracted_ts").collect():
        offer(r.trip_id, r.extracted_ts, "landed")
    for r in spark.read.parquet(f"{folder}/trip_messages.parquet").select("value", seconds("published_at")).collect():
        record = parse(r.value)
        if is_valid(record, fields):
            offer(record["trip_id"], r["at"], "stream")
    for r in spark.read.parquet(f"{folder}/api_pages.parquet").where("http_status = 200").select("body", seconds("fetched_at")).collect():
        for record in parse(r.body) or []:
            if is_valid(record, fields):
                offer(record["trip_id"], r["at"], "api")
    merged = ingest.unify_trip_sources(spark, folder)
    got = merged.select("trip_id", "extracted_ts", "source").collect()
    assert len(got) == len(latest)
    for r in got:
        newest = max(at for at, _ in latest[r.trip_id])
        assert r.extracted_ts == newest and (newest, r.source) in latest[r.trip_id]
    assert merged.where("source <> 'landed' and airport_fee is null").count() == 0
