"""Page records, counts, refetch lists and capped extraction on built pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cabstar.functions.contract import load_contract
from cabstar.plans import pages as P

SCHEMA = ("fetch_id bigint, run_id bigint, page_no bigint, page_limit int, page_offset bigint, "
          "fetched_at timestamp, http_status int, body string")
T0 = dt.datetime(2024, 6, 1)


def record(i):
    # Made-up trip records for the test.
    return {"trip_id": f"{i:040x}", "taxi_id": f"{i % 3:0128x}", "fare": str(i)}


def pages_of(spark, n_records, size, run=1, extra=()):
    rows, fid = [], 1
    for p in range((n_records + size - 1) // size + 2):
        body = [record(i) for i in range(p * size, min((p + 1) * size, n_records))]
        rows.append((fid, run, p, size, p * size, T0 + dt.timedelta(seconds=p), 200,
                     json.dumps(body)))
        fid += 1
    rows += list(extra)
    return spark.createDataFrame(rows, SCHEMA)


def test_records_keep_fetch_and_position(spark):
    df = pages_of(spark, 25, 10)
    out = P.page_records(df).collect()
    assert len(out) == 25
    assert sorted((r.page_no, r.position) for r in out)[-1] == (2, 4)
    assert all(json.loads(r.record)["trip_id"] for r in out)


def test_non_object_elements_stay_rows_as_json(spark):
    body = json.dumps([{"a": 1}, "text", 5, None, [1]])
    df = spark.createDataFrame([(1, 1, 0, 10, 0, T0, 200, body)], SCHEMA)
    assert [json.loads(r.record) for r in P.page_records(df).orderBy("position").collect()] == \
        [{"a": 1}, "text", 5, None, [1]]


def test_repeated_member_names_lose_no_elements(spark):
    # A made-up page: repeated names, and strings that look like other elements.
    texts = ['{"a":1,"a":2}', '"text"', "5", '"5"', "null", '"null"', "[1]", '"{\\"a\\":1}"', '"s\\\\"', '""', "true"]
    bodies = [f"[{', '.join(texts)}]", f"[{texts[0]}, {texts[7]}]"]
    df = spark.createDataFrame([(i, 1, i, 10, 0, T0, 200, b) for i, b in enumerate(bodies)], SCHEMA)
    got = [r.record for r in P.page_records(df).orderBy("page_no", "position").collect()]
    assert got == texts + [texts[0], texts[7]]


def test_cap_extract_stops_at_total_and_at_empty_pages(spark):
    df = pages_of(spark, 25, 10)
    assert P.cap_extract(df, total=100).count() == 25
    capped = P.cap_extract(df, total=12).collect()
    assert sorted((r.page_no, r.position) for r in capped) == \
        [(0, i) for i in range(10)] + [(1, 0), (1, 1)]


def test_cap_extract_stops_before_a_failed_last_fetch(spark):
    # Page 1's last fetch failed, so only page 0 is read.
    failed = (99, 1, 1, 10, 10, T0 + dt.timedelta(hours=1), 503, None)
    df = pages_of(spark, 25, 10, extra=[failed])
    assert P.cap_extract(df, total=100).count() == 10
    refetch = P.pages_to_refetch(df).collect()
    assert [(r.page_no, r.attempts, r.last_status) for r in refetch] == [(1, 2, 503)]


def test_counts_per_fetch(spark, small):
    contract = load_contract(spark.read.parquet(f"{small}/contract_fields.parquet"), 1)
    bad = json.dumps([{"trip_id": "x"}, record(1), "oops"])
    rows = [(1, 1, 0, 10, 0, T0, 200, bad), (2, 1, 1, 10, 10, T0, 200, '[{"trip_id": '),
            (3, 1, 2, 10, 20, T0, 200, "[]"), (4, 1, 3, 10, 30, T0, 500, None)]
    out = {r.fetch_id: (r.records, r.valid, r.rejected, r.malformed_page)
           for r in P.ingest_counts(spark.createDataFrame(rows, SCHEMA), contract).collect()}
    assert out == {1: (3, 1, 2, False), 2: (0, 0, 0, True), 3: (0, 0, 0, False)}


def test_paged_source_reads_pages_in_parallel_and_caps(spark, tmp_path):
    from cabstar.sources.paged import read_paged

    folder = tmp_path / "api"
    folder.mkdir()
    for p in range(3):
        items = [record(i) for i in range(p * 10, min((p + 1) * 10, 25))]
        (folder / f"page-{p}.json").write_text(json.dumps(items))
    (folder / "page-3.json").write_text("[]")
    rows = read_paged(spark, f"files:{folder}", page_size=10, total=100).collect()
    assert len(rows) == 25 and all(r.fetch_ok for r in rows)
    assert sorted(json.loads(r.record)["trip_id"] for r in rows) == \
        sorted(record(i)["trip_id"] for i in range(25))
    capped = read_paged(spark, f"files:{folder}", page_size=10, total=12).collect()
    assert sorted((r.page_no, r.position) for r in capped) == \
        [(0, i) for i in range(10)] + [(1, 0), (1, 1)]


def test_paged_source_marks_unreadable_pages(spark, tmp_path):
    from cabstar.sources.paged import read_paged

    (tmp_path / "page-0.json").write_text('[{"trip_id": ')  # made-up truncated page
    rows = read_paged(spark, f"files:{tmp_path}", page_size=10, total=10).collect()
    assert [(r.page_no, r.fetch_ok) for r in rows] == [(0, False)]


def python_pages(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/api_pages.parquet").collect()]


def parse_array(body):
    if body is None:
        return None
    try:
        items = json.loads(body)
    except ValueError:
        return None
    return items if isinstance(items, list) else None


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_records_and_counts_match_python(spark, folder, request):
    from test_contract import python_reason

    path = request.getfixturevalue(folder)
    contract = load_contract(spark.read.parquet(f"{path}/contract_fields.parquet"), 1)
    pages = python_pages(spark, path)
    want_records = sorted((p["fetch_id"], i, json.dumps(e, sort_keys=True))
                          for p in pages if p["http_status"] == 200
                          for i, e in enumerate(parse_array(p["body"]) or []))
    got = sorted((r.fetch_id, r.position, json.dumps(json.loads(r.record), sort_keys=True))
                 for r in P.page_records(spark.read.parquet(f"{path}/api_pages.parquet")).collect())
    assert got == want_records
    want_counts = {}
    for p in pages:
        if p["http_status"] != 200:
            continue
        items = parse_array(p["body"])
        rejected = sum(python_reason(json.dumps(e), contract) is not None for e in items or [])
        n = len(items or [])
        want_counts[p["fetch_id"]] = (n, n - rejected, rejected, items is None)
    out = P.ingest_counts(spark.read.parquet(f"{path}/api_pages.parquet"), contract).collect()
    assert {r.fetch_id: (r.records, r.valid, r.rejected, r.malformed_page) for r in out} == want_counts


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_cap_extract_matches_python(spark, folder, request):
    path = request.getfixturevalue(folder)
    pages = python_pages(spark, path)
    want = []
    for run in {p["run_id"] for p in pages}:
        last = {}
        for p in sorted((p for p in pages if p["run_id"] == run),
                        key=lambda p: (p["fetched_at"], p["fetch_id"])):
            last[p["page_no"]] = p
        taken, page_no = 0, 0
        while page_no in last and taken < 100000:
            p = last[page_no]
            items = parse_array(p["body"]) if p["http_status"] == 200 else None
            if not items:
                break
            for i, e in enumerate(items):
                if taken >= 100000:
                    break
                want.append((run, page_no, i, json.dumps(e, sort_keys=True)))
                taken += 1
            page_no += 1
    got = [(r.run_id, r.page_no, r.position, json.dumps(json.loads(r.record), sort_keys=True))
           for r in P.cap_extract(spark.read.parquet(f"{path}/api_pages.parquet")).collect()]
    assert sorted(got) == sorted(want)


def test_ingest_lands_exactly_the_valid_records(spark, small):
    import struct

    from cabstar.jobs.ingest import ingest_api_pages
    from test_contract import python_reason

    contract = load_contract(spark.read.parquet(f"{small}/contract_fields.parquet"), 1)
    want = []
    for p in python_pages(spark, small):
        if p["http_status"] == 200:
            for e in parse_array(p["body"]) or []:
                if python_reason(json.dumps(e), contract) is None:
                    fare = struct.unpack("f", struct.pack("f", float(e.get("fare", 0))))[0]
                    want.append((e["trip_id"], e["taxi_id"], fare))
    got = [(r.trip_id, r.taxi_id, r.fare) for r in ingest_api_pages(spark, small).collect()]
    assert sorted(got) == sorted(want)


def test_page_load_records_its_totals(spark, small):
    from cabstar.jobs.ingest import ingest_api_pages
    from cabstar.sources import tables

    landed = ingest_api_pages(spark, small)
    path = landed.inputFiles()[0].split("/trips_landed/")[0] + "/trips_landed"
    records = P.page_records(spark.read.parquet(f"{small}/api_pages.parquet")).count()
    assert int(tables.read_stat(spark, path, "last_load_records")) == records
    assert int(tables.read_stat(spark, path, "last_load_valid")) == landed.count()
