"""The full build's fact and documents, checked row by row in Python."""

from __future__ import annotations

import hashlib
import json
import math
import struct

from cabstar.jobs import warehouse as W


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def area_text(v: float) -> str:
    return str(int(v)) if v == math.floor(v) else repr(v)


def f32(v: float) -> float:
    return struct.unpack("f", struct.pack("f", v))[0]


def test_fact_rows_and_keys(spark, odd):
    landed = spark.read.parquet(f"{odd}/trips_landed.parquet").collect()
    fact = W.fact_taxi_rides(spark, odd).collect()
    assert len(fact) == len(landed)

    def expected(r):
        return (r.trip_id, r.trip_start_timestamp, r.trip_total, md5(r.taxi_id),
                md5(r.pickup_census_tract), md5(r.dropoff_census_tract),
                md5(area_text(r.pickup_community_area)), md5(area_text(r.dropoff_community_area)),
                md5(r.company), md5(r.payment_type))

    def got(r):
        return (r.trip_id, r.trip_start_timestamp, r.trip_total, r.taxi_sk,
                r.pickup_census_tract_sk, r.dropoff_census_tract_sk, r.pickup_community_area_sk,
                r.dropoff_community_area_sk, r.company_sk, r.payment_type_sk)

    assert sorted(map(expected, landed), key=str) == sorted(map(got, fact), key=str)
    assert len({r._insert_ts for r in fact}) == 1


def test_documents_hold_every_column(spark, odd):
    landed = spark.read.parquet(f"{odd}/trips_landed.parquet")
    types = {f.name: f.dataType.typeName() for f in landed.schema.fields}
    rows = sorted((r.asDict() for r in landed.collect()), key=lambda d: json.dumps(d, sort_keys=True, default=str))
    docs = [json.loads(r.trip_record) for r in W.trip_documents(spark, odd).collect()]
    docs = sorted(docs, key=lambda d: json.dumps(
        {k: (f32(v) if types[k] == "float" and v is not None else v) for k, v in d.items()},
        sort_keys=True, default=str))
    assert len(docs) == len(rows)
    for doc, row in zip(docs, rows):
        assert set(doc) == set(row)
        for k, v in row.items():
            if types[k] == "float" and v is not None:
                assert f32(doc[k]) == v, k
            else:
                assert doc[k] == v, k


def test_data_tests_on_a_full_build(spark, small):
    out = {r.check_name: (r.failures, r.status) for r in W.run_data_tests(spark, small).collect()}
    assert len(out) == 10
    assert out["not_null_trip_id"] == (0, "pass")
    assert all(out[k] == (0, "pass") for k in out if k.startswith("rel_"))
    assert out["accepted_payment_types"][1] == "error"
    assert out["unique_trip_id"][1] in ("warn", "error")


def test_star_report_reconciles_with_the_landing_table(spark, small):
    from pyspark.sql import functions as F

    from cabstar.functions.columns import cents

    out = W.star_report(spark, small).agg(F.sum("trips"), F.sum("revenue_cents")).first()
    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    want = landed.agg(F.count(F.lit(1)), F.sum(cents("trip_total"))).first()
    assert tuple(out) == tuple(want)


def test_jdbc_stream_lands_what_the_file_stream_lands(spark, small):
    from cabstar.jobs import streams

    a = streams.ingest_trip_stream_jdbc(spark, small).drop("extracted_ts")
    b = streams.ingest_trip_stream(spark, small).drop("extracted_ts")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_relationship_failures_keep_the_fact_rows(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from cabstar.plans import warehouse
    from cabstar.sources import tables

    landed = spark.read.parquet(f"{small}/trips_landed.parquet")
    root = str(tmp_path / "wh")
    warehouse.build_full(landed, root)
    fact = tables.read_table(spark, warehouse.table(root, "fact_taxi_rides"))
    # A made-up fact row whose taxi key has no dimension member.
    planted = fact.limit(1).withColumn("taxi_sk", F.lit("0" * 32)).drop("trip_month")
    warehouse.append_fact(planted, root)
    out = {r.check_name: (r.failures, r.status) for r in warehouse.run_data_tests(landed, root).collect()}
    assert out["rel_taxi_sk"] == (1, "error") and out["rel_company_sk"] == (0, "pass")
    rows = spark.read.parquet(f"{root}/_test_failures/rel_taxi_sk_rows").collect()
    assert [r.taxi_sk for r in rows] == ["0" * 32]
