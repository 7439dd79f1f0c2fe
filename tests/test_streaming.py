"""Streaming jobs: restart from a checkpoint, deduplication, windows, shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabstar.functions.contract import load_contract
from cabstar.plans.messages import judged_messages
from cabstar.plans.attachments import offloaded_payloads, payload_pointers, restore_payloads


def test_offloaded_payloads_restore_exactly(spark, small):
    att = spark.read.parquet(f"{small}/trip_attachments.parquet")
    restored = restore_payloads(payload_pointers(att), offloaded_payloads(att))
    pairs = restored.join(att.select("attachment_id", F.col("payload").alias("orig")), "attachment_id")
    assert pairs.where(~F.col("payload").eqNullSafe(F.col("orig"))).count() == 0
    assert pairs.count() == att.count()


def test_documents_keep_the_newest_message_per_trip(spark, small):
    from cabstar.jobs.streams import stream_documents_upsert

    out = {r.trip_id: r for r in stream_documents_upsert(spark, small).collect()}
    contract = load_contract(spark.read.parquet(f"{small}/contract_fields.parquet"), 1)
    valid = judged_messages(spark.read.parquet(f"{small}/trip_messages.parquet"), contract) \
        .where(F.col("reason").isNull()).select("published_at", "partition_id", "msg_offset",
                                                F.col("record.trip_id").alias("trip_id")).collect()
    newest = {}
    for r in valid:
        key = (r.published_at, r.partition_id, r.msg_offset)
        if r.trip_id not in newest or key > newest[r.trip_id]:
            newest[r.trip_id] = key
    assert set(out) == set(newest)
    assert all(out[t].published_at == k[0] for t, k in newest.items())


def test_nested_columns_become_json_text(spark):
    from cabstar.functions.columns import nested_to_json

    df = spark.createDataFrame([({"type": "Point"}, "{}")], "loc map<string,string>, txt string")
    row = nested_to_json(df, ["loc", "txt"]).first()
    assert row.loc == '{"type":"Point"}' and row.txt == "{}"
