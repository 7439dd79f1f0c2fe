"""Reports over the raw record stream (one row per delivered message).

A message is (msg_key, topic, partition_id, msg_offset, published_at, value).
``(topic, partition_id, msg_offset)`` identifies it; redeliveries repeat the
whole row.  A NULL value is a tombstone.  These functions work on batch and
streaming DataFrames alike unless they aggregate without a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.columns import epoch_day
from cabstar.functions.contract import Contract, is_json_object, judge_frame
from cabstar.operators.partitioning import spread
from cabstar.plans.pages import STRING_PATTERN


def judged_messages(messages: DataFrame, contract: Contract) -> DataFrame:
    """Non-tombstone messages with their reject reason (NULL when valid) and
    the typed record."""
    return judge_frame(spread(messages.where(F.col("value").isNotNull())), "value", contract)


def contract_rejects(messages: DataFrame, contract: Contract) -> DataFrame:
    """Every non-tombstone message failing the contract, with the reason."""
    return (judged_messages(messages, contract).where(F.col("reason").isNotNull())
            .select("msg_key", "partition_id", "msg_offset", "reason", "value"))


def reject_reasons_daily(messages: DataFrame, contract: Contract) -> DataFrame:
    """Contract rejects per publish day (UTC) and reason, with the day's
    non-tombstone messages, to watch the feed's quality over time."""
    judged = judged_messages(messages, contract).select(
        epoch_day(F.unix_micros(F.col("published_at")) / 1e6).alias("publish_date"), "reason")
    per_day = judged.groupBy("publish_date").agg(F.count(F.lit(1)).alias("messages"))
    rejects = (judged.where(F.col("reason").isNotNull())
               .groupBy("publish_date", "reason").agg(F.count(F.lit(1)).alias("rejects")))
    return (rejects.join(per_day, "publish_date")
            .select("publish_date", "reason", "rejects", "messages"))


def partition_offset_gaps(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, range, redeliveries and
    offsets never seen.  Offsets are made distinct by a partial aggregation
    first, so the count needs no ``count(DISTINCT)`` expansion."""
    per_offset = (messages.groupBy("topic", "partition_id", "msg_offset")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_offset.groupBy("topic", "partition_id")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_offsets"),
                 F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"))
            .withColumn("redelivered", F.col("rows") - F.col("distinct_offsets"))
            .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1
                        - F.col("distinct_offsets")))


PARTITION_OFFSET_GAPS_SQL = """
SELECT topic, partition_id, count(*) AS rows, count(DISTINCT msg_offset) AS distinct_offsets,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(*) - count(DISTINCT msg_offset) AS redelivered,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing
FROM trip_messages GROUP BY 1, 2
"""


def json_string_member(value: Column, name: str) -> Column:
    """The member ``name`` of a JSON object text when it is a JSON string, else NULL.

    An ``s`` put before the content of every string tells strings from all other members; of
    members that share a name, the last counts."""
    marked = F.from_json(F.regexp_replace(value, STRING_PATTERN, '"s$1"'), f"`s{name}` string")[f"s{name}"]
    return F.when(is_json_object(value) & marked.startswith("s"), F.substring(marked, 2, 2**31 - 1))


def stream_landing_reconciliation(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Per trip id carried (as a JSON string) by messages: message count and
    whether the landing table has the trip."""
    per_trip = (messages.select(json_string_member(F.col("value"), "trip_id").alias("trip_id"))
                .where(F.col("trip_id").isNotNull())
                .groupBy("trip_id").agg(F.count(F.lit(1)).alias("messages")))
    landed_ids = landed.select(F.col("trip_id").alias("__t")).distinct()
    return (per_trip.join(landed_ids, per_trip["trip_id"] == landed_ids["__t"], "left")
            .select("trip_id", "messages", F.col("__t").isNotNull().alias("in_landing")))


STREAM_LANDING_RECONCILIATION_SQL = """
SELECT m.trip_id, m.messages, l.trip_id IS NOT NULL AS in_landing
FROM (SELECT value ->> '$.trip_id' AS trip_id, count(*) AS messages
      FROM trip_messages
      WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.trip_id') = 'VARCHAR'
      GROUP BY 1) m
LEFT JOIN (SELECT DISTINCT trip_id FROM trips_landed) l ON l.trip_id = m.trip_id
"""


def unknown_field_report(messages: DataFrame, contract: Contract) -> DataFrame:
    """Top-level members of JSON-object messages that the contract does not
    name: how many messages carry each, first and last seen."""
    known = F.array(*[F.lit(n) for n in contract.names])
    keys = F.array_distinct(F.json_object_keys(F.col("value")))
    extra = F.array_except(keys, known)
    return (messages.where(is_json_object(F.col("value")))
            .select(F.explode(extra).alias("field_name"), "published_at")
            .groupBy("field_name")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("published_at").alias("first_seen"),
                 F.max("published_at").alias("last_seen")))


def late_messages(messages: DataFrame, max_delay_minutes: int = 60) -> DataFrame:
    """Messages published more than ``max_delay_minutes`` after the trip they
    report ended (the end time read as UTC).  Stateless, so it runs on streams."""
    end_text = json_string_member(F.col("value"), "trip_end_timestamp")
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
    # Appending 'Z' pins the zone to UTC whatever the session time zone is.
    end_utc = F.try_to_timestamp(F.concat(end_text, F.lit("Z")),
                                 F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    delay = (F.unix_micros(F.col("published_at")) - F.unix_micros(F.col("trip_end"))) / 60e6
    return (messages.where(is_json_object(F.col("value")))
            .select("msg_key", "partition_id", "msg_offset", "published_at",
                    F.when(end_text.rlike(pattern), end_utc).alias("trip_end"))
            .where(F.col("trip_end").isNotNull())
            .withColumn("delay_minutes", delay)
            .where(F.col("delay_minutes") > max_delay_minutes)
            .select("msg_key", "partition_id", "msg_offset", "trip_end", "published_at",
                    "delay_minutes"))


UNKNOWN_FIELD_REPORT_SQL = """
SELECT field_name, count(*) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen
FROM (SELECT DISTINCT msg_key, topic, partition_id, msg_offset, published_at, value, rn, unnest(json_keys(value)) AS field_name
      FROM (SELECT *, row_number() OVER () AS rn FROM trip_messages
            WHERE json_valid(value) AND json_type(value) = 'OBJECT'))
WHERE field_name NOT IN (SELECT field_name FROM contract_fields WHERE contract_version = 1)
GROUP BY field_name
"""
