"""One current record per trip from sources that keep different clocks.

The landing table is timed by extraction, the record stream by publishing and API pages by
fetching.  All three become epoch seconds, and the latest record of a trip counts, whatever its
source and however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.contract import Contract
from cabstar.operators.dimensional import latest_per_key
from cabstar.operators.partitioning import spread
from cabstar.plans.ingest import STAMP_FIELD, judged_records
from cabstar.plans.pages import array_elements, page_rejects
from cabstar.sources import tables


def _seconds(instant: str) -> Column:
    return F.unix_micros(instant) / 1e6


def raw_records(messages: DataFrame, pages: DataFrame) -> DataFrame:
    """``source``, ``seen_at`` and the JSON text of every message and page record."""
    streamed = messages.where(F.col("value").isNotNull()).select(
        F.lit("stream").alias("source"), _seconds("published_at").alias("seen_at"), F.col("value").alias("record"))
    paged = spread(pages.where(F.col("http_status") == 200)).select(
        F.lit("api").alias("source"), _seconds("fetched_at").alias("seen_at"),
        F.explode(array_elements(F.col("body"))).alias("record"))
    return spread(streamed).unionByName(paged)


def unify_sources(landed: DataFrame, messages: DataFrame, pages: DataFrame, contract: Contract, root: str) -> DataFrame:
    """Merge the sources into the table ``current_trips`` under ``root``; rejects go to ``quarantine``.

    Records that share their time are ordered by the other columns.  The raw texts are parsed once
    and staged; only the latest record of each trip leaves a task for the merge."""
    spark, staged = landed.sparkSession, f"{root}/_staging/judged"
    tables.replace_table(judged_records(raw_records(messages, pages), "record", contract, ["source", "seen_at"]), staged)
    judged = tables.read_table(spark, staged)
    rejects = judged.where(F.col("reason").isNotNull()).select("source", "seen_at", "reason", F.col("raw").alias("record"))
    broken = page_rejects(pages).join(pages.select("fetch_id", _seconds("fetched_at").alias("seen_at")), "fetch_id")
    tables.append_table(rejects.unionByName(broken.select(F.lit("api").alias("source"), "seen_at", "reason", "record")),
                        f"{root}/quarantine")

    names = [name for name in landed.columns if name in contract.names]
    columns = [F.col("seen_at").alias(n) if n == STAMP_FIELD else F.col("record")[n].alias(n) for n in names]
    candidates = (judged.where(F.col("reason").isNull()).select(*columns, "source")
                  .unionByName(landed.select(*names, F.lit("landed").alias("source"))))
    tables.replace_table(latest_per_key(candidates, ["trip_id"], [STAMP_FIELD]), f"{root}/current_trips")
    return tables.read_table(spark, f"{root}/current_trips")
