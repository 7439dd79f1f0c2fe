"""Pulling a paged API to its end without knowing its size, and landing what it returns.

Pages are requested in waves of WAVE_PAGES from page 0.  A pull ends after the first wave without
a single record, so neither an empty nor a failed page ends it early, and no total limits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.contract import REASON_MALFORMED_PAGE, Contract
from cabstar.plans.ingest import judged_records, load_stamp, reject_rows, valid_rows
from cabstar.plans.pages import is_json_array, page_records, page_rejects
from cabstar.sources import tables
from cabstar.sources.paged import WAVE_PAGES, read_paged

RECORD_KEEP = ["fetch_id", "run_id", "page_no", "position"]


def land_pages(pages: DataFrame, contract: Contract, root: str) -> tuple[DataFrame, dict]:
    """Judge the records of fetched pages, append valid ones to ``trips_landed`` under ``root``
    and put rejects, with their reason and text, into ``quarantine``.

    The judged records are staged once, which cuts the lineage, and both tables are written from
    there.  Returns them with the load's totals, observed while staging."""
    spark, staged = pages.sparkSession, f"{root}/_staging/judged"
    totals = tables.replace_table(judged_records(page_records(pages), "record", contract, RECORD_KEEP), staged,
                                  metrics={"valid": F.count_if(F.col("reason").isNull())})
    judged = tables.read_table(spark, staged)
    tables.append_table(valid_rows(judged, contract, load_stamp()), f"{root}/trips_landed")
    whole_pages = page_rejects(pages).select(
        "fetch_id", "run_id", "page_no", F.lit(None).cast("int").alias("position"), "reason", "record")
    tables.append_table(reject_rows(judged, RECORD_KEEP, "record").unionByName(whole_pages), f"{root}/quarantine")
    return judged, totals


def requested_pages(pages: DataFrame) -> DataFrame:
    """The pages that each run's pull requests, with the fetch that answered each.

    A page's answer is its earliest status-200 fetch (by ``fetched_at``, then ``fetch_id``);
    ``fetch_id`` is NULL for pages without one.  The end of a run is found over one row per wave."""
    body, answered = F.col("body"), F.col("http_status") == 200
    no_records = is_json_array(body) & (F.json_array_length(body) == 0)
    answer = F.min(F.when(answered, F.struct("fetched_at", "fetch_id", no_records.alias("empty"))))
    wave = F.expr(f"page_no div {WAVE_PAGES}")
    per_page = pages.groupBy("run_id", "page_no").agg(answer.alias("answer")).withColumn("wave", wave)
    live = per_page.where(~F.col("answer.empty")).select("run_id", "wave").distinct()
    # The first wave without records: wave 0, or one after a wave with some.
    after = live.select("run_id", (F.col("wave") + 1).alias("wave"))
    first = pages.select("run_id", F.lit(0).cast("long").alias("wave")).distinct()
    ends = (after.unionByName(first).join(live, ["run_id", "wave"], "left_anti")
            .groupBy("run_id").agg(F.min("wave").alias("last_wave")))
    return (per_page.join(ends, "run_id").where(F.col("wave") <= F.col("last_wave"))
            .select("run_id", "page_no", "answer.fetch_id"))


def land_pulls(pages: DataFrame, contract: Contract, root: str) -> DataFrame:
    """Land each run's pull of the fetched ``pages``; one row per run with its counts.

    Pages that never answered are listed in ``unanswered_pages`` for a later pull."""
    spark = pages.sparkSession
    tables.replace_table(requested_pages(pages), f"{root}/_staging/requested")
    requested = tables.read_table(spark, f"{root}/_staging/requested")
    unanswered = requested.where(F.col("fetch_id").isNull()).select("run_id", "page_no")
    tables.replace_table(unanswered, f"{root}/unanswered_pages")
    answers = pages.join(requested.select("fetch_id"), "fetch_id", "left_semi")
    judged, _ = land_pages(answers, contract, root)

    def counts(rows: DataFrame, landed, rejected, missing) -> DataFrame:
        return rows.groupBy("run_id").agg(*[F.sum(F.lit(n) if isinstance(n, int) else n.cast("int")).alias(name) for name, n in
                                            (("landed", landed), ("rejected", rejected), ("unanswered_pages", missing))])

    valid = F.col("reason").isNull()
    return (counts(judged, valid, ~valid, 0)
            .unionByName(counts(tables.read_table(spark, f"{root}/quarantine").where(F.col("reason") == REASON_MALFORMED_PAGE), 0, 1, 0))
            .unionByName(counts(unanswered, 0, 0, 1))
            .unionByName(pages.select("run_id", *[F.lit(0).cast("long").alias(c) for c in ("landed", "rejected", "unanswered_pages")])
                         .distinct())
            .groupBy("run_id").agg(*[F.sum(c).alias(c) for c in ("landed", "rejected", "unanswered_pages")]))


def pull_api(spark: SparkSession, source: str, contract: Contract, root: str, page_size: int = 10000,
             waves_at_once: int = 1, **options) -> dict[str, int]:
    """Pull a live API (see :mod:`cabstar.sources.paged`) to its end, landing as it goes.

    Each step fetches ``waves_at_once`` waves, one page per task, and lands them before the next;
    pages past the end cost a request each and hold no records.  Returns the records landed and
    rejected."""
    totals, first = {"landed": 0, "rejected": 0}, 0
    while True:
        pages = WAVE_PAGES * waves_at_once
        fetched = read_paged(spark, source, page_size, first_page=first, pages=pages, **options)
        raw = F.when(F.col("fetch_ok"), F.col("record")).otherwise("")
        staged = f"{root}/_staging/pulled"
        found = tables.replace_table(
            judged_records(fetched.withColumn("record", raw), "record", contract, ["page_no", "position"]), staged,
            metrics={"valid": F.count_if(F.col("reason").isNull())})
        judged = tables.read_table(spark, staged)
        live = {r.wave for r in judged.select(F.expr(f"page_no div {WAVE_PAGES}").alias("wave")).distinct().collect()}
        ended = [w for w in range(first // WAVE_PAGES, (first + pages) // WAVE_PAGES) if w not in live]
        if ended:
            judged = judged.where(F.col("page_no") < WAVE_PAGES * ended[0])
            found = judged.agg(F.count("*").alias("rows"), F.count_if(F.col("reason").isNull()).alias("valid")).first().asDict()
        tables.append_table(valid_rows(judged, contract, load_stamp()), f"{root}/trips_landed")
        tables.append_table(reject_rows(judged, ["page_no", "position"], "record"), f"{root}/quarantine")
        totals["landed"] += found["valid"]
        totals["rejected"] += found["rows"] - found["valid"]
        if ended:
            return totals
        first += pages
