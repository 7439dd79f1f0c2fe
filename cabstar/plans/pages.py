"""Paged API responses: records, counts, capped extraction, refetch lists.

A fetch is one row (fetch_id, run_id, page_no, page_limit, page_offset,
fetched_at, http_status, body).  A usable body is a JSON array of raw
records.  Pages are independent rows, so everything here is a per-row
expression or a small aggregation over fetch metadata; records never pass
through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions.contract import REASON_MALFORMED_PAGE, Contract, judge_frame
from cabstar.operators.partitioning import spread

# An extraction stops each run after this many records.
EXTRACT_CAP = 100000

# A JSON string; its possessive loops need no stack for long strings.
STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


#: What Spark's parser accepts beyond JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_array(body: Column) -> Column:
    """True when the text is one JSON array (NULL text is not).

    The body is parsed as the first of two elements, so that whatever follows its own array shows."""
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(',"__end"]')), "array<string>", STRICT)
    return F.coalesce((F.size(parsed) == 2) & body.rlike(r"^[ \t\r\n]*\["), F.lit(False))


def array_elements(body: Column) -> Column:
    """Array of each element's JSON text, or NULL when the body is no array.

    Objects keep their member order (compact JSON text); a string element keeps
    its quotes and a null element is the text ``null``, so every element is
    valid JSON text again.  Pages of objects only (the normal case) are parsed
    once.  Other pages are parsed again with an ``s`` put before the content of
    every string, which tells a string element from all others; this works for
    pages of any size and for objects that repeat a member name.
    """
    texts = F.from_json(body, "array<string>")
    marked = F.from_json(F.regexp_replace(body, STRING_PATTERN, '"s$1"'), "array<string>")

    def element(pair: Column) -> Column:
        quoted = F.to_json(F.array(pair["t"]))
        return (F.when(pair["m"].startswith("s"), F.substring(quoted, F.lit(2), F.length(quoted) - 2))
                .when(pair["t"].isNull(), F.lit("null"))
                .otherwise(pair["t"]))

    # A string can hold the text of an object.
    all_objects = F.forall(texts, lambda t: t.startswith("{")) & ~body.rlike(r'"(\{|\\u007[bB])')
    # Zipping with NULL would lose the page.
    zipped = F.arrays_zip(texts.alias("t"), F.coalesce(marked, F.array().cast("array<string>")).alias("m"))
    return (F.when(~is_json_array(body), F.lit(None))
            .when(all_objects, texts)
            .otherwise(F.transform(zipped, element)))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of every status-200 array body.

    Columns: fetch_id, run_id, page_no, position (0-based), record (JSON text).
    Retries and reruns give separate rows; empty and unusable bodies give none.
    """
    return (spread(pages.where(F.col("http_status") == 200))
            .select("fetch_id", "run_id", "page_no", array_elements(F.col("body")).alias("a"))
            .select("fetch_id", "run_id", "page_no",
                    F.posexplode("a").alias("position", "record"))
            .select("fetch_id", "run_id", "page_no", F.col("position").cast("int"), "record"))


def fetch_summary(pages: DataFrame) -> DataFrame:
    """One row per status-200 fetch: whether the body is a JSON array."""
    return (pages.where(F.col("http_status") == 200)
            .select("fetch_id", "run_id", "page_no", is_json_array(F.col("body")).alias("is_array")))


def counts_from_judged(summary: DataFrame, judged: DataFrame) -> DataFrame:
    """Per-fetch counts from a fetch summary and judged records (``fetch_id``
    and ``reason`` per record)."""
    rejected = (judged.groupBy("fetch_id")
                .agg(F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                     F.count(F.lit(1)).alias("records")))
    return (summary.join(rejected, "fetch_id", "left")
            .select("fetch_id", "run_id", "page_no",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                    (~F.col("is_array")).alias("malformed_page"))
            .select("fetch_id", "run_id", "page_no", "records",
                    (F.col("records") - F.col("rejected")).alias("valid"),
                    "rejected", "malformed_page"))


def ingest_counts(pages: DataFrame, contract: Contract) -> DataFrame:
    """Per status-200 fetch: records, valid, rejected and whether the body was
    unusable.

    Records are judged once each (one row per record); the per-fetch reject
    counts are a partial aggregation joined back to one row per fetch.
    """
    judged = judge_frame(page_records(pages).select("fetch_id", "record"), "record", contract)
    # page_records has spread the pages already.
    return counts_from_judged(fetch_summary(pages), judged)


def page_rejects(pages: DataFrame) -> DataFrame:
    """Status-200 fetches whose body is not a JSON array: one reject each."""
    return (pages.where((F.col("http_status") == 200) & ~is_json_array(F.col("body")))
            .select("fetch_id", "run_id", "page_no",
                    F.lit(REASON_MALFORMED_PAGE).alias("reason"), F.col("body").alias("record")))


def last_fetches(pages: DataFrame, carry: list[str]) -> DataFrame:
    """The last fetch (greatest fetched_at, then fetch_id) of every (run, page),
    with the number of attempts and the ``carry`` columns of that fetch.

    Callers carry small per-fetch facts, never page bodies, through the
    aggregation."""
    last = F.max(F.struct("fetched_at", "fetch_id", *carry))
    return (pages.groupBy("run_id", "page_no")
            .agg(F.count(F.lit(1)).alias("attempts"), last.alias("last"))
            .select("run_id", "page_no", "attempts", "last.*"))


def pages_to_refetch(pages: DataFrame) -> DataFrame:
    """Pages whose last fetch failed or returned an unusable body."""
    flagged = pages.select("run_id", "page_no", "fetched_at", "fetch_id", "http_status",
                           is_json_array(F.col("body")).alias("is_array"))
    last = last_fetches(flagged, ["http_status", "is_array"])
    return (last.where((F.col("http_status") != 200) | ~F.col("is_array"))
            .select("run_id", "page_no", "attempts", F.col("http_status").alias("last_status")))


def cap_extract(pages: DataFrame, total: int = EXTRACT_CAP) -> DataFrame:
    """Records of each run read page by page from page 0, stopping at the first
    unusable page (missing, last fetch failed, not an array, or empty) or after
    ``total`` records.

    The stopping page of a run is found with aggregations over one row per
    page (the first unusable page number and the first gap); the running record
    count before each page is a window over those page rows only.
    """
    ok = F.col("http_status") == 200
    flagged = pages.select("run_id", "page_no", "fetched_at", "fetch_id",
                           F.when(ok, F.json_array_length(F.col("body"))).alias("n"),
                           (ok & is_json_array(F.col("body"))).alias("is_array"))
    sized = last_fetches(flagged, ["n", "is_array"])
    usable = F.col("is_array") & (F.col("n") > 0)
    # The first missing page number: a successor that is absent, or page 0.
    present = sized.select("run_id", "page_no")
    successors = present.select("run_id", (F.col("page_no") + 1).alias("page_no"))
    first_pages = present.select("run_id").distinct().withColumn("page_no", F.lit(0).cast("bigint"))
    gaps = (successors.unionByName(first_pages)
            .join(present, ["run_id", "page_no"], "left_anti"))
    stops = (sized.where(~usable).select("run_id", "page_no")
             .unionByName(gaps)
             .groupBy("run_id").agg(F.min("page_no").alias("stop_page")))
    kept = (sized.where(usable).join(stops, "run_id", "left")
            .where(F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page"))))
    # Records before each kept page; the window holds one small row per page.
    before = F.sum("n").over(Window.partitionBy("run_id").orderBy("page_no")
                             .rowsBetween(Window.unboundedPreceding, -1))
    kept = (kept.select("fetch_id", F.coalesce(before, F.lit(0)).alias("before"))
            .where(F.col("before") < total))
    bodies = pages.select("fetch_id", "run_id", "page_no", "body")
    return (bodies.join(kept, "fetch_id")
            .select("run_id", "page_no", "before",
                    F.posexplode(array_elements(F.col("body"))).alias("position", "record"))
            .where(F.col("before") + F.col("position") < total)
            .select("run_id", "page_no", F.col("position").cast("int"), "record"))


PAGES_TO_REFETCH_SQL = """
SELECT run_id, page_no, attempts, last_status FROM (
  SELECT run_id, page_no, count(*) OVER (PARTITION BY run_id, page_no) AS attempts,
         http_status AS last_status, body,
         row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM api_pages)
WHERE rn = 1
  AND (last_status <> 200 OR body IS NULL OR NOT coalesce(json_valid(body), false)
       OR json_type(body) <> 'ARRAY')
"""
