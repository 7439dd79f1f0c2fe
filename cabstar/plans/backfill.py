"""Backfilling the trip fact by replaying landings one load day at a time.

A load day is the UTC date of ``extracted_ts``.  Each day's rows are offered to
the fact with the strict high-water-mark rule, and the mark comes from the fact
as the previous day left it.  The landings are staged once, partitioned by
load day, so each daily load reads only its own partition; the number of days
is fixed by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions.columns import epoch_day, stamp_inserted
from cabstar.operators.incremental import filter_new_rows, high_water_mark
from cabstar.plans import warehouse
from cabstar.plans.models import FACT_COLUMNS, build_fact
from cabstar.sources import tables

LOAD_DAY = "load_day"


def replay_daily_loads(trips: DataFrame, root: str) -> list[tuple]:
    """Replay landings day by day into an empty fact under ``root``.

    Returns one (load_day, rows_offered, rows_appended, mark_after) per day.
    The dimensions are built once from all landings (they are type 1), and the
    fact rows of every landing are built once, staged by load day; each daily
    load then reads its own partition, keeps the rows past the fact's mark and
    appends them in one job.
    """
    spark = trips.sparkSession
    warehouse.write_dimensions(trips, root)
    dims = warehouse.read_dimensions(spark, root)
    fits = warehouse.dimension_fits(spark, root)
    staged_path = warehouse.table(root, "_staging/fact_by_load_day")
    fact_rows = build_fact(trips.withColumn(LOAD_DAY, epoch_day("extracted_ts")), dims,
                           broadcast=fits, carry=[LOAD_DAY])
    tables.replace_table(fact_rows, staged_path, partition_by=[LOAD_DAY])
    staged = tables.read_table(spark, staged_path)
    days = {r[LOAD_DAY]: (int(r["n"]), r["top"]) for r in
            staged.groupBy(LOAD_DAY).agg(F.count(F.lit(1)).alias("n"),
                                         F.max(warehouse.TS).alias("top")).collect()}
    fact_path = warehouse.table(root, warehouse.FACT)
    results = []
    for load_day in sorted(days):
        offered, top = days[load_day]
        mark = high_water_mark(spark, fact_path, warehouse.TS)
        if mark is not None and (top is None or top <= mark):
            # No row of this day starts after the mark: nothing to append.
            results.append((load_day, offered, 0, mark))
            continue
        rows = staged.where(F.col(LOAD_DAY) == F.lit(load_day)).drop(LOAD_DAY)
        stats = warehouse.append_fact(filter_new_rows(rows, warehouse.TS, mark), root)
        results.append((load_day, offered, int(stats["rows"]),
                        tables.read_mark(spark, fact_path)))
    return results


def repair_fact(trips: DataFrame, root: str) -> DataFrame:
    """Append the landed rows that the fact lacks, and return them.

    Strict loads skip rows that start at or before the mark they find.  Equal rows are matched one
    to one, so a missing copy is added too; rows already loaded are not touched.  Members that only
    skipped rows have join the dimensions first."""
    spark = trips.sparkSession
    warehouse.grow_dimensions(trips, root)
    expected = build_fact(trips, warehouse.read_dimensions(spark, root), broadcast=warehouse.dimension_fits(spark, root))
    compared = [c for c in FACT_COLUMNS if c != "_insert_ts"]
    held = tables.read_table(spark, warehouse.table(root, warehouse.FACT)).select(*compared)
    path = warehouse.table(root, "_staging/repair")
    tables.replace_table(stamp_inserted(expected.select(*compared).exceptAll(held)), path)
    missing = tables.read_table(spark, path)
    warehouse.append_fact(missing, root)
    return missing
