"""What single taxis did: overlapping trips, empty moves and the companies they drove for.

A trip counts once, by its latest landed version.  One taxi may hold a large share of all
trips, so its history is worked through day by day, in many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions.columns import area_int, trip_time
from cabstar.operators.dimensional import latest_per_key
from cabstar.operators.histories import with_neighbour, with_sums_before
from cabstar.operators.incremental import incremental_upsert
from cabstar.sources import tables

START, END = "trip_start_timestamp", "trip_end_timestamp"


def _day(time: str):
    return F.substring(time, 1, 10)


def overlapping_taxi_trips(trips: DataFrame) -> DataFrame:
    """Trips during which their taxi also drove others, and how many.

    No pairs are formed.  The trips that overlap one are those that start before its end, without
    those that end by its start and without itself; both numbers are running counts over the
    taxi's starts and ends in order of time."""
    current = latest_per_key(trips, ["trip_id"], ["extracted_ts"]).where((F.col(START) != "") & (F.col(END) > F.col(START)))
    moments = current.select("trip_id", "taxi_id", START, END, F.inline(F.array(
        F.struct(F.col(START).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col(END).alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
    # At one moment, ends come before starts: trips that only touch don't overlap.
    counted = with_sums_before(moments.withColumn("day", _day("at")), "taxi_id", "day", ["at", "starts"],
                               {"starts": "started", "ends": "ended"})
    others = F.sum(F.when(F.col("ends") == 1, F.col("started")).otherwise(-F.col("ended"))) - 1
    return (counted.groupBy("trip_id", "taxi_id", START, END).agg(others.alias("overlaps"))
            .where("overlaps > 0"))


OVERLAPPING_TAXI_TRIPS_SQL = """
WITH c AS (SELECT trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extracted_ts DESC, taxi_id DESC,
         trip_start_timestamp DESC, trip_end_timestamp DESC) AS rn FROM trips_landed)
  WHERE rn = 1 AND trip_start_timestamp <> '' AND trip_end_timestamp > trip_start_timestamp)
SELECT a.trip_id, a.taxi_id, a.trip_start_timestamp, a.trip_end_timestamp, count(*) AS overlaps
FROM c a JOIN c b ON a.taxi_id = b.taxi_id AND a.trip_id <> b.trip_id
  AND a.trip_start_timestamp < b.trip_end_timestamp AND b.trip_start_timestamp < a.trip_end_timestamp
GROUP BY ALL
"""


def empty_taxi_moves(trips: DataFrame, longest_wait: int = 60) -> DataFrame:
    """Between which areas taxis drive empty: from a dropoff to the next pickup.

    Waits of more than ``longest_wait`` minutes are breaks and don't count."""
    current = latest_per_key(trips, ["trip_id"], ["extracted_ts"]).where((F.col(START) != "") & (F.col(END) >= F.col(START)))
    driven = current.select("taxi_id", START, END, "trip_id", _day(START).alias("day"),
                            area_int("pickup_community_area").alias("to_area"),
                            area_int("dropoff_community_area").alias("dropoff_area"))
    moves = with_neighbour(driven, "taxi_id", "day", [START, END, "trip_id"], [END, "dropoff_area"], "previous")
    # A difference of times without zone, which no clock change of the session's zone shifts.
    wait = (trip_time(START) - trip_time(F.col("previous")[END])).cast("interval second").cast("decimal(18,6)")
    return (moves.select(F.col("previous.dropoff_area").alias("from_area"), "to_area", wait.alias("wait"))
            .where((F.col("from_area") != 0) & (F.col("to_area") != 0) & F.col("wait").between(0, 60 * longest_wait))
            .groupBy("from_area", "to_area")
            .agg(F.count(F.lit(1)).alias("moves"), (F.sum("wait").cast("double") / 60).alias("wait_minutes")))


EMPTY_TAXI_MOVES_SQL = """
WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extracted_ts DESC, taxi_id DESC, trip_start_timestamp DESC,
         trip_end_timestamp DESC, trip_seconds DESC, trip_miles DESC, pickup_census_tract DESC,
         dropoff_census_tract DESC, pickup_community_area DESC, dropoff_community_area DESC) AS rn FROM trips_landed)
  WHERE rn = 1 AND trip_start_timestamp <> '' AND trip_end_timestamp >= trip_start_timestamp),
m AS (SELECT lag(dropoff_community_area) OVER w AS from_area, pickup_community_area AS to_area,
             date_diff('microsecond', CAST(lag(trip_end_timestamp) OVER w AS TIMESTAMP),
                       CAST(trip_start_timestamp AS TIMESTAMP)) / 60e6 AS wait
      FROM c WINDOW w AS (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, trip_id))
SELECT CAST(from_area AS INTEGER) AS from_area, CAST(to_area AS INTEGER) AS to_area,
       count(*) AS moves, sum(wait) AS wait_minutes
FROM m WHERE from_area <> 0 AND to_area <> 0 AND wait BETWEEN 0 AND 60 GROUP BY 1, 2
"""


def _company_at_starts(rows: DataFrame) -> DataFrame:
    """Each taxi's company at each of its starts: that of the row extracted last.

    Rows are dealt by taxi and day, as the search for neighbours needs them, and so shuffled once."""
    return (rows.withColumn("day", _day(START)).repartition("taxi_id", "day")
            .groupBy("taxi_id", "day", START).agg(F.max(F.struct("extracted_ts", "company")).alias("last"))
            .select("taxi_id", "day", START, "last.*"))


def _company_periods(starts: DataFrame, taxis: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Unbroken runs of a taxi's starts for one company, each until the next one begins; of ``taxis`` only.

    ``stage`` stores all starts."""
    place = ("taxi_id", "day", [START])
    changes = (with_neighbour(starts, *place, ["company"], "previous", stage=stage).join(taxis, "taxi_id", "left_semi")
               .where(~F.col("company").eqNullSafe(F.col("previous.company"))).drop("previous"))
    periods = with_neighbour(changes, *place, [START], "next", ahead=True)
    return periods.select("taxi_id", F.md5("company").alias("company_sk"), "company", F.col(START).alias("valid_from"),
                          F.col("next")[START].alias("valid_to"))


def update_company_history(landed: DataFrame, root: str) -> DataFrame:
    """Take newly landed rows into the history of which company each taxi drove for and when, and return it.

    Rows may be of any age: late ones split, shift or merge earlier periods.  Only the taxis that
    they name get new periods, from the stored companies at their starts.  Rows taken in before
    change nothing."""
    spark, staging, history = landed.sparkSession, f"{root}/_staging", f"{root}/taxi_company_history"

    def staged(rows: DataFrame, name: str) -> DataFrame:
        tables.replace_table(rows, f"{staging}/{name}")
        return tables.read_table(spark, f"{staging}/{name}")

    new = landed.where((F.col(START) != "") & (F.col("company") != "")).select("taxi_id", START, "extracted_ts", "company")
    known, stored = new, f"{staging}/company_at_starts"
    if tables.table_exists(spark, stored):
        known = new.unionByName(tables.read_table(spark, stored).select(new.columns))
    periods = _company_periods(_company_at_starts(known), new.select("taxi_id").distinct(),
                               lambda starts: staged(starts, "company_at_starts"))
    # The upsert reads the new periods twice.
    incremental_upsert(staged(periods, "new_periods"), history, "taxi_id", "valid_from")
    return tables.read_table(spark, history)


TAXI_COMPANY_HISTORY_SQL = """
WITH s AS (SELECT taxi_id, trip_start_timestamp AS valid_from, company FROM (
  SELECT *, row_number() OVER (PARTITION BY taxi_id, trip_start_timestamp ORDER BY extracted_ts DESC, company DESC) AS rn
  FROM trips_landed WHERE trip_start_timestamp <> '' AND company <> '') WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, lag(company) OVER (PARTITION BY taxi_id ORDER BY valid_from) AS before FROM s)
      WHERE before IS DISTINCT FROM company)
SELECT taxi_id, md5(company) AS company_sk, company, valid_from,
       lead(valid_from) OVER (PARTITION BY taxi_id ORDER BY valid_from) AS valid_to FROM c
"""
