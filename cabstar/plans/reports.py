"""Reports over landed trips.

Every report counts each landed row, copies included, as the fact does.  Money
is summed as whole cents (see :func:`cabstar.functions.columns.cents`).  Each
report has a SQL statement of the same meaning beside it (``*_SQL``), written
for DuckDB over tables registered under their own names; tests compare the two.

Scale notes: every report is one scan with pushed-down filters and pruned
columns, followed by partial-then-final aggregation.  Windows only run over
already aggregated rows (one per day, per company and month, per area), whose
number does not grow with the data.  Exact distinct counts are written as two
aggregation levels instead of ``count(DISTINCT)``, which keeps both levels
partial before their shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions.columns import (area_int, cents, epoch_day, trip_date, trip_hour,
                                       trip_month, trip_time)
from cabstar.functions.contract import Contract
from cabstar.functions.text import canonical_name
from cabstar.operators.dimensional import fits_broadcast, latest_per_key
from cabstar.operators.histories import with_neighbour
from cabstar.plans.models import build_documents

# The payment types the data tests accept, compared exactly.
ACCEPTED_PAYMENT_TYPES = ["Unknown", "Prcard", "Mobile", "Dispute", "No Charge",
                          "Credit Card", "Cash"]

# Relative standard deviation asked of approximate distinct counts; results
# stay well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10000

_CENTS_SQL = "CAST(round(CAST(trip_total AS DOUBLE) * 100) AS BIGINT)"


def trips_by_company_day(trips: DataFrame) -> DataFrame:
    """Daily trips, active taxis and revenue per company (company exact, '' kept)."""
    per_taxi = (trips.where(F.col("trip_start_timestamp") != "")
                .select("company", trip_date().alias("trip_date"), "taxi_id",
                        cents().alias("c"))
                .groupBy("company", "trip_date", "taxi_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("c").alias("c")))
    return (per_taxi.groupBy("company", "trip_date")
            .agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("taxis"),
                 F.sum("c").alias("revenue_cents")))


TRIPS_BY_COMPANY_DAY_SQL = f"""
SELECT company, CAST(substr(trip_start_timestamp, 1, 10) AS DATE) AS trip_date,
       count(*) AS trips, count(DISTINCT taxi_id) AS taxis,
       CAST(sum({_CENTS_SQL}) AS BIGINT) AS revenue_cents
FROM trips_landed WHERE trip_start_timestamp <> ''
GROUP BY 1, 2
"""


def approx_distinct_taxis_by_company_day(trips: DataFrame) -> DataFrame:
    """Active taxis per company and day, as a HyperLogLog++ estimate."""
    return (trips.where(F.col("trip_start_timestamp") != "")
            .groupBy("company", trip_date().alias("trip_date"))
            .agg(F.approx_count_distinct("taxi_id", DISTINCT_RSD).cast("double")
                 .alias("approx_taxis")))


def approx_distinct_trips_per_day(trips: DataFrame) -> DataFrame:
    """Rows and estimated distinct trips per trip day."""
    return (trips.where(F.col("trip_start_timestamp") != "")
            .groupBy(trip_date().alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("trip_id", DISTINCT_RSD).cast("double")
                 .alias("approx_trips")))


def approx_fare_quantiles_by_area(trips: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup area (fare > 0)."""
    q = F.percentile_approx(F.col("fare").cast("double"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return (trips.where(F.col("fare") > 0)
            .groupBy(area_int("pickup_community_area").alias("pickup_area"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("pickup_area", "trips", F.col("q")[0].alias("median_fare"),
                    F.col("q")[1].alias("p90_fare")))


def fare_percentiles_by_area(trips: DataFrame) -> DataFrame:
    """Exact continuous median and 90th-percentile fare per pickup area (fare > 0).

    Spark's exact percentile keeps a count per distinct value, so its state
    grows with the distinct fares of an area, not with its rows.
    """
    q = F.percentile(F.col("fare").cast("double"), [0.5, 0.9])
    return (trips.where(F.col("fare") > 0)
            .groupBy(area_int("pickup_community_area").alias("pickup_area"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("pickup_area", "trips", F.col("q")[0].alias("median_fare"),
                    F.col("q")[1].alias("p90_fare")))


FARE_PERCENTILES_BY_AREA_SQL = """
SELECT CAST(pickup_community_area AS INTEGER) AS pickup_area, count(*) AS trips,
       quantile_cont(CAST(fare AS DOUBLE), 0.5) AS median_fare,
       quantile_cont(CAST(fare AS DOUBLE), 0.9) AS p90_fare
FROM trips_landed WHERE fare > 0 GROUP BY 1
"""


def hourly_pickups_by_area(trips: DataFrame) -> DataFrame:
    """Pickups and miles per pickup area and hour of day."""
    return (trips.where(F.col("trip_start_timestamp") != "")
            .groupBy(area_int("pickup_community_area").alias("pickup_area"),
                     trip_hour().alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(F.col("trip_miles").cast("double")).alias("miles")))


HOURLY_PICKUPS_BY_AREA_SQL = """
SELECT CAST(pickup_community_area AS INTEGER) AS pickup_area,
       CAST(substr(trip_start_timestamp, 12, 2) AS INTEGER) AS hour,
       count(*) AS trips, sum(CAST(trip_miles AS DOUBLE)) AS miles
FROM trips_landed WHERE trip_start_timestamp <> '' GROUP BY 1, 2
"""


def top_area_flows(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest pickup-dropoff pairs of nonzero areas.

    ``orderBy().limit()`` plans a distributed top-k: each task keeps its best
    ``n`` pairs and only those reach the final merge.
    """
    pairs = (trips.select(area_int("pickup_community_area").alias("pickup_area"),
                          area_int("dropoff_community_area").alias("dropoff_area"))
             .where((F.col("pickup_area") != 0) & (F.col("dropoff_area") != 0))
             .groupBy("pickup_area", "dropoff_area").agg(F.count(F.lit(1)).alias("trips")))
    top = pairs.orderBy(F.desc("trips"), "pickup_area", "dropoff_area").limit(n)
    order = Window.orderBy(F.desc("trips"), "pickup_area", "dropoff_area")
    return top.select(F.row_number().over(order).alias("rank"),
                      "pickup_area", "dropoff_area", "trips")


TOP_AREA_FLOWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_area, dropoff_area) AS INTEGER) AS rank,
       pickup_area, dropoff_area, trips
FROM (SELECT CAST(pickup_community_area AS INTEGER) AS pickup_area,
             CAST(dropoff_community_area AS INTEGER) AS dropoff_area, count(*) AS trips
      FROM trips_landed
      WHERE CAST(pickup_community_area AS INTEGER) <> 0 AND CAST(dropoff_community_area AS INTEGER) <> 0
      GROUP BY 1, 2)
QUALIFY rank <= 20
"""


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    """Tips as a share of fares per payment type, over rows with a positive fare."""
    return (trips.where(F.col("fare") > 0)
            .groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum(F.col("tips").cast("double"))
                  / F.sum(F.col("fare").cast("double"))).alias("tip_rate")))


TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips,
       sum(CAST(tips AS DOUBLE)) / sum(CAST(fare AS DOUBLE)) AS tip_rate
FROM trips_landed WHERE fare > 0 GROUP BY 1
"""


def taxi_utilization_daily(trips: DataFrame) -> DataFrame:
    """Per taxi and day: trips, busy seconds, miles and revenue."""
    return (trips.where(F.col("trip_start_timestamp") != "")
            .groupBy("taxi_id", trip_date().alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(F.col("trip_seconds").cast("double")).alias("busy_seconds"),
                 F.sum(F.col("trip_miles").cast("double")).alias("miles"),
                 F.sum(cents()).alias("revenue_cents")))


TAXI_UTILIZATION_DAILY_SQL = f"""
SELECT taxi_id, CAST(substr(trip_start_timestamp, 1, 10) AS DATE) AS trip_date, count(*) AS trips,
       sum(CAST(trip_seconds AS DOUBLE)) AS busy_seconds, sum(CAST(trip_miles AS DOUBLE)) AS miles,
       CAST(sum({_CENTS_SQL}) AS BIGINT) AS revenue_cents
FROM trips_landed WHERE trip_start_timestamp <> '' GROUP BY 1, 2
"""


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Average speed (total miles over total hours) per hour of day."""
    return (trips.where((F.col("trip_start_timestamp") != "") & (F.col("trip_miles") > 0)
                        & (F.col("trip_seconds") > 0))
            .groupBy(trip_hour().alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum(F.col("trip_miles").cast("double"))
                  / (F.sum(F.col("trip_seconds").cast("double")) / 3600.0)).alias("avg_mph")))


SPEED_BY_HOUR_SQL = """
SELECT CAST(substr(trip_start_timestamp, 12, 2) AS INTEGER) AS hour, count(*) AS trips,
       sum(CAST(trip_miles AS DOUBLE)) / (sum(CAST(trip_seconds AS DOUBLE)) / 3600.0) AS avg_mph
FROM trips_landed
WHERE trip_start_timestamp <> '' AND trip_miles > 0 AND trip_seconds > 0
GROUP BY 1
"""


def company_monthly_rank(trips: DataFrame, top: int = 10) -> DataFrame:
    """Top companies by revenue in each month; ties share a rank."""
    monthly = (trips.where((F.col("trip_start_timestamp") != "") & (F.col("company") != ""))
               .groupBy(trip_month().alias("trip_month"), "company")
               .agg(F.sum(cents()).alias("revenue_cents")))
    w = Window.partitionBy("trip_month").orderBy(F.desc("revenue_cents"))
    return (monthly.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top))


COMPANY_MONTHLY_RANK_SQL = f"""
SELECT * FROM (
  SELECT trip_month, company, revenue_cents,
         CAST(rank() OVER (PARTITION BY trip_month ORDER BY revenue_cents DESC) AS INTEGER) AS rank
  FROM (SELECT substr(trip_start_timestamp, 1, 7) AS trip_month, company,
               CAST(sum({_CENTS_SQL}) AS BIGINT) AS revenue_cents
        FROM trips_landed WHERE trip_start_timestamp <> '' AND company <> ''
        GROUP BY 1, 2))
WHERE rank <= 10
"""


def cumulative_daily_revenue(trips: DataFrame) -> DataFrame:
    """Revenue per trip day and its running total.

    The running total is a window over one row per day; the day count is fixed
    by the calendar, so its single ordered partition stays small.
    """
    daily = (trips.where(F.col("trip_start_timestamp") != "")
             .groupBy(trip_date().alias("trip_date"))
             .agg(F.sum(cents()).alias("revenue_cents")))
    w = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_cents", F.sum("revenue_cents").over(w))


CUMULATIVE_DAILY_REVENUE_SQL = f"""
SELECT trip_date, revenue_cents,
       CAST(sum(revenue_cents) OVER (ORDER BY trip_date) AS BIGINT) AS cumulative_cents
FROM (SELECT CAST(substr(trip_start_timestamp, 1, 10) AS DATE) AS trip_date,
             CAST(sum({_CENTS_SQL}) AS BIGINT) AS revenue_cents
      FROM trips_landed WHERE trip_start_timestamp <> '' GROUP BY 1)
"""


def revenue_rollup_area_hour(trips: DataFrame) -> DataFrame:
    """Revenue by pickup area and hour, with area subtotals and a grand total."""
    return (trips.where(F.col("trip_start_timestamp") != "")
            .select(area_int("pickup_community_area").alias("pickup_area"),
                    trip_hour().alias("hour"), cents().alias("c"))
            .rollup("pickup_area", "hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("c").alias("revenue_cents")))


REVENUE_ROLLUP_AREA_HOUR_SQL = f"""
SELECT CAST(pickup_community_area AS INTEGER) AS pickup_area,
       CAST(substr(trip_start_timestamp, 12, 2) AS INTEGER) AS hour,
       count(*) AS trips, CAST(sum({_CENTS_SQL}) AS BIGINT) AS revenue_cents
FROM trips_landed WHERE trip_start_timestamp <> ''
GROUP BY ROLLUP (1, 2)
"""


def company_share_by_area(trips: DataFrame) -> DataFrame:
    """Each company's share of the pickups of every pickup area."""
    counts = (trips.groupBy(area_int("pickup_community_area").alias("pickup_area"), "company")
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("pickup_area")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))


COMPANY_SHARE_BY_AREA_SQL = """
SELECT pickup_area, company, trips, trips / sum(trips) OVER (PARTITION BY pickup_area) AS share
FROM (SELECT CAST(pickup_community_area AS INTEGER) AS pickup_area, company, count(*) AS trips
      FROM trips_landed GROUP BY 1, 2)
"""


def unaccepted_payment_types(trips: DataFrame) -> DataFrame:
    """Payment types outside the accepted list, with their row counts."""
    return (trips.where(~F.col("payment_type").isin(ACCEPTED_PAYMENT_TYPES))
            .groupBy("payment_type").agg(F.count(F.lit(1)).alias("rows")))


UNACCEPTED_PAYMENT_TYPES_SQL = """
SELECT payment_type, count(*) AS rows FROM trips_landed
WHERE payment_type NOT IN ('Unknown', 'Prcard', 'Mobile', 'Dispute', 'No Charge', 'Credit Card', 'Cash')
GROUP BY 1
"""


def total_mismatch_trips(trips: DataFrame, tolerance: float = 0.011) -> DataFrame:
    """Rows whose total differs from the sum of its parts by more than a cent."""
    def d(name):
        return F.col(name).cast("double")
    parts = (d("fare") + d("tips") + d("tolls") + d("extras")
             + F.coalesce(d("airport_fee"), F.lit(0.0)))
    return (trips.select("trip_id", "extracted_ts", d("trip_total").alias("trip_total"),
                         parts.alias("parts_sum"))
            .withColumn("difference", F.col("trip_total") - F.col("parts_sum"))
            .where(F.abs(F.col("difference")) > tolerance))


TOTAL_MISMATCH_TRIPS_SQL = """
SELECT trip_id, extracted_ts, trip_total, parts_sum, trip_total - parts_sum AS difference
FROM (SELECT trip_id, extracted_ts, CAST(trip_total AS DOUBLE) AS trip_total,
             CAST(fare AS DOUBLE) + CAST(tips AS DOUBLE) + CAST(tolls AS DOUBLE)
             + CAST(extras AS DOUBLE) + coalesce(CAST(airport_fee AS DOUBLE), 0.0) AS parts_sum
      FROM trips_landed)
WHERE abs(trip_total - parts_sum) > 0.011
"""


def audit_sample_trips(trips: DataFrame) -> DataFrame:
    """A repeatable sample of about one trip in sixteen, every copy kept.

    A trip is sampled when the MD5 of its id starts with '0', so the choice
    depends only on the id and every copy of a sampled trip is kept.
    """
    return (trips.where(F.md5(F.col("trip_id")).startswith("0"))
            .select("trip_id", "taxi_id", "trip_start_timestamp", "trip_total", "extracted_ts"))


AUDIT_SAMPLE_TRIPS_SQL = """
SELECT trip_id, taxi_id, trip_start_timestamp, trip_total, extracted_ts
FROM trips_landed WHERE md5(trip_id) LIKE '0%'
"""


def duplicate_trip_report(trips: DataFrame) -> DataFrame:
    """Trips landed more than once: copies, distinct versions, extraction span.

    Distinct versions are counted by first grouping identical rows (NULL equal
    to NULL), then grouping those by trip; both aggregations are partial.
    """
    versions = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("trip_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("extracted_ts").alias("first_extracted_ts"),
                 F.max("extracted_ts").alias("last_extracted_ts"))
            .where(F.col("copies") > 1))


DUPLICATE_TRIP_REPORT_SQL = """
SELECT trip_id, sum(n) :: BIGINT AS copies, count(*) AS versions,
       min(first_ts) AS first_extracted_ts, max(last_ts) AS last_extracted_ts
FROM (SELECT trip_id, count(*) AS n, min(extracted_ts) AS first_ts, max(extracted_ts) AS last_ts
      FROM trips_landed GROUP BY trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds,
               trip_miles, pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area, fare, tips,
               tolls, extras, trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude,
               pickup_centroid_location, dropoff_centroid_latitude, dropoff_centroid_longitude, dropoff_centroid_location, extracted_ts, airport_fee)
GROUP BY trip_id HAVING sum(n) > 1
"""


def latest_trip_versions(trips: DataFrame) -> DataFrame:
    """The latest landed version of each trip (greatest extraction time)."""
    return latest_per_key(trips, ["trip_id"], ["extracted_ts"])


def company_name_variants(trips: DataFrame) -> DataFrame:
    """Company names written in several forms that agree once normalised.

    The canonical form (Unicode NFC, spaces trimmed, lower case) is computed
    on distinct names only, after a partial aggregation, so the Python step
    sees one row per name rather than one per trip.
    """
    names = (trips.where(F.col("company") != "")
             .groupBy("company").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("canonical", canonical_name(F.col("company"))))
    w = Window.partitionBy("canonical")
    return (names.withColumn("forms", F.count(F.lit(1)).over(w))
            .where(F.col("forms") > 1)
            .select("canonical", "company", "rows"))


COMPANY_NAME_VARIANTS_SQL = """
SELECT canonical, company, rows FROM (
  SELECT canonical, company, rows, count(*) OVER (PARTITION BY canonical) AS forms
  FROM (SELECT company, count(*) AS rows, lower(trim(nfc_normalize(company), ' ')) AS canonical
        FROM trips_landed WHERE company <> '' GROUP BY company))
WHERE forms > 1
"""


def area_dimension_named(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Every nonzero area trips touch, named from the reference list, with
    pickup and dropoff counts."""
    roles = F.array(
        F.struct(F.col("pickup_community_area").alias("a"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col("dropoff_community_area").alias("a"), F.lit(0).alias("p"), F.lit(1).alias("d")))
    counts = (trips.select(F.explode(roles).alias("r")).select("r.*")
              .where(F.col("a") != 0)
              .groupBy(area_int("a").alias("community_area_id"))
              .agg(F.sum("p").cast("bigint").alias("pickups"),
                   F.sum("d").cast("bigint").alias("dropoffs")))
    names = areas.select(F.col("area_id").alias("community_area_id"), "area_name", "side")
    if fits_broadcast(names, "area_name"):
        names = F.broadcast(names)
    return counts.join(names, "community_area_id", "left").select(
        "community_area_id", "area_name", "side", "pickups", "dropoffs")


AREA_DIMENSION_NAMED_SQL = """
SELECT c.community_area_id, a.area_name, a.side, c.pickups, c.dropoffs
FROM (SELECT CAST(area AS INTEGER) AS community_area_id,
             CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
      FROM (SELECT pickup_community_area AS area, 1 AS p, 0 AS d FROM trips_landed
            UNION ALL SELECT dropoff_community_area, 0, 1 FROM trips_landed)
      WHERE area <> 0 GROUP BY 1) c
LEFT JOIN community_areas a ON a.area_id = c.community_area_id
"""


def sentinel_profile(trips: DataFrame, contract: Contract) -> DataFrame:
    """Rows carrying each optional field's default instead of a real value.

    One scan counts every field at once; the counts are then unrolled into one
    row per field.
    """
    fields = [f for f in contract.fields if f.default is not None and f.name != "extracted_ts"]
    counts = trips.agg(*[F.count_if(F.col(f.name) == f.default_column()).alias(f"c{i}")
                         for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("field_name"),
                              F.lit(f.default).alias("default_value"),
                              F.col(f"c{i}").alias("rows_at_default"))
                     for i, f in enumerate(fields)])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def late_arrival_report(trips: DataFrame) -> DataFrame:
    """Per load day (UTC date of extraction): rows at or behind the mark that
    earlier days reached, which a strict incremental load would skip.

    The mark before a day is a running maximum over one row per day, so the
    window is small; the per-day marks (one row per calendar day of the
    extraction span) are broadcast back onto the rows.
    """
    day = trips.select(epoch_day("extracted_ts").alias("load_day"), "trip_start_timestamp")
    daily = day.groupBy("load_day").agg(F.max("trip_start_timestamp").alias("day_max"))
    w = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = daily.select("load_day", F.max("day_max").over(w).alias("mark_before"))
    joined = day.join(F.broadcast(marks), "load_day")
    ts, mark = F.col("trip_start_timestamp"), F.col("mark_before")
    return (joined.groupBy("load_day", "mark_before")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(mark.isNotNull() & (ts <= mark)).alias("late_rows"),
                 F.count_if(mark.isNotNull() & (ts == mark)).alias("tied_rows"))
            .select("load_day", "rows", "mark_before", "late_rows", "tied_rows"))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT CAST(to_timestamp(floor(extracted_ts)) AT TIME ZONE 'UTC' AS DATE) AS load_day,
                  trip_start_timestamp FROM trips_landed),
m AS (SELECT load_day, max(day_max) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
      FROM (SELECT load_day, max(trip_start_timestamp) AS day_max FROM d GROUP BY 1))
SELECT d.load_day, count(*) AS rows, m.mark_before,
       count(*) FILTER (WHERE m.mark_before IS NOT NULL AND trip_start_timestamp <= m.mark_before) AS late_rows,
       count(*) FILTER (WHERE m.mark_before IS NOT NULL AND trip_start_timestamp = m.mark_before) AS tied_rows
FROM d JOIN m USING (load_day) GROUP BY d.load_day, m.mark_before
"""


def taxi_idle_gaps(trips: DataFrame) -> DataFrame:
    """For each taxi and distinct trip start, the previous start and the gap.

    Starts are made distinct per taxi first, so the windows hold at most one
    row per distinct start time, however many copies were landed.  Each day of
    a taxi is a window of its own.
    """
    time = trip_time("trip_start_timestamp")
    starts = (trips.where(F.col("trip_start_timestamp") != "")
              .select("taxi_id", "trip_start_timestamp").distinct()
              .withColumns({"t": time, "day": F.coalesce(time.cast("date"), F.lit("0001-01-01").cast("date"))}))
    gaps = with_neighbour(starts, "taxi_id", "day", ["t", "trip_start_timestamp"], ["t", "trip_start_timestamp"], "prev")
    # A difference of times without zone, which no clock change of the session's zone shifts.
    gap = (F.col("t") - F.col("prev.t")).cast("interval minute").cast("bigint")
    return gaps.select("taxi_id", "trip_start_timestamp", F.col("prev.trip_start_timestamp").alias("prev_start"),
                       gap.alias("gap_minutes"))


TAXI_IDLE_GAPS_SQL = """
SELECT taxi_id, trip_start_timestamp, prev_start,
       CASE WHEN prev_start IS NULL THEN NULL
            ELSE CAST(date_diff('minute', CAST(prev_start AS TIMESTAMP), CAST(trip_start_timestamp AS TIMESTAMP)) AS BIGINT) END AS gap_minutes
FROM (SELECT taxi_id, trip_start_timestamp,
             lag(trip_start_timestamp) OVER (PARTITION BY taxi_id ORDER BY CAST(trip_start_timestamp AS TIMESTAMP)) AS prev_start
      FROM (SELECT DISTINCT taxi_id, trip_start_timestamp FROM trips_landed WHERE trip_start_timestamp <> ''))
"""


def document_field_counts(trips: DataFrame) -> DataFrame:
    """Documents per payment type and company, read from inside the JSON record."""
    docs = build_documents(trips)
    fields = F.from_json("trip_record", "payment_type string, company string, trip_total double")
    return (docs.select(fields.alias("r")).select("r.*")
            .groupBy("payment_type", "company")
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("trip_total").alias("total")))


DOCUMENT_FIELD_COUNTS_SQL = """
SELECT payment_type, company, count(*) AS documents, sum(CAST(trip_total AS DOUBLE)) AS total
FROM trips_landed GROUP BY 1, 2
"""


# Columns of the landing table in order, for the SQL statements below.
LANDED_COLUMNS = (
    "trip_id", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds",
    "trip_miles", "pickup_census_tract", "dropoff_census_tract", "pickup_community_area",
    "dropoff_community_area", "fare", "tips", "tolls", "extras", "trip_total", "payment_type",
    "company", "pickup_centroid_latitude", "pickup_centroid_longitude",
    "pickup_centroid_location", "dropoff_centroid_latitude", "dropoff_centroid_longitude",
    "dropoff_centroid_location", "extracted_ts", "airport_fee",
)

LATEST_TRIP_VERSIONS_SQL = f"""
SELECT {", ".join(LANDED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY extracted_ts DESC NULLS LAST,
         {", ".join(f"{c} DESC NULLS LAST" for c in LANDED_COLUMNS if c not in ("trip_id", "extracted_ts"))}) AS rn
  FROM trips_landed)
WHERE rn = 1
"""

# Optional contract fields profiled against their defaults: float fields
# compare numerically with 0, location texts with '{}', other texts with ''.
_FLOAT_FIELDS = ("trip_seconds", "trip_miles", "pickup_community_area", "dropoff_community_area",
                 "fare", "tips", "tolls", "extras", "trip_total", "pickup_centroid_latitude",
                 "pickup_centroid_longitude", "dropoff_centroid_latitude",
                 "dropoff_centroid_longitude")


def _sentinel_sql(column: str) -> str:
    if column in _FLOAT_FIELDS:
        default = "0"
    elif column.endswith("_location"):
        default = "'{}'"
    else:
        default = "''"
    return (f"SELECT '{column}' AS field_name, count(*) FILTER (WHERE {column} = {default}) "
            f"AS rows_at_default FROM trips_landed")


SENTINEL_PROFILE_SQL = (
    "SELECT f.field_name, f.default_value, c.rows_at_default\nFROM contract_fields f JOIN (\n"
    + "\nUNION ALL ".join(_sentinel_sql(c) for c in LANDED_COLUMNS[2:23])
    + "\n) c USING (field_name)\nWHERE f.contract_version = 1\n")


def trip_correction_log(trips: DataFrame) -> DataFrame:
    """What changed each time a landed trip was corrected.

    A trip's versions are its distinct extraction times.  Repeated rows are reduced before the
    shuffle, so the window holds one row per version."""
    versions = latest_per_key(trips, ["trip_id", "extracted_ts"], [])
    compared = [c for c in trips.columns if c not in ("trip_id", "extracted_ts")]
    before = F.lag(F.struct("extracted_ts", *compared)).over(Window.partitionBy("trip_id").orderBy("extracted_ts"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in compared]))
    return (versions.withColumn("before", before).where(F.col("before").isNotNull())
            .select("trip_id", "extracted_ts", F.col("before.extracted_ts").alias("previous_extracted_ts"),
                    changed.alias("changed_fields"),
                    (F.col("trip_total").cast("double") - F.col("before.trip_total").cast("double")).alias("total_change"))
            .where(F.size("changed_fields") > 0))
