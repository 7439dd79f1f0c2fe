"""Warehouse jobs: full builds of each model, the whole warehouse, data tests,
and the star-schema reports.

Every job takes ``(spark, data_dir)``: it reads the input tables from
``data_dir``, writes its tables into a fresh run folder under the session's
shared checkpoint folder, and returns the resulting rows as a DataFrame read
back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabstar.plans import demand, retention, warehouse
from cabstar.plans.models import DIMENSION_BY_NAME, DOCUMENT_COLUMNS, FACT_COLUMNS, build_canonical_companies
from cabstar.plans.backfill import replay_daily_loads
from cabstar.plans.daily_revenue import maintain_by_day
from cabstar.plans.star import company_side_report, month_statement
from cabstar.plans.star import revenue_by_payment_type as revenue_report
from cabstar.session import new_run_folder
from cabstar.sources import tables
from cabstar.sources.files import COMMUNITY_AREAS, TRIP_ATTACHMENTS, TRIPS_LANDED, read_input


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, TRIPS_LANDED)


def _dimension_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = new_run_folder(spark, name)
    spec = DIMENSION_BY_NAME[name]
    warehouse.write_dimensions(_trips(spark, data_dir), root, [spec])
    return tables.read_table(spark, warehouse.table(root, name)).select(*spec.output_columns())


def dim_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi dimension, full build: one row per taxi with its latest trip start."""
    return _dimension_job(spark, data_dir, "dim_taxi")


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company dimension, full build: one row per exact company text."""
    return _dimension_job(spark, data_dir, "dim_company")


def company_canonical_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company dimension keyed on the normalised name, with every written form."""
    path = warehouse.table(new_run_folder(spark, "companies"), "dim_company_canonical")
    tables.replace_table(build_canonical_companies(_trips(spark, data_dir)), path)
    return tables.read_table(spark, path)


def dim_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-type dimension, full build."""
    return _dimension_job(spark, data_dir, "dim_payment_types")


def dim_census_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census-tract dimension from tracts seen as pickup or dropoff."""
    return _dimension_job(spark, data_dir, "dim_census_tracts")


def dim_community_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community-area dimension from areas seen as pickup or dropoff."""
    return _dimension_job(spark, data_dir, "dim_community_area")


def fact_taxi_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact, full build: dimensions first, then the fact with seven keys."""
    root = new_run_folder(spark, "fact_taxi_rides")
    trips = _trips(spark, data_dir)
    warehouse.write_dimensions(trips, root)
    warehouse.write_fact(trips, root)
    return tables.read_table(spark, warehouse.table(root, warehouse.FACT)).select(*FACT_COLUMNS)


def trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document table, full build: each trip row packed into one JSON object."""
    root = new_run_folder(spark, "trip_documents")
    warehouse.write_documents(_trips(spark, data_dir), root)
    return tables.read_table(spark, warehouse.table(root, warehouse.DOCUMENTS)).select(
        *DOCUMENT_COLUMNS)


def build_warehouse_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole transform from one read of the landing table, then the data tests;
    returns the row count of every table written."""
    root = new_run_folder(spark, "build_warehouse_full")
    trips = _trips(spark, data_dir)
    counts = warehouse.build_full(trips, root)
    warehouse.run_data_tests(trips, root).write.parquet(warehouse.table(root, "_test_results"))
    rows = [(name, counts[name]) for name in warehouse.TABLE_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build, then every data test graded pass, warn or error."""
    root = new_run_folder(spark, "run_data_tests")
    trips = _trips(spark, data_dir)
    warehouse.build_full(trips, root)
    results = warehouse.run_data_tests(trips, root)
    path = warehouse.table(root, "_test_results")
    results.write.parquet(path)
    return spark.read.parquet(path)


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per payment type, answered through the star."""
    root = new_run_folder(spark, "revenue_by_payment_type")
    trips = _trips(spark, data_dir)
    warehouse.write_dimensions(trips, root)
    dims = warehouse.read_dimensions(spark, root)
    return revenue_report(trips, dims, warehouse.dimension_fits(spark, root))


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A star report: trips, revenue and miles per company and pickup-area side
    of the city, from the fact joined to its company and area dimensions and
    to the named community-area list."""
    root = new_run_folder(spark, "star_report")
    trips = _trips(spark, data_dir)
    warehouse.write_dimensions(trips, root)
    warehouse.write_fact(trips, root)
    fact = tables.read_table(spark, warehouse.table(root, warehouse.FACT))
    dims = warehouse.read_dimensions(spark, root)
    areas = read_input(spark, data_dir, COMMUNITY_AREAS)
    return company_side_report(fact, dims, areas)


def fact_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement of April 2024 per company and payment type, from the month-partitioned fact."""
    root = new_run_folder(spark, "fact_month_report")
    trips = _trips(spark, data_dir)
    warehouse.write_dimensions(trips, root)
    warehouse.write_fact(trips, root)
    return month_statement(tables.read_table(spark, warehouse.table(root, warehouse.FACT)),
                           warehouse.read_dimensions(spark, root), "2024-04")


def catch_up_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact by replaying landings one load day at a time with the
    strict high-water-mark rule; one row per day with what it appended."""
    root = new_run_folder(spark, "catch_up_daily_loads")
    rows = replay_daily_loads(_trips(spark, data_dir), root)
    return spark.createDataFrame(
        rows, "load_day date, rows_offered bigint, rows_appended bigint, mark_after string")


def maintain_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per company and day, kept current through all daily loads."""
    return maintain_by_day(_trips(spark, data_dir), new_run_folder(spark, "maintain_daily_revenue"))


def expire_old_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table, then delete from all of them the trips that started before April 2024;
    what each table lost and kept."""
    root = new_run_folder(spark, "expire_old_trips")
    retention.build_all(_trips(spark, data_dir), read_input(spark, data_dir, TRIP_ATTACHMENTS), root)
    return spark.createDataFrame(retention.expire_trips(spark, root, "2024-04-01"),
                                 "table_name string, rows_removed bigint, rows_kept bigint")


def forecast_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per area and hour forecast for the week from 25 May 2024, beside those that came.

    The model is stored for later forecasts, and so is the squared error of this one next to that
    of repeating the week before."""
    root, first = new_run_folder(spark, "forecast_area_demand"), dt.date(2024, 5, 25)
    tables.replace_table(demand.hourly_demand(_trips(spark, data_dir)), f"{root}/hourly_demand")
    pickups = tables.read_table(spark, f"{root}/hourly_demand")
    areas = read_input(spark, data_dir, COMMUNITY_AREAS)
    tables.replace_table(demand.train(pickups, areas, first), f"{root}/demand_model")
    forecasts = demand.forecast(tables.read_table(spark, f"{root}/demand_model"), first)
    tables.replace_table(demand.with_actuals(forecasts, pickups), f"{root}/demand_forecast")
    compared = tables.read_table(spark, f"{root}/demand_forecast")
    tables.replace_table(demand.squared_errors(compared, pickups), f"{root}/forecast_errors")
    return compared


# What the backfill reports, in SQL: a day appends its rows past the greatest
# start appended before it, and the mark after a day is the greatest start
# offered so far (any row above the mark is appended, so the two agree).
CATCH_UP_DAILY_LOADS_SQL = """
WITH d AS (SELECT CAST(to_timestamp(floor(extracted_ts)) AT TIME ZONE 'UTC' AS DATE) AS load_day,
                  trip_start_timestamp AS ts FROM trips_landed),
m AS (SELECT load_day,
             max(day_max) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before,
             max(day_max) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark_after
      FROM (SELECT load_day, max(ts) AS day_max FROM d GROUP BY 1))
SELECT d.load_day, count(*) AS rows_offered,
       count(*) FILTER (WHERE m.mark_before IS NULL OR d.ts > m.mark_before) AS rows_appended,
       m.mark_after
FROM d JOIN m USING (load_day) GROUP BY d.load_day, m.mark_after
"""
