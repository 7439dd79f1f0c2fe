"""Report jobs over the landing table; each takes ``(spark, data_dir)``.

They are lazy: the returned DataFrame runs when its caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstar.functions.contract import load_contract
from cabstar.plans import reports, taxis
from cabstar.sources.files import (COMMUNITY_AREAS, CONTRACT_FIELDS, TRIPS_LANDED,
                                   read_input)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, TRIPS_LANDED)


def trips_by_company_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, active taxis and revenue per company."""
    return reports.trips_by_company_day(_trips(spark, data_dir))


def approx_distinct_taxis_by_company_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active taxis per company and day."""
    return reports.approx_distinct_taxis_by_company_day(_trips(spark, data_dir))


def approx_distinct_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct trips per day."""
    return reports.approx_distinct_trips_per_day(_trips(spark, data_dir))


def approx_fare_quantiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup area."""
    return reports.approx_fare_quantiles_by_area(_trips(spark, data_dir))


def fare_percentiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th-percentile fare per pickup area."""
    return reports.fare_percentiles_by_area(_trips(spark, data_dir))


def hourly_pickups_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and miles per pickup area and hour of day."""
    return reports.hourly_pickups_by_area(_trips(spark, data_dir))


def top_area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest origin-destination pairs of areas."""
    return reports.top_area_flows(_trips(spark, data_dir))


def tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips as a share of fares per payment type."""
    return reports.tip_rate_by_payment_type(_trips(spark, data_dir))


def taxi_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi and day: trips, busy time, miles and revenue."""
    return reports.taxi_utilization_daily(_trips(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trip speed per hour of day."""
    return reports.speed_by_hour(_trips(spark, data_dir))


def company_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten companies by revenue per month."""
    return reports.company_monthly_rank(_trips(spark, data_dir))


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day with its running total."""
    return reports.cumulative_daily_revenue(_trips(spark, data_dir))


def revenue_rollup_area_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by pickup area and hour with subtotals and a grand total."""
    return reports.revenue_rollup_area_hour(_trips(spark, data_dir))


def company_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's share of pickups per area."""
    return reports.company_share_by_area(_trips(spark, data_dir))


def unaccepted_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment types outside the accepted list."""
    return reports.unaccepted_payment_types(_trips(spark, data_dir))


def total_mismatch_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose total disagrees with the sum of its parts."""
    return reports.total_mismatch_trips(_trips(spark, data_dir))


def audit_sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable audit sample of about one trip in sixteen."""
    return reports.audit_sample_trips(_trips(spark, data_dir))


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips landed more than once, with copies and versions."""
    return reports.duplicate_trip_report(_trips(spark, data_dir))


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed version of each trip."""
    return reports.latest_trip_versions(_trips(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names written in several forms."""
    return reports.company_name_variants(_trips(spark, data_dir))


def area_dimension_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas touched by trips, named, with pickup and dropoff counts."""
    return reports.area_dimension_named(_trips(spark, data_dir),
                                        read_input(spark, data_dir, COMMUNITY_AREAS))


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each optional field's default, by contract version 1."""
    contract = load_contract(read_input(spark, data_dir, CONTRACT_FIELDS), 1)
    return reports.sentinel_profile(_trips(spark, data_dir), contract)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load day that a strict incremental load would skip."""
    return reports.late_arrival_report(_trips(spark, data_dir))


def taxi_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive trip starts of each taxi."""
    return reports.taxi_idle_gaps(_trips(spark, data_dir))


def document_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per payment type and company, read from the JSON records."""
    return reports.document_field_counts(_trips(spark, data_dir))


def trip_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed each time a landed trip was corrected."""
    return reports.trip_correction_log(_trips(spark, data_dir))


def overlapping_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that overlap others of the same taxi."""
    return taxis.overlapping_taxi_trips(_trips(spark, data_dir))


def empty_taxi_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty drives between areas, from a dropoff to the next pickup."""
    return taxis.empty_taxi_moves(_trips(spark, data_dir))
