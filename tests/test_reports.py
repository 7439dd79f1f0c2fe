"""Reports compared with their SQL statements over the same tables."""

from __future__ import annotations

import pytest
from cabstar.jobs import reports as R
from cabstar.jobs import warehouse as W
from sql_compare import duck


# The queries run again on the copy with NULLs, repeated rows and repeated keys.
ODD_NAMES = {"revenue_by_payment_type", "dim_taxi", "dim_company", "dim_payment_types",
             "dim_census_tracts", "dim_community_area", "catch_up_daily_loads", "run_data_tests",
             "trips_by_company_day", "duplicate_trip_report", "company_name_variants",
             "area_dimension_named", "late_arrival_report", "taxi_idle_gaps",
             "overlapping_taxi_trips", "empty_taxi_moves",
             "document_field_counts", "latest_trip_versions", "sentinel_profile",
             "unknown_field_report", "pages_to_refetch", "stream_landing_reconciliation",
             "partition_offset_gaps", "taxi_shift_sessions", "stream_trips_per_window"}


def test_flagship_has_every_payment_type(spark, small):
    out = W.revenue_by_payment_type(spark, small).toPandas()
    types = duck(small, "SELECT DISTINCT payment_type FROM trips_landed")
    assert sorted(out.payment_type) == sorted(types.payment_type)


def test_approximate_distinct_counts_within_five_percent(spark, data_root):
    sf = f"{data_root}/sf0.01"
    approx = R.approx_distinct_taxis_by_company_day(spark, sf).toPandas()
    approx["trip_date"] = approx.trip_date.astype(str)
    exact = duck(sf, """SELECT company, CAST(substr(trip_start_timestamp, 1, 10) AS DATE) AS trip_date,
                               count(DISTINCT taxi_id) AS n FROM trips_landed
                        WHERE trip_start_timestamp <> '' GROUP BY 1, 2""")
    exact["trip_date"] = exact.trip_date.astype(str).str[:10]
    merged = approx.merge(exact, on=["company", "trip_date"], how="outer")
    assert len(merged) == len(exact) == len(approx)
    assert ((merged.approx_taxis - merged.n).abs() <= 0.05 * merged.n).all()
    trips = R.approx_distinct_trips_per_day(spark, sf).toPandas()
    trips["trip_date"] = trips.trip_date.astype(str)
    exact = duck(sf, """SELECT CAST(substr(trip_start_timestamp, 1, 10) AS DATE) AS trip_date,
                               count(*) AS rows, count(DISTINCT trip_id) AS n FROM trips_landed
                        WHERE trip_start_timestamp <> '' GROUP BY 1""")
    exact["trip_date"] = exact.trip_date.astype(str).str[:10]
    merged = trips.merge(exact, on="trip_date")
    assert len(merged) == len(exact) and (merged.rows_x == merged.rows_y).all()
    assert ((merged.approx_trips - merged.n).abs() <= 0.05 * merged.n).all()


def test_approximate_quantiles_within_rank_error(spark, data_root):
    sf = f"{data_root}/sf0.01"
    approx = {r.pickup_area: r for r in R.approx_fare_quantiles_by_area(spark, sf).collect()}
    fares = duck(sf, "SELECT CAST(pickup_community_area AS INTEGER) AS a, CAST(fare AS DOUBLE) AS f "
                     "FROM trips_landed WHERE fare > 0")
    for area, group in fares.groupby("a"):
        values = sorted(group.f)
        n = len(values)
        row = approx[area]
        assert row.trips == n
        for q, got in [(0.5, row.median_fare), (0.9, row.p90_fare)]:
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
