"""Reports answered through the star schema: the fact joined to dimensions.

:func:`star_report` is the general form: pick dimensions to join, columns to
group by and measures to compute.  Dimensions are joined on their surrogate
keys and broadcast after a size check, so the fact never shuffles for a join
with a small dimension; the aggregation is partial before its one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions.columns import cents
from cabstar.operators.dimensional import BROADCAST_BUDGET_BYTES, lookup_side_bytes
from cabstar.plans.models import build_fact

#: The column by which the stored fact is partitioned.
MONTH_PARTITION = "trip_month"


def join_dimension(fact: DataFrame, dim: DataFrame, sk: str, columns: list[str],
                   fact_sk: str | None = None, prefix: str = "",
                   budget_bytes: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Left-join a dimension's descriptive columns onto the fact by surrogate key."""
    side = dim.select(F.col(sk).alias("__sk"), *[F.col(c).alias(prefix + c) for c in columns])
    if lookup_side_bytes(dim, sk) <= budget_bytes:
        side = F.broadcast(side)
    fk = fact_sk or sk
    return fact.join(side, fact[fk] == side["__sk"], "left").drop("__sk")


def star_report(fact: DataFrame, joins: list[tuple[DataFrame, str, list[str], str | None, str]],
                by: list[str], measures: list[Column]) -> DataFrame:
    """Join the fact to dimensions, then group and measure.

    ``joins`` holds (dimension, surrogate key, columns, fact key or None,
    prefix) tuples; ``by`` names grouping columns of the joined rows.
    """
    df = fact
    for dim, sk, cols, fact_sk, prefix in joins:
        df = join_dimension(df, dim, sk, cols, fact_sk, prefix)
    return df.groupBy(*by).agg(*measures)


def revenue_by_payment_type(trips: DataFrame, dims: dict[str, DataFrame],
                            broadcast: dict[str, bool] | None = None) -> DataFrame:
    """Trips and revenue (whole cents) per payment type: the fact joined to the
    payment-type dimension on its surrogate key."""
    fact = build_fact(trips, dims, broadcast=broadcast)
    return star_report(
        fact, [(dims["dim_payment_types"], "payment_type_sk", ["payment_type"], None, "")],
        ["payment_type"],
        [F.count(F.lit(1)).alias("trips"), F.sum(cents("trip_total")).alias("revenue_cents")])


REVENUE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips,
       CAST(sum(CAST(round(CAST(trip_total AS DOUBLE) * 100) AS BIGINT)) AS BIGINT) AS revenue_cents
FROM trips_landed GROUP BY payment_type
"""


def company_side_report(fact: DataFrame, dims: dict[str, DataFrame], areas: DataFrame) -> DataFrame:
    """Trips, revenue and miles per company and side of the city of the pickup.

    Areas outside the named list (such as 0, outside the city) report a NULL
    side.
    """
    sides = areas.select(F.col("area_id").cast("float").alias("community_area_id"), "side")
    if lookup_side_bytes(sides, "side") <= BROADCAST_BUDGET_BYTES:
        sides = F.broadcast(sides)
    named = dims["dim_community_area"].join(sides, "community_area_id", "left")
    return star_report(
        fact,
        [(dims["dim_company"], "company_sk", ["company"], None, ""),
         (named, "community_area_sk", ["side"], "pickup_community_area_sk", "pickup_")],
        ["company", "pickup_side"],
        [F.count(F.lit(1)).alias("trips"), F.sum(cents("trip_total")).alias("revenue_cents"),
         F.sum(F.col("trip_miles").cast("double")).alias("miles")])


MONEY = {"fare_cents": "fare", "tips_cents": "tips", "tolls_cents": "tolls", "extras_cents": "extras", "total_cents": "trip_total"}


def month_statement(fact: DataFrame, dims: dict[str, DataFrame], month: str) -> DataFrame:
    """Trips and money of one month (``yyyy-MM``) per company and payment type.

    ``fact`` is the stored fact with its month partitions, of which only this one is read.  Rows are
    added up by their surrogate keys before they meet the dimensions."""
    start, following = f"{month}-01", f"{dt.date.fromisoformat(f'{month}-28') + dt.timedelta(days=4):%Y-%m}-01"
    rows = fact.where((F.col(MONTH_PARTITION) == month) & (F.col("trip_start_timestamp") >= start)
                      & (F.col("trip_start_timestamp") < following))
    by_key = rows.groupBy("company_sk", "payment_type_sk").agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(cents(column)).alias(name) for name, column in MONEY.items()])
    named = join_dimension(join_dimension(by_key, dims["dim_company"], "company_sk", ["company"]),
                           dims["dim_payment_types"], "payment_type_sk", ["payment_type"])
    return named.select("company", "payment_type", "trips", *MONEY)


FACT_MONTH_REPORT_SQL = f"""
SELECT company, payment_type, count(*) AS trips,
       {", ".join(f"CAST(sum(CAST(round(CAST({c} AS DOUBLE) * 100) AS BIGINT)) AS BIGINT) AS {n}" for n, c in MONEY.items())}
FROM trips_landed WHERE trip_start_timestamp >= '2024-04-01' AND trip_start_timestamp < '2024-05-01'
GROUP BY company, payment_type
"""
