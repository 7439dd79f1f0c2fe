"""Forecasting pickups per community area and hour from past trips.

The model is a table of expected pickups per area, weekday and hour.  Most cells see few trips, so
each is drawn towards what the area sees at that hour on any day, and that towards the area's
daily pickups spread over the hours as in the whole city.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions.columns import area_int, trip_date, trip_hour

# After so many days a trip counts half as much, so that forecasts follow lasting changes.
HALF_LIFE_DAYS = 180
# How many days of its own a cell needs to count as much as what it is drawn towards.
WEEKDAY_PRIOR_DAYS = 30.0
HOUR_PRIOR_DAYS = 30.0


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Distinct trips per pickup area, date and hour; copies of a trip count once."""
    return (trips.where(F.col("trip_start_timestamp") != "")
            .select(area_int("pickup_community_area").alias("area_id"), trip_date().alias("trip_date"),
                    trip_hour().alias("hour"), "trip_id").distinct()
            .groupBy("area_id", "trip_date", "hour").agg(F.count("trip_id").alias("pickups")))


def train(demand: DataFrame, areas: DataFrame, until: dt.date) -> DataFrame:
    """Expected pickups per area, weekday (0 is Monday) and hour, learnt from the days before ``until``."""
    past = demand.where(F.col("trip_date") < F.lit(until))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(until), "trip_date") / HALF_LIFE_DAYS)
    seen = (past.groupBy("area_id", F.weekday("trip_date").alias("weekday"), "hour")
            .agg(F.sum(weight * F.col("pickups")).alias("seen")))
    # Days without any trip count as observed too: all since the first trip.
    days = (past.agg(F.min("trip_date").alias("first")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", F.date_sub(F.lit(until), 1))).alias("trip_date"))
            .groupBy(F.weekday("trip_date").alias("weekday")).agg(F.sum(weight).alias("days")))
    cells = (areas.select("area_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
             .join(days, "weekday", "left").join(seen, ["area_id", "weekday", "hour"], "left")
             .fillna(0.0, ["days", "seen"]))

    def total(column: str, *keys: str):
        return F.sum(column).over(Window.partitionBy(*keys))

    # These windows run over the cells, whose number is that of areas times the hours of a week.
    city = total("seen", "hour") / F.nullif(total("seen"), F.lit(0.0))
    area_days = total("days", "area_id", "hour")
    usual = total("seen", "area_id") / F.nullif(area_days, F.lit(0.0)) * city
    at_hour = (total("seen", "area_id", "hour") + HOUR_PRIOR_DAYS * usual) / (area_days + HOUR_PRIOR_DAYS)
    expected = (F.col("seen") + WEEKDAY_PRIOR_DAYS * at_hour) / (F.col("days") + WEEKDAY_PRIOR_DAYS)
    return cells.select("area_id", "weekday", "hour", F.coalesce(expected, F.lit(0.0)).alias("expected"))


def forecast(model: DataFrame, first: dt.date, days: int = 7) -> DataFrame:
    """Expected pickups per area, date and hour for ``days`` days from ``first``."""
    dates = F.sequence(F.lit(first), F.date_add(F.lit(first), days - 1))
    return (model.select("*", F.explode(F.filter(dates, lambda d: F.weekday(d) == F.col("weekday"))).alias("trip_date"))
            .select("area_id", "trip_date", "hour", F.col("expected").alias("forecast")))


def with_actuals(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Forecasts beside the demand that came, 0 when none did."""
    return (forecasts.join(demand, ["area_id", "trip_date", "hour"], "left")
            .select("area_id", "trip_date", "hour", "forecast", F.coalesce("pickups", F.lit(0)).alias("actual")))


def squared_errors(compared: DataFrame, demand: DataFrame) -> DataFrame:
    """One row: the summed squared error of the forecast, and that of repeating the week before."""
    week_before = demand.select("area_id", F.date_add("trip_date", 7).alias("trip_date"), "hour",
                                F.col("pickups").alias("before"))
    naive = F.coalesce("before", F.lit(0)) - F.col("actual")
    return (compared.join(week_before, ["area_id", "trip_date", "hour"], "left")
            .agg(F.sum(F.pow(F.col("forecast") - F.col("actual"), F.lit(2))).alias("squared_error"),
                 F.sum(F.pow(naive, F.lit(2))).alias("naive_squared_error")))
