"""The trip warehouse models: five dimensions, the trip fact and trip documents.

Each model is a function from DataFrames to a DataFrame.  The dimensions are
type-1 (one row per natural key, overwritten in place); their surrogate key is
the MD5 of the natural key's text, so it is stable across rebuilds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions.columns import surrogate_key
from cabstar.functions.text import canonical_name
from cabstar.operators.dimensional import (BROADCAST_BUDGET_BYTES, DimensionSpec,
                                           build_dimensions, lookup_keys, lookup_roles,
                                           lookup_side_bytes)
from cabstar.session import run_concurrently

# Placeholder descriptive attributes of the dimensions.  The pipeline has no
# source for names yet, so every member carries these fixed texts.
TAXI_NAME = "dummy_taxi_name"
DRIVER_NAME = "dummy_driver_name"
DESCRIPTION = "dummy description"
TRACT_NAME = "dummy tract name"
COUNTY = "dummy county"
STATE = "dummy state"
COMMUNITY_NAME = "dummy community name"

DIM_TAXI = DimensionSpec("dim_taxi", ("taxi_id",), "taxi_id", "taxi_sk",
                         (("taxi_name", TAXI_NAME), ("driver_name", DRIVER_NAME)))
DIM_COMPANY = DimensionSpec("dim_company", ("company",), "company", "company_sk",
                            (("description", DESCRIPTION),))
DIM_PAYMENT_TYPES = DimensionSpec("dim_payment_types", ("payment_type",), "payment_type",
                                  "payment_type_sk", (("description", DESCRIPTION),))
DIM_CENSUS_TRACTS = DimensionSpec("dim_census_tracts",
                                  ("pickup_census_tract", "dropoff_census_tract"),
                                  "census_tract_id", "census_tract_sk",
                                  (("tract_name", TRACT_NAME), ("county", COUNTY),
                                   ("state", STATE)))
DIM_COMMUNITY_AREA = DimensionSpec("dim_community_area",
                                   ("pickup_community_area", "dropoff_community_area"),
                                   "community_area_id", "community_area_sk",
                                   (("community_name", COMMUNITY_NAME),))

DIMENSIONS = [DIM_TAXI, DIM_COMPANY, DIM_PAYMENT_TYPES, DIM_CENSUS_TRACTS, DIM_COMMUNITY_AREA]
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

# Trip columns copied into the fact, in order.
FACT_MEASURES = [
    "trip_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds", "trip_miles",
    "fare", "tips", "tolls", "extras", "trip_total",
    "pickup_centroid_latitude", "pickup_centroid_longitude", "pickup_centroid_location",
    "dropoff_centroid_latitude", "dropoff_centroid_longitude", "dropoff_centroid_location",
]
FACT_KEYS = [
    "taxi_sk", "pickup_census_tract_sk", "dropoff_census_tract_sk",
    "pickup_community_area_sk", "dropoff_community_area_sk", "company_sk", "payment_type_sk",
]
FACT_COLUMNS = FACT_MEASURES + FACT_KEYS + ["_insert_ts"]

DOCUMENT_COLUMNS = ["trip_id", "trip_start_timestamp", "trip_record"]


def build_dimension_tables(trips: DataFrame, specs=None) -> dict[str, DataFrame]:
    """All (or the chosen) dimensions from one scan of ``trips``."""
    return build_dimensions(trips, list(specs or DIMENSIONS))


def broadcastable(dims: dict[str, DataFrame],
                  budget_bytes: int = BROADCAST_BUDGET_BYTES) -> dict[str, bool]:
    """Which dimensions fit the broadcast budget, measured once per load by
    concurrent jobs over the (small) dimension tables."""
    sizes = run_concurrently([(lambda s=spec: lookup_side_bytes(dims[s.name], s.key))
                              for spec in DIMENSIONS])
    return {spec.name: size <= budget_bytes for spec, size in zip(DIMENSIONS, sizes)}


def build_fact(trips: DataFrame, dims: dict[str, DataFrame],
               inserted_at: dt.datetime | None = None,
               broadcast: dict[str, bool] | None = None,
               carry: list[str] | tuple = ()) -> DataFrame:
    """The trip fact: one row per trip row, measures plus seven surrogate keys.

    Keys are looked up in the dimensions (left joins, so a trip whose member is
    missing keeps a NULL key); the two role-playing dimensions are joined once
    per role.  Dimensions within the broadcast budget are broadcast (pass
    ``broadcast`` to reuse an earlier measurement); larger ones shuffle.
    ``_insert_ts`` is one value for the whole load; ``carry`` columns of
    ``trips`` follow it.
    """
    at = inserted_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fits = broadcast if broadcast is not None else broadcastable(dims)

    df = trips.select(*FACT_MEASURES, "taxi_id", "company", "payment_type",
                      "pickup_census_tract", "dropoff_census_tract",
                      "pickup_community_area", "dropoff_community_area", *carry)
    df = lookup_keys(df, dims["dim_taxi"], "taxi_id", "taxi_id", "taxi_sk",
                     broadcast=fits.get("dim_taxi", False))
    df = lookup_roles(df, dims["dim_census_tracts"],
                      {"pickup_census_tract": "pickup_census_tract_sk",
                       "dropoff_census_tract": "dropoff_census_tract_sk"},
                      "census_tract_id", "census_tract_sk",
                      broadcast=fits.get("dim_census_tracts", False))
    df = lookup_roles(df, dims["dim_community_area"],
                      {"pickup_community_area": "pickup_community_area_sk",
                       "dropoff_community_area": "dropoff_community_area_sk"},
                      "community_area_id", "community_area_sk",
                      broadcast=fits.get("dim_community_area", False))
    df = lookup_keys(df, dims["dim_company"], "company", "company", "company_sk",
                     broadcast=fits.get("dim_company", False))
    df = lookup_keys(df, dims["dim_payment_types"], "payment_type", "payment_type",
                     "payment_type_sk", broadcast=fits.get("dim_payment_types", False))
    return df.select(*FACT_MEASURES, *FACT_KEYS,
                     F.lit(at).cast("timestamp").alias("_insert_ts"), *carry)


def trip_record(columns: list[str]):
    """JSON object of the given columns: NULL as null, floats as numbers."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false"})


def row_to_document(df: DataFrame, name: str = "trip_record") -> DataFrame:
    """Every column of each row packed into one JSON object column."""
    return df.select(trip_record(df.columns).alias(name))


def build_documents(trips: DataFrame) -> DataFrame:
    """Trip documents: each trip row packed whole into one JSON object."""
    return trips.select("trip_id", "trip_start_timestamp",
                        trip_record(trips.columns).alias("trip_record"))


# The dimensions in SQL, for DuckDB over the landing table by name.
_AREA_TEXT = ("CASE WHEN a = floor(a) THEN CAST(CAST(a AS BIGINT) AS VARCHAR) "
              "ELSE CAST(a AS VARCHAR) END")
DIM_TAXI_SQL = """
SELECT md5(taxi_id) AS taxi_sk, taxi_id, 'dummy_taxi_name' AS taxi_name,
       'dummy_driver_name' AS driver_name, max(trip_start_timestamp) AS last_trip_ts
FROM trips_landed GROUP BY taxi_id
"""
DIM_COMPANY_SQL = """
SELECT md5(company) AS company_sk, company, 'dummy description' AS description,
       max(trip_start_timestamp) AS last_trip_ts
FROM trips_landed GROUP BY company
"""
DIM_PAYMENT_TYPES_SQL = """
SELECT md5(payment_type) AS payment_type_sk, payment_type, 'dummy description' AS description,
       max(trip_start_timestamp) AS last_trip_ts
FROM trips_landed GROUP BY payment_type
"""
DIM_CENSUS_TRACTS_SQL = """
SELECT md5(t) AS census_tract_sk, t AS census_tract_id, 'dummy tract name' AS tract_name,
       'dummy county' AS county, 'dummy state' AS state, max(ts) AS last_trip_ts
FROM (SELECT pickup_census_tract AS t, trip_start_timestamp AS ts FROM trips_landed
      UNION ALL SELECT dropoff_census_tract, trip_start_timestamp FROM trips_landed)
GROUP BY t
"""
DIM_COMMUNITY_AREA_SQL = f"""
SELECT md5({_AREA_TEXT}) AS community_area_sk, a AS community_area_id,
       'dummy community name' AS community_name, max(ts) AS last_trip_ts
FROM (SELECT pickup_community_area AS a, trip_start_timestamp AS ts FROM trips_landed
      UNION ALL SELECT dropoff_community_area, trip_start_timestamp FROM trips_landed)
GROUP BY a
"""


def build_canonical_companies(trips: DataFrame) -> DataFrame:
    """Company dimension with one member per normalised name, whatever forms it was written in.

    Names are normalised once each, after the trips have been reduced to distinct ones."""
    names = (trips.groupBy("company").agg(F.max("trip_start_timestamp").alias("last_trip_ts"))
             .withColumn("canonical", canonical_name(F.col("company"))))
    members = names.groupBy("canonical").agg(F.sort_array(F.collect_list("company")).alias("written_forms"),
                                             F.max("last_trip_ts").alias("last_trip_ts"))
    return members.select(surrogate_key(F.col("canonical")).alias("company_sk"), "canonical", "written_forms",
                          F.lit(DESCRIPTION).alias("description"), "last_trip_ts")


CANONICAL_COMPANIES_SQL = f"""
SELECT md5(canonical) AS company_sk, canonical, list(company ORDER BY company) AS written_forms,
       '{DESCRIPTION}' AS description, max(last_trip_ts) AS last_trip_ts
FROM (SELECT company, lower(trim(nfc_normalize(company), ' ')) AS canonical, max(trip_start_timestamp) AS last_trip_ts
      FROM trips_landed GROUP BY company)
GROUP BY canonical
"""
