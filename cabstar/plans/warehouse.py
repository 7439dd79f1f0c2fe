"""Building and refreshing the whole trip warehouse in a folder.

Layout: ``<root>/<table>`` for the five dimensions, ``fact_taxi_rides`` and
``trip_documents``, each a table of :mod:`cabstar.sources.tables`.

A run reads the landing table once (one file listing, so every model sees
the same rows), builds the dimensions before the fact, writes each table in
one job and records each table's high-water mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.operators import incremental
from cabstar.operators.partitioning import spread
from cabstar.operators.dimensional import (BROADCAST_BUDGET_BYTES, build_dimensions_from_members,
                                           coded_member_times, decode_member_times,
                                           lookup_keys, lookup_side_bytes, lookup_size,
                                           lookup_size_metric, odd_member_times)
from cabstar.operators.quality import (Check, check_accepted_values, check_not_null,
                                       check_relationships, check_unique, run_checks)
from cabstar.plans.adhoc import register_tables
from cabstar.plans.models import DIMENSION_BY_NAME, DIMENSIONS, build_documents, build_fact
from cabstar.plans.reports import ACCEPTED_PAYMENT_TYPES
from cabstar.session import run_concurrently
from cabstar.sources import tables

FACT = "fact_taxi_rides"
DOCUMENTS = "trip_documents"
TABLE_ORDER = [d.name for d in DIMENSIONS] + [FACT, DOCUMENTS]
TS = "trip_start_timestamp"

# The fact is stored partitioned by trip month ('yyyy-MM' of the start), so
# date-bounded reads prune partitions and appends touch recent months only.
# The column is layout, not part of the fact's published columns.
FACT_PARTITION = "trip_month"


def with_fact_partition(fact: DataFrame) -> DataFrame:
    return fact.withColumn(FACT_PARTITION, F.substring(F.col(TS), 1, 7))


def append_fact(fact: DataFrame, root: str) -> dict:
    """Append fact rows in one job, advancing the fact's mark."""
    return tables.append_table(with_fact_partition(fact), table(root, FACT), mark_col=TS,
                               partition_by=[FACT_PARTITION])


# Grading of the duplicate-trip check: a few re-landed trips only warn.
UNIQUE_TRIP_WARN_ABOVE = 10
UNIQUE_TRIP_ERROR_ABOVE = 60000


def table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _stage_members(trips: DataFrame, root: str, specs) -> DataFrame:
    """Aggregate all dimension members in one pass and write them once.

    The aggregation hashes (times are encoded as numbers); only when some
    time is not in the canonical text form does a second, sort-based pass over
    just those rows supply the exact text maximum.  The written table cuts
    the lineage: the dimensions, their size checks and the fact's lookups all
    read it instead of re-aggregating.
    """
    spark = trips.sparkSession
    path = table(root, "_staging/members")
    stats = tables.replace_table(coded_member_times(spread(trips), specs), path,
                                 observe_sum="odd")
    coded = tables.read_table(spark, path)
    odd = odd_member_times(trips, specs) if stats.get("sum_odd") else None
    return decode_member_times(coded, odd)


def write_dimensions(trips: DataFrame, root: str, specs=None) -> dict[str, int]:
    """Full build of the dimensions (all, or the chosen specs).

    The dimension tables are written by concurrent jobs from one staged
    member table.
    """
    specs = list(specs or DIMENSIONS)
    types = {f.name: f.dataType for f in trips.schema.fields}
    members = _stage_members(trips, root, specs)
    dims = build_dimensions_from_members(members, specs, types)
    by_name = {s.name: s for s in specs}
    stats = run_concurrently([
        (lambda n=name, d=dim: _write_dimension(d, root, by_name[n]))
        for name, dim in dims.items()])
    return {name: int(s["rows"]) for name, s in zip(dims, stats)}


def _write_dimension(dim: DataFrame, root: str, spec, upsert_key: str | None = None) -> dict:
    """Write (or upsert) one dimension, recording its lookup size as observed
    during the write, so loads decide on broadcasting without measuring."""
    path = table(root, spec.name)
    metrics = {"key_bytes": lookup_size_metric(spec.key)}
    if upsert_key:
        stats = incremental.incremental_upsert(dim, path, upsert_key, "last_trip_ts", metrics)
    else:
        stats = tables.replace_table(dim, path, mark_col="last_trip_ts", metrics=metrics)
    tables.record_stat(dim.sparkSession, path, "lookup_bytes",
                       lookup_size(stats["rows"], stats.get("key_bytes")))
    return stats


def grow_dimensions(trips: DataFrame, root: str) -> None:
    """Add the members of ``trips`` to the dimensions and move their latest trip forward.

    Rows may be of any age: a member's ``last_trip_ts`` never moves back."""
    types = {f.name: f.dataType for f in trips.schema.fields}
    members = _stage_members(trips, table(root, "_staging/new_members"), DIMENSIONS)
    new = build_dimensions_from_members(members, DIMENSIONS, types)

    def grow(spec) -> None:
        rows, path = new[spec.name], table(root, spec.name)
        if tables.table_exists(trips.sparkSession, path):
            rows = rows.unionByName(tables.read_table(trips.sparkSession, path))
        fixed = [c for c in rows.columns if c != "last_trip_ts"]
        _write_dimension(rows.groupBy(*fixed).agg(F.max("last_trip_ts").alias("last_trip_ts")), root, spec)

    run_concurrently([(lambda s=spec: grow(s)) for spec in DIMENSIONS])


def dimension_fits(spark: SparkSession, root: str) -> dict[str, bool]:
    """Which dimensions fit the broadcast budget, from the sizes recorded when
    they were written (measured only for a dimension without a record)."""
    fits = {}
    for spec in DIMENSIONS:
        path = table(root, spec.name)
        recorded = tables.read_stat(spark, path, "lookup_bytes")
        size = (int(recorded) if recorded is not None
                else lookup_side_bytes(tables.read_table(spark, path), spec.key))
        fits[spec.name] = size <= BROADCAST_BUDGET_BYTES
    return fits


def read_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {d.name: tables.read_table(spark, table(root, d.name)) for d in DIMENSIONS}


def write_fact(trips: DataFrame, root: str, inserted_at: dt.datetime | None = None,
               append: bool = False) -> int:
    dims = read_dimensions(trips.sparkSession, root)
    fact = build_fact(trips, dims, inserted_at, broadcast=dimension_fits(trips.sparkSession, root))
    if append:
        stats = append_fact(fact, root)
    else:
        # Gathered by month first, so that the number of files follows the data, not tasks times months.
        monthly = with_fact_partition(fact).hint("rebalance", F.col(FACT_PARTITION))
        stats = tables.replace_table(monthly, table(root, FACT), mark_col=TS,
                                     partition_by=[FACT_PARTITION])
    return int(stats["rows"])


def write_documents(trips: DataFrame, root: str) -> int:
    stats = tables.replace_table(build_documents(spread(trips)), table(root, DOCUMENTS),
                                 mark_col=TS)
    return int(stats["rows"])


def build_full(trips: DataFrame, root: str, inserted_at: dt.datetime | None = None) -> dict[str, int]:
    """Full build of every model; returns rows written per table.

    The documents do not depend on the dimensions, so they are written by a
    concurrent job while the dimensions and then the fact are built.
    """
    def star() -> dict[str, int]:
        counts = write_dimensions(trips, root)
        counts[FACT] = write_fact(trips, root, inserted_at)
        return counts

    counts, documents = run_concurrently([star, lambda: write_documents(trips, root)])
    counts[DOCUMENTS] = documents
    return counts


def refresh(trips: DataFrame, root: str, inserted_at: dt.datetime | None = None) -> dict:
    """Incremental refresh of every model from newly landed rows.

    The mark is read from the fact before loading.  Rows strictly after it form
    the delta: the dimensions upsert their members seen in the delta, the fact
    appends the delta, the documents upsert it by trip id.  Each table is
    written in one job; the dimension and document upserts run concurrently,
    and the fact follows the dimensions.  Returns the mark used and the delta
    size.
    """
    spark = trips.sparkSession
    mark = incremental.high_water_mark(spark, table(root, FACT), TS)
    delta_path = table(root, "_staging/delta")
    tables.replace_table(incremental.filter_new_rows(trips, TS, mark), delta_path)
    delta = tables.read_table(spark, delta_path)

    types = {f.name: f.dataType for f in trips.schema.fields}
    members = _stage_members(delta, table(root, "_staging/delta_members"), DIMENSIONS)
    dim_deltas = build_dimensions_from_members(members, DIMENSIONS, types)
    jobs = [(lambda s=spec: _write_dimension(dim_deltas[s.name], root, s, upsert_key=s.key))
            for spec in DIMENSIONS]
    jobs.append(lambda: incremental.incremental_upsert(
        build_documents(spread(delta)), table(root, DOCUMENTS), "trip_id", TS))
    run_concurrently(jobs)
    dims = read_dimensions(spark, root)
    appended = append_fact(
        build_fact(delta, dims, inserted_at, broadcast=dimension_fits(spark, root)), root)
    return {"mark": mark, "delta_rows": int(appended["rows"])}


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A model of the warehouse under ``root`` by name (current version)."""
    return tables.read_table(spark, table(root, name))


def register_warehouse(spark: SparkSession, root: str, landed: DataFrame | None = None) -> list[str]:
    """Make the landing table and every built model visible to SQL under its
    own name; returns the names registered."""
    views = {name: scan_table(spark, root, name) for name in TABLE_ORDER
             if tables.table_exists(spark, table(root, name))}
    if landed is not None:
        views["trips_landed"] = landed
    register_tables(spark, views)
    return sorted(views)


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every model table, one row per table."""
    parts = [tables.read_table(spark, table(root, name))
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_checks(trips: DataFrame, dims: dict[str, DataFrame], fact: DataFrame) -> list[Check]:
    """The warehouse's data tests.

    Trip ids must be present and should be unique (a few re-landed trips only
    warn); payment types must be accepted values; every surrogate key of the
    fact must exist in its dimension.
    """
    checks = [
        Check("not_null_trip_id", check_not_null(trips, "trip_id")),
        Check("unique_trip_id", check_unique(trips, "trip_id"),
              warn_above=UNIQUE_TRIP_WARN_ABOVE, error_above=UNIQUE_TRIP_ERROR_ABOVE),
        Check("accepted_payment_types",
              check_accepted_values(dims["dim_payment_types"], "payment_type",
                                    ACCEPTED_PAYMENT_TYPES)),
    ]
    for name, fk, dim, pk in RELATIONSHIPS:
        checks.append(Check(name, check_relationships(fact.select(fk), fk, dims[dim], pk),
                            weight="n_records"))
    return checks


# The fact's foreign keys: (check name, fact column, dimension, dimension key).
RELATIONSHIPS = [
    ("rel_taxi_sk", "taxi_sk", "dim_taxi", "taxi_sk"),
    ("rel_pickup_census_tract_sk", "pickup_census_tract_sk", "dim_census_tracts",
     "census_tract_sk"),
    ("rel_dropoff_census_tract_sk", "dropoff_census_tract_sk", "dim_census_tracts",
     "census_tract_sk"),
    ("rel_pickup_community_area_sk", "pickup_community_area_sk", "dim_community_area",
     "community_area_sk"),
    ("rel_dropoff_community_area_sk", "dropoff_community_area_sk", "dim_community_area",
     "community_area_sk"),
    ("rel_company_sk", "company_sk", "dim_company", "company_sk"),
    ("rel_payment_type_sk", "payment_type_sk", "dim_payment_types", "payment_type_sk"),
]
RELATIONSHIP_KEYS = {name: fk for name, fk, _, _ in RELATIONSHIPS}


def run_data_tests(trips: DataFrame, root: str) -> DataFrame:
    """Run the data tests against the built warehouse; failing rows are kept
    under ``<root>/_test_failures/<check>``.

    Relationship checks keep their failing keys with row counts, and the fact
    rows carrying those keys under ``<check>_rows``: a semi join on the
    failing keys, broadcast only when that key set fits the budget.
    """
    spark = trips.sparkSession
    dims = read_dimensions(spark, root)
    fact = tables.read_table(spark, table(root, FACT))
    folder = table(root, "_test_failures")
    results = run_checks(spark, warehouse_checks(trips, dims, fact), failures_folder=folder)
    failed = {r.check_name for r in results.collect() if r.failures > 0}
    for name, fk in RELATIONSHIP_KEYS.items():
        if name not in failed:
            continue
        keys = spark.read.parquet(f"{folder}/{name}").select(fk)
        if lookup_side_bytes(keys, fk) <= BROADCAST_BUDGET_BYTES:
            keys = F.broadcast(keys)
        (fact.drop(FACT_PARTITION).join(keys, fk, "left_semi")
         .write.mode("overwrite").parquet(f"{folder}/{name}_rows"))
    return results


def with_natural_keys(fact: DataFrame, root: str) -> DataFrame:
    """Fact rows with the natural key of each of their dimension members, named as in the landing table."""
    spark = fact.sparkSession
    dims, fits = read_dimensions(spark, root), dimension_fits(spark, root)
    for _, fk, dim, pk in RELATIONSHIPS:
        name = "taxi_id" if fk == "taxi_sk" else fk.removesuffix("_sk")
        fact = lookup_keys(fact, dims[dim], fk, pk, DIMENSION_BY_NAME[dim].key, alias=name, broadcast=fits[dim])
    return fact


# The data tests of a full build, for DuckDB over the landing table by name.
# On a full build every fact key has its dimension row, so the relationship
# checks count fact rows whose key text has no member among either role.
RUN_DATA_TESTS_SQL = """
WITH t AS (SELECT * FROM trips_landed),
counts AS (
  SELECT 'not_null_trip_id' AS check_name, count(*) FILTER (WHERE trip_id IS NULL) AS failures FROM t
  UNION ALL SELECT 'unique_trip_id', count(*) FROM
    (SELECT trip_id FROM t WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_payment_types', count(DISTINCT payment_type) FROM t
    WHERE payment_type NOT IN ('Unknown', 'Prcard', 'Mobile', 'Dispute', 'No Charge', 'Credit Card', 'Cash')
  UNION ALL SELECT 'rel_taxi_sk', count(*) FROM t WHERE taxi_id NOT IN (SELECT taxi_id FROM t)
  UNION ALL SELECT 'rel_pickup_census_tract_sk', count(*) FROM t WHERE pickup_census_tract NOT IN
    (SELECT pickup_census_tract FROM t UNION SELECT dropoff_census_tract FROM t)
  UNION ALL SELECT 'rel_dropoff_census_tract_sk', count(*) FROM t WHERE dropoff_census_tract NOT IN
    (SELECT pickup_census_tract FROM t UNION SELECT dropoff_census_tract FROM t)
  UNION ALL SELECT 'rel_pickup_community_area_sk', count(*) FROM t WHERE pickup_community_area NOT IN
    (SELECT pickup_community_area FROM t UNION SELECT dropoff_community_area FROM t)
  UNION ALL SELECT 'rel_dropoff_community_area_sk', count(*) FROM t WHERE dropoff_community_area NOT IN
    (SELECT pickup_community_area FROM t UNION SELECT dropoff_community_area FROM t)
  UNION ALL SELECT 'rel_company_sk', count(*) FROM t WHERE company NOT IN (SELECT company FROM t)
  UNION ALL SELECT 'rel_payment_type_sk', count(*) FROM t WHERE payment_type NOT IN (SELECT payment_type FROM t))
SELECT check_name, failures,
       CASE WHEN check_name = 'unique_trip_id' THEN
              CASE WHEN failures > 60000 THEN 'error' WHEN failures > 10 THEN 'warn' ELSE 'pass' END
            WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status
FROM counts
"""
