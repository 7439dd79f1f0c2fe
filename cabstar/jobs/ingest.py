"""Ingest jobs over fetched API pages and the raw record stream (batch reads).

Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstar.functions.contract import load_contract
from cabstar.plans import messages as M
from cabstar.plans import pages as P
from cabstar.plans.pulls import land_pages, land_pulls
from cabstar.plans.unify import unify_sources
from cabstar.session import new_run_folder
from cabstar.sources import tables
from cabstar.sources.files import (API_PAGES, CONTRACT_FIELDS, TRIP_MESSAGES, TRIPS_LANDED,
                                   read_input)


def _contract(spark: SparkSession, data_dir: str, version: int = 1):
    return load_contract(read_input(spark, data_dir, CONTRACT_FIELDS), version)


def read_paged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw record of every usable fetched page."""
    return P.page_records(read_input(spark, data_dir, API_PAGES))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, valid and rejected per successful fetch."""
    return P.ingest_counts(read_input(spark, data_dir, API_PAGES), _contract(spark, data_dir))


def cap_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's records in page order, up to the first unusable page or the cap."""
    return P.cap_extract(read_input(spark, data_dir, API_PAGES))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose last fetch failed or was unreadable."""
    return P.pages_to_refetch(read_input(spark, data_dir, API_PAGES))


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every fetched page, validate its records, stamp the load time,
    append valid rows to a landing table and quarantine rejects.

    Per-fetch counts come from the same staged judgement.  Returns the rows this load appended.
    """
    root = new_run_folder(spark, "ingest_api_pages")
    contract, pages = _contract(spark, data_dir), read_input(spark, data_dir, API_PAGES)
    judged, totals = land_pages(pages, contract, root)
    landing = f"{root}/trips_landed"
    # Load totals, observed while staging (no second pass over the records).
    tables.record_stat(spark, landing, "last_load_records", int(totals["rows"]))
    tables.record_stat(spark, landing, "last_load_valid", int(totals["valid"]))
    tables.replace_table(P.counts_from_judged(P.fetch_summary(pages), judged),
                         f"{root}/ingest_counts")
    return tables.read_table(spark, landing).select(*contract.names)


def pull_api_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every pull of the paged API, each to its own end; one row per pull with its counts."""
    root = new_run_folder(spark, "pull_api_to_end")
    return land_pulls(read_input(spark, data_dir, API_PAGES), _contract(spark, data_dir), root)


def unify_trip_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per trip from the landing table, the stream and the API pages."""
    root = new_run_folder(spark, "unify_trip_sources")
    return unify_sources(read_input(spark, data_dir, TRIPS_LANDED), read_input(spark, data_dir, TRIP_MESSAGES),
                         read_input(spark, data_dir, API_PAGES), _contract(spark, data_dir, 2), root)


def contract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stream message failing the contract, with its reason."""
    return M.contract_rejects(read_input(spark, data_dir, TRIP_MESSAGES),
                              _contract(spark, data_dir))


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract rejects of the stream per publish day and reason."""
    return M.reject_reasons_daily(read_input(spark, data_dir, TRIP_MESSAGES),
                                  _contract(spark, data_dir))


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets seen, redelivered and missing per stream partition."""
    return M.partition_offset_gaps(read_input(spark, data_dir, TRIP_MESSAGES))


def stream_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip in the stream: messages carrying it and whether it landed."""
    return M.stream_landing_reconciliation(read_input(spark, data_dir, TRIP_MESSAGES),
                                           read_input(spark, data_dir, TRIPS_LANDED))


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields carried by stream records beyond the contract."""
    return M.unknown_field_report(read_input(spark, data_dir, TRIP_MESSAGES),
                                  _contract(spark, data_dir))
