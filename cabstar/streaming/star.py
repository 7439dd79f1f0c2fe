"""Keeping the star schema current straight from the record stream.

Each micro-batch grows the dimensions first and then writes its fact rows to a folder of its own,
so the fact's keys always have their members.  A replayed micro-batch overwrites its folder, and
growing a dimension by known members changes nothing, so a restart adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.contract import Contract
from cabstar.operators.partitioning import spread
from cabstar.plans import warehouse
from cabstar.plans.ingest import judged_records, load_stamp, reject_rows, valid_rows
from cabstar.plans.models import FACT_COLUMNS, build_fact
from cabstar.streaming.flows import MESSAGE_KEEP, batch_folder, read_batches
from cabstar.streaming.runner import run_available


def refresh_batch(batch: DataFrame, batch_id: int, contract: Contract, root: str) -> None:
    """Add one micro-batch of raw messages to the star under ``root``; rejects go to ``quarantine``."""
    judged = judged_records(spread(batch.where(F.col("value").isNotNull())), "value", contract, MESSAGE_KEEP).persist()
    try:
        (reject_rows(judged, MESSAGE_KEEP).write.mode("overwrite")
         .parquet(batch_folder(warehouse.table(root, "quarantine"), batch_id)))
        trips = valid_rows(judged, contract, load_stamp())
        warehouse.grow_dimensions(trips, root)
        spark = batch.sparkSession
        fact = build_fact(trips, warehouse.read_dimensions(spark, root), broadcast=warehouse.dimension_fits(spark, root))
        fact.write.mode("overwrite").parquet(batch_folder(warehouse.table(root, warehouse.FACT), batch_id))
    finally:
        judged.unpersist()


def refresh_star(messages: DataFrame, contract: Contract, root: str, checkpoint: str):
    """Add all messages that have arrived since the last call to the star."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, batch_id, contract, root)

    return run_available(messages, checkpoint, foreach_batch=sink)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of all micro-batches."""
    return read_batches(spark, warehouse.table(root, warehouse.FACT)).select(*FACT_COLUMNS)
