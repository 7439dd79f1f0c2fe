"""Input tables stored as one Parquet dataset per table inside a folder.

A data folder holds ``<name>.parquet`` for each table (a file or a folder of
part files).  Readers are lazy; Catalyst pushes filters and column pruning
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS_LANDED = "trips_landed"
TRIP_MESSAGES = "trip_messages"
API_PAGES = "api_pages"
TRIP_ATTACHMENTS = "trip_attachments"
COMMUNITY_AREAS = "community_areas"
CONTRACT_FIELDS = "contract_fields"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files, in any file system Spark can read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(place).isDirectory()


def input_schema(spark: SparkSession, data_dir: str, name: str):
    return read_input(spark, data_dir, name).schema
