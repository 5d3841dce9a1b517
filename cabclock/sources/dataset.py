"""Batch and streaming readers for typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.schema import RECEIVED_TRIP_SCHEMA
from cabclock.sources.filesystem import UNLIMITED_FILE_AGE_OPTIONS, to_stream_path


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in the data directory. It may be a single file or a folder of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested trips with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(RECEIVED_TRIP_SCHEMA).parquet(
        table_path(data_dir, "trips")
    )


def stream_trips(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream ingested trips from the Parquet files that arrive at ``path``.

    ``options`` are passed to Spark's file source. Use ``maxBytesPerTrigger`` to split a large
    backlog into micro-batches.
    """
    reader = spark.readStream.schema(RECEIVED_TRIP_SCHEMA).options(
        **(UNLIMITED_FILE_AGE_OPTIONS | options)
    )
    return reader.parquet(to_stream_path(spark, path))
