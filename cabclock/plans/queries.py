"""Dry runs of the batch jobs on a data directory, writing to scratch tables."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.plans import cleaning
from cabclock.results.serving import drop_storage_id
from cabclock.sources.dataset import read_trips
from cabclock.sources.result_store import FolderStore
from cabclock.sources.scratch import scratch_path, scratch_table


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and quarantined trips by pickup hour and validation status."""
    trips = read_trips(spark, data_dir)
    return cleaning.split_valid_trips(trips, scratch_table(spark), scratch_table(spark))


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct trip with its first arrival time and occurrence count."""
    return cleaning.write_distinct_trips(
        read_trips(spark, data_dir), scratch_table(spark)
    )
