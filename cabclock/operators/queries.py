"""Run the hourly count and its intermediate steps on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabclock.functions import clock
from cabclock.operators import hourly
from cabclock.schema import PICKUP_TIME
from cabclock.sources.dataset import read_table, read_trips


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup hour of day."""
    return hourly.hourly_counts(read_trips(spark, data_dir))


def hourly_counts_in_zone(
    spark: SparkSession, data_dir: str, zone: str = "America/St_Johns"
) -> DataFrame:
    """Count trips by local hour of day in a time zone, accounting for daylight saving time."""
    return hourly.hourly_counts(read_trips(spark, data_dir), zone=zone)


def event_hourly_counts(
    spark: SparkSession, data_dir: str, table: str = "events", time_column: str = "ts"
) -> DataFrame:
    """Count rows by hour of day in any table with a timestamp column."""
    return hourly.hourly_counts(read_table(spark, data_dir, table), time_column)


def with_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with ``pickup_hour`` added."""
    return hourly.with_pickup_hour(read_trips(spark, data_dir))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup timestamp and its hour of day."""
    hour = clock.hour_of_day(F.col(PICKUP_TIME))
    return read_trips(spark, data_dir).select(PICKUP_TIME, hour.alias("pickup_hour"))
