"""Count rows by the hour of day of their start time. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from cabclock.functions.clock import hour_of_day, parse_timestamp, to_utc_ntz
from cabclock.schema import PICKUP_TIME


def with_pickup_hour(
    df: DataFrame, time_column: str = PICKUP_TIME, zone: str | None = None
) -> DataFrame:
    """Add ``pickup_hour`` (0 to 23), which is null if the timestamp is missing or unparseable.

    The time column may be TIMESTAMP_NTZ, TIMESTAMP (read in UTC) or a string formatted as
    ``yyyy-MM-dd HH:mm:ss``. If ``zone`` is set, timestamps are converted from UTC to that zone.
    """
    return df.withColumn(
        "pickup_hour", hour_of_day(_to_timestamp_ntz(df, time_column), zone)
    )


def hourly_counts(
    df: DataFrame, time_column: str = PICKUP_TIME, zone: str | None = None
) -> DataFrame:
    """Return ``trip_count`` for each ``pickup_hour`` present, aggregated across all dates.

    Rows without a timestamp count under the null hour, so the counts sum to the input row count.
    Partial aggregation limits each task's shuffle output to 25 rows, regardless of skew.
    """
    by_hour = with_pickup_hour(df, time_column, zone).groupBy("pickup_hour")
    return by_hour.agg(F.count("*").alias("trip_count"))


def _to_timestamp_ntz(df: DataFrame, time_column: str) -> Column:
    time = F.col(time_column)
    match df.select(time).schema[0].dataType:
        case TimestampNTZType():
            return time
        case TimestampType():
            return to_utc_ntz(time)
        case StringType():
            return parse_timestamp(time)
        case other:
            raise TypeError(f"{time_column} holds {other.simpleString()}, not times")
