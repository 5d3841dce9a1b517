"""Pickup counts by date, weekday and hour.

Every report first aggregates trips to one row per clock hour, so downstream window functions
process at most 24 rows per date, regardless of trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabclock.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    timestamp_at_hour,
    iso_weekday,
)
from cabclock.functions.geo import PICKUP

# Hours per window partition of the series. Each partition also gets a one-week lookback.
_WINDOW_PARTITION_HOURS = 8 * HOURS_PER_WEEK


def count_by_clock_hour(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` per ``pickup_date`` and ``pickup_hour``, with their ``hour_start``.

    Trips with a null pickup time are grouped into one row with null keys.
    """
    by_hour = trips.groupBy(
        PICKUP.time.cast("date").alias("pickup_date"),
        F.hour(PICKUP.time).alias("pickup_hour"),
    )
    return _with_hour_start(by_hour.agg(F.count("*").alias("trip_count")))


def build_weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Count trips by weekday and hour, with the mean per date and share of the weekday total."""
    weekday = iso_weekday(F.col("pickup_date")).alias("weekday")
    profile = (
        _zero_filled_hourly_counts(trips)
        .groupBy(weekday, "pickup_hour")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.avg("trip_count").alias("mean_per_day"),
        )
        .where(F.col("trip_count") > 0)
    )
    day_total = F.sum("trip_count").over(Window.partitionBy("weekday"))
    return profile.withColumn("day_share", F.col("trip_count") / day_total)


def build_hourly_series(trips: DataFrame) -> DataFrame:
    """Build a zero-filled hourly time series with a rolling 24-hour sum and a one-week lag.

    Only dates with at least one pickup are included.
    """
    hour_index = F.unix_date("pickup_date").cast("long") * HOURS_PER_DAY + F.col(
        "pickup_hour"
    )
    primary_partition = F.floor(F.col("hour_no") / _WINDOW_PARTITION_HOURS)
    last_partition = F.floor(
        (F.col("hour_no") + HOURS_PER_WEEK) / _WINDOW_PARTITION_HOURS
    )
    counts = _zero_filled_hourly_counts(trips).withColumn("hour_no", hour_index)
    partitioned = counts.withColumn(
        "section", F.explode(F.sequence(primary_partition, last_partition))
    )

    ordered_window = Window.partitionBy("section").orderBy("hour_no")
    rolling_window = ordered_window.rangeBetween(1 - HOURS_PER_DAY, Window.currentRow)
    lag_window = ordered_window.rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_WEEK)
    trip_sum = F.sum("trip_count")
    series = partitioned.withColumns(
        {
            "trailing_24h": trip_sum.over(rolling_window),
            "week_before": trip_sum.over(lag_window),
        }
    )
    return series.where(F.col("section") == primary_partition).select(
        "hour_start", "trip_count", "trailing_24h", "week_before"
    )


def find_daily_peak_hours(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` busiest hours per date, with their share of the daily total.

    Ties are broken by the earlier hour.
    """
    day_window = Window.partitionBy("pickup_date")
    rank = F.row_number().over(day_window.orderBy(F.desc("trip_count"), "pickup_hour"))
    ranked = _count_by_non_null_hour(trips).select(
        "pickup_date",
        rank.alias("place"),
        "pickup_hour",
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(day_window)).alias("day_share"),
    )
    return ranked.where(F.col("place") <= top_n)


def find_anomalous_hours(trips: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return clock hours more than ``threshold`` MADs from the median for their weekday and hour.

    ``spread`` is the median absolute deviation (MAD), which is robust to outliers. It is floored
    at 1 for scoring, so that a single trip in a normally idle hour is not flagged.
    """
    weekday_hour_window = Window.partitionBy("weekday", "pickup_hour")
    deviation = F.col("trip_count") - F.col("usual_count")
    scored = (
        _zero_filled_hourly_counts(trips)
        .withColumn("weekday", iso_weekday(F.col("pickup_date")))
        .withColumn("usual_count", F.median("trip_count").over(weekday_hour_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_hour_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
    )
    return scored.where(F.abs("score") > threshold).select(
        "hour_start", "trip_count", "usual_count", "spread", "score"
    )


def _count_by_non_null_hour(trips: DataFrame) -> DataFrame:
    return count_by_clock_hour(trips.where(PICKUP.time.isNotNull()))


def _zero_filled_hourly_counts(trips: DataFrame) -> DataFrame:
    """Return ``count_by_clock_hour`` zero-filled to all 24 hours of each date with a pickup."""
    hour_map = F.map_from_entries(F.collect_list(F.struct("pickup_hour", "trip_count")))
    daily = (
        _count_by_non_null_hour(trips)
        .groupBy("pickup_date")
        .agg(hour_map.alias("by_hour"))
    )
    hourly = daily.withColumn(
        "pickup_hour", F.explode(F.lit(list(range(HOURS_PER_DAY))))
    )
    trip_count = F.zeroifnull(F.try_element_at("by_hour", F.col("pickup_hour")))
    return _with_hour_start(hourly.withColumn("trip_count", trip_count).drop("by_hour"))


def _with_hour_start(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "hour_start", timestamp_at_hour(F.col("pickup_date"), F.col("pickup_hour"))
    )
