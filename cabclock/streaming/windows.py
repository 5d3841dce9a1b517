"""Event-time window aggregations over a trip stream.

State and output size grow with the time range (8,760 hours a year) rather than with trip volume,
so each micro-batch overwrites the whole table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabclock.functions.clock import (
    iso_weekday,
    timestamp_ntz_literal,
    interval_literal,
)
from cabclock.functions.geo import PICKUP
from cabclock.functions.numbers import sum_or_zero
from cabclock.sources.scratch import materialize
from cabclock.sources.versioned import VersionedTable
from cabclock.streaming.runtime import (
    StreamSettings,
    append_to_table,
    start_foreach_batch,
)


def count_clock_hours(
    trips: DataFrame,
    table: VersionedTable,
    late_path: str,
    settings: StreamSettings,
    allowed_lateness_hours: int = 24,
) -> list[StreamingQuery]:
    """Maintain on-time and late counts per hourly window, and append late trips to a side table.

    A trip is late if it was received more than ``allowed_lateness_hours`` after its pickup hour
    ended. This depends only on the trip's own timestamps, so arrival order has no effect.
    """
    windowed = _with_window_start(trips, "1 hour")
    is_late = F.col("received_at") > F.col("window_start") + interval_literal(
        hours=1 + allowed_lateness_hours
    )
    counts = windowed.groupBy(F.col("window_start").alias("hour_start")).agg(
        F.count_if(~is_late).alias("on_time_count"),
        F.count_if(is_late).alias("late_count"),
    )
    return [
        start_foreach_batch(
            counts, lambda batch_df, _: table.replace(batch_df), settings, "hours"
        ),
        append_to_table(
            windowed.where(is_late).select(trips.columns), late_path, settings, "late"
        ),
    ]


def track_sliding_demand(
    trips: DataFrame,
    table: VersionedTable,
    settings: StreamSettings,
    window_minutes: int = 60,
    step_minutes: int = 15,
) -> list[StreamingQuery]:
    """Maintain pickup and passenger counts per vendor over sliding windows.

    Trips are pre-aggregated into one tumbling window per step, then rolled up into sliding windows.
    """
    if window_minutes % step_minutes:
        raise ValueError("A window must be a whole number of steps")
    step_totals = (
        _with_window_start(trips, f"{step_minutes} minutes")
        .groupBy(F.col("window_start").alias("step_start"), "vendorid")
        .agg(
            F.count("*").alias("trips"),
            sum_or_zero(F.col("passenger_count")).alias("riders"),
        )
    )
    offsets = range(0, window_minutes, step_minutes)
    window_starts = F.array(
        *[F.col("step_start") - interval_literal(minutes=offset) for offset in offsets]
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        windows = batch_df.withColumn("window_start", F.explode(window_starts))
        table.replace(
            windows.groupBy("window_start", "vendorid").agg(
                F.sum("trips").alias("trip_count"), F.sum("riders").alias("passengers")
            )
        )

    return [start_foreach_batch(step_totals, write_batch, settings, "sliding")]


def compute_weekly_baseline(history: DataFrame, until: date, weeks: int) -> DataFrame:
    """Compute ``expected_count``: mean pickups per weekday and hour in the weeks before a date."""
    in_lookback = (
        PICKUP.time >= timestamp_ntz_literal(until) - interval_literal(weeks=weeks)
    ) & (PICKUP.time < timestamp_ntz_literal(until))
    by_weekday_hour = history.where(in_lookback).groupBy(
        *_weekday_and_hour(PICKUP.time)
    )
    return by_weekday_hour.agg((F.count("*") / weeks).alias("expected_count"))


def track_surge_alerts(
    trips: DataFrame,
    baseline: DataFrame,
    since: date,
    table: VersionedTable,
    settings: StreamSettings,
    factor: float = 2.0,
    min_trips: int = 5,
) -> list[StreamingQuery]:
    """Maintain one alert per hourly window with at least ``factor`` times its baseline pickups.

    ``baseline`` is the output of ``compute_weekly_baseline``. Hours before ``since``, or with
    fewer than ``min_trips`` pickups, raise no alert.
    """
    # At most one row per hour of the week. Materialize it to avoid recomputing it on every batch.
    broadcast_baseline = F.broadcast(materialize(baseline))
    counts = (
        _with_window_start(
            trips.where(PICKUP.time >= timestamp_ntz_literal(since)), "1 hour"
        )
        .groupBy(F.col("window_start").alias("hour_start"))
        .agg(F.count("*").alias("trip_count"))
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        keyed_counts = batch_df.select("*", *_weekday_and_hour(F.col("hour_start")))
        joined = keyed_counts.join(
            broadcast_baseline, ["weekday", "hour"], "left"
        ).fillna({"expected_count": 0.0})
        threshold = F.greatest(factor * F.col("expected_count"), F.lit(min_trips))
        alerts = joined.where(F.col("trip_count") >= threshold)
        table.replace(alerts.select("hour_start", "trip_count", "expected_count"))

    return [start_foreach_batch(counts, write_batch, settings, "surges")]


def _with_window_start(trips: DataFrame, duration: str) -> DataFrame:
    """Add the start of each pickup's tumbling window, dropping trips with a null pickup time."""
    return trips.withColumn("window_start", F.window(PICKUP.time, duration).start)


def _weekday_and_hour(timestamp: Column) -> list[Column]:
    return [iso_weekday(timestamp).alias("weekday"), F.hour(timestamp).alias("hour")]
