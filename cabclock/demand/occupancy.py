"""Cab occupancy and peak trip concurrency per clock hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabclock.functions.clock import (
    is_duration_within,
    seconds_between,
    interval_literal,
)
from cabclock.functions.geo import DROPOFF, PICKUP


def count_trips_in_progress(
    trips: DataFrame, max_duration_hours: int = 24
) -> DataFrame:
    """Compute active trips, occupied seconds and peak concurrency per clock hour.

    A trip covers the half-open interval [pickup, dropoff). Concurrency is a running sum of start
    and end events, computed first within each minute and then across the minutes of each hour, so
    no task has to sort all the events of a busy hour.
    """
    valid_trips = trips.where(
        is_duration_within(PICKUP.time, DROPOFF.time, hours=max_duration_hours)
    )
    minute_stats = _aggregate_by_minute(_build_occupancy_events(valid_trips))

    running_window = Window.partitionBy("hour_start").orderBy("minute")
    active_at_minute_start = F.sum("change").over(running_window) - F.col("change")
    by_hour = minute_stats.withColumn(
        "peak", active_at_minute_start + F.col("rise")
    ).groupBy("hour_start")
    return by_hour.agg(
        F.sum("starts").alias("active_trips"),
        F.sum("seconds").alias("busy_seconds"),
        F.max("peak").alias("peak_trips"),
    )


def _build_occupancy_events(trips: DataFrame) -> DataFrame:
    """Return the number of ``starts`` and the net concurrency ``change`` at each ``time``.

    Trips are split at hour boundaries, so each hour's running sum can start from zero.
    """
    first_hour = F.window(PICKUP.time, "1 hour").start
    hours = F.sequence(
        F.col("first_hour"),
        DROPOFF.time - interval_literal(microseconds=1),
        interval_literal(hours=1),
    )
    segments = trips.withColumn("first_hour", first_hour).withColumn(
        "hour_start", F.explode(hours)
    )

    def make_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("time"), F.lit(delta).alias("change"))

    events = segments.select(
        "hour_start",
        F.inline(
            F.array(
                make_event(F.greatest(PICKUP.time, "hour_start"), 1),
                make_event(DROPOFF.time, -1),
            )
        ),
    )
    events_in_hour = events.where(
        F.col("time") < F.col("hour_start") + interval_literal(hours=1)
    )
    return events_in_hour.groupBy("hour_start", "time").agg(
        F.count_if(F.col("change") > 0).alias("starts"), F.sum("change").alias("change")
    )


def _aggregate_by_minute(events: DataFrame) -> DataFrame:
    """Aggregate events into per-minute ``starts``, net ``change``, ``rise`` and ``seconds``.

    ``rise`` is the maximum running sum within the minute. For ``seconds``, a start event adds the
    time remaining in its hour and an end event subtracts it.
    """
    with_minute = events.withColumn("minute", F.minute("time"))
    running_window = Window.partitionBy("hour_start", "minute").orderBy("time")
    seconds_left = seconds_between(
        F.col("time"), F.col("hour_start") + interval_literal(hours=1)
    )
    return (
        with_minute.withColumn("rise", F.sum("change").over(running_window))
        .groupBy("hour_start", "minute")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.sum(F.col("change") * seconds_left).alias("seconds"),
        )
    )
