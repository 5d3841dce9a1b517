"""Trip delivery quality checks: ingestion lag, duplicate deliveries and reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabclock.functions.clock import (
    SECONDS_PER_HOUR,
    hour_start,
    seconds_between,
    interval_literal,
)
from cabclock.functions.geo import PICKUP
from cabclock.functions.hashing import trip_digest
from cabclock.functions.numbers import sum_or_zero
from cabclock.operators.joins import join_lookup
from cabclock.operators.ordered import OrderedBlocks, running_sum
from cabclock.operators.percentiles import percentile, rank_distinct_values
from cabclock.sources.scratch import materialize


def compute_delivery_lag(trips: DataFrame, late_hours: float = 24) -> DataFrame:
    """Compute each vendor's exact median and p95 lag from pickup to ingestion, in seconds."""
    lags = trips.where(PICKUP.time.isNotNull()).select(
        "vendorid", seconds_between(PICKUP.time, F.col("received_at")).alias("lag")
    )
    late_count = F.when(F.col("lag") > late_hours * SECONDS_PER_HOUR, F.col("copies"))
    by_vendor = rank_distinct_values(lags, ["vendorid"], "lag").groupBy("vendorid")
    return by_vendor.agg(
        F.sum("copies").alias("trip_count"),
        sum_or_zero(late_count).alias("late_count"),
        percentile("lag", 0.5).alias("median_lag"),
        percentile("lag", 0.95).alias("p95_lag"),
    )


def audit_batches(trips: DataFrame) -> DataFrame:
    """Count each batch's rows, null pickup times, redelivered rows and distinct hourly buckets."""
    hourly_counts = trips.groupBy(
        "batch_id", hour_start(PICKUP.time).alias("hour")
    ).count()
    batch_stats = hourly_counts.groupBy("batch_id").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(F.when(F.col("hour").isNull(), F.col("count"))).alias(
            "no_pickup_count"
        ),
        F.count("hour").alias("hours_touched"),
    )
    first_arrivals = (
        _count_first_arrivals(trips)
        .groupBy("batch_id")
        .agg(F.sum("count").alias("originals"))
    )
    return batch_stats.join(first_arrivals, "batch_id", "left").select(
        "batch_id",
        "row_count",
        "no_pickup_count",
        (F.col("row_count") - F.zeroifnull(F.col("originals"))).alias("resent_count"),
        "hours_touched",
    )


def vendor_silences(trips: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find gaps longer than ``min_hours`` in a vendor's pickups while other vendors had pickups.

    A vendor has no pickups inside its own gap, so ``other_trips`` is the difference between the
    cumulative counts of all pickups at the two boundaries. This avoids a range join to the trips.
    """
    if min_hours < 1:
        raise ValueError("Only pauses of more than an hour can be found")
    pickups = trips.where(F.col("vendorid").isNotNull()).select(
        "vendorid",
        PICKUP.time.alias("time"),
        F.window(PICKUP.time, "1 hour").start.alias("hour"),
    )
    gaps = materialize(_find_pickup_gaps(pickups, min_hours))
    boundaries = gaps.select(
        "*", F.explode(F.array("silent_from", "silent_until")).alias("time")
    )

    is_start = F.col("time") == F.col("silent_from")
    signed_count = F.when(is_start, -F.col("up_to")).otherwise(
        F.col("up_to") - F.col("count")
    )
    return (
        boundaries.join(
            _compute_cumulative_counts(pickups, exact_at=boundaries), "time"
        )
        .groupBy("vendorid", "silent_from", "silent_until")
        .agg(F.sum(signed_count).alias("other_trips"))
        .where(F.col("other_trips") > 0)
    )


def _count_first_arrivals(trips: DataFrame) -> DataFrame:
    """Return the ``batch_id`` and row ``count`` of each trip's earliest delivery.

    Spark applies the rank limit in each task before the shuffle, so only a task's earliest delivery
    of a repeated trip is shuffled. Trips are keyed by hash to avoid shuffling full records.
    """
    deliveries = trips.groupBy(
        trip_digest().alias("trip"), "received_at", "batch_id"
    ).count()
    arrival_window = Window.partitionBy("trip").orderBy("received_at")
    first_arrivals = deliveries.withColumn(
        "place", F.rank().over(arrival_window)
    ).where(F.col("place") == 1)
    return first_arrivals.select("batch_id", "count")


def _find_pickup_gaps(pickups: DataFrame, min_hours: int) -> DataFrame:
    """Find gaps longer than ``min_hours`` between a vendor's consecutive pickups.

    Such a gap runs from the last pickup of one hourly bucket to the first of another, so the
    window only needs one row per vendor and bucket, regardless of trip volume.
    """
    hourly_bounds = pickups.groupBy("vendorid", "hour").agg(
        F.min("time").alias("silent_until"), F.max("time").alias("last")
    )
    previous_pickup = F.lag("last").over(Window.partitionBy("vendorid").orderBy("hour"))
    gaps = hourly_bounds.select(
        "vendorid", previous_pickup.alias("silent_from"), "silent_until"
    )
    return gaps.where(
        F.col("silent_until") > F.col("silent_from") + interval_literal(hours=min_hours)
    )


def _compute_cumulative_counts(pickups: DataFrame, exact_at: DataFrame) -> DataFrame:
    """Compute the pickup ``count`` and inclusive running total (``up_to``) at each ``time``.

    Exact timestamps are kept only in the hourly buckets that occur in ``exact_at``. Every other
    bucket is aggregated to a single row.
    """
    exact_hours = exact_at.select(
        hour_start(F.col("time")).alias("hour"), F.lit(1).alias("exact")
    )
    flagged_pickups = join_lookup(pickups, exact_hours.distinct(), ["hour"], "left")
    time_key = F.when(F.col("exact").isNotNull(), F.col("time")).otherwise(
        F.col("hour")
    )
    ordered_counts = OrderedBlocks.of(
        flagged_pickups.groupBy(time_key.alias("time")).count(), [], ["time"]
    )
    return ordered_counts.with_columns(up_to=running_sum(F.col("count"))).rows()
