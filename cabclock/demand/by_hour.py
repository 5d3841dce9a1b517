"""Trip metrics by hour of day: count breakdowns, revenue, duration and speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.functions.clock import (
    SECONDS_PER_HOUR,
    is_duration_within,
    seconds_between,
)
from cabclock.functions.geo import DROPOFF, PICKUP, has_plausible_distance
from cabclock.functions.numbers import finite_or_null, is_finite, sum_or_zero
from cabclock.operators.hourly import with_pickup_hour
from cabclock.operators.percentiles import percentile, rank_distinct_values

# The payment_type code for card payments. Tips are only recorded for these.
_CARD_PAYMENT_TYPE = 1


def build_counts_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trip counts over pickup hour, vendor and payment type.

    ``rolled_up`` is the grouping ID, which distinguishes subtotal nulls from null values. Its bits
    mark the rolled-up dimensions: 4 for hour, 2 for vendor and 1 for payment type. Counts are
    pre-aggregated so that the cube does not expand every trip into eight rows.
    """
    dimensions = ["pickup_hour", "vendorid", "payment_type"]
    base_counts = with_pickup_hour(trips).groupBy(dimensions).count()
    cube = base_counts.cube(dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("trip_count"),
    )
    return cube.select("rolled_up", *dimensions, "trip_count")


def compute_hourly_revenue(trips: DataFrame) -> DataFrame:
    """Sum passengers, fares, tips and totals per pickup hour, with the tip rate on card fares."""
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    is_valid_card_payment = (
        (F.col("payment_type") == _CARD_PAYMENT_TYPE)
        & (finite_or_null(fare) > 0)
        & is_finite(tip)
    )
    by_hour = with_pickup_hour(trips).groupBy("pickup_hour")
    return by_hour.agg(
        F.count("*").alias("trip_count"),
        sum_or_zero(F.col("passenger_count")).alias("passengers"),
        sum_or_zero(finite_or_null(fare)).alias("fare_sum"),
        sum_or_zero(finite_or_null(tip)).alias("tip_sum"),
        sum_or_zero(finite_or_null(F.col("total_amount"))).alias("total_sum"),
        (
            F.sum(F.when(is_valid_card_payment, tip))
            / F.sum(F.when(is_valid_card_payment, fare))
        ).alias("card_tip_rate"),
    )


def compute_duration_and_speed(trips: DataFrame) -> DataFrame:
    """Compute exact duration percentiles and overall speed per pickup hour (trips <= 3 hours)."""
    is_plausible = (
        is_duration_within(PICKUP.time, DROPOFF.time, hours=3)
        & has_plausible_distance()
    )
    durations = with_pickup_hour(trips.where(is_plausible)).withColumn(
        "seconds", seconds_between(PICKUP.time, DROPOFF.time)
    )
    miles = F.sum("trip_distance").alias("miles")
    by_hour = rank_distinct_values(
        durations, ["pickup_hour"], "seconds", miles
    ).groupBy("pickup_hour")
    hours_driven = F.sum(F.col("seconds") * F.col("copies")) / SECONDS_PER_HOUR
    return by_hour.agg(
        F.sum("copies").alias("trip_count"),
        percentile("seconds", 0.5).alias("median_seconds"),
        percentile("seconds", 0.9).alias("p90_seconds"),
        (F.sum("miles") / hours_driven).alias("miles_per_hour"),
    )
