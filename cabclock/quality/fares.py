"""Fare quality checks: voided trips and reconciliation of totals against charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.functions.geo import PICKUP
from cabclock.functions.numbers import sum_or_zero, total_discrepancy
from cabclock.operators.hourly import with_pickup_hour
from cabclock.schema import DROPOFF_TIME, PICKUP_TIME


def count_net_of_voids(trips: DataFrame) -> DataFrame:
    """Count trips per hour net of voids, which are rows with a negative total.

    A void cancels one trip with the same vendor and timestamps and the opposite total. Matching
    rows are interchangeable, so the number of pairs is the smaller count and no join is needed.
    """
    total = F.col("total_amount")
    by_match_key = trips.where(PICKUP.time.isNotNull()).groupBy(
        "vendorid", PICKUP_TIME, DROPOFF_TIME, F.abs(total).alias("amount")
    )
    void_count = F.count_if(total < 0)
    group_counts = by_match_key.agg(
        (F.count("*") - void_count).alias("trips"), void_count.alias("voids")
    )
    cancelled_count = F.sum(F.least("trips", "voids"))
    by_hour = with_pickup_hour(group_counts).groupBy("pickup_hour")
    return by_hour.agg(
        F.sum("trips").alias("trip_count"),
        cancelled_count.alias("cancelled_count"),
        (F.sum("voids") - cancelled_count).alias("unmatched_voids"),
        (F.sum("trips") - cancelled_count).alias("net_count"),
    )


def reconcile_totals(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Count and sum the discrepancies between trip totals and charges, per vendor and date."""
    discrepancies = trips.select(
        "vendorid",
        PICKUP.time.cast("date").alias("pickup_date"),
        total_discrepancy().alias("gap"),
    )
    discrepancy = F.col("gap")
    return discrepancies.groupBy("vendorid", "pickup_date").agg(
        F.count("*").alias("trip_count"),
        F.count_if(discrepancy.isNull()).alias("unchecked_count"),
        F.count_if(discrepancy > tolerance).alias("mismatch_count"),
        sum_or_zero(F.when(discrepancy > tolerance, discrepancy)).alias("gap_sum"),
    )
