"""Approximate aggregations using bounded-size sketches built per partition."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cabclock.functions.geo import FINE_GRID, PICKUP, has_route, route_columns
from cabclock.functions.numbers import is_finite
from cabclock.operators.hourly import with_pickup_hour

# Sentinel pickup_hour for the total row across all hours.
ALL_HOURS = -1

_MEASURES = ("trip_distance", "total_amount")
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# KLL sketches of this size have a rank error below 0.04% at 99% confidence.
_RANK_SKETCH_SIZE = 8192
# Theta sketches are exact up to 2**14 hashes and have a standard error of 0.8% beyond that.
_SKETCH_BITS = 14
# Pre-merge partial sketches in this many salt buckets, so no task merges all of them for an hour.
_MERGE_BUCKETS = 512


def estimate_hourly_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate distance and total amount percentiles per pickup hour, within 0.1% rank error."""
    values = with_pickup_hour(trips).unpivot(
        "pickup_hour", _MEASURES, "measure", "value"
    )
    partial_sketches = _group_with_salt(
        values.where(is_finite(F.col("value"))), "pickup_hour", "measure"
    ).agg(
        F.count("*").alias("value_count"),
        F.kll_sketch_agg_double("value", _RANK_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("pickup_hour", "measure").agg(
        F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double("sketch", _RANK_SKETCH_SIZE).alias("sketch"),
    )
    percentile_columns = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(fraction))
        for name, fraction in _PERCENTILES.items()
    }
    return merged_sketches.withColumns(percentile_columns).drop("sketch")


def estimate_distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate the number of distinct fine-grid routes per pickup hour and across all hours.

    A theta sketch retains the smallest hashes, so the estimate depends only on the set of routes,
    not on duplicates or row order. The all-hours sketch is the union of the hourly sketches.
    """
    valid_trips = with_pickup_hour(trips.where(PICKUP.time.isNotNull() & has_route()))
    partial_sketches = _group_with_salt(valid_trips, "pickup_hour").agg(
        F.count("*").alias("trip_count"),
        F.theta_sketch_agg(F.xxhash64(*route_columns(FINE_GRID)), _SKETCH_BITS).alias(
            "routes"
        ),
    )
    with_all_hours = partial_sketches.withColumn(
        "pickup_hour", F.explode(F.array("pickup_hour", F.lit(ALL_HOURS)))
    )
    return with_all_hours.groupBy("pickup_hour").agg(
        F.sum("trip_count").alias("trip_count"),
        F.theta_sketch_estimate(F.theta_union_agg("routes", _SKETCH_BITS)).alias(
            "route_estimate"
        ),
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the coarse-grid routes that account for at least ``min_share`` of trips with a route.

    The grid already bounds route cardinality, so exact counts are used instead of a sketch. The
    total reuses the same shuffle.
    """
    route_counts = (
        trips.where(has_route())
        .groupBy(*route_columns())
        .agg(F.count("*").alias("estimated_count"))
    )
    total = route_counts.agg(F.sum("estimated_count")).scalar()
    return route_counts.where(F.col("estimated_count") / total >= min_share)


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("lot", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *keys, "lot"
    )
