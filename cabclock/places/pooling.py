"""Find trips that could have been pooled with another trip with a similar route and pickup time.

Each trip is a seven-dimensional point: its pickup time and the Cartesian coordinates of both
endpoints, which avoids special cases at the poles and the date line. Trips in the same *fine*
bucket are guaranteed to match and are never compared. That leaves at most one *singleton* trip per
fine bucket. Only singletons probe the surrounding *coarse* buckets, so each trip is compared with
a bounded number of them regardless of density.

Point rows are wide and each probes several buckets, so they are never shuffled. Instead, the narrow
trip rows are partitioned into *tiles*, and each tile is joined locally against the trips inside it
or within the match thresholds of it. A tile is a time *period* or, for a skewed period, the subset
of its trips that start and end in the same coarse buckets.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.functions.clock import epoch_micros
from cabclock.functions.geo import DROPOFF, PICKUP, TripEndpoint, has_route
from cabclock.operators.joins import broadcast_if_small
from cabclock.sources.scratch import materialize_with_metrics

_EARTH_RADIUS_METRES = 6_371_000
# Fine bucket width as a multiple of the match threshold. The diagonal is just below the threshold.
_FINE_BUCKET_SIZE = 0.57
# Coarse bucket width in the same unit. Larger buckets mean fewer lookups and more comparisons.
_COARSE_BUCKET_SIZE = 6
# Period length as a multiple of the time threshold. One trip in six is in range of a second period.
_PERIOD_LENGTH = 12

# Target number of trips per task, small enough to sort their join rows in memory.
TRIPS_PER_TASK = 100_000
# A period with more trips than this is treated as skewed and split across tasks by location.
MAX_PERIOD_TRIPS = 500_000

_TRIP_ENDPOINTS = {"from": PICKUP, "to": DROPOFF}
_COORDINATE_COLUMNS = [
    name
    for end in _TRIP_ENDPOINTS.values()
    for name in (end.longitude_column, end.latitude_column)
]
_CARTESIAN_COLUMNS = [f"{end}_{axis}" for end in _TRIP_ENDPOINTS for axis in "xyz"]


def count_poolable_trips_by_hour(
    trips: DataFrame, max_seconds: int = 300, max_metres: float = 500
) -> DataFrame:
    """Count trips per pickup hour whose pickup time and endpoints match another's within the limits.

    Rows are deduplicated on pickup time and coordinates, so a trip never matches its duplicate.
    """
    chord = 2 * math.sin(max_metres / _EARTH_RADIUS_METRES / 2)
    thresholds = dict.fromkeys(_CARTESIAN_COLUMNS, chord) | {
        "time": max_seconds * 10**6
    }
    routed_trips = trips.where(PICKUP.time.isNotNull() & has_route()).select(
        F.hour(PICKUP.time).alias("pickup_hour"),
        epoch_micros(PICKUP.time).alias("time"),
        *_COORDINATE_COLUMNS,
    )
    points, candidates = (
        _with_cartesian_coordinates(df.distinct())
        for df in _partition_by_tile(routed_trips, thresholds)
    )

    fine_bucket_keys = [
        F.floor(
            F.col(axis) / threshold / (1 if axis == "time" else _FINE_BUCKET_SIZE)
        ).alias(f"box_{axis}")
        for axis, threshold in thresholds.items()
    ]
    buckets = points.groupBy("tile", "pickup_hour", *fine_bucket_keys).agg(
        F.count("*").alias("trips"),
        *[F.min(name).alias(name) for name in (*thresholds, *_COORDINATE_COLUMNS)],
    )
    singletons = buckets.where(F.col("trips") == 1).select(points.columns)

    def select_counts(
        df: DataFrame, trip_count: Column, poolable_count: Column
    ) -> DataFrame:
        return df.select(
            "pickup_hour", trip_count.alias("all"), poolable_count.alias("pool")
        )

    same_bucket_matches = F.when(F.col("trips") > 1, F.col("trips")).otherwise(0)
    counts = select_counts(buckets, F.col("trips"), same_bucket_matches)
    counts = counts.union(
        select_counts(
            _filter_matched_trips(singletons, candidates, thresholds),
            F.lit(0),
            F.lit(1),
        )
    )
    return counts.groupBy("pickup_hour").agg(
        F.sum("all").alias("trip_count"),
        F.sum("pool").alias("poolable_count"),
        (F.sum("pool") / F.sum("all")).alias("poolable_share"),
    )


def _partition_by_tile(
    trips: DataFrame, thresholds: dict[str, float]
) -> tuple[DataFrame, DataFrame]:
    """Return trips assigned to their own ``tile``, and trips replicated to every tile in range.

    Both are partitioned by id because Spark preserves that, unlike hash partitioning, for a join
    on the tile plus additional keys.
    """

    def assign_periods(margin: int) -> DataFrame:
        periods = _get_buckets_within_margin("time", thresholds, _PERIOD_LENGTH, margin)
        return trips.withColumn("period", F.explode(periods))

    is_skewed = F.col("count") > MAX_PERIOD_TRIPS
    period_counts, (trip_count, skewed_count) = materialize_with_metrics(
        assign_periods(margin=1).groupBy("period").count(),
        F.sum("count"),
        F.count_if(is_skewed),
    )
    skewed_periods = broadcast_if_small(
        period_counts.where(is_skewed).select("period"), skewed_count
    )
    shuffle_partitions = int(
        trips.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, math.ceil((trip_count or 0) / TRIPS_PER_TASK)
    )

    def assign_tiles(margin: int) -> DataFrame:
        unskewed = assign_periods(margin).join(skewed_periods, "period", "left_anti")
        unskewed = unskewed.select(F.hash("period").alias("tile"), *trips.columns)
        # Deduplicate first, because splitting by location cannot spread duplicates across tiles.
        skewed = _with_cartesian_coordinates(
            assign_periods(margin)
            .join(skewed_periods, "period", "left_semi")
            .distinct()
        )
        skewed = _explode_to_coarse_buckets(
            skewed, {axis: thresholds[axis] for axis in _CARTESIAN_COLUMNS}, margin
        )
        skewed = skewed.select(F.hash("period", "box").alias("tile"), *trips.columns)
        return (unskewed.union(skewed) if skewed_count else unskewed).repartitionById(
            num_partitions, "tile"
        )

    return assign_tiles(margin=0), assign_tiles(margin=1)


def _with_cartesian_coordinates(trips: DataFrame) -> DataFrame:
    def project_to_unit_sphere(prefix: str, endpoint: TripEndpoint) -> list[Column]:
        lon = F.radians(endpoint.longitude)
        lat = F.radians(endpoint.latitude)
        coordinates = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
        return [
            value.alias(f"{prefix}_{axis}") for axis, value in zip("xyz", coordinates)
        ]

    columns = [
        col
        for prefix, endpoint in _TRIP_ENDPOINTS.items()
        for col in project_to_unit_sphere(prefix, endpoint)
    ]
    return trips.select("*", *columns)


def _get_buckets_within_margin(
    axis: str, thresholds: dict[str, float], bucket_size: int, margin: int
) -> Column:
    """Return the bucket indices along an axis that lie within ``margin`` of a point.

    ``bucket_size`` and ``margin`` are multiples of the axis's match threshold.
    """

    def get_bucket_index(offset: int) -> Column:
        return F.floor(
            (F.col(axis) + offset * thresholds[axis]) / (bucket_size * thresholds[axis])
        )

    return F.sequence(get_bucket_index(-margin), get_bucket_index(margin))


def _explode_to_coarse_buckets(
    points: DataFrame, thresholds: dict[str, float], margin: int
) -> DataFrame:
    """Explode each point into one row per coarse bucket (``box``) within ``margin`` thresholds."""
    for axis in thresholds:
        buckets = _get_buckets_within_margin(
            axis, thresholds, _COARSE_BUCKET_SIZE, margin
        )
        points = points.withColumn(f"box_{axis}", F.explode(buckets))
    return points.withColumn("box", F.xxhash64(*[f"box_{axis}" for axis in thresholds]))


def _filter_matched_trips(
    probes: DataFrame, candidates: DataFrame, thresholds: dict[str, float]
) -> DataFrame:
    """Return the probe trips that match a candidate in their tile, without Cartesian columns."""

    def diff(axis: str) -> Column:
        return F.col(f"one.{axis}") - F.col(f"other.{axis}")

    def columns_equal(*names: str) -> Column:
        return reduce(
            and_, [F.col(f"one.{name}") == F.col(f"other.{name}") for name in names]
        )

    left = _explode_to_coarse_buckets(probes, thresholds, margin=1).alias("one")
    right = _explode_to_coarse_buckets(candidates, thresholds, margin=0).alias("other")

    is_match = F.abs(diff("time")) <= thresholds["time"]
    for prefix in _TRIP_ENDPOINTS:
        squared_diffs = [
            diff(f"{prefix}_{axis}") * diff(f"{prefix}_{axis}") for axis in "xyz"
        ]
        is_match &= sum(squared_diffs) <= thresholds[f"{prefix}_x"] ** 2
    is_match &= ~columns_equal("time", *_COORDINATE_COLUMNS)
    matched = left.join(
        right.hint("merge"), columns_equal("box", "tile") & is_match, "left_semi"
    )
    return matched.select(
        "tile", "pickup_hour", "time", *_COORDINATE_COLUMNS
    ).distinct()
