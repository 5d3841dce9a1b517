"""Random and stratified sampling of trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabclock.functions.clock import HOURS_PER_DAY, null_safe_hour_key
from cabclock.functions.geo import PICKUP
from cabclock.functions.hashing import row_hash, hash_to_unit_interval
from cabclock.functions.numbers import sum_or_zero
from cabclock.operators.hourly import hourly_counts, with_pickup_hour
from cabclock.operators.joins import broadcast_if_small
from cabclock.schema import TRIP_FIELDS
from cabclock.sources.scratch import materialize, materialize_with_metrics
from cabclock.sources.trip_csv import write_trip_csv

# Standard deviations by which the expected candidate count exceeds an hour's quota.
_SAFETY_MARGIN = 6.0
# Hash buckets per hour. A bucket's row count is an upper bound on any of its trips' duplicates.
_NUM_BUCKETS = 16_384


def preview_hourly_counts(
    trips: DataFrame, scale_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate counts and standard errors for all 24 hours from a ``1 / scale_factor`` sample."""
    sampled = (
        trips.select(PICKUP.time)
        .where(PICKUP.time.isNotNull())
        .sample(1 / scale_factor, seed)
    )
    zero_counts = trips.sparkSession.range(0, HOURS_PER_DAY, numPartitions=1).select(
        F.col("id").cast("int").alias("pickup_hour"), F.lit(0).alias("trip_count")
    )
    estimate = F.sum("trip_count") * scale_factor
    by_hour = hourly_counts(sampled).unionByName(zero_counts).groupBy("pickup_hour")
    return by_hour.agg(
        estimate.alias("estimated_count"),
        ((scale_factor - 1) ** 0.5 * F.sqrt(estimate)).alias("standard_error"),
    )


def sample_by_hour(trips: DataFrame, size: int = 10_000, seed: int = 0) -> DataFrame:
    """Sample about ``size`` trips, stratified by ``pickup_hour`` with each share rounded up.

    Sampling is uniform within each hour, and duplicate trips count as separate rows. The result
    depends only on the seed and the table's contents, not on row order or partitioning.

    Each row is modeled as having an exponentially distributed arrival time, and the earliest are
    selected. A first pass computes an upper bound on each trip's duplicate count. This lets the
    scan prune trips that cannot be selected, so only the candidates' hashes are shuffled.
    """
    keyed = trips.select(
        null_safe_hour_key(F.hour(PICKUP.time)).alias("slot"),
        row_hash(TRIP_FIELDS, seed).alias("digest"),
        F.struct(*TRIP_FIELDS).alias("trip"),
    ).withColumn(
        "lot", F.col("slot") * _NUM_BUCKETS + F.pmod("digest", F.lit(_NUM_BUCKETS))
    )
    bucket_counts = materialize(keyed.groupBy("slot", "lot").count())
    quotas, (target_size,) = materialize_with_metrics(
        _allocate_quotas(bucket_counts, size), sum_or_zero(F.col("quota"))
    )

    def draw_sample(margin: float) -> DataFrame:
        return materialize(
            _first_arrivals(
                _select_candidates(keyed, bucket_counts, quotas, margin), margin
            )
        )

    margin = _SAFETY_MARGIN
    while (sampled_keys := draw_sample(margin)).count() < target_size:
        margin = 2 * margin + 1

    matched = keyed.join(
        broadcast_if_small(sampled_keys, target_size), ["slot", "digest"], "left_semi"
    )
    deduplicated = matched.groupBy("slot", "digest").agg(F.min("trip").alias("trip"))
    return with_pickup_hour(
        deduplicated.join(sampled_keys, ["slot", "digest"]).select("trip.*")
    )


def export_sample(
    trips: DataFrame, folder: str, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Write the result of ``sample_by_hour`` to a new folder as trip CSV files, and return it."""
    sample = materialize(sample_by_hour(trips, size, seed))
    write_trip_csv(sample, folder)
    return sample


def _allocate_quotas(bucket_counts: DataFrame, size: int) -> DataFrame:
    stratum_counts = bucket_counts.groupBy("slot").agg(F.sum("count").alias("rows"))
    total = stratum_counts.agg(F.sum("rows")).scalar()
    share = F.call_function(
        "div", F.col("rows").cast("decimal(20)") * size + total - 1, total
    )
    return stratum_counts.withColumn("quota", F.least(share, "rows"))


def _select_candidates(
    keyed: DataFrame, bucket_counts: DataFrame, quotas: DataFrame, margin: float
) -> DataFrame:
    """Return the trips that could meet the arrival threshold, with their exact row ``count``.

    The filter uses bucket size as an upper bound on a trip's duplicate count. Both broadcast tables
    are bounded: there are at most 25 quotas, with up to ``_NUM_BUCKETS`` buckets each.
    """
    with_bounds = keyed.join(F.broadcast(bucket_counts.drop("slot")), "lot").join(
        F.broadcast(quotas), "slot"
    )
    candidates = with_bounds.where(
        _is_within_threshold(_interarrival_time(F.lit(0)), margin)
    )
    return candidates.groupBy("slot", "digest", "rows", "quota").count()


def _first_arrivals(distinct: DataFrame, margin: float) -> DataFrame:
    """Return ``slot`` and ``digest`` for each hour's earliest arrivals, up to its quota.

    Quotas may be underfilled if ``margin`` is too small.
    """
    quota = F.col("quota")
    exploded = distinct.where(
        _is_within_threshold(_interarrival_time(F.lit(0)), margin)
    ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.least("count", quota) - 1)))
    running_window = Window.partitionBy("slot", "digest").orderBy("copy")
    arrivals = exploded.withColumn(
        "arrival", F.sum(_interarrival_time(F.col("copy"))).over(running_window)
    )
    rank = F.row_number().over(Window.partitionBy("slot").orderBy("arrival", "digest"))
    ranked = arrivals.where(_is_within_threshold(F.col("arrival"), margin)).withColumn(
        "place", rank
    )
    return ranked.where(F.col("place") <= quota).select("slot", "digest")


def _interarrival_time(duplicate_index: Column) -> Column:
    """Return an exponential interarrival time whose rate is the number of remaining duplicates.

    This yields a trip's earliest arrivals without enumerating all ``count`` of its rows.
    """
    return -F.log(
        hash_to_unit_interval(F.col("digest"), duplicate_index.cast("long"))
    ) / (F.col("count") - duplicate_index)


def _is_within_threshold(arrival: Column, margin: float) -> Column:
    quota = F.col("quota")
    return -F.expm1(-arrival) <= (quota + margin * (F.sqrt(quota) + margin)) / F.col(
        "rows"
    )
