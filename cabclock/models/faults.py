"""Compute an anomaly score for each trip.

Three regressions are fitted on plausible trips: driven distance from straight-line distance,
duration by time of day, and fare by tariff (rate code). Their residuals, the tip-to-fare ratio and
the discrepancy in the total are a trip's *signals*. Each is converted to an absolute z-score
against plausible trips with the same tariff. Two more signals need no standardization: passenger
count rarity and meter clock error. The score is the maximum of all signals.

The trips are scanned three times: to fit all three models, to compute scaling stats, and to score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    traffic_slot,
)
from cabclock.functions.geo import (
    DROPOFF,
    PICKUP,
    has_plausible_distance,
    great_circle_miles,
)
from cabclock.functions.numbers import (
    clamp,
    finite_or_null,
    sum_or_zero,
    total_discrepancy,
)
from cabclock.models.quotes import has_plausible_duration, has_plausible_fare
from cabclock.models.regression import (
    Stage,
    StagedRegression,
    Task,
    compute_sufficient_stats,
)
from cabclock.operators.joins import join_lookup
from cabclock.sources.scratch import materialize_with_metrics

# Reason reported when a trip has too many missing values to compute any signal.
NO_EVIDENCE = "no_evidence"

# Target, feature and correction stages for each regression-based signal.
_SIGNAL_TASKS = {
    "distance": Task("log_miles", "log_straight", [Stage(("straight_band",))]),
    "duration": Task("log_seconds", "log_miles", [Stage(("slot",))]),
    "fare": Task(
        "log_fare",
        "log_miles",
        [
            Stage(("ratecodeid",), prior_rows=1),
            Stage(("ratecodeid", "distance_band", "pace_band"), prior_rows=3),
        ],
    ),
}
# Minimum standard deviation per signal: in log units, except tip (share of fare) and total (money).
_MIN_SPREADS = {
    "distance": 0.1,
    "duration": 0.1,
    "fare": 0.07,
    "tip": 0.1,
    "total": 0.05,
}
# When computing scaling stats, clip each signal at this multiple of its minimum standard deviation
# so that outliers among the plausible trips cannot inflate the estimate much.
_TRAINING_LIMIT = 10
# Tariffs with fewer plausible trips fall back to the global scaling stats.
_MIN_TRIPS_PER_TARIFF = 30
# Sentinel join key for a null tariff. It cannot collide with a 32-bit code.
_NO_TARIFF = 1 << 32
# Maximum ingestion lag for legitimate late-arriving data.
_MAX_BACKLOG_DAYS = 366
# Seconds of clock error per score point.
_CLOCK_TOLERANCE_SECONDS = 600


def score_trips(trips: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Add ``odd_score``, the top-scoring signal (``reason``) and ``is_suspect`` to every trip.

    Voids are scored on absolute amounts, like the trips they reverse.
    """
    features = _with_measures(trips)
    tasks = list(_SIGNAL_TASKS.values())
    stats = compute_sufficient_stats(
        features.where("plausible"), tasks, also_by=["passenger_count"]
    )
    scaled = _with_passenger_count_rarity(
        _with_scale(_with_signals(features, stats)), stats
    )
    signal_scores = scaled.withColumns(
        {
            **{signal: _abs_z_score(signal) for signal in _MIN_SPREADS},
            "clock": _clock_error(),
        }
    )
    score = F.col("odd_score")
    signals = [*_MIN_SPREADS, "passengers", "clock"]
    reasons = [F.when(F.col(signal) == score, signal) for signal in signals]
    return signal_scores.withColumn(
        "odd_score", F.greatest(*signals, F.lit(0.0))
    ).select(
        *trips.columns,
        score,
        F.coalesce(*reasons, F.lit(NO_EVIDENCE)).alias("reason"),
        (score > threshold).alias("is_suspect"),
    )


def _with_measures(trips: DataFrame) -> DataFrame:
    def log_with_offset(name: str, offset: float) -> Column:
        """The offset avoids log(0) and dampens rounding noise on very short trips."""
        return F.log(
            F.when(F.col(name) < 0, 0.0).otherwise(finite_or_null(F.col(name))) + offset
        )

    measures = {
        "seconds": seconds_between(PICKUP.time, DROPOFF.time),
        "price": F.abs("fare_amount"),
    }
    log_features = {
        "log_straight": F.log(great_circle_miles() + 0.2),
        "log_miles": log_with_offset("trip_distance", 0.2),
        "log_seconds": log_with_offset("seconds", 10.0),
        "log_fare": log_with_offset("price", 0.5),
    }
    group_columns = {
        "straight_band": F.floor("log_straight"),
        "distance_band": F.floor("log_miles"),
        "pace_band": F.floor(3 * (F.col("log_seconds") - F.col("log_miles"))),
        "slot": traffic_slot(PICKUP.time),
        "plausible": has_plausible_distance()
        & has_plausible_duration()
        & has_plausible_fare(),
    }
    return (
        trips.withColumns(measures).withColumns(log_features).withColumns(group_columns)
    )


def _with_signals(features: DataFrame, stats: DataFrame) -> DataFrame:
    # This coalesce merges no partitions. It splits whole-stage codegen, whose output is otherwise
    # too large for the JIT compiler and runs at half the speed.
    df = features.coalesce(2**31 - 1)
    for signal, task in _SIGNAL_TASKS.items():
        predicted = StagedRegression.from_sums(stats, task).predict(df, signal)
        df = predicted.withColumn(signal, F.col(task.target) - F.col(signal))
    return df.withColumns(
        {
            "tip": finite_or_null(F.try_divide("tip_amount", "fare_amount")),
            "total": finite_or_null(total_discrepancy()),
        }
    )


def _with_scale(df: DataFrame) -> DataFrame:
    """Add ``scale``: each signal's per-tariff mean and standard deviation over plausible trips."""

    def mean_and_stddev(signal: str, min_stddev: float) -> Column:
        limit = _TRAINING_LIMIT * min_stddev
        clipped = clamp(F.col(signal), -limit, limit)
        stddev = F.greatest(F.stddev_pop(clipped), F.lit(min_stddev))
        return F.struct(F.avg(clipped).alias("mean"), stddev.alias("spread")).alias(
            signal
        )

    df = df.withColumn("tariff", F.coalesce("ratecodeid", F.lit(_NO_TARIFF)))
    by_tariff = df.where("plausible").rollup("tariff")
    scales, (scale_count,) = materialize_with_metrics(
        by_tariff.agg(
            (F.grouping("tariff") == 1).alias("is_overall"),
            (F.count("*") >= _MIN_TRIPS_PER_TARIFF).alias("is_known"),
            F.struct(
                *[mean_and_stddev(*signal) for signal in _MIN_SPREADS.items()]
            ).alias("scale"),
        ),
        F.count("*"),
    )
    tariff_scales = scales.where(F.col("is_known") & ~F.col("is_overall")).select(
        "tariff", "scale"
    )
    global_scale = scales.where("is_overall").select("scale").scalar()
    scaled = join_lookup(df, tariff_scales, ["tariff"], "left", scale_count)
    return scaled.withColumn("scale", F.coalesce("scale", global_scale))


def _abs_z_score(signal: str) -> Column:
    scale = F.col("scale")[signal]
    return F.abs(F.col(signal) - scale["mean"]) / scale["spread"]


def _with_passenger_count_rarity(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``passengers``: half the square root of the passenger count's inverse frequency.

    The score exceeds 6 for counts seen in fewer than 0.7% of plausible trips.
    """
    non_null_stats = stats.where(F.col("passenger_count").isNotNull())
    frequencies, (distinct_count, total) = materialize_with_metrics(
        non_null_stats.groupBy("passenger_count").agg(
            F.sum("rows").alias("passengers")
        ),
        F.count("*"),
        sum_or_zero(F.col("passengers")),
    )
    rarity = F.sqrt((total + 1) / (F.zeroifnull(F.col("passengers")) + 1)) / 2
    df = join_lookup(df, frequencies, ["passenger_count"], "left", distinct_count)
    return df.withColumn(
        "passengers", F.when(F.col("passenger_count").isNotNull(), rarity)
    )


def _clock_error() -> Column:
    """Score how far the ingestion lag falls below zero or above the maximum backlog age."""
    lag = seconds_between(PICKUP.time, F.col("received_at"))
    clamped_lag = clamp(lag, 0, _MAX_BACKLOG_DAYS * HOURS_PER_DAY * SECONDS_PER_HOUR)
    return F.abs(lag - clamped_lag) / _CLOCK_TOLERANCE_SECONDS
