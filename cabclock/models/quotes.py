"""Predict a trip's duration and fare from features known at pickup.

Both targets are log-transformed: effects become multiplicative, outliers from faulty meters have
little influence, and predictions are close to the median, which keeps the absolute error low.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.functions.clock import (
    timestamp_ntz_literal,
    seconds_between,
    interval_literal,
    traffic_slot,
)
from cabclock.functions.geo import (
    DISTRICT_GRID,
    DROPOFF,
    PICKUP,
    TripEndpoint,
    cell_id,
    has_plausible_distance,
)
from cabclock.functions.numbers import clamp
from cabclock.models.regression import Stage, StagedRegression
from cabclock.schema import PICKUP_TIME

SHORTEST_SECONDS, LONGEST_SECONDS = 60, 10_800
LOWEST_FARE, HIGHEST_FARE = 0.01, 500

_DURATION_STAGES = (
    Stage(("slot",)),
    Stage(("distance_band",)),
    Stage(("from_district", "to_district"), prior_rows=100),
)
_FARE_STAGES = (
    Stage(("ratecodeid",), prior_rows=1),
    Stage(("ratecodeid", "distance_band"), prior_rows=3),
    Stage(("ratecodeid", "slot")),
)
_OUTPUT_COLUMNS = ("batch_id", PICKUP_TIME, "trip_distance")


def has_plausible_duration() -> Column:
    min_duration = interval_literal(seconds=SHORTEST_SECONDS)
    max_duration = interval_literal(seconds=LONGEST_SECONDS)
    return DROPOFF.time.between(PICKUP.time + min_duration, PICKUP.time + max_duration)


def has_plausible_fare() -> Column:
    return (F.col("fare_amount") > 0) & (F.col("fare_amount") <= HIGHEST_FARE)


def quote_durations(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on plausible trips before ``cutoff`` and predict later trips' durations in seconds."""
    df = trips.withColumn("actual_seconds", seconds_between(PICKUP.time, DROPOFF.time))
    train_df, test_df = _train_test_split(df, cutoff, has_plausible_duration())
    bounds = (SHORTEST_SECONDS, LONGEST_SECONDS)
    predictions = _fit_and_predict(
        train_df, test_df, "actual_seconds", _DURATION_STAGES, bounds
    )
    return predictions.select(
        *_OUTPUT_COLUMNS, "actual_seconds", F.col("quote").alias("predicted_seconds")
    )


def quote_fares(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on plausible trips before ``cutoff`` and predict later trips' fares."""
    train_df, test_df = _train_test_split(trips, cutoff, has_plausible_fare())
    bounds = (LOWEST_FARE, HIGHEST_FARE)
    predictions = _fit_and_predict(
        train_df, test_df, "fare_amount", _FARE_STAGES, bounds
    )
    return predictions.select(
        *_OUTPUT_COLUMNS, "fare_amount", F.col("quote").alias("predicted_fare")
    )


def _train_test_split(
    trips: DataFrame, cutoff: date, is_valid: Column
) -> list[DataFrame]:
    """Split valid trips into train (before the cutoff) and test sets, with features added."""
    is_train = PICKUP.time < timestamp_ntz_literal(cutoff)
    return [
        _with_features(trips.where(in_split & has_plausible_distance() & is_valid))
        for in_split in (is_train, ~is_train)
    ]


def _fit_and_predict(
    train_df: DataFrame,
    test_df: DataFrame,
    target: str,
    stages: Sequence[Stage],
    bounds: tuple[float, float],
) -> DataFrame:
    """Fit on ``train_df`` and add ``quote`` to ``test_df``: the prediction, clamped to bounds."""
    log_min, log_max = map(math.log, bounds)
    train_df = train_df.withColumn("log_target", F.log(target))
    model = StagedRegression.fit(
        train_df, "log_target", "log_miles", stages, (log_min + log_max) / 2
    )
    predictions = model.predict(test_df, "log_quote")
    return predictions.withColumn(
        "quote", F.exp(clamp(F.col("log_quote"), log_min, log_max))
    )


def _with_features(trips: DataFrame) -> DataFrame:
    def district_id(endpoint: TripEndpoint) -> Column:
        return F.when(
            endpoint.has_position(), cell_id(*endpoint.cell(grid=DISTRICT_GRID))
        )

    return trips.withColumns(
        {
            "log_miles": F.log("trip_distance"),
            "distance_band": F.floor(F.log2("trip_distance")),
            "slot": traffic_slot(PICKUP.time),
            "from_district": district_id(PICKUP),
            "to_district": district_id(DROPOFF),
        }
    )
