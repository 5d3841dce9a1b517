"""Evaluate the models on held-out trips against naive baselines."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabclock.functions.clock import timestamp_ntz_literal, interval_literal
from cabclock.models import faults, forecasts, queries, quotes
from cabclock.models.regression import Stage, StagedRegression
from cabclock.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_FIELDS
from cabclock.sources.dataset import read_trips
from tests.support import (
    at,
    build_cell_sql,
    has_position,
    parametrize_data_dirs,
    collect_rows,
    fetch_sql_rows,
    trip,
    create_trips_df,
)

START = date(2024, 1, 1)
CUTOFF = date(2024, 3, 18)
CLOCK_HOUR_SQL = "date_trunc('hour', tpep_pickup_datetime)"
DURATION_SECONDS_SQL = (
    "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6"
)
MIN_TRAINING_ROWS = 10_000


def hourly_timestamps(start: str, count: int) -> list:
    return [at(start) + timedelta(hours=hour) for hour in range(count)]


@parametrize_data_dirs("sf0.01", "sf0.1", "awkward", "empty")
def test_city_forecast_beats_hourly_mean_baseline(spark, data_dir):
    counts = Counter(
        hour
        for (hour,) in fetch_sql_rows(data_dir, f"SELECT {CLOCK_HOUR_SQL} FROM trips")
    )

    forecast_rows = sorted(queries.forecast_hourly_demand(spark, data_dir).collect())

    assert [row[:2] for row in forecast_rows] == [
        (h, counts[h]) for h in hourly_timestamps("2024-03-18", 336)
    ]
    assert all(0 <= row.predicted_count < math.inf for row in forecast_rows)
    train_counts = np.array(
        [counts[hour] for hour in hourly_timestamps("2024-01-01", 77 * 24)]
    ).reshape(77, 24)
    if train_counts.sum() >= MIN_TRAINING_ROWS:
        actual, predicted = np.array([row[1:] for row in forecast_rows]).T
        baseline = np.tile(train_counts.mean(axis=0), 14)
        assert abs(predicted - actual).mean() <= 0.95 * abs(baseline - actual).mean()


@parametrize_data_dirs("sf0.01", "sf0.1", "awkward", "empty")
def test_cell_forecast_beats_cell_mean_baseline(spark, data_dir):
    valid_pickup_sql = f"{PICKUP_TIME} IS NOT NULL AND {has_position('pickup')}"
    pickups = fetch_sql_rows(
        data_dir,
        f"SELECT {build_cell_sql('pickup')}, {CLOCK_HOUR_SQL} FROM trips WHERE {valid_pickup_sql}",
    )
    train_counts = Counter(
        row[:2] for row in pickups if at("2024-01-01") <= row[2] < at("2024-03-25")
    )
    counts = Counter(pickups)

    forecast_rows = sorted(queries.forecast_cell_demand(spark, data_dir).collect())

    keys = [
        (*cell, hour)
        for cell in sorted(train_counts)
        for hour in hourly_timestamps("2024-03-25", 168)
    ]
    assert [row[:4] for row in forecast_rows] == [(*key, counts[key]) for key in keys]
    assert all(0 <= row.predicted_count < math.inf for row in forecast_rows)
    if train_counts.total() >= MIN_TRAINING_ROWS:
        actual, predicted = np.array([row[3:] for row in forecast_rows]).T
        baseline = np.array([train_counts[key[:2]] / 2016 for key in keys])
        assert ((predicted - actual) ** 2).mean() <= 0.95 * (
            (baseline - actual) ** 2
        ).mean()


def assert_valid_predictions(
    predictions_df, data_dir: str, target_sql: str, filter_sql: str, allowed: float
) -> None:
    trips = fetch_sql_rows(
        data_dir,
        f"""SELECT batch_id, {PICKUP_TIME}, trip_distance, {target_sql} AS target FROM trips
        WHERE {PICKUP_TIME} IS NOT NULL AND trip_distance > 0 AND trip_distance <= 100
            AND {filter_sql}""",
    )
    train_rows = [row for row in trips if row[1].date() < CUTOFF]
    prediction_rows = predictions_df.collect()

    assert Counter(row[:4] for row in prediction_rows) == Counter(trips) - Counter(
        train_rows
    )
    assert all(0 < row[4] < math.inf for row in prediction_rows)
    if len(train_rows) >= MIN_TRAINING_ROWS:
        per_mile = sum(row[3] for row in train_rows) / sum(row[2] for row in train_rows)
        miles, actual, predicted = np.array([row[2:] for row in prediction_rows]).T
        assert (
            abs(predicted - actual).mean()
            <= allowed * abs(miles * per_mile - actual).mean()
        )


@parametrize_data_dirs("sf0.01", "awkward", "empty")
def test_duration_predictions_beat_constant_speed_baseline(spark, data_dir):
    predictions_df = queries.predict_trip_duration(spark, data_dir)
    assert_valid_predictions(
        predictions_df,
        data_dir,
        DURATION_SECONDS_SQL,
        "target BETWEEN 60 AND 10800",
        allowed=0.85,
    )


@parametrize_data_dirs("sf0.01", "awkward", "empty")
def test_fare_predictions_beat_per_mile_baseline(spark, data_dir):
    predictions_df = queries.predict_fare(spark, data_dir)
    assert_valid_predictions(
        predictions_df,
        data_dir,
        "fare_amount",
        "target > 0 AND target <= 500",
        allowed=0.6,
    )


@parametrize_data_dirs("sf0.001")
@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_city, forecasts.forecast_cells]
)
def test_forecasts_do_not_leak_future_data(spark, data_dir, forecast):
    trips = read_trips(spark, data_dir)
    horizon = forecasts.Horizon(START, CUTOFF, days=7)

    def collect_predictions(df) -> list:
        return [
            row[-1]
            for row in sorted(forecast(df, horizon).drop("actual_count").collect())
        ]

    train_df = trips.where(F.col(PICKUP_TIME) < timestamp_ntz_literal(CUTOFF))
    assert np.allclose(
        collect_predictions(train_df), collect_predictions(trips), rtol=1e-9, atol=0
    )


@parametrize_data_dirs("sf0.01")
def test_cell_forecast_is_robust_to_spike_of_duplicates(spark, data_dir):
    trips = read_trips(spark, data_dir)
    horizon = forecasts.Horizon(START, CUTOFF, days=7)
    duplicates_df = create_trips_df(spark, [trip("2024-02-05 03:00")] * 10_000)

    def get_max_prediction(df) -> float:
        return (
            forecasts.forecast_cells(df, horizon)
            .agg(F.max("predicted_count"))
            .first()[0]
        )

    assert get_max_prediction(trips.unionByName(duplicates_df)) == pytest.approx(
        get_max_prediction(trips), rel=0.05
    )


@parametrize_data_dirs("sf0.001")
@pytest.mark.parametrize("quote", [quotes.quote_durations, quotes.quote_fares])
def test_quotes_have_no_target_leakage(spark, data_dir, quote):
    train_df = read_trips(spark, data_dir).where(
        F.col(PICKUP_TIME) < timestamp_ntz_literal(CUTOFF)
    )

    def predict_with_outcome(**outcome_fields) -> float:
        holdout_df = create_trips_df(
            spark, [trip("2024-03-20 08:00", **outcome_fields)] * 50
        )
        return quote(train_df.unionByName(holdout_df), CUTOFF).first()[-1]

    expensive_trip_prediction = predict_with_outcome(
        minutes=170, fare_amount=400.0, tip_amount=90.0, total_amount=499.0
    )
    assert predict_with_outcome(minutes=2) == pytest.approx(
        expensive_trip_prediction, rel=1e-9
    )


def test_staged_regression_fits_linear_model_per_group(spark):
    coefficients = {1: (2.0, 0.5), 2: (-1.0, 3.0), None: (0.0, -1.0)}
    rows = [
        (key, float(x), a + b * x)
        for key, (a, b) in coefficients.items()
        for x in range(-50, 51)
    ]
    schema = "key int, x double, y double"
    train_df = spark.createDataFrame([*rows, (1, None, 5.0), (1, 5.0, None)], schema)

    model = StagedRegression.fit(train_df, "y", "x", [Stage(("key",), prior_rows=0)])

    test_df = spark.createDataFrame(
        [(key, 12.0, None) for key in [*coefficients, 99]], schema
    )
    predictions = dict(model.predict(test_df, "guess").select("key", "guess").collect())
    assert predictions == pytest.approx({1: 8, 2: 35, None: -12, 99: 31 / 3}, rel=1e-3)


@parametrize_data_dirs("sf0.01")
def test_injected_anomalies_are_flagged_with_expected_reason(spark, data_dir):
    trips = read_trips(spark, data_dir)
    normal_df = trips.where(
        f"""ratecodeid = 1 AND trip_distance BETWEEN 2 AND 8 AND fare_amount BETWEEN 8 AND 40
        AND passenger_count < 7 AND day({PICKUP_TIME}) = 9 AND hour({PICKUP_TIME}) = 18"""
    ).where(quotes.has_plausible_duration())
    fare = F.col("fare_amount")
    total = F.col("total_amount")
    # Synthetic anomalies, keyed by the expected reason.
    anomalies = {
        "fare": {"fare_amount": 2 * fare, "total_amount": total + fare},
        "total": {"total_amount": total + 5},
        "passengers": {"passenger_count": F.lit(40)},
        "tip": {
            "tip_amount": F.col("tip_amount") + 3 * fare,
            "total_amount": total + 3 * fare,
        },
        "duration": {DROPOFF_TIME: F.col(PICKUP_TIME) + interval_literal(hours=20)},
    }
    combined_df = trips.withColumn("planted", F.lit(None).cast("string"))
    for reason, overrides in anomalies.items():
        combined_df = combined_df.unionByName(
            normal_df.withColumns({**overrides, "planted": F.lit(reason)})
        )

    scored_df = faults.score_trips(combined_df)

    is_detected = F.col("is_suspect") & F.coalesce(
        F.col("reason") == F.col("planted"), F.lit(True)
    )
    detection_rates = dict(
        scored_df.groupBy("planted").agg(F.avg(is_detected.cast("int"))).collect()
    )
    assert detection_rates.pop(None) < 0.06
    assert (
        detection_rates.keys() == anomalies.keys()
        and min(detection_rates.values()) > 0.9
    )


@parametrize_data_dirs("sf0.01")
def test_flags_clock_errors_and_rare_passenger_counts_but_not_late_data(
    spark, data_dir
):
    # Synthetic anomalies.
    clock_error_trips = [
        trip(f"{year}-01-15 19:05", batch_id=-1) for year in (2000, 2009, 2041)
    ]
    valid_trips = [
        trip("2024-01-01 19:05", batch_id=-2, passenger_count=size)
        for size in range(1, 7)
    ]
    injected_df = create_trips_df(
        spark, [*clock_error_trips, *valid_trips, trip(batch_id=-3, passenger_count=0)]
    )
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda batch_id: rows_scanned.add(1) or batch_id, "long"
    ).asNondeterministic()
    instrumented_df = injected_df.where(counting_udf("batch_id") < 0)

    scored_df = faults.score_trips(
        read_trips(spark, data_dir).unionByName(instrumented_df)
    )

    flagged = collect_rows(
        scored_df.where("batch_id < 0 AND is_suspect"), "batch_id", "reason"
    )
    assert flagged == {(-1, "clock"): 3, (-3, "passengers"): 1}
    assert rows_scanned.value == 3 * injected_df.count()


@parametrize_data_dirs("awkward", "empty")
def test_every_trip_gets_anomaly_score(spark, data_dir):
    scored_rows = queries.score_odd_trips(spark, data_dir).collect()

    assert len(scored_rows) == read_trips(spark, data_dir).count()
    for row in scored_rows:
        assert 0 <= row.odd_score < math.inf and row.is_suspect == (row.odd_score > 6)
        if all(row[name] is None for name in TRIP_FIELDS):
            assert row.reason == faults.NO_EVIDENCE
