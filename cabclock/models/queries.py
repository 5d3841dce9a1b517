"""Run the models on the trips in a data directory and return predictions alongside actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabclock.models import faults, forecasts, quotes
from cabclock.sources.dataset import read_trips


def forecast_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    cutoff: date = date(2024, 3, 18),
    days: int = 14,
) -> DataFrame:
    """Return forecast and actual pickups per hour from the cutoff on."""
    horizon = forecasts.Horizon(start, cutoff, days)
    return forecasts.forecast_city(read_trips(spark, data_dir), horizon)


def forecast_cell_demand(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    cutoff: date = date(2024, 3, 25),
    days: int = 7,
) -> DataFrame:
    """Return forecast and actual pickups per grid cell and hour from the cutoff on."""
    horizon = forecasts.Horizon(start, cutoff, days)
    return forecasts.forecast_cells(read_trips(spark, data_dir), horizon)


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 18)
) -> DataFrame:
    """Return predicted and actual durations in seconds for trips from the cutoff on."""
    return quotes.quote_durations(read_trips(spark, data_dir), cutoff)


def predict_fare(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 18)
) -> DataFrame:
    """Return predicted and actual fares for trips from the cutoff on."""
    return quotes.quote_fares(read_trips(spark, data_dir), cutoff)


def score_odd_trips(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Score every trip for likely meter faults or overcharges and report the reason."""
    return faults.score_trips(read_trips(spark, data_dir), threshold)
