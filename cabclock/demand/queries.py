"""Demand reports over the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.demand import by_hour, calendar, occupancy
from cabclock.sources.dataset import read_trips


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by weekday and hour, with daily means and shares."""
    return calendar.build_weekday_hour_profile(read_trips(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled hourly time series with a rolling 24-hour sum and a one-week lag."""
    return calendar.build_hourly_series(read_trips(spark, data_dir))


def daily_peak_hours(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Find the busiest pickup hours for each date."""
    return calendar.find_daily_peak_hours(read_trips(spark, data_dir), places)


def unusual_hours(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Find clock hours whose trip counts are outliers for their weekday and hour."""
    return calendar.find_anomalous_hours(read_trips(spark, data_dir), threshold)


def hourly_counts_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup hour, vendor and payment type, with all subtotals."""
    return by_hour.build_counts_cube(read_trips(spark, data_dir))


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger totals, revenue and card tip rate per pickup hour."""
    return by_hour.compute_hourly_revenue(read_trips(spark, data_dir))


def hourly_duration_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion per pickup hour using duration percentiles and overall speed."""
    return by_hour.compute_duration_and_speed(read_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and peak concurrent trips per clock hour."""
    return occupancy.count_trips_in_progress(read_trips(spark, data_dir))
