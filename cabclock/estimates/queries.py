"""Sampling and approximate reports over the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.estimates import sampling, sketches
from cabclock.sources.dataset import read_trips
from cabclock.sources.scratch import scratch_path


def sample_trips_by_hour(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return a test sample stratified by pickup hour, and write it as CSV to a scratch folder."""
    return sampling.export_sample(
        read_trips(spark, data_dir), scratch_path(spark), size, seed
    )


def approx_hourly_counts(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate hourly counts and their standard errors from a 10 percent random sample."""
    return sampling.preview_hourly_counts(read_trips(spark, data_dir), seed=seed)


def approx_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of trip distance and total amount per pickup hour."""
    return sketches.estimate_hourly_percentiles(read_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per pickup hour and across all hours."""
    return sketches.estimate_distinct_routes(read_trips(spark, data_dir))


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the routes that account for at least a minimum share of trips."""
    return sketches.find_frequent_routes(read_trips(spark, data_dir), min_share)
