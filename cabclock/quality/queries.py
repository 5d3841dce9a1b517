"""Data quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.quality import corrections, deliveries, fares, layouts
from cabclock.sources.dataset import read_table, read_trips


def hourly_counts_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly counts from header-based parsing with those from positional parsing."""
    return layouts.hourly_counts_by_header(read_table(spark, data_dir, "trip_lines"))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed lines in each corrected file versus the one it replaces."""
    trip_files = read_table(spark, data_dir, "trip_files")
    return corrections.count_changed_lines(
        trip_files, read_table(spark, data_dir, "trip_lines")
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's lag from pickup to ingestion."""
    return deliveries.compute_delivery_lag(read_trips(spark, data_dir))


def audit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows, redelivered rows and distinct hourly buckets."""
    return deliveries.audit_batches(read_trips(spark, data_dir))


def vendor_silences(
    spark: SparkSession, data_dir: str, min_hours: int = 3
) -> DataFrame:
    """Find gaps in which one vendor reported no pickups while other vendors had some."""
    return deliveries.vendor_silences(read_trips(spark, data_dir), min_hours)


def net_of_voided_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour, netting each voided trip against its reversal."""
    return fares.count_net_of_voids(read_trips(spark, data_dir))


def reconcile_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips whose total is not the sum of their charges, by vendor and date."""
    return fares.reconcile_totals(read_trips(spark, data_dir))
