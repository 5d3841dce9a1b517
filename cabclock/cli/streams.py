"""CLI commands for streaming jobs. Each runs until stopped, or until caught up with ``--once``."""

from datetime import date

from pyspark.sql import SparkSession

from cabclock.cli.batch import StoreFormat
from cabclock.sources.dataset import stream_trips
from cabclock.sources.dated import DatePartitionedTable
from cabclock.sources.result_store import open_store
from cabclock.sources.trip_csv import stream_delivery_lines, stream_trip_csv
from cabclock.sources.versioned import VersionedTable
from cabclock.streaming import counts, ingest, spells, windows
from cabclock.streaming.runtime import StreamSettings, wait_for


def stream_refresh(
    spark: SparkSession,
    csv_path: str,
    store: str,
    settings: StreamSettings,
    store_format: StoreFormat = "parquet",
) -> None:
    """Overwrite the stored counts whenever new trip CSV files arrive."""
    target = open_store(spark, store, store_format)
    trips = stream_trip_csv(spark, csv_path, **settings.source_options)
    wait_for(counts.refresh_counts(trips, target, settings))


def stream_ingest(
    spark: SparkSession, deliveries: str, tables: str, settings: StreamSettings
) -> None:
    """Ingest incoming CSV files into a typed table and quarantine malformed lines."""
    lines = stream_delivery_lines(spark, deliveries, **settings.source_options)
    wait_for(ingest.ingest_lines(lines, tables, settings))


def stream_runs(
    spark: SparkSession,
    trips: str,
    store: str,
    settings: StreamSettings,
    first_run_id: int = 1,
    store_format: StoreFormat = "parquet",
) -> None:
    """Append the running counts to the store whenever new trips arrive."""
    target = open_store(spark, store, store_format)
    stream = stream_trips(spark, trips, **settings.source_options)
    wait_for(counts.append_runs(stream, target, settings, first_run_id))


def stream_distinct(
    spark: SparkSession, trips: str, table: str, settings: StreamSettings
) -> None:
    """Maintain hourly counts of deduplicated trips."""
    target = VersionedTable(spark, table)
    stream = stream_trips(spark, trips, **settings.source_options)
    wait_for(counts.count_distinct_trips(stream, target, settings))


def stream_hours(
    spark: SparkSession,
    trips: str,
    table: str,
    late_table: str,
    settings: StreamSettings,
) -> None:
    """Maintain on-time and late counts per clock hour, writing late trips to a separate table."""
    target = VersionedTable(spark, table)
    stream = stream_trips(spark, trips, **settings.source_options)
    wait_for(windows.count_clock_hours(stream, target, late_table, settings))


def stream_sliding(
    spark: SparkSession, trips: str, table: str, settings: StreamSettings
) -> None:
    """Track demand per vendor in one-hour windows that slide every 15 minutes."""
    target = VersionedTable(spark, table)
    stream = stream_trips(spark, trips, **settings.source_options)
    wait_for(windows.track_sliding_demand(stream, target, settings))


def stream_spells(
    spark: SparkSession, trips: str, table: str, settings: StreamSettings
) -> None:
    """Track sessions of continuous pickup activity in each grid cell."""
    target = DatePartitionedTable(spark, table)
    stream = stream_trips(spark, trips, **settings.source_options)
    wait_for(spells.track_sessions(stream, target, settings))


def stream_surges(
    spark: SparkSession,
    trips: str,
    since: date,
    table: str,
    settings: StreamSettings,
    weeks: int = 8,
) -> None:
    """Maintain surge alerts for hours with twice the baseline pickups from before a given date."""
    baseline = windows.compute_weekly_baseline(spark.read.parquet(trips), since, weeks)
    target = VersionedTable(spark, table)
    stream = stream_trips(spark, trips, **settings.source_options)
    wait_for(windows.track_surge_alerts(stream, baseline, since, target, settings))
