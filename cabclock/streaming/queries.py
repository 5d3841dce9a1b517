"""Run streaming jobs once over the trips in a data directory, writing to scratch tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabclock.sources.dataset import read_trips, stream_trips, table_path
from cabclock.sources.dated import DatePartitionedTable
from cabclock.sources.scratch import scratch_path, scratch_table
from cabclock.streaming import spells, windows
from cabclock.streaming.runtime import StreamSettings, wait_for


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and passengers per vendor in one-hour windows sliding every 15 minutes."""
    table = scratch_table(spark)
    settings = StreamSettings.scratch(spark)
    wait_for(
        windows.track_sliding_demand(
            _read_trip_stream(spark, data_dir, settings), table, settings
        )
    )
    return table.read()


def stream_busy_spells(
    spark: SparkSession, data_dir: str, min_trips: int = 3
) -> DataFrame:
    """Return each grid cell's sessions of at least ``min_trips`` pickups, using a 15-minute gap."""
    table = DatePartitionedTable(spark, scratch_path(spark))
    settings = StreamSettings.scratch(spark)
    wait_for(
        spells.track_sessions(
            _read_trip_stream(spark, data_dir, settings), table, settings
        )
    )
    return spells.read_busy_sessions(table, min_trips)


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, since: date = date(2024, 2, 26), weeks: int = 8
) -> DataFrame:
    """Return hourly windows with at least twice the baseline pickups of the preceding weeks."""
    table = scratch_table(spark)
    settings = StreamSettings.scratch(spark)
    baseline = windows.compute_weekly_baseline(
        read_trips(spark, data_dir), since, weeks
    )
    trips = _read_trip_stream(spark, data_dir, settings)
    wait_for(windows.track_surge_alerts(trips, baseline, since, table, settings))
    return table.read()


def _read_trip_stream(
    spark: SparkSession, data_dir: str, settings: StreamSettings
) -> DataFrame:
    return stream_trips(spark, table_path(data_dir, "trips"), **settings.source_options)
