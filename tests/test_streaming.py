"""Streaming tests. With ``once``, each call starts and stops a job, so it restarts per batch."""

import os
import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cabclock.schema import COUNT_SCHEMA
from cabclock.sources.dataset import stream_trips
from cabclock.sources.dated import DatePartitionedTable
from cabclock.streaming import counts, spells, windows
from cabclock.streaming.runtime import wait_for
from tests.support import (
    at,
    collect_hourly_counts,
    collect_rows,
    trip,
    create_trips_df,
)


@pytest.fixture
def trips(spark, landing):
    return stream_trips(spark, str(landing))


@pytest.fixture
def deliver(spark, landing):
    """Return a helper that writes trips (full records or pickup times) to the landing directory."""

    def write_trips(*rows) -> None:
        records = [row if isinstance(row, dict) else trip(row) for row in rows]
        create_trips_df(spark, records).write.mode("append").parquet(str(landing))

    return write_trips


@pytest.fixture
def stop_after(monkeypatch):
    """Return a helper that crashes a job after its write, before Spark commits the micro-batch."""

    def run(sink, method_name: str, start_query, transform=lambda df: df) -> None:
        original_write = getattr(sink, method_name)

        def write_then_fail(df, **options):
            original_write(transform(df), **options)
            raise OSError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(sink, method_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                wait_for(start_query())

    return run


@pytest.fixture
def dated(spark, tmp_path) -> DatePartitionedTable:
    return DatePartitionedTable(spark, str(tmp_path / "dated"), keep=2)


def collect_run_counts(store) -> dict:
    return dict(collect_rows(store.read(), "run_id", "pickup_hour", "trip_count"))


def test_micro_batch_replay_is_idempotent(trips, deliver, store, settings, stop_after):
    def start_query():
        return counts.append_runs(trips, store, settings)

    deliver("2024-01-15 07:00")
    wait_for(start_query())
    deliver("2000-01-01 07:00", None)
    stop_after(store, "append_rows", start_query)
    wait_for(start_query())
    deliver()
    wait_for(start_query())
    deliver("2024-01-15 08:00")
    wait_for(start_query())

    expected = [(1, 7, 1), (2, 7, 2), (2, None, 1), (4, 7, 2), (4, None, 1), (4, 8, 1)]
    assert collect_run_counts(store) == dict.fromkeys(expected, 1)


def test_replay_completes_partially_written_run(
    trips, deliver, store, settings, stop_after
):
    def start_query():
        return counts.append_runs(trips, store, settings, first_run_id=100)

    deliver("2024-01-15 07:00", None)
    stop_after(
        store,
        "append_rows",
        start_query,
        transform=lambda df: df.where("pickup_hour IS NULL"),
    )
    wait_for(start_query())

    assert collect_run_counts(store) == {(100, 7, 1): 1, (100, None, 1): 1}


def test_append_runs_rejects_run_id_below_stored_run(
    spark, trips, deliver, store, settings
):
    store.append(spark.createDataFrame([(7, 1)], COUNT_SCHEMA), run_id=50)
    deliver("2024-01-15 07:00")

    with pytest.raises(
        StreamingQueryException, match="cannot follow the stored run 50"
    ):
        wait_for(counts.append_runs(trips, store, settings))


def test_deduplicates_trips_across_restarts(
    trips, deliver, table, settings, stop_after
):
    def start_query():
        return counts.count_distinct_trips(trips, table, settings)

    deliver(trip(), trip(), trip(None))
    wait_for(start_query())
    deliver(
        trip(batch_id=2, tolls_amount=-0.0), trip(None), trip(store_and_fwd_flag="n")
    )
    stop_after(table, "replace", start_query)
    wait_for(start_query())
    deliver(trip(store_and_fwd_flag="n"), trip(extra=None))
    wait_for(start_query())

    assert collect_hourly_counts(table.read()) == {19: 3, None: 1}


@pytest.mark.parametrize("waves", [1, 2])
def test_restart_with_new_checkpoint_is_rejected(
    trips, deliver, dated, settings, tmp_path, waves
):
    for _ in range(waves):
        deliver("2024-01-15 07:00")
        wait_for(spells.track_sessions(trips, dated, settings))
    new_checkpoint_settings = replace(settings, checkpoint=str(tmp_path / "another"))

    with pytest.raises(StreamingQueryException, match="out of step"):
        wait_for(spells.track_sessions(trips, dated, new_checkpoint_settings))


def test_lateness_depends_only_on_per_trip_timestamps(
    spark, trips, deliver, table, settings, tmp_path
):
    late_path = str(tmp_path / "late")
    late_trip = trip("2024-01-15 19:59", received_at=at("2024-01-16 20:00:00.000001"))
    on_time_trip = trip("2024-01-15 19:00", received_at=at("2024-01-16 20:00"))

    for batch in (["2041-07-19 10:00", None, late_trip], [on_time_trip]):
        deliver(*batch)
        wait_for(windows.count_clock_hours(trips, table, late_path, settings))

    expected = {(at("2041-07-19 10:00"), 1, 0): 1, (at("2024-01-15 19:00"), 1, 1): 1}
    assert collect_rows(table.read()) == expected
    assert collect_rows(spark.read.parquet(late_path)) == {tuple(late_trip.values()): 1}


def test_late_trip_updates_all_four_sliding_windows(trips, deliver, table, settings):
    for row in (
        trip("2024-01-15 10:15", passenger_count=3),
        trip("2024-01-15 10:14:59"),
    ):
        deliver(row)
        wait_for(windows.track_sliding_demand(trips, table, settings))

    actual = table.read().orderBy("window_start").collect()
    assert [
        (f"{row.window_start:%H:%M}", row.trip_count, row.passengers) for row in actual
    ] == [
        ("09:15", 1, 1),
        ("09:30", 2, 4),
        ("09:45", 2, 4),
        ("10:00", 2, 4),
        ("10:15", 1, 3),
    ]


def test_late_trip_merges_two_sessions(trips, deliver, dated, settings, stop_after):
    def start_query():
        return spells.track_sessions(trips, dated, settings)

    deliver("2024-01-15 10:00", "2024-01-15 10:30", "2024-01-15 10:45:00.000001")
    wait_for(start_query())
    assert spells.read_busy_sessions(dated).isEmpty()

    deliver("2024-01-15 10:15")
    stop_after(dated, "replace", start_query)
    deliver("2024-01-15 10:01", "2024-01-15 10:29")
    wait_for(start_query())

    actual = collect_rows(
        spells.read_busy_sessions(dated), "first_pickup", "last_pickup", "trip_count"
    )
    assert actual == {(at("2024-01-15 10:00"), at("2024-01-15 10:30"), 5): 1}


def test_micro_batch_writes_only_affected_partitions_and_sessions_span_midnight(
    trips, deliver, dated, settings
):
    def ingest_and_list_files(*pickups: str) -> set:
        deliver(*pickups)
        wait_for(spells.track_sessions(trips, dated, settings))
        return set(Path(dated.path).glob("rows-*/day=*/*.parquet"))

    files_before = ingest_and_list_files(
        "2024-01-10 12:00", "2024-01-15 23:30", "2024-01-15 23:45"
    )
    for minute in ("00", "15", "31"):
        files_after = ingest_and_list_files(f"2024-01-16 00:{minute}")

    assert (
        len(files_before) == 2
        and files_before < files_after
        and len(files_after) == 2 + 2
    )
    actual = collect_rows(
        spells.read_busy_sessions(dated), "first_pickup", "last_pickup", "trip_count"
    )
    assert actual == {(at("2024-01-15 23:30"), at("2024-01-16 00:15"), 4): 1}


def test_backlog_is_split_into_micro_batches(spark, landing, deliver, table, settings):
    for _ in range(2):
        deliver(trip(store_and_fwd_flag="x" * 1500, extra=float("nan")))
    small_batch_settings = replace(settings, refresh_gigabytes=1e-9)

    stream = stream_trips(spark, str(landing), **small_batch_settings.source_options)
    wait_for(counts.count_distinct_trips(stream, table, small_batch_settings))

    assert (
        collect_hourly_counts(table.read()) == {19: 1} and table.note()["refresh"] >= 1
    )


def test_surge_alert_is_raised_and_updated(spark, trips, deliver, table, settings):
    start_date = date(2024, 1, 15)
    history_df = create_trips_df(
        spark, map(trip, ["2023-12-25 10:00"] + ["2024-01-01 10:00"] * 6)
    )
    baseline = windows.compute_weekly_baseline(history_df, start_date, weeks=2)

    def ingest_and_collect_alerts(pickup_count: int) -> list:
        deliver(*["2024-01-15 10:30"] * pickup_count)
        wait_for(
            windows.track_surge_alerts(trips, baseline, start_date, table, settings)
        )
        return table.read().collect()

    assert ingest_and_collect_alerts(5) == []
    assert ingest_and_collect_alerts(1) == [(at("2024-01-15 10:00"), 6, 3.0)]
    assert ingest_and_collect_alerts(1) == [(at("2024-01-15 10:00"), 7, 3.0)]
