"""Tie-breaking and boundary tests for the reports, with hand-computed expected rows."""

import math
from collections import Counter

import pytest

from cabclock.demand.occupancy import count_trips_in_progress
from cabclock.errors import EmptyDatasetError
from cabclock.places.pooling import count_poolable_trips_by_hour
from cabclock.places.waits import compute_next_pickup_waits
from cabclock.plans import publishing
from cabclock.quality.deliveries import audit_batches, vendor_silences
from cabclock.quality.fares import count_net_of_voids
from cabclock.results.audit import audit_runs
from cabclock.results.requests import answer_requests, answer_requests_as_of
from cabclock.schema import STORED_COUNT_SCHEMA
from tests.support import (
    at,
    collect_hourly_counts,
    csv_line,
    collect_rows,
    trip,
    create_trips_df,
    write_csv,
)

REQUEST_SCHEMA = "request_id long, requested_at timestamp_ntz, hour_text string"


def clock(time: str):
    return at(f"2024-01-15 {time}")


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        (9, 2, clock("10:00"), 7, 70),
        (8, 2, clock("10:00"), 7, 71),
        (7, 2, clock("10:00"), None, 1),
        (1, 5, clock("11:00"), 7, 50),
        (2, 5, clock("11:00"), 0, 4),
        (3, 6, clock("09:00"), 23, 100),
    ]
    return spark.createDataFrame(rows, STORED_COUNT_SCHEMA)


def test_request_selects_lowest_run_id_then_lowest_storage_id(spark, stored):
    invalid_hours = [
        None,
        "",
        "24",
        "+7",
        "-0",
        " 7",
        "7\n",
        "7.0",
        "\u0667",
        "9" * 400,
    ]
    hour_texts = ["7", "0" * 400 + "7", "00", "23", "8", *invalid_hours]
    requests = [(i, None, text) for i, text in enumerate(hour_texts)]

    responses_df = answer_requests(
        spark.createDataFrame(requests * 2, REQUEST_SCHEMA), stored
    )

    expected = [(0, 7, "ok", 71), (1, 7, "ok", 71), (2, 0, "ok", 4), (3, 23, "ok", 100)]
    expected += [
        (4, 8, "not_found", None),
        *[(i, None, "bad_hour", None) for i in range(5, 15)],
    ]
    assert collect_rows(responses_df) == Counter(expected)


def test_as_of_request_uses_inclusive_cutoff_and_breaks_ties_by_highest_id(
    spark, stored
):
    times = ["09:59:59.999999", "10:00", "10:59:59.5", "11:00"]
    requests = [(i, clock(time), "7") for i, time in enumerate(times)]
    requests += [(4, None, "7"), (5, None, "x"), requests[1]]

    responses_df = answer_requests_as_of(
        spark.createDataFrame(requests, REQUEST_SCHEMA), stored
    )

    assert sorted(responses_df.collect()) == [
        (0, 7, "not_found", None, None, None),
        (1, 7, "ok", 2, 70, 0.0),
        (2, 7, "ok", 2, 70, 3599.5),
        (3, 7, "ok", 5, 50, 0.0),
        (4, 7, "not_found", None, None, None),
        (5, None, "bad_hour", None, None, None),
    ]


def test_run_audit_deduplicates_hours_and_compares_with_previous_run(stored):
    assert sorted(audit_runs(stored).collect()) == [
        (2, 3, 2, 72, None, None),
        (5, 2, 2, 54, 1, -18),
        (6, 1, 1, 100, 2, 46),
    ]


def test_void_cancels_one_trip_with_exactly_opposite_total(spark):
    totals = {
        "01:00": [5.0, 5.0, -5.0],
        "02:00": [5.0, -5.0, -5.0],
        "03:00": [5.0, -5.01],
    }
    totals["04:00"] = [0.0, -0.0, None]
    trips = [
        trip(clock(time), total_amount=total)
        for time in totals
        for total in totals[time]
    ]
    trips += [
        trip(clock("05:00"), vendorid=None, total_amount=total) for total in (5.0, -5.0)
    ]
    trips += [trip(clock("05:00"), total_amount=-5.0), trip(None)]

    assert sorted(count_net_of_voids(create_trips_df(spark, trips)).collect()) == [
        (1, 2, 1, 0, 1),
        (2, 1, 1, 1, 0),
        (3, 1, 0, 1, 1),
        (4, 3, 0, 0, 3),
        (5, 1, 1, 1, 0),
    ]


def test_vendor_gap_must_exceed_three_hours_with_other_pickups_strictly_inside(spark):
    pickups = {
        1: ["00:00", "03:00", "06:00:00.000001", "12:00"],
        2: ["01:00", "03:00", "06:00", "06:00", "06:00:00.000001"],
        None: ["04:00", "09:00"],
    }
    trips = [
        trip(clock(time), vendorid=vendor)
        for vendor in pickups
        for time in pickups[vendor]
    ]

    gaps = vendor_silences(create_trips_df(spark, trips)).collect()

    assert gaps == [(1, clock("03:00"), clock("06:00:00.000001"), 2)]


def test_in_progress_interval_includes_pickup_and_excludes_dropoff(spark):
    intervals = [
        ("10:00", 30),
        ("10:30", 30),
        ("10:45", 30),
        ("12:00", 0),
        ("12:00", 24 * 60 + 1),
    ]
    trips = [trip(clock(time), minutes) for time, minutes in intervals] + [
        trip("2024-02-01", 24 * 60)
    ]

    occupancy = sorted(count_trips_in_progress(create_trips_df(spark, trips)).collect())

    assert occupancy[:2] == [
        (clock("10:00"), 3, 4500.0, 2),
        (clock("11:00"), 1, 900.0, 1),
    ]
    assert [row[1:] for row in occupancy[2:]] == [(1, 3600.0, 1)] * 24


def test_row_is_resent_only_if_duplicate_was_received_strictly_earlier(spark):
    deliveries = [
        (1, "10:00"),
        (1, "10:00"),
        (2, "10:00"),
        (2, "10:00:00.000001"),
        (3, "11:00"),
    ]
    trips = [
        trip(batch_id=batch_id, received_at=clock(time))
        for batch_id, time in deliveries
    ]

    audit_df = audit_batches(create_trips_df(spark, [*trips, trip(None, batch_id=4)]))

    expected = [(1, 2, 0, 0, 1), (2, 2, 0, 1, 1), (3, 1, 0, 1, 1), (4, 1, 1, 0, 0)]
    assert sorted(audit_df.collect()) == expected


def test_wait_ends_at_strictly_later_pickup_within_one_hour(spark):
    def make_dropoff(time: str) -> dict:
        coordinates = {"dropoff_longitude": -41.305, "dropoff_latitude": 33.715}
        return trip(None, tpep_dropoff_datetime=clock(time), **coordinates)

    pickups = [trip(clock(time), dropoff_latitude=0.0) for time in ("10:00", "11:00")]
    dropoffs = map(
        make_dropoff, ["08:59:59.999999", "10:00", "10:50", "10:59", "10:59", "11:00"]
    )

    waits_df = compute_next_pickup_waits(create_trips_df(spark, [*pickups, *dropoffs]))

    expected = [
        (8, 1, 0, None, None),
        (10, 4, 4, 1080.0, 330.0),
        (11, 1, 0, None, None),
    ]
    assert sorted(row[2:] for row in waits_df.collect()) == expected


def test_poolable_trips_are_within_five_minutes_and_500_metres_at_both_endpoints(spark):
    def offset_latitude(metres: float) -> float:
        return 33.695 + math.degrees(metres / 6_371_000)

    trips = [
        trip(clock(time))
        for time in ("00:58", "01:03", "01:08:00.000001", "02:00", "02:00")
    ]
    trips += [
        trip(clock("03:00"), dropoff_latitude=offset_latitude(m))
        for m in (0, 499.9, 1000)
    ]
    trips += [trip(clock("04:00"), pickup_longitude=lon) for lon in (179.999, -179.999)]

    actual = sorted(
        row[:3]
        for row in count_poolable_trips_by_hour(create_trips_df(spark, trips)).collect()
    )

    assert actual == [(0, 1, 1), (1, 2, 1), (2, 1, 0), (3, 3, 2), (4, 2, 2)]


def test_every_delivered_trip_is_counted_or_quarantined_once(
    spark, landing, store, table
):
    def make_line(hour: int, **fields: str) -> str:
        return csv_line(f"2024-01-15 {hour}:00:00", **fields)

    void = {"total_amount": "-13.25"}
    deliveries = {
        1: [make_line(10)],
        2: [
            make_line(11),
            make_line(11),
            make_line(12),
            make_line(12, extra="1"),
            make_line(12, **void),
            "junk",
            make_line(20),
        ],
        3: [],
        4: [make_line(11), make_line(12, **void), make_line(13, **void)],
        5: [make_line(14)],
    }
    for file_id, lines in deliveries.items():
        write_csv(landing / f"file_id={file_id}" / "a.csv", *lines)
    manifest = [
        (1, "a", "01:00"),
        (2, "a", "01:00"),
        (3, "a", "02:00"),
        (4, "b", "00:00"),
    ]
    files_df = spark.createDataFrame(
        [(file_id, name, clock(time)) for file_id, name, time in manifest],
        "file_id long, file_name string, arrived_at timestamp_ntz",
    )

    for _ in range(2):
        publishing.publish_clean_counts(str(landing), files_df, store, table)
    with pytest.raises(EmptyDatasetError):
        publishing.publish_clean_counts(
            str(landing), files_df.where("file_id = 3"), store, table
        )

    assert collect_hourly_counts(store.read()) == {11: 1, 12: 1}
    assert collect_rows(table.read(), "file_id", "verdict") == {
        (1, "superseded"): 1,
        (2, "bad_time"): 2,
        (2, "duplicate"): 1,
        (4, "duplicate"): 2,
        (2, "void"): 1,
        (4, "void"): 1,
        (2, "cancelled"): 1,
    }
