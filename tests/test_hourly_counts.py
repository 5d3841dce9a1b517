from collections import Counter
from datetime import timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from cabclock.functions.clock import parse_timestamp
from cabclock.operators.hourly import hourly_counts
from tests.support import at, collect_hourly_counts, trip, create_trips_df


def test_groups_by_hour_across_dates_and_keeps_null_group(spark):
    pickups = [
        "2024-01-15 18:59:59.999999",
        "2041-07-19 18:00",
        "2024-03-10 02:30",
        None,
        None,
    ]

    counts_df = hourly_counts(create_trips_df(spark, map(trip, pickups)))

    assert collect_hourly_counts(counts_df) == {18: 2, 2: 1, None: 2}


def test_timezone_aware_timestamps_are_read_in_utc(spark):
    timestamps_df = spark.createDataFrame(
        [(at("2024-01-15 23:30-05:00"),)], "seen timestamp"
    )

    assert collect_hourly_counts(hourly_counts(timestamps_df, "seen")) == {4: 1}


def test_string_timestamps_are_parsed_strictly(spark):
    strings_df = spark.createDataFrame(
        [("2024-01-15 07:00:00",), ("2024-01-15T07:00:00",)], "t string"
    )

    assert collect_hourly_counts(hourly_counts(strings_df, "t")) == {7: 1, None: 1}


def test_unsupported_column_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="bigint"):
        hourly_counts(spark.range(1), "id")


def test_parses_only_valid_timestamps_in_canonical_format(spark):
    # Synthetic examples of malformed timestamps.
    invalid = [
        *[
            "",
            "2024-01-15",
            "2024-1-15 07:00:00",
            " 2024-01-15 07:00:00",
            "2024-01-15 07:00:00\n",
        ],
        *["2024-01-15 07:00:00.5", "2024-01-15 07:00:00Z", "2023-02-29 07:00:00", None],
        *["2024-01-15 24:00:00", "2024-01-15 07:00:60", "0000-01-01 00:00:00"],
        "２０２４-01-15 07:00:00",
    ]
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1500-02-28 00:00:00"]
    strings_df = spark.createDataFrame(
        [(text,) for text in invalid + valid], "text string"
    )

    parsed = dict(strings_df.select("text", parse_timestamp(F.col("text"))).collect())

    assert parsed == dict.fromkeys(invalid) | {text: at(text) for text in valid}


@pytest.mark.parametrize("session_zone", ["UTC", "America/St_Johns", "Asia/Kathmandu"])
@pytest.mark.parametrize("zone", ["America/St_Johns", "Australia/Lord_Howe"])
def test_local_hours_respect_dst_transitions(spark, set_option, session_zone, zone):
    set_option("spark.sql.session.timeZone", session_zone)
    days = map(at, ["2024-03-10", "2024-04-06", "2024-11-03", "1969-12-31"])
    pickups = [
        day + i * timedelta(minutes=7, seconds=-0.5) for day in days for i in range(200)
    ]

    counts_df = hourly_counts(create_trips_df(spark, map(trip, pickups)), zone=zone)

    local_times = [
        time.replace(tzinfo=timezone.utc).astimezone(ZoneInfo(zone)) for time in pickups
    ]
    assert collect_hourly_counts(counts_df) == Counter(
        time.hour for time in local_times
    )
