import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cabclock.estimates import queries, sampling, sketches
from cabclock.operators.hourly import hourly_counts
from cabclock.schema import PICKUP_TIME, TRIP_FIELDS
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

HOUR = "hour(tpep_pickup_datetime)"


@parametrize_data_dirs("sf0.1", "awkward", "empty")
def test_stratified_sample_preserves_source_distribution(spark, data_dir):
    trips = fetch_sql_rows(
        data_dir, f"SELECT {HOUR}, vendorid, {PICKUP_TIME} FROM trips"
    )

    sample_df = queries.sample_trips_by_hour(spark, data_dir)

    sampled_rows = sample_df.select("pickup_hour", "vendorid", PICKUP_TIME).collect()
    assert Counter(row[0] for row in sampled_rows) == {
        hour: min(count, -(-count * 10_000 // len(trips)))
        for hour, count in Counter(row[0] for row in trips).items()
    }
    fields = list(TRIP_FIELDS)
    assert (
        sample_df.select(fields)
        .exceptAll(read_trips(spark, data_dir).select(fields))
        .isEmpty()
    )

    sampled_vendor_counts = Counter(row[1] for row in sampled_rows)
    for vendor, count in Counter(row[1] for row in trips).items():
        assert sampled_vendor_counts[vendor] / len(sampled_rows) == pytest.approx(
            count / len(trips), abs=0.03
        )
    times, sampled_times = (
        sorted(row[2] for row in rows if row[2]) for rows in (trips, sampled_rows)
    )
    for time in sampled_times:
        expected_cdf = bisect_left(times, time) / len(trips)
        assert (
            abs(bisect_left(sampled_times, time) / len(sampled_rows) - expected_cdf)
            <= 0.03
        )


@pytest.fixture(scope="module")
def copied_trips(spark):
    """Build three equal-sized groups: one repeated trip, trips with ten copies, and unique trips."""
    start = at("2024-01-15 19:00")
    return create_trips_df(
        spark,
        [trip(vendorid=1)] * 3000
        + [trip(start + timedelta(seconds=i // 10), vendorid=2) for i in range(3000)]
        + [trip(start + timedelta(seconds=i), vendorid=3) for i in range(3000)],
    )


def test_duplicate_rows_are_sampled_individually(copied_trips):
    sample_df = sampling.sample_by_hour(copied_trips, size=1800)

    vendor_counts = collect_rows(sample_df, "vendorid")
    assert sum(vendor_counts.values()) == 1800
    assert vendor_counts == pytest.approx({(1,): 600, (2,): 600, (3,): 600}, abs=60)
    # A 20% sample of 300 trips with ten copies each should contain about 268 distinct trips.
    assert len(collect_rows(sample_df.where("vendorid = 2"))) == pytest.approx(
        268, abs=20
    )


def test_sample_depends_only_on_seed(copied_trips, monkeypatch):
    sampled_rows = collect_rows(sampling.sample_by_hour(copied_trips, size=500, seed=1))
    assert (
        collect_rows(sampling.sample_by_hour(copied_trips, size=500, seed=2))
        != sampled_rows
    )

    repartitioned_df = copied_trips.repartition(5, F.rand(1))
    monkeypatch.setattr(sampling, "_SAFETY_MARGIN", -0.99)
    assert (
        collect_rows(sampling.sample_by_hour(repartitioned_df, size=500, seed=1))
        == sampled_rows
    )


@parametrize_data_dirs("sf0.1", "awkward", "empty")
def test_approx_hourly_counts_are_within_error_bounds(spark, data_dir):
    exact = Counter(
        hour for (hour,) in fetch_sql_rows(data_dir, f"SELECT {HOUR} FROM trips")
    )

    actual = sorted(queries.approx_hourly_counts(spark, data_dir).collect())

    assert [row.pickup_hour for row in actual] == list(range(24))
    for hour, estimate, error in actual:
        assert estimate % 10 == 0 and (exact[hour] or not estimate)
        assert abs(estimate - exact[hour]) <= 30 + 15 * math.sqrt(exact[hour])
        assert error == pytest.approx(3 * math.sqrt(estimate))


@parametrize_data_dirs("sf0.1", "awkward", "empty")
def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = {
        (hour, measure): sorted(values)
        for measure in ("trip_distance", "total_amount")
        for hour, values in fetch_sql_rows(
            data_dir,
            f"SELECT {HOUR}, list({measure}) FROM trips WHERE isfinite({measure}) GROUP BY 1",
        )
    }

    actual = queries.approx_hourly_percentiles(spark, data_dir).collect()

    assert Counter(row[:3] for row in actual) == {
        (*key, len(v)): 1 for key, v in groups.items()
    }
    for hour, measure, count, *estimates in actual:
        values = groups[hour, measure]
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@parametrize_data_dirs("sf0.1", "awkward", "empty")
def test_approx_distinct_routes_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT coalesce({HOUR}, -1), count(*),
            count(DISTINCT ({build_cell_sql("pickup", 1000)}, {build_cell_sql("dropoff", 1000)}))
        FROM trips
        WHERE {HOUR} IS NOT NULL AND {has_position("pickup")} AND {has_position("dropoff")}
        GROUP BY ROLLUP ({HOUR}) HAVING count(*) > 0 ORDER BY 1""",
    )

    actual = sorted(queries.approx_distinct_routes(spark, data_dir).collect())

    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )
    trips_df = read_trips(spark, data_dir)
    actual_with_duplicates = sketches.estimate_distinct_routes(
        trips_df.union(trips_df).repartition(7)
    ).collect()
    assert [row[2] for row in sorted(actual_with_duplicates)] == [
        row[2] for row in actual
    ]
