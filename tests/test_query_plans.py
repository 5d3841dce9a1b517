"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from cabclock.demand import queries as demand
from cabclock.estimates import queries as estimates
from cabclock.estimates import sampling
from cabclock.operators.hourly import hourly_counts
from cabclock.places import queries as places
from cabclock.quality import queries as quality
from cabclock.results import queries as results
from cabclock.sources.dataset import read_trips
from tests.support import get_executed_plan, parametrize_data_dirs, sample_dir

pytestmark = parametrize_data_dirs("sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_batch_audit_shuffles_digests_instead_of_full_rows(spark, data_dir):
    plan = get_executed_plan(quality.audit_batches(spark, data_dir))

    assert not re.search(r"(Exchange|Aggregate|Sort|Window).*vendorid", plan)


def test_sampling_filters_out_most_trips_before_shuffle(spark, data_dir, monkeypatch):
    ranking_inputs = []
    original_rank = sampling._first_arrivals
    monkeypatch.setattr(
        sampling,
        "_first_arrivals",
        lambda *args: ranking_inputs.append(args[0]) or original_rank(*args),
    )
    trips = read_trips(spark, sample_dir("sf0.1"))

    sampling.sample_by_hour(trips, size=1000)

    assert ranking_inputs[0].count() < trips.count() / 20
    assert re.search(
        r"(?s)Exchange hashpartitioning.*EXPM1", get_executed_plan(ranking_inputs[0])
    )


def test_lookup_pushes_down_filter_and_avoids_full_sort(spark, data_dir):
    plan = get_executed_plan(results.lookup_hour(spark, data_dir))

    assert "EqualTo(pickup_hour,19)" in plan
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_hour_requests_use_partial_aggregation_and_broadcast_join(spark, data_dir):
    plan = get_executed_plan(results.answer_hour_requests(spark, data_dir))

    assert (
        "partial_min_by" in plan
        and "BroadcastHashJoin" in plan
        and "Window" not in plan
    )


@pytest.mark.parametrize("report", [places.hourly_hotspots, quality.audit_batches])
def test_rankings_apply_group_limit_before_shuffle(spark, data_dir, report):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(report(spark, data_dir))
    )


@pytest.mark.parametrize(
    ("report", "most_shuffles"),
    [
        (demand.hourly_revenue, 1),
        (demand.hourly_counts_cube, 2),
        (demand.daily_peak_hours, 2),
        (demand.hourly_series, 3),
        (demand.unusual_hours, 3),
        (demand.trips_in_progress, 3),
        (quality.reconcile_fare_totals, 1),
        (quality.net_of_voided_trips, 2),
        (places.cell_net_flow, 1),
        (places.route_flows, 2),
        (places.hourly_hotspots, 3),
        (estimates.approx_hourly_percentiles, 2),
        (estimates.approx_distinct_routes, 2),
    ],
)
def test_report_scans_trips_once(spark, data_dir, report, most_shuffles):
    plan = get_executed_plan(report(spark, data_dir))

    assert plan.count("FileScan") == 1
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin|Python", plan)
