"""Tests for publishing clean counts: intermediate write volume and edge-case validation."""

import pytest
from pyspark.sql import functions as F

from cabclock.operators import joins
from cabclock.plans.publishing import publish_clean_counts, count_by_validation_status
from cabclock.sources import scratch
from tests.support import at, collect_hourly_counts, csv_line, collect_rows, write_csv


def line(hour: int, **fields: str) -> str:
    return csv_line(f"2024-01-15 {hour:02}:00:00", **fields)


@pytest.fixture
def publish(spark, landing, store, table):
    """Return a helper that publishes CSV lines by file ID, given a manifest of (ID, name) pairs."""

    def run(lines_by_file_id: dict[int, list[str]], manifest: list[tuple]) -> None:
        for file_id, lines in lines_by_file_id.items():
            write_csv(landing / f"file_id={file_id}" / "a.csv", *lines)
        manifest_df = spark.createDataFrame(
            [(*entry, at("2024-01-16")) for entry in manifest],
            "file_id long, file_name string, arrived_at timestamp_ntz",
        )
        publish_clean_counts(str(landing), manifest_df, store, table)

    return run


def test_trips_without_duplicates_or_voids_are_materialized_once(
    publish, store, monkeypatch
):
    written_dfs, original_write = [], scratch._write
    monkeypatch.setattr(
        scratch,
        "_write",
        lambda *args: written_dfs.append(original_write(*args)) or written_dfs[-1],
    )
    unique_lines = [line(7, total_amount=str(amount)) for amount in range(1000)]
    duplicate_lines = [line(8), line(8)]
    voided_lines = [line(9), line(9, total_amount="-13.25")]

    publish({1: unique_lines + duplicate_lines + voided_lines}, [(1, "a")])

    assert collect_hourly_counts(store.read()) == {7: 1000, 8: 1}
    assert sum(df.count() for df in written_dfs) < 1100


@pytest.mark.parametrize("setting", ["broadcasts", "no broadcasts", "equal hashes"])
def test_edge_case_trips_get_expected_validation_status(
    publish, store, table, monkeypatch, set_option, setting
):
    if setting == "no broadcasts":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    if setting == "equal hashes":
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 1)
    void_fields = {"total_amount": "-13.25"}
    # The malformed lines and fields are synthetic.
    edge_case_lines = [
        *[
            line(1, vendorid=""),
            line(1, vendorid=""),
            line(1, vendorid="", **void_fields),
        ],
        *[
            line(2, total_amount=text)
            for text in ("", "junk", "NaN", "NaN", "0", "-0.0")
        ],
        *[line(3, total_amount=text) for text in ("Inf", "-Inf")],
        *[line(4, store_and_fwd_flag=text) for text in ("", "", "N", "n")],
        *[line(5, **void_fields), line(5, vendorid="2")],
        *[line(6, extra="2"), line(6, **void_fields), "junk", "junk"],
    ]
    lines_by_file_id = {
        1: [line(7)],
        2: edge_case_lines,
        3: [line(4), line(6, extra="1")],
        4: [line(7, **void_fields)],
    }
    lines_by_file_id[5] = [line(7)]

    publish(
        lines_by_file_id,
        [(1, None), (2, None), (3, "a"), (5, "b"), (5, "b"), (None, "a")],
    )

    assert collect_hourly_counts(store.read()) == {2: 3, 4: 3, 5: 1, 6: 1, 7: 1}
    assert collect_rows(
        table.read(), "file_id", F.hour("tpep_pickup_datetime"), "verdict"
    ) == {
        (1, 7, "superseded"): 1,
        (2, None, "bad_time"): 2,
        (2, 2, "duplicate"): 3,
        **{
            (file_id, hour, "duplicate"): 1
            for file_id, hour in [(2, 1), (2, 4), (3, 4), (5, 7)]
        },
        **{(2, hour, "void"): 1 for hour in (1, 3, 5, 6)},
        **{
            (file_id, hour, "cancelled"): 1
            for file_id, hour in [(2, 1), (2, 3), (3, 6)]
        },
    }


@pytest.mark.parametrize(("hour", "verdict"), [(7, "counted"), (23, "bad_time")])
def test_handles_empty_quarantine_or_store(publish, store, table, hour, verdict):
    publish({1: [line(hour)]}, [(1, "a")])

    assert collect_rows(count_by_validation_status(store, table)) == {
        (hour, verdict, 1): 1
    }
