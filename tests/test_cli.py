import pytest

from cabclock.cli import main
from cabclock.sources.result_store import FolderStore
from cabclock.sources.versioned import VersionedTable
from tests.support import (
    at,
    collect_hourly_counts,
    parametrize_data_dirs,
    trip,
    create_trips_df,
    write_csv,
    write_pickups,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda line: main(line.replace("@", f"{tmp_path}/").split())


def test_count_then_serve(spark, run, tmp_path, capsys):
    write_pickups(tmp_path / "in.csv", 19, 19, 7)

    assert run("count @in.csv @store --cache") == 0
    assert run("recount @in.csv @store --runs 2 --interval-seconds 0") == 0
    assert run("export @store @export") == 0
    assert spark.read.json(str(tmp_path / "export")).count() == 6

    assert run("compact @store") == 0
    capsys.readouterr()
    assert run("lookup @store 19") == 0
    assert capsys.readouterr().out == '{"pickup_hour":19,"trip_count":2}\n'
    assert run("verify @in.csv @store") == 0
    assert capsys.readouterr().out.count("same") == 2
    assert run("folders @store") == 0
    assert collect_hourly_counts(
        spark.read.parquet(capsys.readouterr().out.strip())
    ) == {19: 2, 7: 1}


@pytest.mark.parametrize(
    ("line", "code", "message"),
    [
        ("count @absent.csv @store", 1, "PATH_NOT_FOUND"),
        ("lookup @store 24", 2, "between 0 and 23"),
        ("lookup @store -1", 2, "between 0 and 23"),
        ("lookup @store 5", 3, "No data found for hour 5"),
        ("export @store @export", 3, "No data found"),
        ("count @empty.csv @store", 4, "Dataset is empty"),
    ],
)
def test_failure_reports_expected_exit_code_and_message(
    run, tmp_path, capsys, line, code, message
):
    write_csv(tmp_path / "empty.csv")

    assert run(line) == code
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        ("archive @csv @out", 2),
        ("redeliver @csv @files @out", 2),
        ("publish @csv @files @out @quarantine", 2),
        ("merge @trips 7 @out", 1),
        ("validate @trips @out @quarantine", 5),
        ("deduplicate @trips @out", 1),
        ("stream-refresh @csv/file_id=1/a.csv @out @checkpoint --once", 2),
        ("stream-ingest @csv @out @checkpoint --once", 2),
        ("stream-runs @trips @out @checkpoint --once", 1),
        ("stream-distinct @trips @out @checkpoint --once --state-partitions 1", 1),
        ("stream-hours @trips @out @late @checkpoint --once", 1),
        ("stream-sliding @trips @out @checkpoint --once", 4),
        ("stream-surges @trips 2024-01-15 @out @checkpoint --once", 1),
    ],
)
def test_job_writes_output_table(spark, run, tmp_path, line, rows):
    write_pickups(tmp_path / "csv" / "file_id=1" / "a.csv", 7, 8)
    create_trips_df(spark, [trip()] * 5).write.parquet(str(tmp_path / "trips"))
    files_schema = "file_id long, file_name string, arrived_at timestamp_ntz"
    files_df = spark.createDataFrame([(1, "a.csv", at("2024-01-16"))], files_schema)
    files_df.write.parquet(str(tmp_path / "files"))

    assert run(line) == 0
    assert VersionedTable(spark, str(tmp_path / "out")).read().count() == rows


@parametrize_data_dirs("sf0.001")
def test_count_accepts_sample_output(spark, run, data_dir, tmp_path):
    assert run(f"sample {data_dir}/trips.parquet @sample --size 200") == 0
    assert run("count @sample @store --store-format json") == 0

    counts = collect_hourly_counts(
        FolderStore(spark, str(tmp_path / "store"), "json").read()
    )
    assert 200 <= sum(counts.values()) <= 225


def test_spells_command_prints_tracked_sessions(spark, run, tmp_path, capsys):
    create_trips_df(spark, [trip()] * 5).write.parquet(str(tmp_path / "trips"))

    assert (
        run("stream-spells @trips @out @checkpoint --once") == run("spells @out") == 0
    )

    _, session_line = capsys.readouterr().out.splitlines()
    assert session_line == "-4131,3371,2024-01-15 19:05:00,2024-01-15 19:05:00,5"


def test_export_writes_all_counts_to_stdout(run, tmp_path, capsys):
    write_pickups(tmp_path / "in.csv", 7)
    assert (
        run("recount @in.csv @store --runs 2 --interval-seconds 0 --lowest-run-id 40")
        == 0
    )
    assert "run_id=41" in capsys.readouterr().out

    assert run("export @store -") == 0

    assert capsys.readouterr().out == '{"pickup_hour":7,"trip_count":1}\n' * 2


def test_failed_stage_is_reported_and_persisted_in_stage_log(
    run, tmp_path, capsys, caplog
):
    write_csv(tmp_path / "empty.csv")

    assert run("count @empty.csv @store --log @log") == 4
    assert run("stages @log") == 0

    assert "The ingest stage failed: Dataset is empty" in caplog.text
    assert "1,ingest,failed,empty_input,,Dataset is empty" in capsys.readouterr().out


@parametrize_data_dirs("sf0.01")
def test_summary_is_printed_or_written_without_truncation(
    spark, run, data_dir, tmp_path, capsys
):
    command = f"validate {data_dir}/trips.parquet @valid @quarantine"

    assert run(command) == run(f"{command} --output @summary") == 0

    _, *lines = capsys.readouterr().out.splitlines()
    assert len(lines) == spark.read.parquet(str(tmp_path / "summary")).count() > 50
    assert sum(int(line.split(",")[-1]) for line in lines) == 20_000
