"""Check that deterministic reports match their reference SQL run in DuckDB."""

from importlib import import_module
from pathlib import Path

import pytest

import cabclock
from cabclock.errors import NotFoundError
from cabclock.operators import joins
from tests.support import assert_matches_sql, parametrize_data_dirs

SQL_FILES = {
    path.stem: path
    for path in sorted(Path(cabclock.__file__).parent.glob("*/sql/*.sql"))
}
EXPECTED_EMPTY_TABLE_ERRORS = {"result_scan": NotFoundError}


def assert_report_matches_sql(spark, name: str, data_dir: str) -> None:
    path = SQL_FILES[name]
    report = getattr(import_module(f"cabclock.{path.parents[1].name}.queries"), name)
    assert_matches_sql(report(spark, data_dir), path.read_text("utf-8"), data_dir)


@parametrize_data_dirs("awkward")
@pytest.mark.parametrize("name", ["vendor_silences", "hotspot_regions"])
def test_report_matches_sql_with_broadcast_joins_disabled(
    spark, name, data_dir, monkeypatch, set_option
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_report_matches_sql(spark, name, data_dir)
