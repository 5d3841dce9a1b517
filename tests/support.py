"""Shared test helpers for building trips and comparing results against DuckDB."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from cabclock.schema import RECEIVED_TRIP_SCHEMA, TRIP_FIELDS

TABLES = (
    "trips",
    "trip_lines",
    "trip_files",
    "stored_counts",
    "hour_requests",
    "events",
)
HEADER = ",".join(TRIP_FIELDS)

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parametrize_data_dirs(*names: str) -> pytest.MarkDecorator:
    """Parametrize a test's ``data_dir`` fixture with the named data directories."""
    return pytest.mark.parametrize("data_dir", names, indirect=True)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(
    pickup: str | datetime | None = "2024-01-15 19:05", minutes: float = 10, **fields
) -> dict:
    """Build a valid trip record lasting ``minutes``, with optional field overrides."""
    pickup_time = at(pickup) if isinstance(pickup, str) else pickup
    return {
        "batch_id": 1,
        "received_at": at("2024-04-04"),
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time
        and pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "pickup_longitude": -41.305,
        "pickup_latitude": 33.715,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "dropoff_longitude": -41.285,
        "dropoff_latitude": 33.695,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.25,
        "total_amount": 13.25,
    } | fields


def create_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(list(trips), RECEIVED_TRIP_SCHEMA)


def csv_line(pickup: str = "2024-01-15 19:05:39", **fields: str) -> str:
    """Format a valid trip as a CSV line, with optional raw-text field overrides."""
    record = trip() | {"tpep_pickup_datetime": pickup} | fields
    return ",".join(str(record[name]) for name in TRIP_FIELDS)


def write_csv(path: Path, *lines: str, header: str | None = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = lines if header is None else (header, *lines)
    path.write_text("".join(f"{line}\n" for line in content), encoding="utf-8")
    return str(path)


def write_pickups(path: Path, *hours: int) -> str:
    """Write a trip CSV with one pickup for each given hour of day and return its path."""
    return write_csv(path, *[csv_line(f"2024-01-15 {hour:02}:30:00") for hour in hours])


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_hourly_counts(df: DataFrame) -> dict:
    """Return ``trip_count`` keyed by ``pickup_hour``, asserting that the hours are unique."""
    pairs = df.select("pickup_hour", "trip_count").collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def read_file_lines(data_dir: str) -> dict[int, list[str]]:
    """Return the ordered lines of each delivered file, keyed by file ID."""
    sql = "SELECT file_id, list(line ORDER BY line_no) FROM trip_lines GROUP BY file_id"
    return dict(fetch_sql_rows(data_dir, sql))


def has_position(endpoint: str) -> str:
    """Build a SQL predicate that checks for valid ``pickup`` or ``dropoff`` coordinates."""
    lon = f"{endpoint}_longitude"
    lat = f"{endpoint}_latitude"
    return f"abs({lon}) <= 180 AND {lon} <> 0 AND abs({lat}) <= 90 AND {lat} <> 0"


def build_cell_sql(endpoint: str, cells_per_degree: int = 100) -> str:
    """Build SQL expressions for the x and y indices of a ``pickup`` or ``dropoff`` grid cell."""
    return f"floor({endpoint}_longitude * {cells_per_degree})::INT, floor({endpoint}_latitude * {cells_per_degree})::INT"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and float rounding."""
    result = connect_duckdb(data_dir).execute(sql)
    columns = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
    ]

    expected = sorted(result.fetchall(), key=_sort_key)
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> list:
    def value_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, value)

    return [value_key(value) for value in row]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other
