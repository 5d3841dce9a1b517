"""Small synthetic test tables covering ties, boundary values, nulls and hot keys."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cabclock.schema import (
    CHARGE_FIELDS,
    RECEIVED_TRIP_SCHEMA,
    STORED_COUNT_SCHEMA,
    TRIP_FIELDS,
)
from tests.support import HEADER, at, csv_line, trip

_TIMESTAMP_TYPE = pa.timestamp("us")
_SCHEMAS = {
    "trips": to_arrow_schema(RECEIVED_TRIP_SCHEMA),
    "stored_counts": to_arrow_schema(STORED_COUNT_SCHEMA),
    "trip_lines": pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
    ),
    "trip_files": pa.schema(
        {"file_id": pa.int64(), "file_name": pa.string(), "arrived_at": _TIMESTAMP_TYPE}
    ),
    "hour_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "requested_at": _TIMESTAMP_TYPE,
            "hour_text": pa.string(),
        }
    ),
    "events": pa.schema({"event_id": pa.int64(), "ts": _TIMESTAMP_TYPE}),
}

# Daylight saving transitions, the jobs' cutoff dates, and outliers from misconfigured clocks.
_DAYS = [
    *["2024-03-10"] * 3,
    *[
        "2024-11-03",
        "2024-01-01",
        "2024-01-08",
        "2024-01-31",
        "2024-02-25",
        "2024-02-26",
    ],
    *[
        "2024-02-29",
        "2024-03-03",
        "2024-03-17",
        "2024-03-18",
        "2024-03-25",
        "2024-03-31",
    ],
    *["1969-12-31", "1901-06-01", "2041-07-19"],
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 1e9]
_EDGE_CASE_TEXTS = {
    "tpep_pickup_datetime": [
        *[
            "",
            " ",
            "noon",
            "2024-02-30 10:00:00",
            "2024-01-15 24:00:00",
            "2024-01-15 10:60:00",
        ],
        *[
            "01/15/2024 07:05:39 PM",
            "2024-01-15",
            "2024-01-15T07:00:00",
            " 2024-01-15 08:00:00 ",
        ],
        *[
            "2024-01-15T23:30:00-05:00",
            "2024-01-15 00:10:00+05:30",
            "2024-01-15T10:00:00Z",
        ],
        *[
            "2024-01-15 18:59:59.999999",
            '"2024-03-10 02:30:00"',
            "0000-00-00 00:00:00",
            '""',
        ],
    ],
    "tpep_dropoff_datetime": ["", "later", "2024-11-03T01:30:00.5Z"],
    "passenger_count": [
        "",
        "1.0",
        " 1",
        "+2",
        "-0",
        "007",
        "2147483648",
        "-2147483648",
        '"3"',
    ],
    "fare_amount": [
        "",
        " ",
        "$9.5",
        '"7,25"',
        " 9.5 ",
        "1e2",
        "-.5",
        "5.",
        "1E-2",
        "1e",
    ],
    "store_and_fwd_flag": [
        "",
        '""',
        " n ",
        '"a,b"',
        "Ｎ",
        "#",
        "back\\",
        '"back\\"',
        "N" * 5000,
    ],
}
_EDGE_CASE_HEADERS = [
    HEADER.upper(),
    "\ufeff" + HEADER,
    ", ".join(f'"{name}"' for name in TRIP_FIELDS),
    ",".join(reversed(TRIP_FIELDS)),
    ",".join([*TRIP_FIELDS[:-1], TRIP_FIELDS[0]]),
    HEADER + ",note",
    HEADER.replace(",", ";"),
    HEADER.replace("k", "\N{KELVIN SIGN}"),
    csv_line(),
]
_EDGE_CASE_HOURS = [
    None,
    "",
    "24",
    "-1",
    "+8",
    " 8",
    "8\n",
    "８",
    "19.0",
    "0" * 400 + "7",
    "9" * 400,
]


def write_edge_case_tables(output_dir: Path, rows: int, seed: int = 1) -> str:
    """Write all tables with about ``rows`` trips, and return the output directory."""
    rng = random.Random(seed)
    trips = _generate_trips(rng, rows)
    tables = {
        "trips": trips,
        "stored_counts": _generate_stored_counts(rng, rows // 3),
        "trip_lines": _generate_lines(rng, files=rows // 200),
        "trip_files": _files(rng, files=rows // 200),
        "hour_requests": _generate_requests(rng, rows // 5),
        "events": [{"event_id": 1, "ts": row["tpep_pickup_datetime"]} for row in trips],
    }
    for name, records in tables.items():
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, _SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_timestamp(rng: random.Random) -> datetime:
    """Generate a timestamp within one microsecond of a 15-minute boundary."""
    offset = timedelta(
        minutes=15 * rng.randrange(97), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return at(rng.choice(_DAYS)) + offset


def _generate_trips(rng: random.Random, rows: int) -> list[dict]:
    trips = []
    for _ in range(rows):
        case_selector = rng.random()
        if case_selector < 0.33:
            row = trip("2024-03-10 02:30")
        elif case_selector < 0.35:
            row = dict.fromkeys(TRIP_FIELDS)
        elif case_selector < 0.45 and trips:
            row = dict(rng.choice(trips))
            if case_selector < 0.40 and row["total_amount"] is not None:
                row["total_amount"] *= -1
        else:
            row = _generate_trip(rng)
        delay = timedelta(hours=rng.choice([-1, 0, 1, 24, 25, 25, 900]))
        received_at = (row["tpep_pickup_datetime"] or _generate_timestamp(rng)) + delay
        trips.append(
            row
            | {"batch_id": rng.choice([-5, 1, 1, 2, 3, 9]), "received_at": received_at}
        )
    return trips


def _generate_trip(rng: random.Random) -> dict:
    row = trip(
        _generate_timestamp(rng),
        minutes=rng.choice([-5, 0, 1, 7.5, 15, 15, 60, 180, 180.001, 1440, 1440.001]),
        vendorid=rng.choice([1, 1, 1, 2, 2, 4, -7]),
        trip_distance=rng.choice([0.01, 100.0, 100.01, *[rng.uniform(0.1, 20)] * 7]),
        payment_type=rng.choice([1, 1, 2, 4]),
        store_and_fwd_flag=rng.choice(["N", "N", "n", "N ", ""]),
        total_amount=13.25 + rng.choice([0, 0, 0, 0.004, 0.006, 5]),
    )
    for endpoint in ("pickup", "dropoff"):
        row[f"{endpoint}_longitude"] = rng.choice(
            [-180.0, 180.5, *[rng.gauss(-41.3, 0.004)] * 20]
        )
        row[f"{endpoint}_latitude"] = rng.choice(
            [90.0, -0.001, *[rng.gauss(33.7, 0.004)] * 20]
        )
    if rng.random() < 0.2:
        row[rng.choice(TRIP_FIELDS)] = None
    if rng.random() < 0.2:
        numeric_fields = [
            *CHARGE_FIELDS,
            "total_amount",
            "trip_distance",
            "pickup_latitude",
        ]
        row[rng.choice(numeric_fields)] = rng.choice(_EDGE_CASE_NUMBERS)
    return row


def _generate_stored_counts(rng: random.Random, rows: int) -> list[dict]:
    return [
        {
            "storage_id": storage_id,
            "run_id": rng.choice([7, rng.randrange(-3, 40) * 1000, rng.randrange(20)]),
            "stored_at": _generate_timestamp(rng).replace(
                minute=0, second=0, microsecond=0
            ),
            "pickup_hour": rng.choice([19, 19, 19, None, 0, 7, 23, 24, -1]),
            "trip_count": rng.choice([5, 5, 5, 0, 6]),
        }
        for storage_id in rng.sample(range(-rows, 9 * rows), rows)
    ]


def _generate_requests(rng: random.Random, rows: int) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "requested_at": rng.choice([None, *[_generate_timestamp(rng)] * 9]),
            "hour_text": rng.choice(
                ["19", "19", "019", "0", "5", "23", rng.choice(_EDGE_CASE_HOURS)]
            ),
        }
        for request_id in range(rows)
    ]
    return requests + requests[:1] * (rows // 2)


def _files(rng: random.Random, files: int) -> list[dict]:
    """Generate file metadata. File 0 has lines but no entry; the last entry has no lines."""
    arrival_times = ["2024-01-31 23:59:59", "2024-02-01", "2024-03-01"]
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice(["a.csv", "A.csv", "b.csv", "odd/name %.csv"]),
            "arrived_at": at(rng.choice(arrival_times)),
        }
        for file_id in range(1, files + 1)
    ]


def _generate_lines(rng: random.Random, files: int) -> list[dict]:
    rows = []
    for file_id in range(files):
        header = (
            _EDGE_CASE_HEADERS[file_id - 3]
            if 3 <= file_id < 3 + len(_EDGE_CASE_HEADERS)
            else HEADER
        )
        body = [_generate_line(rng) for _ in range(400 if file_id == 3 else 40)]
        blanks = ["", " \t"][: file_id % 3]
        lines = {1: blanks, 2: [*blanks, header, ""]}.get(
            file_id, [*blanks, header, *body]
        )
        for line_no, line in enumerate(lines, 1):
            rows.append({"file_id": file_id, "line_no": line_no, "line": line})
    return rows


def _generate_line(rng: random.Random) -> str:
    overrides = {
        name: rng.choice(texts)
        for name, texts in _EDGE_CASE_TEXTS.items()
        if rng.random() < 0.3
    }
    line = csv_line(f"{_generate_timestamp(rng):%Y-%m-%d %H:%M:%S}", **overrides)
    truncated = ",".join(csv_line().split(",")[: rng.randrange(1, 19)])
    malformed = [
        "",
        "\t",
        HEADER,
        "# note",
        ",",
        truncated,
        line + ",",
        line + ',"kept, twice"',
    ]
    return rng.choice(malformed) if rng.random() < 0.25 else line
