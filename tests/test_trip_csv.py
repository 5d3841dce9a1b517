import gzip

import pytest
from pyspark.sql import functions as F

from cabclock.functions.csv_text import field_count
from cabclock.operators.hourly import hourly_counts
from tests.support import (
    HEADER,
    at,
    csv_line,
)

# Synthetic test data containing malformed CSV lines.
MALFORMED_LINES = [
    csv_line("2015-01-15 19:05:39"),
    csv_line("2015-01-16 19:59:59"),
    csv_line("2015-01-15 00:00:00"),
    csv_line("2015-01-15 23:59:59", passenger_count="1.0"),
    csv_line("garbage"),
    csv_line(""),
    csv_line("01/15/2015 07:05:39 PM"),
    csv_line("2015-02-30 10:00:00"),
    csv_line("2015-01-15T07:00:00"),
    csv_line("2015-01-15"),
    csv_line("2015-01-15T10:00:00+02:00"),
    csv_line("2015-03-08 02:30:00"),
    "13,2015-01-15 03:00:00",
    csv_line("2015-01-15 04:00:00") + ",extra",
    HEADER,
    csv_line("2015-01-15 19:05:39"),
]


def test_field_count_ignores_quoted_delimiters(spark):
    expected = {
        "a": 1,
        ",,": 3,
        '"a,b",c': 2,
        '"a"",b",c': 2,
        '5",6"': 2,
        f'"{"a," * 50_000}"': 1,
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")

    assert (
        dict(lines_df.select("line", field_count(F.col("line"))).collect()) == expected
    )
