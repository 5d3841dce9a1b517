import csv
from collections import Counter
from datetime import datetime, timezone

from cabclock.quality import layouts, queries
from tests.support import (
    HEADER,
    csv_line,
    read_file_lines,
    parametrize_data_dirs,
    collect_rows,
)


def hour_in(line: str, separator: str = ",", field: int = 1) -> int | None:
    try:
        timestamp = datetime.fromisoformat(
            next(csv.reader([line], delimiter=separator))[field].strip()
        )
    except (IndexError, ValueError):
        return None
    return (timestamp.astimezone(timezone.utc) if timestamp.tzinfo else timestamp).hour


def test_file_layout_is_detected_from_first_non_blank_line(spark):
    files = {
        1: ["", HEADER, csv_line("2024-01-15 01:00:00")],
        2: [
            'note,"id", "Pickup_Datetime"',
            '"a,""b"",c",7,"2024-01-15T02:00:00"',
            "short",
        ],
        3: [HEADER.replace(",", ";"), "1;2024-01-15 03:00:00;7,25"],
        4: [csv_line("2024-01-15 04:00:00").replace(",", "\t")],
    }
    lines_df = spark.createDataFrame(
        [
            (file_id, *line)
            for file_id, lines in files.items()
            for line in enumerate(lines, 1)
        ],
        "file_id long, line_no long, line string",
    )

    assert set(collect_rows(layouts.detect_file_layouts(lines_df))) == {
        (1, 2, ",", 2, True),
        (2, 1, ",", 3, True),
        (3, 1, ";", 2, True),
        (4, 1, "\t", 2, False),
    }
    counts_df = layouts.hourly_counts_by_header(lines_df)
    assert set(collect_rows(counts_df)) == {
        (1, 1, 1),
        (2, 1, 0),
        (3, 1, 0),
        (4, 1, 0),
        (None, 1, 3),
    }


@parametrize_data_dirs("sf0.01", "awkward", "empty")
def test_counts_by_header_match_per_file_reference_parser(spark, data_dir):
    by_header, by_position = Counter(), Counter()
    files = [
        [line for line in lines if line.strip()]
        for lines in read_file_lines(data_dir).values()
    ]
    for first_line, *rest in filter(None, files):
        separator = max(",;\t", key=first_line.count)
        columns = [name.strip(' "').lower() for name in first_line.split(separator)]
        pickup_index = next(
            (i for i, name in enumerate(columns) if name.endswith("pickup_datetime")), 1
        )
        data_lines = (
            rest
            if hour_in(first_line, separator, pickup_index) is None
            else [first_line, *rest]
        )
        by_header.update(hour_in(line, separator, pickup_index) for line in data_lines)
        by_position.update(map(hour_in, rest))

    counts_df = queries.hourly_counts_by_header(spark, data_dir)

    hours = by_header | by_position
    assert collect_rows(counts_df) == {
        (hour, by_header[hour], by_position[hour]): 1 for hour in hours
    }
