"""The trip CSV dialect and parsing expressions, shared by files, streams and raw line tables."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.functions.clock import parse_timestamp, to_utc_ntz
from cabclock.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_FIELDS, TRIP_SCHEMA

# Malformed fields become null, quoting follows RFC 4180, and timestamps without an offset are UTC.
CSV_DIALECT = {"mode": "PERMISSIVE", "escape": '"', "timeZone": "UTC"}

# A line never contains a newline, so using one as the delimiter reads each line as a single field.
WHOLE_LINE_OPTIONS = {"sep": "\n", "quote": ""}

_TIME_FIELDS = (PICKUP_TIME, DROPOFF_TIME)
_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,]*+"
_TRIP_FIELDS_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(TRIP_FIELDS) - 1}}}"
)
_YEAR_PREFIX_PATTERN = r"\A[\x00- ]*[+-]?\d{4}"

# Spaces, double quotes and byte-order marks, which may surround a column name.
_HEADER_PADDING_CHARS = ' "\ufeff'


def is_blank(line: Column) -> Column:
    """Return whether a line has only spaces and control characters. Readers skip such lines."""
    return ~line.rlike(r"[^\x00- ]")


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quoted fields."""
    stripped = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def with_trip_fields(lines: DataFrame) -> DataFrame:
    """Add the 19 typed columns parsed from ``line``. Missing, empty or malformed fields are null.

    The pickup time is extracted separately, so jobs that need only that column skip the full parse.
    """
    line = F.col("line")
    parsed = lines.withColumns(
        {
            "_record": _record(line, as_text=_TIME_FIELDS),
            "_pickup": extract_field(line, PICKUP_TIME),
        }
    )
    fields = {name: F.col("_record")[name] for name in TRIP_FIELDS}
    fields[PICKUP_TIME] = parse_time_field(F.col("_pickup"))
    fields[DROPOFF_TIME] = parse_time_field(fields[DROPOFF_TIME])
    return parsed.withColumns(fields).drop("_record", "_pickup")


def extract_field(line: Column, name: str) -> Column:
    """Extract one field as an unquoted string. The result is null or empty if it is missing."""
    position = TRIP_FIELDS.index(name) + 1
    prefix = F.substring_index(F.concat(line, F.lit("," * position)), ",", position)
    unquoted = F.substring_index(prefix, ",", -1)
    return F.when(line.contains('"'), parse_string_record(line)[name]).otherwise(
        unquoted
    )


def parse_string_record(line: Column) -> Column:
    """Parse a line into a struct of 19 unquoted strings. Missing and empty fields are null."""
    return _record(line, as_text=TRIP_FIELDS)


def parse_time_field(text: Column) -> Column:
    """Parse a field as a UTC ``timestamp_ntz``. A time of day without a date becomes null.

    The canonical format uses a fast path. Other formats are parsed as ``timestamp_ltz``, because
    Spark ignores the UTC offset when parsing a ``timestamp_ntz``.
    """
    instant = F.from_csv(text, "time timestamp_ltz", CSV_DIALECT | WHOLE_LINE_OPTIONS)[
        "time"
    ]
    fallback = F.when(text.rlike(_YEAR_PREFIX_PATTERN), to_utc_ntz(instant))
    return F.coalesce(parse_timestamp(text), fallback)


def normalize_column_name(text: Column) -> Column:
    """Trim the padding from a header column name and lowercase it.

    Only ASCII letters are lowercased: ``lower`` would also turn the Kelvin sign into a k.
    """
    trimmed = F.btrim(text, F.lit(_HEADER_PADDING_CHARS))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def _record(line: Column, as_text: tuple[str, ...]) -> Column:
    """Parse a line into a trip struct, keeping the ``as_text`` fields as strings.

    Extra fields are dropped first because Spark's CSV parser limits the number of columns.
    """
    truncated = F.when(
        line.contains('"'), F.regexp_extract(line, _TRIP_FIELDS_PATTERN, 0)
    )
    truncated = truncated.otherwise(F.substring_index(line, ",", len(TRIP_FIELDS)))
    schema = ", ".join(
        f"{field.name} {'string' if field.name in as_text else field.dataType.simpleString()}"
        for field in TRIP_SCHEMA
    )
    return F.from_csv(truncated, schema, CSV_DIALECT)
