"""Time expressions on ``timestamp_ntz`` columns, independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` are deliberately avoided: they convert
through the session time zone, which shifts timestamps that fall into a daylight-saving gap.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
SECONDS_PER_HOUR = 3600

_EPOCH = date(1970, 1, 1)

# Matches exactly yyyy-MM-dd HH:mm:ss, the canonical timestamp format in trip files.
_CANONICAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Matches an integer from 0 to 23 in ASCII digits, with optional leading zeros.
_HOUR_PATTERN = r"\A0*([0-9]|1[0-9]|2[0-3])\z"


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(**duration: float) -> Column:
    """Return an interval literal from ``timedelta`` keyword arguments."""
    return F.lit(timedelta(**duration))


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )


def from_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to an instant."""
    return F.timestamp_seconds(
        _exact_seconds(timestamp - timestamp_ntz_literal(_EPOCH))
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.unix_micros(from_utc_ntz(timestamp))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in the canonical format. Return null for other formats or invalid times."""
    return F.when(
        text.rlike(_CANONICAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_hour(text: Column) -> Column:
    """Parse a string of digits as an hour of day. Return null for anything else."""
    return F.regexp_extract(text, _HOUR_PATTERN, 1).try_cast("int")


def hour_of_day(timestamp: Column, zone: str | None = None) -> Column:
    """Extract the hour (0 to 23), first converting from UTC to ``zone`` if one is given."""
    if zone is not None:
        # ``convert_timezone`` is equivalent, but resolves both time zones for every row.
        timestamp = to_utc_ntz(F.from_utc_timestamp(from_utc_ntz(timestamp), zone))
    return F.hour(timestamp)


def null_safe_hour_key(hour: Column) -> Column:
    """Return the hour of day as a non-null key, mapping null to 24 so that it sorts last."""
    return F.coalesce(hour, F.lit(HOURS_PER_DAY))


def timestamp_at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``."""
    return F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_at_hour(timestamp.cast("date"), F.hour(timestamp))


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def is_weekend(timestamp: Column) -> Column:
    return iso_weekday(timestamp) >= 6


def traffic_slot(timestamp: Column) -> Column:
    """Return the hourly slot index: 0 to 23 on weekdays, 24 to 47 on weekends."""
    return F.hour(timestamp) + is_weekend(timestamp).cast("int") * HOURS_PER_DAY


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return _exact_seconds(end - start).cast("double")


def is_duration_within(start: Column, end: Column, **max_duration: float) -> Column:
    """Return whether ``end - start`` is positive and at most ``max_duration``."""
    return (end > start) & (end <= start + interval_literal(**max_duration))


def peak_hour(hour: Column, count: Column) -> Column:
    """Aggregate to the hour with the highest count, breaking ties by the earliest hour.

    Expects one row per hour. Count and hour are packed into one number so that Spark uses hash
    aggregation; a struct would force sort-based aggregation.
    """
    max_hour = HOURS_PER_DAY - 1
    return (
        max_hour - F.max(count * HOURS_PER_DAY + (max_hour - hour)) % HOURS_PER_DAY
    ).cast("int")


def _exact_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")
