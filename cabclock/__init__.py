"""Hour-of-day analytics for cab trip records, as PySpark batch and streaming jobs."""

from cabclock.errors import EmptyDatasetError, InvalidHourError, NotFoundError
from cabclock.operators.hourly import hourly_counts, with_pickup_hour
from cabclock.results.serving import all_counts, lookup_hour
from cabclock.sources.result_store import open_store
from cabclock.sources.versioned import VersionedTable
from cabclock.streaming.counts import refresh_counts
from cabclock.streaming.runtime import StreamSettings, wait_for

__all__ = [
    "EmptyDatasetError",
    "InvalidHourError",
    "NotFoundError",
    "StreamSettings",
    "VersionedTable",
    "all_counts",
    "hourly_counts",
    "lookup_hour",
    "open_store",
    "refresh_counts",
    "wait_for",
    "with_pickup_hour",
]
