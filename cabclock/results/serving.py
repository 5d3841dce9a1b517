"""Serve full scans and single-hour lookups from the result store, as rows and as JSON."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.errors import InvalidHourError, NotFoundError
from cabclock.functions.clock import HOURS_PER_DAY
from cabclock.sources.result_store import ResultStore

# Sorting by these columns gives the order in which rows were written.
STORAGE_ORDER = ("run_id", "storage_id")


def validate_hour(hour: int) -> int:
    """Return ``hour`` if it is an integer from 0 to 23, otherwise raise ``InvalidHourError``."""
    if (
        isinstance(hour, bool)
        or not isinstance(hour, int)
        or not 0 <= hour < HOURS_PER_DAY
    ):
        raise InvalidHourError(f"Hour must be between 0 and 23, not {hour!r}")
    return hour


def drop_storage_id(stored_counts: DataFrame) -> DataFrame:
    """Drop the storage metadata columns."""
    return stored_counts.drop("_id", "storage_id", "run_id", "stored_at")


def with_json(counts: DataFrame) -> DataFrame:
    """Add ``doc``, the row serialized as JSON. A null hour is written as an explicit null."""
    doc = F.to_json(
        F.struct("pickup_hour", "trip_count"), {"ignoreNullFields": "false"}
    )
    return counts.withColumn("doc", doc)


def all_counts(store: ResultStore) -> DataFrame:
    """Return the counts of all runs with their JSON. Raise ``NotFoundError`` if there are none."""
    stored_counts = store.read()
    if stored_counts.isEmpty():
        raise NotFoundError("No data found")
    return with_json(drop_storage_id(stored_counts))


def export_counts(store: ResultStore, output_dir: str) -> DataFrame:
    """Write ``all_counts`` to a new folder as JSON Lines and return the counts."""
    counts = all_counts(store)
    counts.drop("doc").write.json(output_dir, ignoreNullFields=False)
    return counts


def counts_of_hour(store: ResultStore, hour: int) -> DataFrame:
    """Return the counts stored for an hour across all runs, or no rows if there are none."""
    return drop_storage_id(_read_rows_for_hour(store, hour))


def get_first_count_for_hour(store: ResultStore, hour: int) -> DataFrame:
    """Return an hour's first stored count with its JSON, or no rows if there is none."""
    return with_json(
        drop_storage_id(
            _read_rows_for_hour(store, hour).orderBy(*STORAGE_ORDER).limit(1)
        )
    )


def lookup_hour(store: ResultStore, hour: int) -> DataFrame:
    """Like ``get_first_count_for_hour``, but raise ``NotFoundError`` if the hour has no count."""
    if _read_rows_for_hour(store, hour).isEmpty():
        raise NotFoundError(f"No data found for hour {hour}")
    return get_first_count_for_hour(store, hour)


def get_first_per_hour(stored_counts: DataFrame) -> DataFrame:
    """Return the first stored row for each hour, including the null hour."""
    return _select_one_per_hour(stored_counts, F.min_by)


def get_latest_per_hour(stored_counts: DataFrame) -> DataFrame:
    """Return the latest stored row for each hour, including the null hour."""
    return _select_one_per_hour(stored_counts, F.max_by)


def _read_rows_for_hour(store: ResultStore, hour: int) -> DataFrame:
    validate_hour(hour)
    return store.read().where(F.col("pickup_hour") == hour)


def _select_one_per_hour(
    stored_counts: DataFrame, agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    """Deduplicate by hour using an aggregate, not a window, so each task shuffles one row per hour."""
    row = agg_func(F.struct(*stored_counts.columns), F.struct(*STORAGE_ORDER))
    return stored_counts.groupBy("pickup_hour").agg(row.alias("row")).select("row.*")
