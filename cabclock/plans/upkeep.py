"""Maintenance jobs for a result store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cabclock.operators.hourly import hourly_counts
from cabclock.results.audit import compare_with_recount
from cabclock.results.serving import get_latest_per_hour
from cabclock.sources.result_store import FolderStore, ResultStore
from cabclock.sources.trip_csv import read_trip_csv

_log = logging.getLogger(__name__)


def compact_store(store: FolderStore) -> None:
    """Compact the store by keeping only the latest row for each hour, unchanged.

    The old version stays current until the new one is committed, so an interruption loses no data.
    Document collections cannot guarantee that and are rejected. Old versions written by this process
    are deleted immediately; those written by other processes are logged for their owners to delete.
    """
    if not isinstance(store, FolderStore):
        raise TypeError("Only a folder store can be compacted safely")
    stored = store.read()
    if stored.isEmpty():
        _log.warning("%s holds nothing to compact", store.table.path)
        return
    store.replace_rows(get_latest_per_hour(stored))
    store.table.release()
    for path in store.table.superseded_paths():
        _log.warning("%s is no longer read and can be deleted", path)


def verify_store(spark: SparkSession, input_path: str, store: ResultStore) -> DataFrame:
    """Recompute counts from trip CSV files and report stale stored hours. Nothing is written."""
    return compare_with_recount(
        store.read(), hourly_counts(read_trip_csv(spark, input_path))
    )
