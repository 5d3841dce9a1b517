"""Incremental counts per clock hour, so late-arriving trips need no full recomputation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.demand.calendar import count_by_clock_hour
from cabclock.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)


def applied_loads(table: VersionedTable) -> list[int]:
    """Return the ids of the loads applied to the table, in merge order."""
    return table.note().get("applied_loads", [])


def merge_load(trips: DataFrame, load_id: int, table: VersionedTable) -> bool:
    """Merge a load's trips into the stored counts; return False if the load was already applied.

    Only this load's trips are read. The counts and the list of applied loads are committed
    atomically, so a load that is replayed, or retried after an interruption, counts exactly once.
    """
    applied_ids = applied_loads(table)
    if load_id in applied_ids:
        _log.info("Load %d is already in %s", load_id, table.path)
        return False
    new_counts = count_by_clock_hour(trips).select(
        "hour_start",
        "trip_count",
        F.lit(load_id).cast("int").alias("first_load"),
        F.lit(load_id).cast("int").alias("last_load"),
    )
    combined = table.read(new_counts.schema).unionByName(new_counts)
    merged = combined.groupBy("hour_start").agg(
        F.sum("trip_count").alias("trip_count"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
    table.replace(merged, note={"applied_loads": [*applied_ids, load_id]})
    _log.info("Merged load %d into %s", load_id, table.path)
    return True
