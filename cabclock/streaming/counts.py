"""Maintain trip counts per pickup hour from a trip stream."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabclock.errors import WriteConflictError
from cabclock.functions.clock import null_safe_hour_key
from cabclock.functions.hashing import trip_digest
from cabclock.functions.numbers import sum_or_zero
from cabclock.operators.hourly import hourly_counts, with_pickup_hour
from cabclock.operators.inputs import cached
from cabclock.schema import COUNT_SCHEMA
from cabclock.sources.result_store import ResultStore
from cabclock.sources.versioned import VersionedTable
from cabclock.streaming.runtime import (
    StreamSettings,
    merge_into_table,
    start_foreach_batch,
)

_log = logging.getLogger(__name__)


def refresh_counts(
    trips: DataFrame, store: ResultStore, settings: StreamSettings
) -> list[StreamingQuery]:
    """Overwrite the stored result with the cumulative trip counts on each micro-batch.

    The store is left unchanged until the first trip arrives.
    """
    store = store.for_sole_writer()

    def write_batch(counts: DataFrame, _batch_id: int) -> None:
        with cached(counts):
            if trip_total := _sum_trip_counts(counts):
                _log.info(
                    "Run %d: %d trips so far", store.overwrite(counts), trip_total
                )

    return [
        start_foreach_batch(
            hourly_counts(trips),
            write_batch,
            _with_single_state_partition(settings),
            "counts",
        )
    ]


def append_runs(
    trips: DataFrame,
    store: ResultStore,
    settings: StreamSettings,
    first_run_id: int = 1,
) -> list[StreamingQuery]:
    """Append the cumulative trip counts as a run for each micro-batch that has new trips.

    Run ids start at ``first_run_id``, which must exceed all pre-existing run ids in the store and
    stay the same across restarts. A replayed batch appends only the rows missing from its run.
    """
    store = store.for_sole_writer()
    stream_runs = store.read().where(F.col("run_id") >= first_run_id)
    last_run_id, stored_total = _get_last_run(stream_runs) or (first_run_id - 1, 0)

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        nonlocal stored_total
        run_id = first_run_id + batch_id
        if last_run_id > run_id:
            raise WriteConflictError(
                f"Run {run_id} cannot follow the stored run {last_run_id}"
            )
        with cached(counts):
            trip_total = _sum_trip_counts(counts)
            if trip_total == stored_total:
                return
            if run_id == last_run_id:
                counts = _exclude_written_hours(
                    counts, stream_runs.where(F.col("run_id") == run_id)
                )
            store.append(counts, run_id)
        stored_total = trip_total
        _log.info("Run %d: %d trips so far", run_id, trip_total)

    return [
        start_foreach_batch(
            hourly_counts(trips),
            write_batch,
            _with_single_state_partition(settings),
            "counts",
        )
    ]


def count_distinct_trips(
    trips: DataFrame, table: VersionedTable, settings: StreamSettings
) -> list[StreamingQuery]:
    """Maintain a table of hourly counts of deduplicated trips.

    Duplicates can arrive at any time, so a digest of every distinct trip is kept in on-disk state.
    An aggregation is used instead of ``dropDuplicates``, which would shuffle all duplicates of a
    trip to one task: a trip is new if it was first and last seen in the same micro-batch.
    """
    trip_digests = with_pickup_hour(trips).select(
        "pickup_hour",
        trip_digest().alias("digest"),
        F.current_timestamp().alias("refresh_time"),
    )
    is_new = F.min("refresh_time") == F.max("refresh_time")
    distinct_trips = trip_digests.groupBy("pickup_hour", "digest").agg(
        is_new.alias("is_new")
    )

    def merge_new_trips(new_trips: DataFrame) -> DataFrame:
        combined = new_trips.withColumn("trip_count", F.lit(1)).unionByName(
            table.read(COUNT_SCHEMA)
        )
        return combined.groupBy("pickup_hour").agg(
            F.sum("trip_count").alias("trip_count")
        )

    new_trips = distinct_trips.where("is_new").select("pickup_hour")
    rocksdb_settings = replace(settings, state_on_disk=True)
    return [
        merge_into_table(
            new_trips, merge_new_trips, table, rocksdb_settings, "distinct"
        )
    ]


def _with_single_state_partition(settings: StreamSettings) -> StreamSettings:
    """Default to one state partition: each writes files per batch, and there are only 25 keys."""
    return replace(settings, state_partitions=settings.state_partitions or 1)


def _sum_trip_counts(counts: DataFrame) -> int:
    return counts.agg(sum_or_zero(F.col("trip_count"))).first()[0]


def _get_last_run(stored_counts: DataFrame) -> tuple[int, int] | None:
    """Return the highest run id and that run's total trip count."""
    return (
        stored_counts.groupBy("run_id")
        .sum("trip_count")
        .orderBy(F.desc("run_id"))
        .first()
    )


def _exclude_written_hours(counts: DataFrame, written: DataFrame) -> DataFrame:
    join_key = null_safe_hour_key(F.col("pickup_hour"))
    return counts.join(
        written.select(join_key.alias("slot")), join_key == F.col("slot"), "left_anti"
    )
