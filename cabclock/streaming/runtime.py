"""Start and await streaming queries, and write their micro-batches exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabclock.errors import WriteConflictError
from cabclock.sources.dated import DatePartitionedTable
from cabclock.sources.scratch import scratch_path
from cabclock.sources.versioned import VersionedTable

DEFAULT_INTERVAL_SECONDS = 10.0

_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Threads that start queries concurrently must not restore each other's session options.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Settings for a streaming job. Restarting with the same checkpoint resumes the job."""

    # Checkpoint directory on shared storage, exclusive to this job.
    checkpoint: str
    # Process the available data and stop, instead of triggering at the interval.
    once: bool = False
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS
    # Defaults to the session's shuffle partitions. Fixed by the checkpoint on first start.
    state_partitions: int | None = None
    # Keep state in RocksDB instead of executor memory.
    state_on_disk: bool = False
    # A backlog is processed in micro-batches of about this size, each committed separately.
    refresh_gigabytes: float = 256.0

    @classmethod
    def scratch(cls, spark: SparkSession) -> "StreamSettings":
        """Create settings for a one-off run with a temporary checkpoint."""
        return cls(scratch_path(spark), once=True)

    @property
    def source_options(self) -> dict[str, str]:
        """Reader options to pass to the job's streaming source."""
        return {"maxBytesPerTrigger": str(max(1, round(self.refresh_gigabytes * 1e9)))}


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    settings: StreamSettings,
    name: str,
) -> StreamingQuery:
    """Call ``batch_fn`` on each micro-batch with the complete aggregate and zero-based batch id.

    The last batch may be replayed after a restart.
    """
    writer = stream.writeStream.outputMode("complete").foreachBatch(batch_fn)
    return _start_query(stream.sparkSession, writer, settings, name)


def append_to_table(
    stream: DataFrame,
    path: str,
    settings: StreamSettings,
    name: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append rows to a Parquet table. Spark readers see each batch atomically and exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(stream.sparkSession, writer, settings, name)


def merge_into_table(
    stream: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    table: VersionedTable | DatePartitionedTable,
    settings: StreamSettings,
    name: str,
) -> StreamingQuery:
    """Overwrite a table with ``merge_fn`` applied to each micro-batch's new and updated rows.

    The batch id is committed with the data, so a replayed batch is not merged twice.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_commit = table.note()
        batch_commit = {"checkpoint": settings.checkpoint, "refresh": batch_id}
        if last_commit == batch_commit:
            # Spark commits a batch's state only if all of its rows are evaluated.
            batch_df.write.format("noop").mode("append").save()
        elif last_commit.get("refresh", -1) == batch_id - 1:
            table.replace(merge_fn(batch_df), note=batch_commit)
        else:
            raise WriteConflictError(
                f"{table.path} is out of step with {settings.checkpoint}"
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(merge_batch)
    return _start_query(stream.sparkSession, writer, settings, name)


def wait_for(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings, name: str
) -> StreamingQuery:
    if settings.once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.interval_seconds:f} seconds")
    options = dict(_ROCKSDB_STATE_OPTIONS) if settings.state_on_disk else {}
    if settings.state_partitions is not None:
        options["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    with _QUERY_START_LOCK, _override_session_options(spark, options):
        return writer.option(
            "checkpointLocation", f"{settings.checkpoint}/{name}"
        ).start()


@contextmanager
def _override_session_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set session options. A query copies them on start, so they need not persist."""
    original_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
