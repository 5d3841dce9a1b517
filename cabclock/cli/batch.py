"""CLI commands for batch jobs. ``store`` is a folder or MongoDB URI; ``trips`` is Parquet."""

from itertools import islice
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from cabclock.estimates.sampling import export_sample
from cabclock.plans import cleaning, counting, publishing, upkeep
from cabclock.plans.archive import archive_files
from cabclock.plans.incremental import merge_load
from cabclock.plans.redelivery import apply_deliveries
from cabclock.plans.run_log import read_run_log
from cabclock.results import serving
from cabclock.sources.dated import DatePartitionedTable
from cabclock.sources.result_store import open_store
from cabclock.sources.versioned import VersionedTable
from cabclock.streaming.runtime import DEFAULT_INTERVAL_SECONDS
from cabclock.streaming.spells import read_busy_sessions

StoreFormat = Literal["parquet", "orc", "json"]


def count(
    spark: SparkSession,
    csv_path: str,
    store: str,
    mode: counting.WriteMode = "overwrite",
    cache: bool = False,
    store_format: StoreFormat = "parquet",
    log: str | None = None,
) -> None:
    """Count the trips in CSV files by pickup hour in a single run and store the counts."""
    target = open_store(spark, store, store_format)
    log_table = log and VersionedTable(spark, log)
    counting.count_files(spark, csv_path, target, mode, cache=cache, log=log_table)


def stages(spark: SparkSession, log: str) -> DataFrame:
    """Show the counts or failure reason for each stage of the runs recorded with --log."""
    return read_run_log(VersionedTable(spark, log)).orderBy("run_id", "stage")


def publish(
    spark: SparkSession,
    deliveries: str,
    file_list: str,
    store: str,
    quarantine: str,
    store_format: StoreFormat = "parquet",
) -> DataFrame:
    """Publish hourly counts after applying corrections, validation, deduplication and voids."""
    tables = open_store(spark, store, store_format), VersionedTable(spark, quarantine)
    publishing.publish_clean_counts(deliveries, spark.read.parquet(file_list), *tables)
    return publishing.count_by_validation_status(*tables).orderBy(
        "verdict", "pickup_hour"
    )


def recount(
    spark: SparkSession,
    csv_path: str,
    store: str,
    mode: counting.WriteMode = "append",
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    runs: int | None = None,
    lowest_run_id: int = 1,
    store_format: StoreFormat = "parquet",
) -> None:
    """Periodically recompute the counts from all files, until stopped or --runs is reached."""
    target = open_store(spark, store, store_format)
    schedule = {"interval_seconds": interval_seconds, "lowest_run_id": lowest_run_id}
    job = counting.recount_files(spark, csv_path, target, mode, **schedule)
    for report in islice(job, runs):
        print(report, flush=True)


def lookup(
    spark: SparkSession, store: str, hour: int, store_format: StoreFormat = "parquet"
) -> None:
    """Print the first stored count for an hour as JSON."""
    print(serving.lookup_hour(open_store(spark, store, store_format), hour).first().doc)


def export(
    spark: SparkSession, store: str, folder: str, store_format: StoreFormat = "parquet"
) -> None:
    """Export all stored counts as JSON Lines to a new folder, or to stdout if folder is "-"."""
    source = open_store(spark, store, store_format)
    if folder != "-":
        serving.export_counts(source, folder)
        return
    for (doc,) in serving.all_counts(source).select("doc").toLocalIterator():
        print(doc)


def compact(
    spark: SparkSession, store: str, store_format: StoreFormat = "parquet"
) -> None:
    """Compact the store, keeping only the latest count for each hour."""
    upkeep.compact_store(open_store(spark, store, store_format))


def folders(spark: SparkSession, table: str, superseded: bool = False) -> None:
    """Print the path of a table's current version, or the paths of its superseded versions."""
    versioned = VersionedTable(spark, table)
    for path in (
        versioned.superseded_paths() if superseded else [versioned.current_folder()]
    ):
        print(path)


def verify(
    spark: SparkSession,
    csv_path: str,
    store: str,
    store_format: StoreFormat = "parquet",
) -> DataFrame:
    """Reconcile the stored hourly counts against counts recomputed from trip CSV files."""
    comparison = upkeep.verify_store(
        spark, csv_path, open_store(spark, store, store_format)
    )
    return comparison.orderBy("pickup_hour")


def archive(spark: SparkSession, csv_path: str, table: str) -> None:
    """Load new trip CSV files into a typed table partitioned by pickup date."""
    archive_files(spark, csv_path, table)


def redeliver(spark: SparkSession, deliveries: str, file_list: str, table: str) -> None:
    """Upsert counts by file name, so a corrected file replaces its previous version."""
    apply_deliveries(
        deliveries, spark.read.parquet(file_list), VersionedTable(spark, table)
    )


def merge(spark: SparkSession, trips: str, load_id: int, table: str) -> None:
    """Merge an incremental load into the counts per clock hour, unless already applied."""
    merge_load(spark.read.parquet(trips), load_id, VersionedTable(spark, table))


def validate(spark: SparkSession, trips: str, valid: str, quarantine: str) -> DataFrame:
    """Validate trips and split them into valid and quarantine tables."""
    tables = VersionedTable(spark, valid), VersionedTable(spark, quarantine)
    by_hour = cleaning.split_valid_trips(spark.read.parquet(trips), *tables)
    return by_hour.orderBy("verdict", "pickup_hour")


def deduplicate(spark: SparkSession, trips: str, table: str) -> None:
    """Deduplicate trips and write them to a table."""
    cleaning.write_distinct_trips(
        spark.read.parquet(trips), VersionedTable(spark, table)
    )


def sample(
    spark: SparkSession, trips: str, folder: str, size: int = 10_000, seed: int = 0
) -> None:
    """Write a test sample, stratified by pickup hour, as trip CSV files."""
    export_sample(spark.read.parquet(trips), folder, size, seed)


def spells(spark: SparkSession, table: str, min_trips: int = 3) -> DataFrame:
    """Show the pickup sessions that stream-spells has detected so far."""
    return read_busy_sessions(DatePartitionedTable(spark, table), min_trips)
