"""Hourly counts per file name, where a corrected file supersedes the previous delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabclock.operators.hourly import with_pickup_hour
from cabclock.sources.trip_csv import read_deliveries
from cabclock.sources.versioned import VersionedTable


def apply_deliveries(input_dir: str, files: DataFrame, table: VersionedTable) -> None:
    """Upsert hourly counts from a directory, keeping only the latest delivery per file name.

    ``files`` lists ``file_id``, ``file_name`` and ``arrived_at``; unlisted deliveries are ignored.
    The latest delivery is chosen by arrival time, with ties broken by highest id. Empty, older and
    already applied deliveries are no-ops, so the order of calls doesn't matter.
    """
    trips = with_pickup_hour(read_deliveries(table.spark, input_dir))
    counts = trips.groupBy("file_id", "pickup_hour").agg(
        F.count("*").alias("trip_count")
    )
    incoming = counts.join(
        files.select("file_id", "file_name", "arrived_at"), "file_id"
    )
    stored = table.read(incoming.schema)

    candidates = stored.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    latest_first = Window.partitionBy("file_name").orderBy(
        F.desc("arrived_at"), F.desc("file_id"), F.desc("is_stored")
    )
    latest = candidates.withColumn("place", F.rank().over(latest_first)).where(
        "place = 1"
    )
    table.replace(latest.select(incoming.columns))


def read_counts_by_file_name(table: VersionedTable) -> DataFrame:
    """Read the stored counts, each with the id of its source delivery."""
    return table.read().select("file_name", "pickup_hour", "file_id", "trip_count")
