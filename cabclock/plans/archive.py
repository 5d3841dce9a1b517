"""Convert trip CSVs to a typed table partitioned by pickup date, so they are parsed only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cabclock.operators.inputs import require_rows
from cabclock.schema import PICKUP_TIME, TRIP_SCHEMA
from cabclock.sources.trip_csv import read_trip_csv, stream_trip_csv
from cabclock.streaming.runtime import StreamSettings, append_to_table, wait_for

ARCHIVE_SCHEMA = StructType([*TRIP_SCHEMA, StructField("pickup_date", DateType())])


def archive_files(spark: SparkSession, input_dir: str, archive_path: str) -> None:
    """Append the unprocessed files in a directory to the archive.

    Spark's file source and sink track processed files, so reruns are idempotent and late-arriving
    trips are appended without rewriting their date partition. An archive is tied to one input
    directory. Trips without a parseable pickup time go to the null date partition.
    """
    require_rows(read_trip_csv(spark, input_dir))
    trips = stream_trip_csv(spark, input_dir)
    dated_trips = trips.withColumn("pickup_date", F.col(PICKUP_TIME).cast("date"))
    # Rebalance to avoid small files and to split dates that are too large for one task.
    rebalanced = dated_trips.hint("rebalance", "pickup_date")
    settings = StreamSettings(f"{archive_path}/_progress", once=True)
    wait_for(
        [
            append_to_table(
                rebalanced, archive_path, settings, "archive", ["pickup_date"]
            )
        ]
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived trips. Filtering on ``pickup_date`` enables partition pruning."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return the trip count and the first and last pickup time for each archived date."""
    return archive.groupBy("pickup_date").agg(
        F.count("*").alias("trip_count"),
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
    )
