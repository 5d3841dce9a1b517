"""Ingest landing CSV files into a typed trip table and quarantine malformed lines.

The trip table and the quarantine are two partitions of one directory, so a single query reads and
parses each line once and commits both atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabclock.functions.csv_text import field_count, with_trip_fields
from cabclock.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_FIELDS, TRIP_SCHEMA
from cabclock.streaming.runtime import StreamSettings, append_to_table

ACCEPTED = "accepted"

_TRIPS, _QUARANTINE = "trips", "quarantine"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into typed fields and add a verdict: field_count, bad_time or accepted."""
    verdict = (
        F.when(field_count(F.col("line")) != len(TRIP_FIELDS), "field_count")
        .when(F.isnull(PICKUP_TIME) | F.isnull(DROPOFF_TIME), "bad_time")
        .otherwise(ACCEPTED)
    )
    return with_trip_fields(lines).withColumn("verdict", verdict)


def ingest_lines(
    lines: DataFrame, path: str, settings: StreamSettings
) -> list[StreamingQuery]:
    """Append each streamed ``(file_id, line)`` exactly once to the trip or quarantine table."""
    is_accepted = F.col("verdict") == ACCEPTED
    routed = validate_lines(lines).withColumns(
        {
            "line": F.when(~is_accepted, F.col("line")),
            "table": F.when(is_accepted, _TRIPS).otherwise(_QUARANTINE),
        }
    )
    return [append_to_table(routed, path, settings, "ingest", ["table"])]


def read_accepted_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_id`` and the typed fields of the accepted lines."""
    return (
        _read_ingested_lines(spark, path)
        .where(F.col("table") == _TRIPS)
        .select("file_id", *TRIP_FIELDS)
    )


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_id``, ``line`` and ``verdict`` of the lines that failed validation."""
    quarantine = _read_ingested_lines(spark, path).where(F.col("table") == _QUARANTINE)
    return quarantine.select("file_id", "line", "verdict")


def summarize_ingestion(spark: SparkSession, path: str) -> DataFrame:
    """Count the lines in the trip and quarantine tables by file and verdict."""
    by_verdict = _read_ingested_lines(spark, path).groupBy("file_id", "verdict")
    return by_verdict.agg(F.count("*").alias("line_count"))


def _read_ingested_lines(spark: SparkSession, path: str) -> DataFrame:
    schema = f"file_id long, line string, verdict string, {TRIP_SCHEMA.toDDL()}, table string"
    return spark.read.schema(schema).parquet(path)
