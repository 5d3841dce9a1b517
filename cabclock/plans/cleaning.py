"""Trip validation and deduplication jobs that account for every input row."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.functions.clock import is_duration_within
from cabclock.functions.geo import DROPOFF, PICKUP
from cabclock.operators.hourly import with_pickup_hour
from cabclock.schema import TRIP_FIELDS
from cabclock.sources.versioned import VersionedTable

VALID = "valid"


def with_validation_status(trips: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation rule that a trip fails, or ``valid``."""
    status = (
        F.when(PICKUP.time.isNull(), "no_pickup")
        .when(DROPOFF.time.isNull(), "no_dropoff")
        .when(~is_duration_within(PICKUP.time, DROPOFF.time, hours=24), "bad_duration")
        .when(PICKUP.time > F.col("received_at"), "future")
        .when(reduce(or_, map(F.isnull, TRIP_FIELDS)), "missing_value")
        .otherwise(VALID)
    )
    return trips.withColumn("verdict", status)


def split_valid_trips(
    trips: DataFrame, valid_table: VersionedTable, quarantine: VersionedTable
) -> DataFrame:
    """Write valid trips unchanged to ``valid_table`` and quarantine the rest with their ``verdict``.

    Returns the row counts of both written tables by pickup hour and validation status.
    """
    validated = with_validation_status(trips)
    valid_table.replace(validated.where(F.col("verdict") == VALID).drop("verdict"))
    quarantine.replace(validated.where(F.col("verdict") != VALID))

    valid_trips = valid_table.read(trips.schema).withColumn("verdict", F.lit(VALID))
    written = with_pickup_hour(
        valid_trips.unionByName(quarantine.read(validated.schema))
    )
    return written.groupBy("pickup_hour", "verdict").agg(
        F.count("*").alias("trip_count")
    )


def drop_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate on the 19 trip fields, adding the first arrival time and the occurrence count.

    Trips have no primary key, so all fields are compared. Partial aggregation combines duplicates
    before the shuffle, so even a heavily duplicated trip causes no skew.
    """
    return trips.groupBy(*TRIP_FIELDS).agg(
        F.min("received_at").alias("first_received_at"), F.count("*").alias("copies")
    )


def write_distinct_trips(trips: DataFrame, table: VersionedTable) -> DataFrame:
    """Overwrite the table with the result of ``drop_duplicate_trips`` and return its contents."""
    deduplicated = drop_duplicate_trips(trips)
    table.replace(deduplicated)
    return table.read(deduplicated.schema)
