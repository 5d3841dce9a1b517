"""Incrementally sessionize pickups per grid cell from a trip stream.

``session_window`` would shuffle all pickups of a hot cell to one task. Instead, pickups are
pre-aggregated into one partial session per time bucket, each too short to contain a session gap.
This limits each cell to one row per bucket. The partial sessions are then merged into sessions.

Sessions are partitioned by date and split at midnight, so a micro-batch reads and rewrites only
the dates it has pickups for. Sessions near midnight are merged on read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabclock.functions.clock import interval_literal
from cabclock.functions.geo import CELL_COLUMNS, PICKUP
from cabclock.sources.dated import DatePartitionedTable
from cabclock.streaming.runtime import StreamSettings, merge_into_table

_SESSION_SCHEMA = "cell_x int, cell_y int, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trip_count long"


def track_sessions(
    trips: DataFrame,
    table: DatePartitionedTable,
    settings: StreamSettings,
    gap_minutes: int = 15,
) -> list[StreamingQuery]:
    """Maintain a table of all sessions; a gap of more than ``gap_minutes`` starts a new one.

    Short sessions are stored too, because a late-arriving trip may extend one or merge two.
    """
    pickups = trips.where(PICKUP.is_located()).select(
        *PICKUP.cell(), PICKUP.time.alias("time")
    )

    def merge_pickups(new_pickups: DataFrame) -> DataFrame:
        days = [
            day
            for (day,) in new_pickups.select(_to_epoch_day(F.col("time")))
            .distinct()
            .collect()
        ]
        stored_sessions = table.read(StructType.fromDDL(_SESSION_SCHEMA), days)
        partial_sessions = stored_sessions.unionByName(
            _pieces(new_pickups, gap_minutes)
        )
        with_day = partial_sessions.withColumn(
            "day", _to_epoch_day(F.col("first_pickup"))
        )
        return _merge_partial_sessions(with_day, gap_minutes, "day")

    return [merge_into_table(pickups, merge_pickups, table, settings, "spells")]


def read_busy_sessions(
    table: DatePartitionedTable, min_trips: int = 3, gap_minutes: int = 15
) -> DataFrame:
    """Read the sessions with at least ``min_trips`` pickups, including open sessions.

    ``gap_minutes`` must match the value passed to ``track_sessions``.
    """
    stored_sessions = table.read(StructType.fromDDL(_SESSION_SCHEMA))
    gap = interval_literal(minutes=gap_minutes)
    near_midnight = _to_epoch_day(F.col("first_pickup") - gap) != _to_epoch_day(
        F.col("last_pickup") + gap
    )
    midnight_sessions = _merge_partial_sessions(
        stored_sessions.where(near_midnight), gap_minutes
    )
    sessions = stored_sessions.where(~near_midnight).unionByName(midnight_sessions)
    return sessions.where(F.col("trip_count") >= min_trips)


def _to_epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


def _pieces(pickups: DataFrame, gap_minutes: int) -> DataFrame:
    time_bucket = F.floor((F.hour("time") * 60 + F.minute("time")) / gap_minutes)
    by_bucket = pickups.groupBy(
        *CELL_COLUMNS,
        _to_epoch_day(F.col("time")).alias("day"),
        time_bucket.alias("at")
    )
    return by_bucket.agg(
        F.min("time").alias("first_pickup"),
        F.max("time").alias("last_pickup"),
        F.count("*").alias("trip_count"),
    ).drop("day", "at")


def _merge_partial_sessions(
    partial_sessions: DataFrame, gap_minutes: int, *partition_cols: str
) -> DataFrame:
    window = Window.partitionBy(*CELL_COLUMNS, *partition_cols).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.col("first_pickup") > previous_end + interval_literal(
        minutes=gap_minutes
    )
    with_session_id = partial_sessions.withColumn(
        "follows_break", is_session_start
    ).withColumn("spell", F.count_if("follows_break").over(window))
    sessions = with_session_id.groupBy(*CELL_COLUMNS, *partition_cols, "spell").agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("trip_count").alias("trip_count"),
    )
    return sessions.drop("spell")
