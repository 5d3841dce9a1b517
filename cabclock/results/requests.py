"""Process a table of single-hour lookup requests in bulk.

A request has ``request_id``, ``requested_at`` and ``hour_text``. Rows with the same id are duplicates
and get one response. An invalid request gets the status ``bad_hour`` and never fails the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.functions.clock import HOURS_PER_DAY, parse_hour, seconds_between
from cabclock.operators.ordered import OrderedBlocks, last_non_null
from cabclock.results.serving import get_first_per_hour


def answer_requests(requests: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Join each request to its hour's first stored count, consistent with a single lookup."""
    first_counts = get_first_per_hour(_filter_valid_hours(stored_counts)).select(
        "pickup_hour", "trip_count"
    )
    distinct_requests = (
        _with_pickup_hour(requests).select("request_id", "pickup_hour").distinct()
    )
    # Safe to broadcast: the lookup table has at most 24 rows.
    responses = distinct_requests.join(F.broadcast(first_counts), "pickup_hour", "left")
    return responses.select(
        "request_id", "pickup_hour", _request_status(F.col("trip_count")), "trip_count"
    )


def answer_requests_as_of(requests: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Return each request with the latest count as of the request time, and that count's age.

    The as-of join unions requests and stored rows into one timeline per hour and forward-fills the
    latest stored row. This avoids joining each request to its hour's full history and spreads a
    skewed hour over many tasks. Requests with a null timestamp sort first and so match nothing.
    """
    request_events = _with_pickup_hour(requests).select(
        "pickup_hour",
        F.col("requested_at").alias("time"),
        F.lit(True).alias("is_request"),
        F.col("request_id").alias("id"),
    )
    write_events = _filter_valid_hours(stored_counts).select(
        "pickup_hour",
        F.col("stored_at").alias("time"),
        F.lit(False).alias("is_request"),
        F.col("storage_id").alias("id"),
        F.struct("run_id", "trip_count", "stored_at").alias("written"),
    )
    timeline = OrderedBlocks.of(
        request_events.distinct().unionByName(write_events, allowMissingColumns=True),
        keys=["pickup_hour"],
        order=["time", "is_request", "id"],
    )
    responses = (
        timeline.with_columns(answer=last_non_null(F.col("written")))
        .rows()
        .where("is_request")
    )
    return responses.select(
        F.col("id").alias("request_id"),
        "pickup_hour",
        _request_status(F.col("answer")),
        "answer.run_id",
        "answer.trip_count",
        seconds_between(F.col("answer.stored_at"), F.col("time")).alias("age_seconds"),
    )


def _with_pickup_hour(requests: DataFrame) -> DataFrame:
    return requests.withColumn("pickup_hour", parse_hour(F.col("hour_text")))


def _filter_valid_hours(stored_counts: DataFrame) -> DataFrame:
    return stored_counts.where(F.col("pickup_hour").between(0, HOURS_PER_DAY - 1))


def _request_status(lookup_result: Column) -> Column:
    return (
        F.when(F.col("pickup_hour").isNull(), "bad_hour")
        .when(lookup_result.isNull(), "not_found")
        .otherwise("ok")
        .alias("status")
    )
