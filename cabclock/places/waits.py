"""Wait times between a dropoff and the next pickup in the same grid cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.functions.clock import SECONDS_PER_HOUR, epoch_micros
from cabclock.functions.geo import CELL_COLUMNS, DROPOFF, PICKUP, TripEndpoint
from cabclock.functions.numbers import sum_or_zero
from cabclock.operators.ordered import OrderedBlocks, last_non_null
from cabclock.operators.percentiles import percentile, rank_distinct_values


def compute_next_pickup_waits(
    trips: DataFrame, max_wait_seconds: float = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute dropoff counts and the exact mean and median wait per cell and dropoff hour.

    A dropoff counts as followed if the earliest strictly later pickup in its cell is within
    ``max_wait_seconds``. Both event types share one timeline in reverse chronological order, which
    avoids joining dropoffs to pickups. A busy cell's timeline is split across many tasks.
    """

    def build_event(endpoint: TripEndpoint) -> Column:
        fields = F.struct(
            *endpoint.cell(),
            (-epoch_micros(endpoint.time)).alias("earliness"),
            F.lit(endpoint == PICKUP).alias("is_pickup"),
            F.hour(endpoint.time).alias("dropoff_hour"),
        )
        return F.when(endpoint.is_located(), fields)

    events = trips.select(
        F.inline(F.array(build_event(PICKUP), build_event(DROPOFF)))
    ).dropna()
    event_counts = events.groupBy(events.columns).count()
    timeline = OrderedBlocks.of(event_counts, CELL_COLUMNS, ["earliness", "is_pickup"])
    next_pickup = last_non_null(F.when(F.col("is_pickup"), F.col("earliness")))
    dropoffs = (
        timeline.with_columns(next_pickup=next_pickup).rows().where(~F.col("is_pickup"))
    )

    wait_seconds = (F.col("earliness") - F.col("next_pickup")) / 1e6
    is_followed = (wait_seconds <= max_wait_seconds).eqNullSafe(True)
    waits = dropoffs.withColumns(
        {
            "followed": is_followed,
            "wait": F.when(is_followed, wait_seconds).otherwise(0.0),
        }
    )
    group_keys = [*CELL_COLUMNS, "dropoff_hour", "followed"]
    grouped_waits = rank_distinct_values(
        waits, group_keys, "wait", weight=F.col("count")
    ).groupBy(group_keys)
    summaries = grouped_waits.agg(
        F.sum("copies").alias("count"),
        (F.sum(F.col("wait") * F.col("copies")) / F.sum("copies")).alias("mean"),
        percentile("wait", 0.5).alias("median"),
    )

    def when_followed(name: str) -> Column:
        return F.when(F.col("followed"), F.col(name))

    return summaries.groupBy(*CELL_COLUMNS, "dropoff_hour").agg(
        F.sum("count").alias("dropoff_count"),
        sum_or_zero(when_followed("count")).alias("followed_count"),
        F.max(when_followed("mean")).alias("mean_wait"),
        F.max(when_followed("median")).alias("median_wait"),
    )
