"""Trip flows between grid cells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabclock.functions.clock import peak_hour
from cabclock.functions.geo import (
    CELL_COLUMNS,
    DROPOFF,
    PICKUP,
    ROUTE_COLUMNS,
    TripEndpoint,
    cell_id,
    decode_cell_id,
    has_route,
    route_columns,
)
from cabclock.operators.hourly import with_pickup_hour
from cabclock.operators.random_walk import visit_shares


def compute_route_flows(trips: DataFrame) -> DataFrame:
    """Compute the trip count, peak hour and reverse trip count for each route between cells.

    A route and its reverse share a partition, so the reverse count needs no join.
    """
    routed_trips = with_pickup_hour(trips.where(PICKUP.time.isNotNull() & has_route()))
    origin, destination = _route_cell_ids()
    pair_keys = {
        "lower": F.least(origin, destination),
        "upper": F.greatest(origin, destination),
    }
    counts = (
        routed_trips.groupBy(*route_columns(), "pickup_hour")
        .count()
        .withColumns(pair_keys)
        .repartition(*pair_keys)
    )
    routes = counts.groupBy(*pair_keys, *ROUTE_COLUMNS).agg(
        F.sum("count").alias("trip_count"),
        peak_hour(F.col("pickup_hour"), F.col("count")).alias("peak_hour"),
    )
    pair_total = F.sum("trip_count").over(Window.partitionBy(*pair_keys))
    forward_count = F.when(origin != destination, F.col("trip_count")).otherwise(0)
    return_count = (pair_total - forward_count).alias("return_count")
    return routes.select(*ROUTE_COLUMNS, "trip_count", "peak_hour", return_count)


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow per cell and hour of day.

    Each trip endpoint is counted by its own time and location, even if the other is invalid.
    """

    def build_event(endpoint: TripEndpoint) -> Column:
        hour = F.hour(endpoint.time).alias("hour_of_day")
        is_pickup = F.lit(endpoint is PICKUP).alias("is_pickup")
        return F.when(
            endpoint.is_located(), F.struct(*endpoint.cell(), hour, is_pickup)
        )

    events = trips.select(F.inline(F.array(build_event(PICKUP), build_event(DROPOFF))))
    pickups = F.count_if("is_pickup")
    dropoffs = F.count_if(~F.col("is_pickup"))
    by_cell_hour = events.where(F.col("is_pickup").isNotNull()).groupBy(
        *CELL_COLUMNS, "hour_of_day"
    )
    return by_cell_hour.agg(
        pickups.alias("pickups"),
        dropoffs.alias("dropoffs"),
        (dropoffs - pickups).alias("net_inflow"),
    )


def compute_flow_rank(trips: DataFrame, damping_factor: float = 0.85) -> DataFrame:
    """Compute each cell's PageRank on the trip graph, with a relative error below 0.1%."""
    routes = (
        trips.where(has_route())
        .groupBy(*route_columns())
        .agg(F.count("*").alias("weight"))
    )
    origin, destination = _route_cell_ids()
    edges = routes.select(origin.alias("source"), destination.alias("target"), "weight")
    return visit_shares(edges, damping_factor, accuracy=0.001).select(
        *decode_cell_id(F.col("node")), "score"
    )


def _route_cell_ids() -> tuple[Column, Column]:
    from_x, from_y, to_x, to_y = map(F.col, ROUTE_COLUMNS)
    return cell_id(from_x, from_y), cell_id(to_x, to_y)
