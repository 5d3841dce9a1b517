"""Spatial reports on the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.places import flows, hotspots, pooling, waits
from cabclock.sources.dataset import read_trips


def hourly_hotspots(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the grid cells with the most pickups in each hour of the day."""
    return hotspots.find_busiest_cells(read_trips(spark, data_dir), places)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected regions of busy cells, each with its peak hour."""
    return hotspots.find_busy_regions(read_trips(spark, data_dir))


def pickup_centres(
    spark: SparkSession,
    data_dir: str,
    points: int = 12,
    west: float = -41.8,
    east: float = -40.8,
    south: float = 33.2,
    north: float = 34.2,
) -> DataFrame:
    """Return the k-means centres of the service area's pickups, as waiting points for cabs."""
    area = hotspots.BoundingBox(west, east, south, north)
    return hotspots.find_pickup_centres(read_trips(spark, data_dir), area, points)


def cluster_cell_profiles(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster grid cells by hourly pickup profile, such as morning, evening or night peaks."""
    return hotspots.cluster_by_hourly_profile(read_trips(spark, data_dir), groups)


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination table between grid cells, with each route's peak hour."""
    return flows.compute_route_flows(read_trips(spark, data_dir))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inflow of cabs (dropoffs minus pickups) per grid cell and hour of day."""
    return flows.compute_net_flow(read_trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by PageRank on the route graph, weighted by trip count."""
    return flows.compute_flow_rank(read_trips(spark, data_dir))


def poolable_trips(
    spark: SparkSession, data_dir: str, seconds: int = 300, metres: float = 500
) -> DataFrame:
    """Count the trips per pickup hour that could have been pooled with another trip."""
    return pooling.count_poolable_trips_by_hour(
        read_trips(spark, data_dir), seconds, metres
    )


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait from a dropoff to the next pickup, per grid cell and hour of day."""
    return waits.compute_next_pickup_waits(read_trips(spark, data_dir))
