"""Pickup hotspot detection and clustering."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabclock.functions.clock import HOURS_PER_DAY, peak_hour
from cabclock.functions.geo import (
    CELL_COLUMNS,
    COARSE_GRID,
    FINE_GRID,
    PICKUP,
    cell_id,
    decode_cell_id,
)
from cabclock.operators.components import component_roots
from cabclock.operators.hourly import with_pickup_hour
from cabclock.operators.kmeans import fit_centres, nearest_centre
from cabclock.sources.scratch import materialize


@dataclass(frozen=True)
class BoundingBox:
    """A geographic bounding box in degrees, with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def holds_pickup(self) -> Column:
        in_longitude_range = PICKUP.longitude.between(self.west, self.east)
        return in_longitude_range & PICKUP.latitude.between(self.south, self.north)


def find_busiest_cells(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cells by pickups per hour of day, with their share of the hourly total.

    Hourly totals are joined rather than computed over the window, which lets Spark apply the
    top-N limit within each partition before the shuffle.
    """
    counts = _count_by_cell_and_hour(trips)
    rank_window = Window.partitionBy("pickup_hour").orderBy(
        F.desc("trip_count"), *CELL_COLUMNS
    )
    ranked = counts.withColumn("place", F.row_number().over(rank_window))
    # Safe to broadcast: there are at most 24 totals.
    totals = F.broadcast(
        counts.groupBy("pickup_hour").agg(F.sum("trip_count").alias("total"))
    )
    share = (F.col("trip_count") / F.col("total")).alias("hour_share")
    top_cells = ranked.where(F.col("place") <= top_n).join(totals, "pickup_hour")
    return top_cells.select("pickup_hour", "place", *CELL_COLUMNS, "trip_count", share)


def find_busy_regions(trips: DataFrame) -> DataFrame:
    """Find connected regions of fine-grid cells that each have an above-average pickup count.

    A region is identified by its cell with the lowest x, then the lowest y.
    """
    counts = materialize(_count_by_cell_and_hour(trips, FINE_GRID))
    cells = materialize(_with_strip_ids(_filter_busy_cells(counts)))
    roots = component_roots(_build_adjacent_strip_edges(cells)).withColumnRenamed(
        "node", "strip"
    )
    regions = cells.join(roots, "strip", "left").withColumn(
        "region", F.coalesce("root", "strip")
    )

    # Count each cell only in its first pickup hour to avoid double counting.
    by_region_hour = counts.join(regions, list(CELL_COLUMNS)).groupBy(
        "region", "pickup_hour"
    )
    by_region = by_region_hour.agg(
        F.count_if(F.col("pickup_hour") == F.col("first_hour")).alias("cells"),
        F.sum("trip_count").alias("trips"),
    ).groupBy(*decode_cell_id(F.col("region"), "region"))
    return by_region.agg(
        F.sum("cells").alias("cell_count"),
        F.sum("trips").alias("trip_count"),
        peak_hour(F.col("pickup_hour"), F.col("trips")).alias("peak_hour"),
    )


def find_pickup_centres(
    trips: DataFrame, area: BoundingBox, num_centres: int = 12
) -> DataFrame:
    """Cluster an area's pickups with k-means and return each centre with its pickup count.

    Each centre is within 0.001 degrees of the mean of its pickups. Centres are numbered from
    west to east.
    """
    pickups = trips.where(area.holds_pickup()).select(PICKUP.longitude, PICKUP.latitude)
    centres = fit_centres(pickups, num_centres, tolerance=0.0009)
    cluster_counts = pickups.groupBy(
        nearest_centre(pickups.columns, centres).alias("centre_no")
    ).count()
    positions = F.lit([list(centre) for centre in centres]).cast("array<array<double>>")
    position = F.element_at(positions, F.col("centre_no"))
    return cluster_counts.select(
        "centre_no",
        position[0].alias("longitude"),
        position[1].alias("latitude"),
        F.col("count").alias("trip_count"),
    )


def cluster_by_hourly_profile(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 50
) -> DataFrame:
    """Cluster cells with at least ``min_trips`` pickups by their hourly pickup distribution."""
    hourly_sums = {
        f"share_{hour}": F.sum(
            F.when(F.col("pickup_hour") == hour, F.col("trip_count"))
        )
        for hour in range(HOURS_PER_DAY)
    }
    total = F.sum("trip_count")
    by_cell = _count_by_cell_and_hour(trips).groupBy(*CELL_COLUMNS)
    profiles = by_cell.agg(
        total.alias("trip_count"),
        *[
            (F.zeroifnull(hourly_sum) / total).alias(name)
            for name, hourly_sum in hourly_sums.items()
        ],
    )
    profiles = materialize(profiles.where(F.col("trip_count") >= min_trips))

    features = list(hourly_sums)
    centres = fit_centres(
        profiles.select(features), num_clusters, tolerance=0.002, starts=3
    )
    return profiles.select(
        *CELL_COLUMNS,
        "trip_count",
        nearest_centre(features, centres).alias("cluster_no"),
    )


def _count_by_cell_and_hour(trips: DataFrame, grid: int = COARSE_GRID) -> DataFrame:
    located_trips = with_pickup_hour(trips.where(PICKUP.is_located()))
    by_cell_hour = located_trips.groupBy(*PICKUP.cell(grid=grid), "pickup_hour")
    return by_cell_hour.agg(F.count("*").alias("trip_count"))


def _filter_busy_cells(counts: DataFrame) -> DataFrame:
    cells = counts.groupBy(*CELL_COLUMNS).agg(
        F.sum("trip_count").alias("pickups"), F.min("pickup_hour").alias("first_hour")
    )
    return cells.where(F.col("pickups") > cells.agg(F.avg("pickups")).scalar()).drop(
        "pickups"
    )


def _with_strip_ids(cells: DataFrame) -> DataFrame:
    """Add ``strip``, the id of the southernmost cell in each contiguous south-to-north run.

    Using strips as nodes gives a much smaller graph than using cells. Each window partition holds
    one grid column, which has at most 180,000 cells from pole to pole.
    """
    x, y = map(F.col, CELL_COLUMNS)
    window = Window.partitionBy(x).orderBy(y)
    strip_start = F.when(~F.lag(y).over(window).eqNullSafe(y - 1), cell_id(x, y))
    return cells.withColumn("strip", strip_start).withColumn(
        "strip", F.max("strip").over(window)
    )


def _build_adjacent_strip_edges(cells: DataFrame) -> DataFrame:
    """Build edges from each cell's strip to the strips of its three eastern neighbours."""
    x, y = map(F.col, CELL_COLUMNS)
    east_neighbours = cells.select(
        (x + 1).alias("cell_x"),
        F.explode(F.sequence(y - 1, y + 1)).alias("cell_y"),
        F.col("strip").alias("a"),
    )
    return east_neighbours.join(cells, list(CELL_COLUMNS)).select(
        "a", F.col("strip").alias("b")
    )
