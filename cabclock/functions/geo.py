"""Pickup and dropoff coordinates, and their mapping to grid cells."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabclock.schema import DROPOFF_TIME, PICKUP_TIME

# Grid resolutions in cells per degree. Cells are about 5 km, 1 km and 100 m wide.
DISTRICT_GRID = 20
COARSE_GRID = 100
FINE_GRID = 1000

_EARTH_RADIUS_MILES = 3958.8
_MAX_TRIP_MILES = 100


@dataclass(frozen=True)
class TripEndpoint:
    """The timestamp and coordinate columns of a pickup or dropoff."""

    time_column: str
    longitude_column: str
    latitude_column: str

    @property
    def time(self) -> Column:
        return F.col(self.time_column)

    @property
    def longitude(self) -> Column:
        return F.col(self.longitude_column)

    @property
    def latitude(self) -> Column:
        return F.col(self.latitude_column)

    def has_position(self) -> Column:
        """Check that the coordinates are in range and nonzero. Meters write 0 without a GPS fix."""
        in_range = self.longitude.between(-180, 180) & self.latitude.between(-90, 90)
        return in_range & (self.longitude != 0) & (self.latitude != 0)

    def is_located(self) -> Column:
        """Check that the timestamp is non-null and the coordinates are valid."""
        return self.time.isNotNull() & self.has_position()

    def cell(self, name: str = "cell", grid: int = COARSE_GRID) -> list[Column]:
        """Return the cell columns ``<name>_x`` and ``<name>_y``. Requires valid coordinates."""
        return [
            F.floor(self.longitude * grid).cast("int").alias(f"{name}_x"),
            F.floor(self.latitude * grid).cast("int").alias(f"{name}_y"),
        ]


PICKUP = TripEndpoint(PICKUP_TIME, "pickup_longitude", "pickup_latitude")
DROPOFF = TripEndpoint(DROPOFF_TIME, "dropoff_longitude", "dropoff_latitude")

CELL_COLUMNS = ("cell_x", "cell_y")
ROUTE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")


def has_route() -> Column:
    return PICKUP.has_position() & DROPOFF.has_position()


def route_columns(grid: int = COARSE_GRID) -> list[Column]:
    """Return a trip's pickup and dropoff cells as ``ROUTE_COLUMNS``."""
    return [*PICKUP.cell("from", grid), *DROPOFF.cell("to", grid)]


def cell_id(x: Column, y: Column) -> Column:
    """Encode a cell as a 64-bit ID that preserves the sort order of ``(x, y)``."""
    return F.shiftleft(x.cast("long"), 32) + (y.cast("long") + 2**31)


def decode_cell_id(encoded_id: Column, name: str = "cell") -> list[Column]:
    """Decode a ``cell_id`` into the columns ``<name>_x`` and ``<name>_y``."""
    return [
        F.shiftright(encoded_id, 32).cast("int").alias(f"{name}_x"),
        (F.pmod(encoded_id, F.lit(2**32)) - 2**31).cast("int").alias(f"{name}_y"),
    ]


def great_circle_miles() -> Column:
    """Return the haversine distance from pickup to dropoff, or null for invalid coordinates."""
    sin_half_dlat = F.sin(F.radians(DROPOFF.latitude - PICKUP.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(DROPOFF.longitude - PICKUP.longitude) / 2)
    cos_product = F.cos(F.radians(PICKUP.latitude)) * F.cos(F.radians(DROPOFF.latitude))
    haversine = F.least(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon,
        F.lit(1.0),
    )
    return F.when(has_route(), 2 * _EARTH_RADIUS_MILES * F.asin(F.sqrt(haversine)))


def has_plausible_distance() -> Column:
    """Check that the metered distance is plausible for a city trip."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= _MAX_TRIP_MILES)
