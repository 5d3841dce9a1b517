"""Forecast hourly pickups, citywide and per grid cell.

The citywide forecast is the weekday's median total, times a trend, times the hour's share of the
day. A cell's forecast is its share of the citywide forecast. Trend and shares exclude outlier days,
so that storms, festivals and bursts of duplicates are not projected forward. The trips are scanned
once; all fitting uses the aggregated counts.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabclock.functions.clock import (
    HOURS_PER_DAY,
    timestamp_at_hour,
    iso_weekday,
    timestamp_ntz_literal,
    traffic_slot,
)
from cabclock.functions.geo import CELL_COLUMNS, PICKUP
from cabclock.functions.numbers import clamp
from cabclock.operators.joins import broadcast_if_small
from cabclock.sources.scratch import materialize

# Outlier days deviate from their weekday's median by more than this fraction plus a noise margin.
_UNUSUAL_SHARE = 0.2
_TREND_LIMITS = (0.5, 2.0)
# Trip count at which a weekday's hourly profile has the same weight as its day type's profile.
_SHAPE_PRIOR_TRIPS = 20_000
# Expected trip count at which a cell's observed hourly share has the same weight as its prior.
_CELL_PRIOR_TRIPS = 3
_CELL_SLOT_PRIOR_TRIPS = 20


@dataclass(frozen=True)
class Horizon:
    """A training period ``[start, cutoff)`` followed by a forecast period of ``days`` days."""

    start: date
    cutoff: date
    days: int

    def __post_init__(self) -> None:
        if self.cutoff - self.start < timedelta(weeks=1) or self.days < 1:
            raise ValueError(
                "A forecast needs a week to learn from and a day to predict"
            )

    @property
    def end(self) -> date:
        return self.cutoff + timedelta(days=self.days)

    @property
    def hour_count(self) -> int:
        """Total number of hours in the training and forecast periods."""
        return (self.end - self.start).days * HOURS_PER_DAY

    def is_past(self) -> Column:
        return F.col("hour_start") < timestamp_ntz_literal(self.cutoff)


def forecast_city(trips: DataFrame, horizon: Horizon) -> DataFrame:
    """Return ``predicted_count`` and ``actual_count`` for every hour of the forecast period."""
    calendar = _build_calendar(_counts(trips, horizon), horizon)
    return _forecast_citywide(calendar, horizon).select(
        "hour_start", F.col("trips").alias("actual_count"), "predicted_count"
    )


def forecast_cells(trips: DataFrame, horizon: Horizon) -> DataFrame:
    """Like ``forecast_city``, for each cell that had a pickup before the cutoff."""
    counts = materialize(
        _counts(trips.where(PICKUP.has_position()), horizon, *PICKUP.cell())
    )
    calendar = _build_calendar(counts, horizon)
    train_hours = calendar.where(horizon.is_past()).select(
        "hour_start", "slot", "is_ordinary"
    )
    shares = _estimate_cell_shares(
        counts.join(broadcast_if_small(train_hours, horizon.hour_count), "hour_start")
    )

    citywide = _forecast_citywide(calendar, horizon).select(
        "hour_start", "slot", "predicted_count"
    )
    predicted = shares.join(broadcast_if_small(citywide, horizon.hour_count), "slot")
    return predicted.join(
        counts.where(~horizon.is_past()), [*CELL_COLUMNS, "hour_start"], "left"
    ).select(
        *CELL_COLUMNS,
        "hour_start",
        F.zeroifnull(F.col("trips")).alias("actual_count"),
        (F.col("predicted_count") * F.col("share")).alias("predicted_count"),
    )


def _counts(trips: DataFrame, horizon: Horizon, *keys: Column) -> DataFrame:
    in_horizon = (PICKUP.time >= timestamp_ntz_literal(horizon.start)) & (
        PICKUP.time < timestamp_ntz_literal(horizon.end)
    )
    hour_start = F.window(PICKUP.time, "1 hour").start.alias("hour_start")
    return (
        trips.where(in_horizon)
        .groupBy(*keys, hour_start)
        .agg(F.count("*").alias("trips"))
    )


def _build_calendar(counts: DataFrame, horizon: Horizon) -> DataFrame:
    """Return one row per hour of the horizon, with zero-filled ``trips`` and day-level attributes.

    ``day_total`` and ``is_ordinary`` are null from the cutoff on.
    """
    time = F.col("hour_start")
    day_total = F.col("day_total")
    weekday_median = F.col("usual")
    time_spine = counts.sparkSession.range(
        0, horizon.hour_count, numPartitions=1
    ).select(
        timestamp_at_hour(F.lit(horizon.start), F.col("id")).alias("hour_start"),
        F.lit(0).alias("trips"),
    )
    by_hour = (
        counts.select(time_spine.columns).unionByName(time_spine).groupBy("hour_start")
    )
    calendar = by_hour.agg(F.sum("trips").alias("trips")).withColumns(
        {
            "day": F.unix_date(time.cast("date")),
            "weekday": iso_weekday(time),
            "slot": traffic_slot(time),
        }
    )
    train_count = F.when(horizon.is_past(), F.col("trips"))
    tolerance = _UNUSUAL_SHARE * weekday_median + 2 * F.sqrt(weekday_median)
    return materialize(
        calendar.withColumn(
            "day_total", F.sum(train_count).over(Window.partitionBy("weekday", "day"))
        )
        .withColumn("usual", F.median(day_total).over(Window.partitionBy("weekday")))
        .withColumn("is_ordinary", F.abs(day_total - weekday_median) <= tolerance)
    )


def _forecast_citywide(calendar: DataFrame, horizon: Horizon) -> DataFrame:
    """Return the calendar rows from the cutoff on, with ``predicted_count`` added."""

    def sum_trips_by(*keys: Column | str) -> Column:
        inlier_count = F.when(F.col("is_ordinary"), F.col("trips")).otherwise(0)
        return F.sum(inlier_count).over(Window.partitionBy(*keys))

    day_type = F.col("slot") >= HOURS_PER_DAY
    day_type_profile = F.zeroifnull(
        F.try_divide(sum_trips_by("slot"), sum_trips_by(day_type))
    )
    profile = (
        sum_trips_by("weekday", "slot") + _SHAPE_PRIOR_TRIPS * day_type_profile
    ) / (sum_trips_by("weekday") + _SHAPE_PRIOR_TRIPS)
    forecast = calendar.withColumn(
        "predicted_count", F.col("usual") * _trend_factor(calendar) * profile
    )
    return forecast.where(~horizon.is_past())


def _trend_factor(calendar: DataFrame) -> Column:
    """Return a daily multiplier: a linear fit of non-outlier days' ratios to the weekday median."""
    ratio = F.try_divide("day_total", "usual")
    day = F.col("day")
    fit = calendar.where("is_ordinary").agg(
        F.regr_intercept(ratio, day), F.regr_slope(ratio, day)
    )
    intercept, slope = fit.first()
    return (
        F.lit(1.0) if slope is None else clamp(intercept + slope * day, *_TREND_LIMITS)
    )


def _estimate_cell_shares(train_df: DataFrame) -> DataFrame:
    """Estimate each cell's ``share`` of citywide pickups in each of the 48 traffic slots.

    The cell's overall share is the prior. It is adjusted for hour of day and then for day type,
    with more shrinkage towards the prior where the cell has few trips.
    """
    inlier_count = F.when(F.col("is_ordinary"), F.col("trips"))
    counts = train_df.groupBy(*CELL_COLUMNS, "slot").agg(
        F.sum(inlier_count).alias("own")
    )
    # The broadcast totals and each cell's collected map have at most 48 entries.
    city_totals = F.broadcast(counts.groupBy("slot").agg(F.sum("own").alias("city")))
    by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "own")))
    slots = (
        counts.groupBy(*CELL_COLUMNS)
        .agg(by_slot.alias("by_slot"))
        .withColumn("slot", F.explode(F.lit(list(range(2 * HOURS_PER_DAY)))))
        .select(
            *CELL_COLUMNS,
            "slot",
            F.try_element_at("by_slot", F.col("slot")).alias("own"),
        )
        .join(city_totals, "slot", "left")
        .fillna(0, ["own", "city"])
    )

    def adjust_share(
        share: Column, cell_count: Column, city_count: Column, prior: int
    ) -> Column:
        return share * (cell_count + prior) / (share * city_count + prior)

    by_cell = Window.partitionBy(*CELL_COLUMNS)
    by_cell_hour = Window.partitionBy(*CELL_COLUMNS, F.col("slot") % HOURS_PER_DAY)
    share = F.zeroifnull(
        F.try_divide(F.sum("own").over(by_cell), F.sum("city").over(by_cell))
    )
    share = adjust_share(
        share,
        F.sum("own").over(by_cell_hour),
        F.sum("city").over(by_cell_hour),
        _CELL_PRIOR_TRIPS,
    )
    share = adjust_share(share, F.col("own"), F.col("city"), _CELL_SLOT_PRIOR_TRIPS)
    return slots.select(*CELL_COLUMNS, "slot", share.alias("share"))
