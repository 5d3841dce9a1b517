"""Audit stored runs against each other and against the source trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.operators.ordered import (
    OrderedBlocks,
    group_sum,
    next_row,
    previous_row,
    running_sum,
)
from cabclock.results.serving import STORAGE_ORDER, get_latest_per_hour


def audit_runs(stored_counts: DataFrame) -> DataFrame:
    """Return one summary row per run to detect partial writes and duplicate rows.

    ``stored_rows`` above ``hour_count`` indicates a retried write. ``lost_hours`` counts the hours
    present in the previous run but missing from this one, and indicates a partial write.
    ``trip_total`` is deduplicated by hour.
    """
    run_hours = stored_counts.groupBy("run_id", "pickup_hour").agg(
        F.count("*").alias("stored_rows"),
        F.min_by("trip_count", "storage_id").alias("trip_count"),
    )
    run_stats = run_hours.groupBy("run_id").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.count("*").alias("hour_count"),
        F.sum("trip_count").alias("trip_total"),
        # At most 25 elements. The struct stops collect_list from dropping the null hour.
        F.collect_list(F.struct("pickup_hour")).alias("hours"),
    )
    ordered_runs = OrderedBlocks.of(run_stats, keys=[], order=["run_id"])
    runs_with_previous = ordered_runs.with_columns(
        before=previous_row("hours", "trip_total")
    ).rows()
    return runs_with_previous.select(
        "run_id",
        "stored_rows",
        "hour_count",
        "trip_total",
        F.array_size(F.array_except("before.hours", "hours"))
        .cast("long")
        .alias("lost_hours"),
        (F.col("trip_total") - F.col("before.trip_total")).alias("total_change"),
    )


def build_count_history(stored_counts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hour's count.

    Consecutive rows with the same count form one version, which is valid from its first row's
    ``stored_at`` until the next version starts.
    """
    one = F.lit(1)
    numbered_rows = OrderedBlocks.of(
        stored_counts, ["pickup_hour"], STORAGE_ORDER
    ).with_columns(
        before=previous_row("trip_count"),
        row_no=running_sum(one),
        hour_rows=group_sum(one),
    )
    changes = numbered_rows.where(
        ~F.col("before.trip_count").eqNullSafe(F.col("trip_count"))
    )
    versions = changes.with_columns(
        version_no=running_sum(one), after=next_row("row_no", "stored_at")
    )
    end_row_no = F.coalesce(F.col("after.row_no"), F.col("hour_rows") + 1)
    return versions.rows().select(
        "pickup_hour",
        "version_no",
        "trip_count",
        (end_row_no - F.col("row_no")).alias("stored_rows"),
        F.col("stored_at").alias("valid_from"),
        F.col("after.stored_at").alias("valid_to"),
    )


def compare_with_recount(
    stored_counts: DataFrame, fresh_counts: DataFrame
) -> DataFrame:
    """Reconcile each hour's latest stored count with a recount: same, stale, gone or not_stored."""
    recounts = fresh_counts.select(
        "pickup_hour", F.col("trip_count").alias("fresh_count")
    )
    latest_counts = get_latest_per_hour(stored_counts).select(
        "pickup_hour", F.col("trip_count").alias("stored_count")
    )
    comparison = (
        recounts.unionByName(latest_counts, allowMissingColumns=True)
        .groupBy("pickup_hour")
        .agg(
            F.max("fresh_count").alias("fresh_count"),
            F.max("stored_count").alias("stored_count"),
        )
    )
    status = (
        F.when(F.col("stored_count").isNull(), "not_stored")
        .when(F.col("fresh_count").isNull(), "gone")
        .when(F.col("fresh_count") == F.col("stored_count"), "same")
        .otherwise("stale")
    )
    return comparison.withColumn("status", status)
