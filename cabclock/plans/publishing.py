"""Publish hourly counts from raw deliveries and quarantine every rejected trip."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabclock.errors import EmptyDatasetError
from cabclock.functions.clock import is_duration_within
from cabclock.functions.geo import DROPOFF, PICKUP
from cabclock.operators.hourly import hourly_counts, with_pickup_hour
from cabclock.operators.joins import with_hash_join_hint, join_lookup
from cabclock.operators.ordered import OrderedBlocks, running_sum
from cabclock.schema import DROPOFF_TIME, PICKUP_TIME, TRIP_FIELDS
from cabclock.sources.result_store import ResultStore
from cabclock.sources.scratch import materialize, materialize_with_metrics
from cabclock.sources.trip_csv import read_deliveries
from cabclock.sources.versioned import VersionedTable

COUNTED = "counted"

# Keys that match a void to the trip it cancels; amount is the absolute total_amount.
_VOID_MATCH_KEYS = ("vendorid", PICKUP_TIME, DROPOFF_TIME, "amount")


def publish_clean_counts(
    input_dir: str, files: DataFrame, store: ResultStore, quarantine: VersionedTable
) -> None:
    """Overwrite the store with the counts of valid trips, and the quarantine with rejected trips.

    ``files`` lists ``file_id``, ``file_name`` and ``arrived_at``; unlisted deliveries are ignored.
    A trip's ``verdict`` is the first status that applies: superseded by a later delivery with the
    same file name, bad_time, duplicate, void, cancelled by a void, or counted. Input without
    trips raises ``EmptyDatasetError`` before either output is written.
    """
    # Materialize so the CSV is parsed only once, because several steps read the trips.
    trips = materialize(read_deliveries(quarantine.spark, input_dir))
    delivery_summary, (delivery_count,) = materialize_with_metrics(
        _summarize_deliveries(trips, files), F.count_if("is_total")
    )
    if delivery_count == 0:
        raise EmptyDatasetError
    deliveries = delivery_summary.where("is_total").select("file_id", "is_superseded")
    has_valid_duration = is_duration_within(
        PICKUP.time, DROPOFF.time, hours=24
    ).eqNullSafe(True)
    validated = join_lookup(
        trips, deliveries, ["file_id"], "inner", delivery_count
    ).withColumn(
        "verdict",
        F.when(F.col("is_superseded"), "superseded").when(
            ~has_valid_duration, "bad_time"
        ),
    )

    columns = ["file_id", *TRIP_FIELDS, "verdict"]
    candidates = materialize(
        _find_quarantine_candidates(validated).select(*columns, "has_void")
    )
    deduplicated, duplicates = _split_duplicates(candidates.where(F.isnull("verdict")))
    void_results = _match_voids(
        deduplicated.where("has_void").select("file_id", *TRIP_FIELDS)
    )

    rejected = (
        candidates.select(columns)
        .unionByName(
            duplicates.withColumn("verdict", F.lit("duplicate")).select(columns)
        )
        .unionByName(void_results.select(columns))
        .where(F.col("verdict") != COUNTED)
    )
    quarantine.replace(rejected)
    store.overwrite(
        _compute_clean_counts(delivery_summary, quarantine.read(rejected.schema))
    )


def count_by_validation_status(
    store: ResultStore, quarantine: VersionedTable
) -> DataFrame:
    """Return ``trip_count`` by pickup hour and ``verdict`` across the store and the quarantine."""
    rejected = with_pickup_hour(quarantine.read()).groupBy("pickup_hour", "verdict")
    published = store.read().select(
        "pickup_hour", F.lit(COUNTED).alias("verdict"), "trip_count"
    )
    return published.unionByName(rejected.agg(F.count("*").alias("trip_count")))


def _summarize_deliveries(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Count the trips in each listed, non-empty file and flag superseded files.

    Each file has one ``trip_count`` row per pickup hour and one total row. An empty correction
    supersedes nothing.
    """
    by_file = with_pickup_hour(trips).rollup("file_id", "pickup_hour")
    is_total = F.grouping("pickup_hour") == 1
    counts = by_file.agg(F.count("*").alias("trip_count"), is_total.alias("is_total"))
    file_counts = files.select("file_id", "file_name", "arrived_at").join(
        counts, "file_id"
    )
    latest_first = Window.partitionBy("file_name").orderBy(
        F.desc("arrived_at"), F.desc("file_id")
    )
    return file_counts.select(
        *counts.columns, (F.rank().over(latest_first) > 1).alias("is_superseded")
    )


def _find_quarantine_candidates(trips: DataFrame) -> DataFrame:
    """Return trips that are already rejected, or may be a duplicate, a void or cancelled by one.

    Duplicates and voids match the original trip on vendor, times and absolute amount, so these
    columns are enough to find them. ``has_void`` flags a possible void match. The join key is a
    hash to keep the lookup narrow; collisions are harmless, as candidates are still compared in full.
    """
    keyed = trips.withColumn("amount", F.abs("total_amount"))
    by_key = keyed.where(F.isnull("verdict")).groupBy(*_VOID_MATCH_KEYS)
    key_stats = by_key.agg(
        F.count("*").alias("trip_count"), F.bool_or(_is_void()).alias("has_void")
    )
    key_hash = F.xxhash64(*_VOID_MATCH_KEYS).alias("key_hash")
    candidate_keys = key_stats.where("trip_count > 1 OR has_void").select(
        key_hash, "has_void"
    )
    # Hash collisions are rare, so partial aggregation before the shuffle would only cost memory.
    by_hash = candidate_keys.repartition("key_hash").groupBy("key_hash")
    lookup = with_hash_join_hint(by_hash.agg(F.bool_or("has_void").alias("has_void")))
    flagged = keyed.select("*", key_hash).join(lookup, "key_hash", "left")
    return flagged.where(F.isnotnull("verdict") | F.isnotnull("has_void"))


def _split_duplicates(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into first occurrences (lowest ``file_id``) and the remaining duplicate rows.

    Duplicates are counted per file first, so a trip's window partition has only one row per file.
    """
    counts = trips.groupBy("file_id", *TRIP_FIELDS, "has_void").count()
    is_first = (
        F.row_number().over(Window.partitionBy(*TRIP_FIELDS).orderBy("file_id")) == 1
    )
    counts = materialize(counts.withColumn("is_first", is_first))
    duplicate_count = F.col("count") - F.col("is_first").cast("int")
    return counts.where("is_first"), _replicate_rows(counts, duplicate_count)


def _replicate_rows(
    df: DataFrame, num_copies: Column, batch_size: int = 100_000
) -> DataFrame:
    """Repeat each row ``num_copies`` times, in batches spread across tasks to avoid skew."""
    remaining_counts = F.sequence(num_copies, F.lit(1), F.lit(-batch_size))
    batches = df.where(num_copies > 0).withColumn("left", F.explode(remaining_counts))
    copy_indices = F.sequence(F.lit(1), F.least("left", F.lit(batch_size)))
    return batches.repartition(*batches.columns).withColumn(
        "left", F.explode(copy_indices)
    )


def _match_voids(trips: DataFrame) -> DataFrame:
    """Assign ``verdict`` per match key: voids sort first and each cancels one non-void trip."""
    is_void = _is_void()
    flagged = trips.withColumns({"amount": F.abs("total_amount"), "is_sale": ~is_void})
    sort_keys = [
        "is_sale",
        *[name for name in TRIP_FIELDS if name not in _VOID_MATCH_KEYS],
    ]
    balance = running_sum(F.when(is_void, 1).otherwise(-1))
    with_balance = (
        OrderedBlocks.of(flagged, _VOID_MATCH_KEYS, sort_keys)
        .with_columns(open_voids=balance)
        .rows()
    )
    status = (
        F.when(is_void, "void")
        .when(F.col("open_voids") >= 0, "cancelled")
        .otherwise(COUNTED)
    )
    return with_balance.select("file_id", *TRIP_FIELDS, status.alias("verdict"))


def _is_void() -> Column:
    return (F.col("total_amount") < 0).eqNullSafe(True)


def _compute_clean_counts(
    delivery_summary: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Subtract rejected trips from delivered trips per hour, excluding null pickup hours."""
    deductions = hourly_counts(rejected).withColumn("trip_count", -F.col("trip_count"))
    deltas = (
        delivery_summary.where("NOT is_total")
        .select(deductions.columns)
        .unionByName(deductions)
    )
    by_hour = deltas.where(F.isnotnull("pickup_hour")).groupBy("pickup_hour")
    return by_hour.agg(F.sum("trip_count").alias("trip_count")).where("trip_count > 0")
