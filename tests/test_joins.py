import pytest
from pyspark.sql import functions as F

from cabclock.functions.hashing import trip_digest
from cabclock.operators import joins
from tests.support import get_executed_plan, collect_rows, trip, create_trips_df


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, set_option, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 7, id % 100), 1) AS key"
    )
    lookup_df = spark.range(60).selectExpr("id AS key", "-id AS value")

    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)

    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    skewed_key_partitions = {
        partition_id for key, partition_id in key_partitions if key == 7
    }
    assert how == "left_anti" or len(skewed_key_partitions) > 4


def test_large_build_side_uses_skew_aware_shuffled_hash_join_without_sort(
    spark, monkeypatch, set_option
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    key_expr = "nullif(if(id % 5 > 0, 7, id % 101), 1) AS key"
    skewed_df = spark.range(20_000, numPartitions=4).selectExpr("id", key_expr)
    lookup_df = spark.range(60).selectExpr("id AS key", "-id AS value")

    joined_df = skewed_df.join(joins.with_hash_join_hint(lookup_df), "key", "left")

    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    plan = get_executed_plan(joined_df)
    assert (
        "ShuffledHashJoin(skew=true)" in plan
        and "BuildRight" in plan
        and "Sort" not in plan
    )


def test_trip_digest_equality_matches_spark_grouping_semantics(spark):
    nan = float("nan")
    variants = [
        *[{"extra": value} for value in (None, 0.0, -0.0, nan, -nan, 1e-300)],
        *[{"store_and_fwd_flag": value} for value in (None, "", ",", "N,", "n")],
        *[
            {"pickup": time}
            for time in ("2024-03-10 02:30", "2024-03-10 03:30:00.000001")
        ],
    ]
    trips_df = create_trips_df(spark, [trip(**fields) for fields in variants])

    assert (
        trips_df.select(trip_digest()).distinct().count()
        == trips_df.distinct().count()
        == 11
    )
