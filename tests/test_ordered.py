import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabclock.operators import ordered
from cabclock.operators.ordered import OrderedBlocks
from cabclock.operators.percentiles import percentile, rank_distinct_values
from tests.support import collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a hot key, a null key, many small groups and a mostly null ``mark``."""
    rng = random.Random(3)
    return spark.createDataFrame(
        [
            (
                rng.choice([1, 1, None, rng.randrange(50)]),
                position,
                rng.randrange(-5, 9),
                position if rng.random() < 0.01 else None,
            )
            for position in range(1000)
        ],
        "key int, place int, amount int, mark int",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("blocks", ["1", "23"])
def test_block_functions_match_native_window_functions(rows, set_option, keys, blocks):
    set_option("spark.sql.shuffle.partitions", blocks)
    amount, mark = F.col("amount"), F.col("mark")

    actual = OrderedBlocks.of(rows, keys, ["place"]).with_columns(
        so_far=ordered.running_sum(amount),
        total=ordered.group_sum(amount),
        before=ordered.previous_row("mark"),
        after=ordered.next_row("mark"),
        known=ordered.last_non_null(mark),
    )

    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("place")
    expected = rows.select(
        "*",
        F.sum(amount).over(ordered_window),
        F.sum(amount).over(group_window),
        F.lag(F.struct(mark)).over(ordered_window),
        F.lead(F.struct(mark)).over(ordered_window),
        F.last(mark, ignorenulls=True).over(ordered_window),
    )
    assert collect_rows(actual.rows()) == collect_rows(
        expected.toDF(*actual.rows().columns)
    )


def test_single_group_is_balanced_across_partitions(rows):
    summed = OrderedBlocks.of(rows, [], ["place"]).with_columns(
        n=ordered.running_sum(F.lit(1))
    )

    partition_stats_df = (
        summed.rows().groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("n"))
    )

    assert max(size for _, size, _ in partition_stats_df.collect()) < 1000 / 8 * 1.5


def test_percentiles_are_exact(rows):
    quantiles = [0, 0.25, 0.5, 0.95, 1]
    ranked_df = rank_distinct_values(rows, ["key"], "amount")

    actual = (
        ranked_df.groupBy("key")
        .agg(*[percentile("amount", p) for p in quantiles])
        .collect()
    )

    all_rows = rows.collect()
    assert len(actual) == len({row.key for row in all_rows})
    for key, *values in actual:
        amounts = [row.amount for row in all_rows if row.key == key]
        assert values == pytest.approx(np.quantile(amounts, quantiles))
