"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. Here they
are counted and ranked across many tasks before the final aggregation::

    rank_distinct_values(df, ["vendorid"], "lag").groupBy("vendorid").agg(percentile("lag", 0.5))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.operators.ordered import OrderedBlocks, group_sum, running_sum


def rank_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    *aggregates: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per group and distinct value. Values must not be null.

    ``copies`` is the value's row count, ``up_to`` the cumulative count up to and including it,
    and ``group_size`` the group's row count. Additional ``aggregates`` are computed per value.
    If ``weight`` is set, weights are summed instead of counting rows.
    """
    count_expr = F.count("*") if weight is None else F.sum(weight)
    value_counts = df.groupBy(*keys, value_column).agg(
        count_expr.alias("copies"), *aggregates
    )
    frequency = F.col("copies")
    blocks = OrderedBlocks.of(value_counts, keys, [value_column])
    return blocks.with_columns(
        up_to=running_sum(frequency), group_size=group_sum(frequency)
    ).rows()


def percentile(value_column: str, fraction: float) -> Column:
    """Aggregate ``rank_distinct_values`` output, interpolating at index ``fraction * (n - 1)``."""
    position = (F.col("group_size") - 1) * float(fraction)

    def value_at(index: Column) -> Column:
        contains_index = (F.col("up_to") - F.col("copies") <= index) & (
            index < F.col("up_to")
        )
        return F.max(F.when(contains_index, F.col(value_column)))

    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))
