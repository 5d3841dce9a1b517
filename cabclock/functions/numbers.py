"""Numeric column helpers that handle nulls, NaNs and infinities."""

import math
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabclock.schema import CHARGE_FIELDS


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sum_or_zero(value: Column) -> Column:
    """Sum the column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def total_discrepancy() -> Column:
    """Return ``abs(total_amount - sum of charges)``, or null unless all amounts are finite."""
    total = F.col("total_amount")
    charges = [F.col(name) for name in CHARGE_FIELDS]
    all_finite = reduce(and_, map(is_finite, [total, *charges]))
    return F.when(all_finite, F.abs(total - reduce(add, charges)))
