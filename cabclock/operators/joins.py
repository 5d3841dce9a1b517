"""Choose a join strategy based on actual row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.sources.scratch import materialize_with_metrics

# With a few fixed-width columns, this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Keys with more rows than this are salted to spread them across tasks.
ROWS_PER_SALT = 100_000


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a small, narrow DataFrame; leave larger ones to a shuffle join."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def count_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame, then apply ``broadcast_if_small``.

    Without this, Spark only detects that an aggregate is small after it has also shuffled the
    large side of the join.
    """
    rows, (row_count,) = materialize_with_metrics(rows, F.count("*"))
    return broadcast_if_small(rows, row_count)


def with_hash_join_hint(rows: DataFrame) -> DataFrame:
    """Like ``count_and_broadcast_if_small`` for unique join keys, but never sorts the other side.

    Above the broadcast limit, a shuffle hash join is used: each task holds only its own shuffle
    partition, and adaptive query execution splits partitions that are skewed on the other side.
    """
    rows, (row_count,) = materialize_with_metrics(rows, F.count("*"))
    return rows.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "shuffle_hash")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_count: int | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise rows are counted per key first, and hot keys are
    salted with a hash of the row. ``how`` must be an inner join or any kind of left join.
    ``lookup_count`` is an upper bound on the lookup row count; it is computed if omitted.
    """
    keys = list(keys)
    if lookup_count is None:
        lookup, (lookup_count,) = materialize_with_metrics(lookup, F.count("*"))
    if lookup_count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), keys, how)

    salts_per_key = rows.groupBy(keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salt")
    )
    hot_keys = count_and_broadcast_if_small(salts_per_key.where(F.col("_salt") > 1))
    salt_count = F.coalesce("_salt", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*rows.columns), salt_count)
    exploded_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    rows = rows.join(hot_keys, keys, "left").withColumn("_salt", row_salt)
    lookup = lookup.join(hot_keys, keys, "left").withColumn("_salt", exploded_salts)
    return rows.join(lookup, [*keys, "_salt"], how).drop("_salt")
