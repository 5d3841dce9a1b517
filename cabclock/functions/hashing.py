"""Deterministic hashes and pseudo-random values based on row content rather than row position."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField

from cabclock.schema import TRIP_SCHEMA

_FRACTION_BITS = 52


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Hash the columns to 64 bits, including null flags because ``xxhash64`` skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(name) for name in columns])


def trip_digest() -> Column:
    """Return a SHA-256 digest of the 19 trip fields. Digests match exactly when all fields match.

    Equality follows ``groupBy`` semantics: null equals null, NaN equals NaN and 0.0 equals -0.0.
    """

    def serialize_field(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, StringType):
            value = F.concat(F.length(value).cast("string"), F.lit(":"), value)
        elif not isinstance(field.dataType, IntegerType):
            # XXH64 is injective on one 64-bit value, and the hash is much faster to cast to string.
            value = F.when(value.isNotNull(), F.xxhash64(value))
        return F.coalesce(value.cast("string"), F.lit(""))

    return F.unhex(F.sha2(F.concat_ws(",", *map(serialize_field, TRIP_SCHEMA)), 256))


def hash_to_unit_interval(*values: Column) -> Column:
    """Hash the values to a uniformly distributed number in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(*values), 64 - _FRACTION_BITS)
    return (bits + 0.5) / 2**_FRACTION_BITS
