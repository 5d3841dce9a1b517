"""Parse each CSV file using the layout inferred from its first line.

The counting job maps fields by position. It therefore counts dropoffs if the columns are swapped,
parses no timestamps if the delimiter is a semicolon, and drops the first trip if there is no header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.functions.csv_text import (
    normalize_column_name,
    extract_field,
    is_blank,
    parse_time_field,
)
from cabclock.operators.joins import join_lookup
from cabclock.quality.files import header_lines
from cabclock.schema import PICKUP_TIME, TRIP_FIELDS

# The default separator is listed first so that it takes precedence in a tie.
_SEPARATORS = (",", ";", "\t")
_PICKUP_COLUMN_SUFFIX = "pickup_datetime"
_DEFAULT_PICKUP_POSITION = TRIP_FIELDS.index(PICKUP_TIME) + 1


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer each file's ``first_line_no``, ``separator``, ``pickup_field`` and ``has_header``.

    The separator is the most frequent candidate in the first line. ``pickup_field`` is the 1-based
    position of the first name ending in ``pickup_datetime``, falling back to the default position.
    A first line with a timestamp in that field is treated as data rather than a header.
    """
    line = F.col("line")
    separator_counts = F.array(
        *[F.regexp_count(line, F.lit(separator)) for separator in _SEPARATORS]
    )
    separator_index = F.array_position(
        separator_counts, F.array_max(separator_counts)
    ).cast("int")
    is_pickup = F.transform(
        F.split(line, F.col("separator")),
        lambda name: normalize_column_name(name).endswith(_PICKUP_COLUMN_SUFFIX),
    )
    pickup_position = F.nullifzero(F.array_position(is_pickup, True).cast("int"))
    return (
        header_lines(lines)
        .withColumn(
            "separator", F.element_at(F.lit(list(_SEPARATORS)), separator_index)
        )
        .withColumn(
            "pickup_field", F.coalesce(pickup_position, F.lit(_DEFAULT_PICKUP_POSITION))
        )
        .withColumn("has_header", parse_time_field(_extract_pickup_text()).isNull())
        .withColumnRenamed("line_no", "first_line_no")
        .drop("line")
    )


def hourly_counts_by_header(lines: DataFrame) -> DataFrame:
    """Count hourly pickups by inferred layout (``trip_count``) and position (``positional_count``)."""
    lines_with_layout = join_lookup(
        lines.where(~is_blank(F.col("line"))), detect_file_layouts(lines), ["file_id"]
    )
    is_default_layout = (F.col("separator") == ",") & (
        F.col("pickup_field") == _DEFAULT_PICKUP_POSITION
    )
    is_first_line = F.col("line_no") == F.col("first_line_no")
    layout_hour = F.when(is_default_layout, F.col("by_position")).otherwise(
        F.hour(parse_time_field(_extract_pickup_text()))
    )
    parsed_counts = (
        lines_with_layout.where(~(is_first_line & F.col("has_header")))
        .withColumn("by_position", extract_field(F.col("line"), PICKUP_TIME))
        .withColumn("by_position", F.hour(parse_time_field(F.col("by_position"))))
        .groupBy(
            "by_position",
            layout_hour.alias("by_layout"),
            is_first_line.alias("was_skipped"),
        )
        .count()
    )

    def build_count_struct(
        hour_col: str, trip_count: Column, positional_count: Column
    ) -> Column:
        return F.struct(
            F.col(hour_col).alias("pickup_hour"),
            trip_count.alias("trips"),
            positional_count.alias("positional"),
        )

    count = F.col("count")
    zero = F.lit(0).cast("long")
    count_structs = F.array(
        build_count_struct("by_layout", count, zero),
        F.when(~F.col("was_skipped"), build_count_struct("by_position", zero, count)),
    )
    by_hour = parsed_counts.select(F.inline(F.array_compact(count_structs))).groupBy(
        "pickup_hour"
    )
    return by_hour.agg(
        F.sum("trips").alias("trip_count"),
        F.sum("positional").alias("positional_count"),
    )


def _extract_pickup_text() -> Column:
    """Extract field ``pickup_field`` from ``line`` using ``separator``, and strip its quotes."""
    field_pattern = F.format_string('(?:"[^"]*+")++|[^%s]*+', "separator")
    fields_to_skip = F.col("pickup_field") - 1
    pattern = F.format_string(
        "^(?:(?>%s)%s){%d}(%s)",
        field_pattern,
        "separator",
        fields_to_skip,
        field_pattern,
    )
    return F.btrim(
        F.call_function("regexp_extract", F.col("line"), pattern), F.lit('"')
    )
