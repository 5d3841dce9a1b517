"""Line-level differences between a corrected file and the delivery it replaces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabclock.operators.joins import join_lookup
from cabclock.quality.files import file_row_counts, trip_lines
from cabclock.sources.scratch import materialize


def count_changed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return line diff counts for each non-empty delivery that replaces one with the same file name.

    ``kept_lines``, ``added_lines`` and ``dropped_lines`` compare trip lines as exact text, ignoring
    order and including duplicates. Identical lines are aggregated rather than joined pairwise.
    """
    corrections = materialize(_find_corrections(files, lines))
    correction_lookup = corrections.select(
        F.col("file_id").alias("correction"),
        F.explode(F.array("file_id", "replaced_file_id")).alias("file_id"),
    )
    is_new = F.col("file_id") == F.col("correction")
    line_counts = (
        join_lookup(trip_lines(lines), correction_lookup, ["file_id"])
        .groupBy("correction", "line")
        .agg(F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("old"))
    )
    unchanged_count = F.sum(F.least("new", "old"))
    changes = line_counts.groupBy(F.col("correction").alias("file_id")).agg(
        unchanged_count.alias("kept_lines"),
        (F.sum("new") - unchanged_count).alias("added_lines"),
        (F.sum("old") - unchanged_count).alias("dropped_lines"),
    )
    return corrections.join(changes, "file_id")


def _find_corrections(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each delivery with the previous delivery that has the same file name.

    Empty deliveries are ignored, consistent with the counts per file name.
    """
    non_empty_files = files.join(
        file_row_counts(files, lines).where("is_empty"), "file_id", "left_anti"
    )
    by_arrival = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    previous_file_id = F.lag("file_id").over(by_arrival)
    file_pairs = non_empty_files.select(
        "file_id", "file_name", previous_file_id.alias("replaced_file_id")
    )
    return file_pairs.where(F.col("replaced_file_id").isNotNull())
