"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabclock.functions.hashing import hash_to_unit_interval
from cabclock.llm.workers import clean_text_column


def in_fold(fold_count: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string maps to ``fold``. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, text_column: str = "text"
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``rows_per_class`` documents per class (0 and 1).

    ``labels`` has ``doc_id`` and ``label`` columns; other labels and null IDs are ignored. Sampling
    depends only on the IDs. Repeated rows and identical texts within a class are deduplicated.
    """
    labels = labels.select("doc_id", F.col("label").cast("int"))
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    sample_key = hash_to_unit_interval(F.col("doc_id"))
    # Downsample each class to about twice its quota first to limit the rows the window must rank.
    sizes = dict(
        labels.groupBy("label").agg(F.approx_count_distinct("doc_id")).collect()
    )
    class_size = F.when(F.col("label") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0))
    candidates = labels.where(sample_key * class_size < 2 * rows_per_class).distinct()
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, "doc_id")
    )
    sampled = candidates.withColumn("rank", rank).where(F.col("rank") <= rows_per_class)

    texts = docs.select("doc_id", F.col(text_column).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(
        F.min(clean_text_column("text")).alias("text")
    )
    return deduplicated.select("text", "label").distinct()
