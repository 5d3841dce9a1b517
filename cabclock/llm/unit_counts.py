"""Count the units of a corpus, such as words or byte n-grams, and sum their values per document.

The unit table grows with the corpus, so it is never broadcast in full. Only a size-limited *head*
of the most frequent units is broadcast, which resolves most occurrences map-side. The rest go
through a shuffle join, which has no hot keys because those units are rare.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.llm import arrays
from cabclock.llm.workers import Columns, map_batches, clean_text_column

_SLICE_BYTES = 2 * arrays.MEGABYTE
_ROW_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class UnitTokenizer:
    """A function that tokenizes texts into a ragged array of units, and the SQL type of a unit."""

    cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    sql_type: str


def select_training_texts(docs: DataFrame, is_training: Column, text: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``learn`` flag, treating a null ``is_training`` as false."""
    is_training = is_training.eqNullSafe(True).alias("learn")
    return docs.select(
        F.col("doc_id").cast("long"), clean_text_column(text).alias("text"), is_training
    )


def count_units(texts: DataFrame, tokenizer: UnitTokenizer) -> DataFrame:
    """Count each ``unit`` in all rows (``uses``) and in rows where ``learn`` is true (``count``)."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunk_counts = []
        for chunk in arrays.iter_batch_slices(batch, _SLICE_BYTES):
            units, offsets = tokenizer.cut(chunk["text"])
            distinct, index = arrays.Distinct.of(units)
            is_training = np.repeat(
                chunk["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            train_counts = np.bincount(index[is_training], minlength=len(distinct))
            chunk_counts.append(
                pa.table(
                    {"unit": distinct, "uses": np.bincount(index), "n": train_counts}
                )
            )
        by_unit = pa.concat_tables(chunk_counts).group_by("unit", use_threads=False)
        totals = by_unit.aggregate([("uses", "sum"), ("n", "sum")])
        for output_batch in totals.select(["unit", "uses_sum", "n_sum"]).to_batches():
            yield output_batch.columns

    schema = f"unit {tokenizer.sql_type}, uses long, count long"
    partial_counts = map_batches(texts.select("text", "learn"), count_batch, schema)
    return partial_counts.groupBy("unit").agg(
        *[F.sum(name).alias(name) for name in ("uses", "count")]
    )


def sum_unit_values(
    texts: DataFrame,
    tokenizer: UnitTokenizer,
    lookup: DataFrame,
    value_cols: Sequence[str],
    head_bytes: int,
) -> DataFrame:
    """Look up each ``unit`` in a materialized table and return partial value sums by ``doc_id``.

    ``lookup`` must contain every unit in the texts, with its ``uses`` and ``value_cols``. The
    ``n_units`` output column holds the unit count.
    """
    lookup = lookup.select(
        "unit", "uses", *[F.col(name).cast("double") for name in value_cols]
    )
    head_broadcast = texts.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(lookup, head_bytes)
    )

    def resolve_frequent_units(batch: pa.RecordBatch) -> Iterator[Columns]:
        head = head_broadcast.value
        for chunk in arrays.iter_batch_slices(batch, _SLICE_BYTES):
            units, offsets = tokenizer.cut(chunk["text"])
            distinct, index = arrays.Distinct.of(units)
            head_idx = pc.index_in(distinct, head["unit"])
            head_values = [
                head[name].take(head_idx).fill_null(0).to_numpy() for name in value_cols
            ]
            sums = [arrays.row_sums(value[index], offsets) for value in head_values]
            yield chunk["doc_id"], pa.nulls(len(chunk), units.type), np.diff(
                offsets
            ), *sums

            rare_idx = np.flatnonzero(
                head_idx.is_null().to_numpy(zero_copy_only=False)[index]
            )
            row_idx = np.searchsorted(offsets, rare_idx, "right") - 1
            pairs, counts = np.unique(
                row_idx << 32 | index[rare_idx], return_counts=True
            )
            null_sums = [pa.nulls(len(pairs), pa.float64())] * len(value_cols)
            rare_units = distinct.take(pairs & 0xFFFFFFFF)
            yield chunk["doc_id"].take(pairs >> 32), rare_units, counts, *null_sums

    sum_fields = ", ".join(f"settled_{name} double" for name in value_cols)
    schema = f"doc_id long, unit {tokenizer.sql_type}, n_units long, {sum_fields}"
    partials = map_batches(
        texts.select("doc_id", "text"), resolve_frequent_units, schema
    )
    # Rows resolved map-side pass through the join unmatched. Salt their null key to avoid skew.
    salt = F.when(F.isnull("unit"), F.hash("doc_id")).otherwise(F.hash("unit"))
    partials = partials.withColumn("spread", salt)
    lookup = lookup.withColumn("spread", F.hash("unit"))
    partials = partials.join(lookup, ["unit", "spread"], "left")
    totals = [
        F.coalesce(f"settled_{c}", F.col("n_units") * F.col(c)).alias(c)
        for c in value_cols
    ]
    # A row resolved map-side already counts every unit in its text, including the rare ones.
    n_units = F.when(F.isnull("unit"), F.col("n_units")).alias("n_units")
    return partials.select("doc_id", n_units, *totals)


def _collect_most_frequent(lookup: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent units that fit in ``max_bytes``, using a log-frequency histogram."""
    frequency_bin = F.floor(4 * F.log2("uses"))
    row_bytes = F.octet_length(F.col("unit").cast("string")) + _ROW_OVERHEAD_BYTES
    cutoff_bin = -1
    for bin_id, bin_bytes in sorted(
        lookup.groupBy(frequency_bin).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        max_bytes -= bin_bytes
        if max_bytes < 0:
            cutoff_bin = bin_id
            break
    return (
        lookup.where(frequency_bin > cutoff_bin).drop("uses").toArrow().combine_chunks()
    )
