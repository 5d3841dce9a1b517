"""Score texts with prediction by partial matching (PPM; Cleary and Witten 1984, Moffat's method C).

A byte is predicted from the longest context seen in training. If it never followed that context,
the model *escapes* to the context one byte shorter. A context with ``n`` observations of ``d``
distinct bytes assigns probability ``count / (n + d)`` to a byte and ``d / (n + d)`` to the escape.
After an escape, bytes seen in the longer context are *excluded*: their counts are subtracted from
``n``. Below the empty context, all non-excluded bytes are equally likely.

The model is static, so a byte's code length depends only on the n-gram formed by its context and
itself. Each distinct n-gram is therefore scored once. The context trie, keyed from the last byte
backwards, is partitioned across tasks by its first two levels. Regardless of corpus size, a branch
has at most ``256 ** (order - 1)`` n-grams.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.llm import arrays
from cabclock.llm.unit_counts import (
    UnitTokenizer,
    count_units,
    sum_unit_values,
    select_training_texts,
)
from cabclock.llm.workers import Columns, map_groups
from cabclock.sources.scratch import materialize, materialize_with_metrics

# UTF-8 never uses 0xFF, which pads the context before a text, or 0xFE, which marks its end.
_END_SYMBOL = 0xFE
_ALPHABET_SIZE = 255
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_BRANCH_ORDER = 2
_MAX_ORDER = 6
_GRAMS_PER_SHARD = 2_000


def score_documents(
    docs: DataFrame,
    learn: Column,
    order: int = 4,
    head_bytes: int = 16 * arrays.MEGABYTE,
    text: str = "text",
    as_words: bool = False,
) -> DataFrame:
    """Train on the rows where ``learn`` is true, and score all rows.

    Returns one row per ``doc_id`` with ``score``, the log10 probability of its bytes and end
    symbol, and ``bits_per_byte``, its code length per predicted symbol. Null or empty text is just
    the end symbol. Rows sharing an id, including a null id, are scored as parts of one document.
    With no training rows, all symbols are equally likely. ``head_bytes`` does not affect scores.

    With ``as_words``, A-Z is lowercased and whitespace is trimmed and collapsed to single spaces.
    """
    if not _BRANCH_ORDER <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between {_BRANCH_ORDER} and {_MAX_ORDER}")
    texts = select_training_texts(docs, learn, text)
    tokenizer = UnitTokenizer(
        partial(_encode_ngrams, order=order, as_words=as_words), "long"
    )
    ngram_scores = materialize(_score_ngrams(count_units(texts, tokenizer), order))
    partial_scores = sum_unit_values(
        texts, tokenizer, ngram_scores, ["score"], head_bytes
    )
    total_bits = -math.log2(10) * F.sum("score")
    return partial_scores.groupBy("doc_id").agg(
        F.sum("score").alias("score"),
        (total_bits / F.sum("n_units")).alias("bits_per_byte"),
    )


def _normalize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_utf8_buffers(pc.ascii_trim_whitespace(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def _encode_ngrams(
    texts: pa.Array, order: int, as_words: bool
) -> tuple[pa.Array, np.ndarray]:
    """Pack each symbol and its context into one integer, with the symbol in the lowest byte."""
    data, offsets = (
        _normalize_words(texts) if as_words else arrays.to_utf8_buffers(texts)
    )
    symbols = np.insert(data, offsets[1:], _END_SYMBOL)
    offsets = offsets + np.arange(len(offsets))
    padded = np.append(np.zeros(7, np.uint8), symbols)
    ngrams = np.ndarray(len(symbols), ">i8", padded, strides=(1,)) & _low_bytes_mask(
        order + 1
    )
    for position in range(order):
        # Pad the context at the start of each text so it does not include the previous text.
        pad_indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[pad_indices] |= _low_bytes_mask(order + 1) ^ _low_bytes_mask(
            position + 1
        )
    return pa.array(ngrams), offsets


def _score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's log10 probability as ``score``."""
    counts, (ngram_count,) = materialize_with_metrics(counts, F.count("*"))
    # The levels shared by all branches need only bigram counts, so at most 65,536 are collected.
    bigram = F.col("unit").bitwiseAND(_low_bytes_mask(_BRANCH_ORDER))
    bigram_counts = [
        column.to_numpy()
        for column in counts.groupBy(bigram).sum("count").toArrow().columns
    ]
    shared_levels = [_Level(depth, *bigram_counts) for depth in range(_BRANCH_ORDER)]

    def score_shard(shard: pa.Table) -> Columns:
        ngrams, uses, train_counts = (
            shard[name].to_numpy() for name in ("unit", "uses", "count")
        )
        branch_levels = [
            _Level(depth, ngrams, train_counts)
            for depth in range(_BRANCH_ORDER, order + 1)
        ]
        return ngrams, uses, _log_probabilities(ngrams, shared_levels + branch_levels)

    branch_key = F.shiftright("unit", 8).bitwiseAND(_low_bytes_mask(_BRANCH_ORDER))
    shard = F.pmod(F.xxhash64(branch_key), F.lit(ngram_count // _GRAMS_PER_SHARD + 1))
    schema = "unit long, uses long, score double"
    return map_groups(counts.withColumn("shard", shard), ["shard"], score_shard, schema)


class _SumsByKey:
    """Lookup of values summed by key. Missing keys return 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray | None = None) -> None:
        self.keys, inverse = np.unique(keys, return_inverse=True)
        self.sums = np.bincount(inverse, values)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.append(self.sums, 0)[indices] * (
            np.append(self.keys, -1)[indices] == keys
        )


class _Level:
    """The contexts at one trie depth, with counts of the symbols that followed each."""

    def __init__(self, depth: int, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self.mask = _low_bytes_mask(depth + 1)
        self.counts = _SumsByKey(ngrams[counts > 0] & self.mask, counts[counts > 0])
        self.totals = _SumsByKey(self.counts.keys >> 8, self.counts.sums)
        self.kinds = _SumsByKey(self.counts.keys >> 8)

    def excluded_from(self, lower_order: "_Level") -> _SumsByKey:
        """For each context, sum its symbols' counts in the next lower-order context."""
        return _SumsByKey(
            self.counts.keys >> 8,
            lower_order.counts[self.counts.keys & lower_order.mask],
        )


def _log_probabilities(ngrams: np.ndarray, levels: list[_Level]) -> np.ndarray:
    probability = np.ones(len(ngrams))
    escaping = np.arange(len(ngrams))
    excluded_counts = np.zeros(len(ngrams))
    for depth, level in reversed(list(enumerate(levels))):
        keys = ngrams[escaping] & level.mask
        count = level.counts[keys]
        distinct_count = level.kinds[keys >> 8]
        adjusted_total = level.totals[keys >> 8] - excluded_counts
        # Skip unseen or fully excluded contexts without an escape penalty.
        level_prob = np.where(count > 0, count, distinct_count) / np.maximum(
            adjusted_total + distinct_count, 1
        )
        probability[escaping] *= np.where(adjusted_total > 0, level_prob, 1)
        escaping = escaping[count == 0]
        contexts = keys[count == 0] >> 8
        if depth:
            excluded_counts = level.excluded_from(levels[depth - 1])[contexts]
    probability[escaping] /= _ALPHABET_SIZE - len(levels[0].counts.keys)
    return np.log10(probability)


def _low_bytes_mask(byte_count: int) -> int:
    return (1 << 8 * byte_count) - 1
