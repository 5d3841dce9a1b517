"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text can change its last tokens, so a prefix's count cannot be derived from the
encoding of the full text, and it can even decrease when a character is added. However, each prefix
has exactly one final piece that can validly follow the final piece of the preceding prefix::

    count[end] = count[end - piece length] + number of token ids in the piece

The table is filled in a single pass. Truncation and token budget queries are then lookups.
"""

from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.llm import arrays
from cabclock.llm.piece_model import (
    PieceModel,
    broadcast_file,
    map_in_trie_order,
    pretokenize,
)
from cabclock.llm.workers import Columns, with_text_columns

_SLICE_BYTES = 8 * arrays.MEGABYTE


def with_prefix_counts(
    docs: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Add ``prefix_counts``, where element ``i`` is the token count of the first ``i`` code points.

    Counts use the SentencePiece BPE model at ``model_path`` and exclude BOS and EOS tokens.
    A null or empty text yields ``[0]``.
    """
    build_tables = _PrefixTables(docs, model_path)

    def compute(texts: pa.Array) -> Columns:
        tables = build_tables(texts)
        offsets = arrays.lengths_to_offsets([len(table) for table in tables])
        return [arrays.to_list_array(np.concatenate(tables), offsets)]

    return with_text_columns(
        docs, text, compute, "prefix_counts array<int>", _SLICE_BYTES
    )


def with_token_budget(
    docs: DataFrame, model_path: str, budget: int, text: str = "text"
) -> DataFrame:
    """Add token budget columns without storing the full tables of ``with_prefix_counts``.

    The columns are ``n_tokens``, ``over_limit`` and ``fit_chars``, the length in code points of the
    longest prefix with at most ``budget`` tokens. A null or empty text yields 0, false and 0.
    """
    if budget < 0:
        raise ValueError("A budget cannot be negative")
    build_tables = _PrefixTables(docs, model_path)

    def compute(texts: pa.Array) -> Columns:
        tables = build_tables(texts)
        n_tokens = np.array([table[-1] for table in tables])
        return (
            n_tokens,
            n_tokens > budget,
            [np.flatnonzero(table <= budget)[-1] for table in tables],
        )

    schema = "n_tokens long, over_limit boolean, fit_chars long"
    return with_text_columns(docs, text, compute, schema, _SLICE_BYTES)


def tokens_in_prefix(prefix_counts: Column, num_chars: Column) -> Column:
    """Return the token count of the first ``num_chars`` code points, or the full text if shorter."""
    clamped_index = F.greatest(F.lit(0), F.least(num_chars, F.size(prefix_counts) - 1))
    return F.when(
        num_chars.isNotNull(), F.get(prefix_counts, clamped_index.cast("int"))
    )


def longest_prefix_within(prefix_counts: Column, budget: Column) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    return F.array_max(
        F.transform(prefix_counts, lambda count, end: F.when(count <= budget, end))
    )


def truncate(text: Column, prefix_counts: Column, budget: Column) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left(text, longest_prefix_within(prefix_counts, budget))


class _PrefixTables:
    """Builds a table of prefix token counts for each text.

    Pieces never cross word boundaries, so a table is the cumulative sum of its words' count deltas.
    """

    def __init__(self, docs: DataFrame, model_path: str) -> None:
        model_broadcast = broadcast_file(docs.sparkSession, model_path)
        if not PieceModel.load(model_broadcast.value).is_bpe:
            raise ValueError("Prefix counts need a BPE model")

        def compute_deltas(words: pa.Array) -> pa.ListArray:
            return map_in_trie_order(
                words,
                partial(_token_count_deltas, PieceModel.load(model_broadcast.value)),
            )

        self._words = arrays.WordCache(compute_deltas)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        deltas, offsets = self._words.concatenated(*pretokenize(texts))
        tables = []
        for row_deltas in np.split(deltas, offsets[1:-1]):
            table = (
                np.cumsum(row_deltas, dtype=np.int32)
                if len(row_deltas)
                else np.empty(1, np.int32)
            )
            table[0] = (
                0  # Index 0 holds the leading space, which is not added to an empty text.
            )
            tables.append(table)
        return tables


def _token_count_deltas(
    model: PieceModel, words: Iterator[tuple[str, int]]
) -> pa.ListArray:
    """Return the change in token count caused by each character of each word."""
    transitions = model.steps
    states = [("", "", 0)]  # One (suffix, last piece, token count) per prefix.
    deltas = array("i")
    values = array("i")
    offsets = [0]
    for word, common_prefix_len in words:
        del states[common_prefix_len + 1 :], deltas[common_prefix_len:]
        suffix, _, count = states[-1]
        for char in word[common_prefix_len:]:
            suffix, pieces = transitions[suffix + char]
            for piece, length, ids, transition_scores in pieces:
                _, prev_piece, prev_count = states[-length]
                if transition_scores[prev_piece] == 0.0:
                    break
            deltas.append(prev_count + len(ids) - count)
            count = prev_count + len(ids)
            states.append((suffix, piece, count))
        values += deltas
        offsets.append(len(values))
    return arrays.to_list_array(values, offsets)
