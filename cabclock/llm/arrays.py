"""Vectorized operations on batches of text stored as flat arrays.

A *ragged* array is values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20

# 2**64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of ``texts`` as a ragged array. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of ``to_utf8_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_ragged(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert numeric Arrow lists to a ragged array. The input must not contain nulls."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values, offsets) -> pa.ListArray:
    """Convert a ragged array to Arrow lists of 32-bit integers."""
    return pa.ListArray.from_arrays(
        np.asarray(offsets, np.int32), np.asarray(values, np.int32)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.float64) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end


def iter_batch_slices(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a record batch at the ``iter_slices`` boundaries of its ``text`` column."""
    start = 0
    for texts in iter_slices(batch["text"], max_bytes):
        yield batch.slice(start, len(texts))
        start += len(texts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text on ASCII whitespace and return the non-empty words as a ragged array."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = parts.offsets.to_numpy()
    is_word = pc.greater(pc.binary_length(words), 0)
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    if len(empty_indices) == 0:
        return words, offsets
    return words.filter(is_word), offsets - np.searchsorted(empty_indices, offsets)


class Distinct(NamedTuple):
    """A dictionary-encoded array. ``values.take(index)`` restores the original."""

    values: pa.Array
    index: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Distinct":
        encoded = array.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy())


class WordCache:
    """Memoizes a function that maps words to lists of integers.

    The cache is cleared once it exceeds ``capacity`` bytes.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.ListArray], capacity: int = 64 * MEGABYTE
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._clear()

    def concatenated(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word in a ragged array and concatenate the resulting lists per row."""
        if self._words.nbytes + self._lists.nbytes > self._capacity:
            self._clear()
        unique_words, index = Distinct.of(words)
        unique_words = unique_words.cast(pa.string())
        cache_indices = (
            pc.index_in(unique_words, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = unique_words.take(misses)
            self._lists = pa.concat_arrays([self._lists, self._compute(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        values, word_offsets = to_ragged(self._lists.take(cache_indices[index]))
        return values, word_offsets[offsets]

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._lists = to_list_array([], [0])


def label_components(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node in ``0 .. node_count - 1`` with the minimum ID in its connected component."""
    labels = np.arange(node_count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels
