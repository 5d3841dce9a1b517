"""A bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks" (2016).

A text is represented by the mean embedding of its words' character n-grams and scored by a linear
softmax layer. The embeddings and the softmax are trained jointly. An unseen misspelling of an
insult still shares n-grams, and therefore embeddings, with a spelling seen in training.

Only subwords associated with the toxic class get a nonzero embedding. This keeps benign words from
offsetting an insult, and avoids overfitting to spurious features of a few non-toxic examples.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.llm import arrays
from cabclock.llm.labelled import sample_labelled_docs
from cabclock.llm.workers import Columns, with_text_columns
from cabclock.sources.scratch import materialize_with_metrics

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 7
_BUCKET_BITS = 22
_DIMENSIONS = 8
_EPOCHS = 100
_LEARNING_RATE = 1.5

# A subword gets an embedding if it is at least this many times as frequent in toxic texts and the
# difference is significant: the deviance threshold corresponds to p = 0.001.
_MIN_RATIO, _MIN_DEVIANCE = 3.0, 10.8

# Every bag is padded with this many zero vectors, equivalent to about a hundred words. Otherwise a
# single spurious n-gram would dominate the mean of a very short text.
_PADDING = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights, bounded in size by the hash bucket count. Unlisted buckets have zero vectors."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text.

        The output layer is linear, so each embedding is projected once rather than per occurrence.
        """
        margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        margins[self.buckets] = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        words, offsets = arrays.split_words(texts)
        distinct, index = arrays.Distinct.of(words)
        subwords = _SubwordHasher(distinct)
        position_margins = sum(
            margins[buckets] * is_valid for buckets, is_valid in subwords.by_size()
        )
        totals = arrays.row_sums(
            arrays.row_sums(position_margins, subwords.offsets)[index], offsets
        )
        counts = arrays.row_sums(subwords.per_word()[index], offsets)
        return _sigmoid(totals / (counts + _PADDING) + self.bias[1] - self.bias[0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2_000,
    max_bytes: int = 12 * arrays.MEGABYTE,
    text: str = "text",
) -> ToxicityModel:
    """Train the classifier on a sample from ``sample_labelled_docs``; label 1 is toxic.

    If the sample exceeds ``max_bytes``, its longest texts are dropped. If either class has no
    examples, the model scores every text 0.5.
    """
    size = F.octet_length("text")
    sample, (sizes,) = materialize_with_metrics(
        sample_labelled_docs(docs, labels, rows_per_class, text),
        F.sort_array(F.collect_list(size)),
    )
    cutoff_idx = np.searchsorted(np.cumsum(sizes), max_bytes, "right")
    if cutoff_idx < len(sizes):
        sample = sample.where(size < sizes[cutoff_idx])
    train_table = sample.toArrow().sort_by(
        [("label", "ascending"), ("text", "ascending")]
    )
    return _train(train_table["text"].combine_chunks(), train_table["label"].to_numpy())


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. A null or empty text is scored as the zero vector."""
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> Columns:
        return [model_broadcast.value.scores(texts)]

    return with_text_columns(docs, text, score, "toxicity double", 4 * arrays.MEGABYTE)


class _SubwordHasher:
    """Hashes the character n-grams of words, each word padded with a space on both sides.

    Words are lowercased and stripped of leading and trailing ASCII punctuation.
    """

    def __init__(self, words: pa.Array) -> None:
        empty = pa.scalar("", words.type)
        space = pa.scalar(" ", words.type)
        normalized = pc.utf8_lower(pc.ascii_trim(words, string.punctuation))
        padded = pc.binary_join_element_wise(empty, normalized, empty, space)
        joined = arrays.to_utf8_buffers(padded)[0].tobytes().decode()
        self._chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self._lengths = pc.utf8_length(padded).to_numpy()
        self.offsets = arrays.lengths_to_offsets(self._lengths)

    def by_size(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, yield the n-gram bucket at each position and whether it fits in its word."""
        num_chars = len(self._chars)
        chars = np.append(self._chars, np.zeros(_LONGEST_GRAM, np.uint32))
        word_ends = np.repeat(self.offsets[1:], self._lengths)
        remaining_chars = np.minimum(
            word_ends - np.arange(num_chars), _LONGEST_GRAM
        ).astype(np.int8)
        hashes = np.ones(num_chars, np.uint32)
        for size in range(1, _LONGEST_GRAM + 1):
            hashes ^= chars[size - 1 : size - 1 + num_chars]
            hashes *= np.uint32(arrays.GOLDEN_RATIO_64 >> np.uint64(32))
            if size >= _SHORTEST_GRAM:
                yield hashes >> np.uint32(32 - _BUCKET_BITS), remaining_chars >= size

    def per_word(self) -> np.ndarray:
        sizes = range(_SHORTEST_GRAM, _LONGEST_GRAM + 1)
        return sum(np.maximum(self._lengths - size + 1, 0) for size in sizes)


def _train(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train the model with full-batch Adam on the cross-entropy loss."""
    if len(np.unique(labels)) < 2:
        empty_embeddings = np.zeros((0, _DIMENSIONS))
        return ToxicityModel(
            np.zeros(0, int), empty_embeddings, np.zeros((_DIMENSIONS, 2)), np.zeros(2)
        )
    buckets, importance, (row_idx, col_idx, term_freqs) = _build_subword_features(
        texts, labels
    )
    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(buckets), _DIMENSIONS))
    output_weights = rng.normal(size=(_DIMENSIONS, 2))
    bias = np.zeros(2)
    # More discriminative subwords get a higher learning rate, which reduces overfitting.
    lr_scale = (importance / importance.max(initial=1))[:, None]
    optimisers = _Adam(embeddings, lr_scale), _Adam(output_weights), _Adam(bias, 0.02)
    contrast = np.array([-1.0, 1.0])
    for _ in range(_EPOCHS):
        direction = output_weights @ contrast
        margins = np.bincount(
            row_idx, term_freqs * (embeddings @ direction)[col_idx], len(labels)
        )
        errors = (_sigmoid(margins + bias @ contrast) - labels) / len(labels)
        bucket_gradients = np.bincount(
            col_idx, term_freqs * errors[row_idx], len(buckets)
        )
        gradients = (
            np.outer(bucket_gradients, direction),
            np.outer(bucket_gradients @ embeddings, contrast),
            errors.sum() * contrast,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return ToxicityModel(buckets, embeddings, output_weights, bias)


def _build_subword_features(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the selected subword buckets, their importance and a sparse term frequency matrix."""
    class_counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for row_idx, buckets, _ in _iter_subword_occurrences(texts):
        np.add.at(
            class_counts.ravel(),
            labels[row_idx] << _BUCKET_BITS | buckets,
            np.float32(1),
        )
    selected, importance = _select_informative_buckets(class_counts)

    is_selected = np.zeros(1 << _BUCKET_BITS, bool)
    is_selected[selected] = True
    coo_entries = []
    for row_idx, buckets, term_freqs in _iter_subword_occurrences(texts):
        indices = np.flatnonzero(is_selected[buckets])
        coo_entries.append(
            (
                row_idx[indices],
                np.searchsorted(selected, buckets[indices]),
                term_freqs[indices],
            )
        )
    return (
        selected,
        importance,
        [np.concatenate(chunks) for chunks in zip(*coo_entries)],
    )


def _iter_subword_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row index, bucket, term frequency) chunks for subwords of each text's distinct words."""
    row_offset = 0
    for chunk in arrays.iter_slices(texts, arrays.MEGABYTE // 4):
        words, offsets = arrays.split_words(chunk)
        distinct, index = arrays.Distinct.of(words)
        pairs, counts = np.unique(
            arrays.row_indices(offsets) << 32 | index, return_counts=True
        )
        row_idx = pairs >> 32
        subwords = _SubwordHasher(distinct.take(pairs & 0xFFFFFFFF))
        term_freqs = counts / (
            np.bincount(row_idx, counts * subwords.per_word())[row_idx] + _PADDING
        )
        char_to_word = arrays.row_indices(subwords.offsets)
        for buckets, is_valid in subwords.by_size():
            word_idx = char_to_word[is_valid]
            yield row_offset + row_idx[word_idx], buckets[is_valid], term_freqs[
                word_idx
            ]
        row_offset += len(chunk)


def _select_informative_buckets(
    class_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets that pass a likelihood-ratio test, scored by effect size and significance."""
    totals = class_counts.sum(axis=1, keepdims=True, dtype=float) + 1
    class_priors = totals / totals.sum()
    buckets = np.flatnonzero(class_counts.sum(axis=0) > 2)
    observed = class_counts[:, buckets].astype(float)
    expected = class_priors * observed.sum(axis=0)
    deviance = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    clean_freq, toxic_freq = observed / class_priors + 1 / class_priors.max()
    is_informative = (deviance >= _MIN_DEVIANCE) & (
        toxic_freq >= _MIN_RATIO * clean_freq
    )
    return (
        buckets[is_informative],
        (deviance * np.log(toxic_freq / clean_freq) ** 2)[is_informative],
    )


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a parameter array in place."""

    def __init__(self, params: np.ndarray, lr_scale: np.ndarray | float = 1.0) -> None:
        self._values = params
        self._rate = _LEARNING_RATE * lr_scale
        self._mean = self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.999 * self._square + 0.001 * gradient**2
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.999**self._steps)
        self._values -= self._rate * m_hat / (np.sqrt(v_hat) + 1e-8)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax from the difference between the logits."""
    return np.exp(-np.logaddexp(0, -margins))
