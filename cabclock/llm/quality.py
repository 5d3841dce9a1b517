"""Quality classifier using regularised quadratic discriminant analysis on text statistics.

Each class is a Gaussian with its own covariance. This suits the task: high-quality prose forms one
tight cluster, while low-quality text deviates in many directions, so they are not linearly
separable. Covariances are shrunk towards the pooled covariance and a scaled identity matrix
(Friedman, 1989).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabclock.llm import arrays
from cabclock.llm.labelled import sample_labelled_docs
from cabclock.llm.workers import Columns, with_text_columns

_SENTENCE_MARKS = ".,"
# Byte classes used for ratio features: uppercase, digits, sentence punctuation, other symbols.
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    set(string.punctuation) - set(_SENTENCE_MARKS),
)
_KINDS_OF_BYTE = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_KINDS] for byte in range(256)]
)

# At this word count, a text's statistics are shrunk halfway towards the high-quality baseline.
_SHRINKAGE_PRIOR_WORDS = 20


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    typical: np.ndarray
    junk: Gaussian
    sound: Gaussian

    @classmethod
    def fit(
        cls, statistics: np.ndarray, labels: np.ndarray, pooling: float, sphering: float
    ) -> "QualityModel":
        baseline = np.median(statistics[labels == 1, 1:], axis=0)
        class_features = [
            _to_feature_vectors(statistics[labels == label], baseline)
            for label in (0, 1)
        ]
        covariances = [np.cov(features.T, bias=True) for features in class_features]
        pooled_cov = sum(covariances) / 2
        gaussians = []
        for features, class_cov in zip(class_features, covariances):
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            spherical_cov = np.eye(len(baseline)) * (np.diag(blended_cov).mean() + 1e-6)
            gaussians.append(
                Gaussian.of(
                    features.mean(axis=0),
                    (1 - sphering) * blended_cov + sphering * spherical_cov,
                )
            )
        return cls(baseline, *gaussians)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        features = _to_feature_vectors(statistics, self.typical)
        log_odds = self.sound.log_density(features) - self.junk.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 5_000,
    pooling: float = 0.01,
    sphering: float = 0.01,
    text: str = "text",
) -> QualityModel | None:
    """Fit on ``sample_labelled_docs`` output with equal class weights; label 1 is high quality.

    ``pooling`` and ``sphering`` are the two shrinkage weights; ``sphering`` must be positive.
    Returns ``None`` unless the sample contains both classes.
    """

    def compute_statistics(texts: pa.Array) -> Columns:
        return [compute_text_statistics(texts).tolist()]

    sample = sample_labelled_docs(docs, labels, rows_per_class, text)
    sample_stats = with_text_columns(
        sample, "text", compute_statistics, "statistics array<double>"
    )
    rows = sorted(sample_stats.select("label", "statistics").collect())
    if len({row.label for row in rows}) < 2:
        return None
    labels, statistics = map(np.array, zip(*rows))
    return QualityModel.fit(statistics, labels, pooling, sphering)


def with_quality(
    docs: DataFrame, model: QualityModel | None, text: str = "text"
) -> DataFrame:
    """Add a ``quality`` score between 0 and 1.

    Null, empty or wordless texts score 0. If ``model`` is ``None``, all other texts score 0.5.
    """

    def score_batch(texts: pa.Array) -> Columns:
        statistics = compute_text_statistics(texts)
        return [
            np.where(
                statistics[:, 0] > 0, model.scores(statistics) if model else 0.5, 0.0
            )
        ]

    return with_text_columns(docs, text, score_batch, "quality double")


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: its word count, then statistics largely independent of that count.

    To stabilise variance, ratios are arcsine-square-root transformed and lengths are
    log-transformed.
    """
    data, byte_offsets = arrays.to_utf8_buffers(texts)
    histograms = [
        np.bincount(row, minlength=256) for row in np.split(data, byte_offsets[1:-1])
    ]
    byte_ratios = (
        np.array(histograms) @ _KINDS_OF_BYTE / np.diff(byte_offsets).clip(1)[:, None]
    )

    words, offsets = arrays.split_words(texts)
    word_counts = np.diff(offsets)
    lengths = pc.utf8_length(words).to_numpy()
    vocabulary, word_ids = arrays.Distinct.of(words)
    next_word_ids = np.roll(word_ids, -1).astype(np.int64)
    next_word_ids[offsets[1:][word_counts > 0] - 1] = len(vocabulary)
    # Sorting by text index first keeps each text's bigrams within its own offset range.
    base = len(vocabulary) + 1
    bigrams = np.sort(
        (arrays.row_indices(offsets) * base + word_ids) * base + next_word_ids
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(values, offsets) / word_counts.clip(1)

    word_ratios = [
        average_over_words(lengths == 1),
        average_over_words((lengths == 2) | (lengths == 3)),
        average_over_words(word_ids == next_word_ids),
        average_over_words(np.diff(bigrams, prepend=-1) == 0),
    ]
    ratio_features = np.arcsin(np.sqrt(np.column_stack([byte_ratios, *word_ratios])))
    return np.column_stack(
        [word_counts, ratio_features, np.log1p(average_over_words(lengths))]
    )


def _to_feature_vectors(statistics: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return deviations from the baseline, shrunk for short texts, whose ratios are noisy."""
    word_counts = statistics[:, :1]
    return (
        (statistics[:, 1:] - baseline)
        * word_counts
        / (word_counts + _SHRINKAGE_PRIOR_WORDS)
    )
