"""Cross-polytope LSH for unit vectors (Andoni et al., "Practical and Optimal LSH", 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. Three rounds of random sign
flips and a fast Hadamard transform approximate the rotation in ``O(d log d)``, not ``O(d^2)``.
"""

import math
from dataclasses import dataclass

import numpy as np

# Hash only this many rotated coordinates to keep collision rates similar across dimensionalities.
_AXES = 64
_ROTATION_PASSES = 3
_MIN_HASHES = 3
_BUCKETS_PER_VECTOR = 30
_CELLS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A multi-probe LSH index with ``128 ** hashes`` buckets per table."""

    tables: int
    hashes: int
    probes: int = 6
    seed: int = 0

    @classmethod
    def tuned(
        cls, vector_count: int, min_cosine: float, recall: float = 0.997
    ) -> "CrossPolytopeHash":
        """Tune an index for ``vector_count`` comparable vectors and ``recall`` at ``min_cosine``.

        The bucket count scales with the vector count to limit false positives. The per-table
        collision probability depends only on a pair's angle and is estimated from random pairs.
        """
        hashes = max(
            _MIN_HASHES,
            math.ceil(math.log(1 + _BUCKETS_PER_VECTOR * vector_count, 2 * _AXES)),
        )
        planes, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(4000, _AXES, 2)))
        single_table = cls(1, hashes)
        left = single_table.buckets(planes[..., 0])
        right = single_table.buckets(
            planes @ [min_cosine, math.sqrt(1 - min_cosine**2)]
        )
        collisions = ((left[:, :1] == right) | (left == right[:, :1])).any(axis=1)
        miss_rate = 1 - (collisions.sum() + 1) / (len(collisions) + 2)
        return cls(math.ceil(math.log(1 - recall, miss_rate)), hashes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's probe sequence per table: primary bucket, then the next most likely.

        Bucket IDs are unique across tables.
        """
        padded_dim = max(_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        shape = (_ROTATION_PASSES, padded_dim, self.tables * self.hashes, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        step = max(1, _CELLS_PER_CHUNK // signs[0].size)
        chunks = [
            vectors[start : start + step] for start in range(0, len(vectors), step)
        ]
        return np.concatenate([self._probe(_rotate(chunk, signs)) for chunk in chunks])

    def pack(self, buckets: np.ndarray) -> np.ndarray:
        """Serialize each vector's ``buckets`` to a row of bytes, dropping unused high bytes."""
        id_bytes = buckets.astype("<i8")[..., None].view(np.uint8)
        return id_bytes[..., : self._bucket_bytes].reshape(len(buckets), -1)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        id_bytes = packed.reshape(-1, self.tables * self.probes, self._bucket_bytes)
        return id_bytes @ 256 ** np.arange(self._bucket_bytes)

    @property
    def _bucket_bytes(self) -> int:
        max_bucket_id = self.tables * (2 * _AXES) ** self.hashes - 1
        return math.ceil(max_bucket_id.bit_length() / 8)

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        """Select the lowest-cost buckets to probe in each table.

        Cost is the sum of squared magnitude gaps between a bucket's axes and the nearest axes.
        """
        vector_count = len(rotated)
        rotated = rotated.reshape(vector_count * self.tables, self.hashes, _AXES)
        axes = np.argsort(-np.abs(rotated), kind="stable")[..., : self.probes]
        values = np.take_along_axis(rotated, axes, -1)
        vertices = 2 * axes + (values < 0)
        squared_gaps = np.square(np.abs(values[..., :1]) - np.abs(values))

        buckets = np.tile(np.arange(self.tables), vector_count)[:, None]
        costs = np.zeros(buckets.shape, np.float32)
        for i in range(self.hashes):
            costs = (costs[..., None] + squared_gaps[:, None, i]).reshape(
                len(costs), -1
            )
            buckets = (buckets[..., None] * 2 * _AXES + vertices[:, None, i]).reshape(
                costs.shape
            )
            best_indices = np.argsort(costs, kind="stable")[:, : self.probes]
            buckets = np.take_along_axis(buckets, best_indices, -1)
            costs = np.take_along_axis(costs, best_indices, -1)
        return buckets.reshape(vector_count, -1)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform on axis 0, whose length is a power of 2."""
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        sums_and_diffs = [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]]
        values = np.stack(sums_and_diffs, axis=1).reshape(values.shape)
    return values


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply each rotation to each vector and return the first ``_AXES`` coordinates."""
    rotated = np.zeros((signs.shape[1], 1, len(vectors)), np.float32)
    rotated[: vectors.shape[1], 0] = vectors.T
    for sign_flips in signs:
        rotated = hadamard_transform(rotated * sign_flips)
    return rotated[:_AXES].T
