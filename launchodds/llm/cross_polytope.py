"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt 2015)."""

from dataclasses import dataclass

import numpy as np

_ROUNDS = 3
_MIN_WIDTH = 16


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, num_vectors = matrix.shape
    for level in range(width.bit_length() - 1):
        pairs = matrix.reshape(width >> (level + 1), 2, num_vectors << level)
        matrix = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return matrix.reshape(width, num_vectors) / width**0.5


def _select_top_k(
    scores: np.ndarray, codes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-scores, axis=1, kind="stable")[:, :k]
    )
    return np.take_along_axis(scores, indices, 1), np.take_along_axis(
        np.broadcast_to(codes, scores.shape), indices, 1
    )


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes vectors by direction into ``tables`` hash tables of ``2 ** bits`` buckets each.

    Each hash rotates the unit vector with random sign flips and Hadamard transforms, then picks the nearest signed
    axis. A table concatenates enough hashes to fill ``bits``; the last may use only a subset of the axes.
    """

    width: int
    bits: int
    tables: int
    seed: int

    @classmethod
    def sized(
        cls, dimensions: int, num_buckets: int, num_tables: int, seed: int
    ) -> "CrossPolytopeHash":
        """Create a hash with about ``num_buckets`` buckets per table, using at least one full cross-polytope."""
        width = max(1 << (dimensions - 1).bit_length(), _MIN_WIDTH)
        return cls(
            width,
            max(width.bit_length(), num_buckets.bit_length() - 1),
            num_tables,
            seed,
        )

    def _closeness(
        self, unit_vectors: np.ndarray, table_index: int, bit_offset: int
    ) -> np.ndarray:
        """Return each vector's similarity to each signed axis of the hash starting at ``bit_offset``."""
        for signs in np.random.default_rng([self.seed, table_index, bit_offset]).choice(
            [-1, 1], (_ROUNDS, self.width, 1)
        ):
            unit_vectors = hadamard_transform(unit_vectors * signs.astype(np.float32))
        projections = unit_vectors[: 1 << (self.bits - bit_offset - 1)].T
        return np.hstack([projections, -projections])

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets for each vector and table, starting with the vector's own bucket."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.width, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        codes_per_table = []
        for table_index in range(self.tables):
            scores = np.zeros((len(vectors), 1))
            codes = np.full((len(vectors), 1), table_index)
            for bit_offset in range(0, self.bits, self.width.bit_length()):
                similarities = self._closeness(unit_vectors, table_index, bit_offset)
                axis_scores, axes = _select_top_k(
                    similarities, np.arange(similarities.shape[1]), num_probes
                )
                # Both lists are sorted descending, so the sum of the i-th and j-th entries ranks (i * j)-th at best.
                prefix_idx, axis_idx = np.nonzero(
                    np.outer(
                        np.arange(scores.shape[1]) + 1,
                        np.arange(axis_scores.shape[1]) + 1,
                    )
                    <= num_probes
                )
                extended_codes = (
                    codes[:, prefix_idx] * similarities.shape[1] + axes[:, axis_idx]
                )
                scores, codes = _select_top_k(
                    scores[:, prefix_idx] + axis_scores[:, axis_idx],
                    extended_codes,
                    num_probes,
                )
            codes_per_table.append(codes)
        return np.stack(codes_per_table, axis=1)
