"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford 2019): a locality-sensitive hash for edit similarity."""

from dataclasses import dataclass

import numpy as np

from launchodds.llm.batches import lengths_to_offsets
from launchodds.llm.words import extend_hashes, mix64, parent_indices, hash_ngrams
from launchodds.session import SEED

_POSITION_MASK = 2**32 - 1
_SELECTED_SENTINEL = 2**64 - 1


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number within the text, so repeats become distinct elements."""
    keys = extend_hashes(shingles, parent_indices(offsets).astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys), dtype=np.uint64)
    keys, occurrence_idx = keys[order], np.empty(len(keys), np.uint64)
    occurrence_idx[order] = positions - np.maximum.accumulate(
        np.where(keys != np.roll(keys, 1), positions, 0)
    )
    return mix64(extend_hashes(shingles, occurrence_idx))


@dataclass(frozen=True)
class OrderMinHash:
    """Selects a text's ``minima`` smallest occurrence-labelled shingles under each of ``sketches`` permutations.

    A sketch is the hash of the selected shingles in text order. The collision probability of two texts is roughly the
    weighted Jaccard similarity of their shingles to the power of ``minima``, and lower if the shingle order differs.
    """

    shingle_words: int = 5
    minima: int = 2
    sketches: int = 64
    seed: int = SEED

    def sketch(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of sketches per text, padding texts that are too short for ``minima`` shingles."""
        padding = np.maximum(self.shingle_words + self.minima - 1 - np.diff(offsets), 0)
        words = np.insert(words, np.repeat(offsets[1:], padding), 0)
        offsets = offsets + lengths_to_offsets(padding)
        shingles, _ = hash_ngrams(words, offsets, self.shingle_words)
        offsets = lengths_to_offsets(np.diff(offsets) - self.shingle_words + 1)
        shingles = label_occurrences(shingles, offsets)

        # Pack the permuted hash into the high 32 bits and its position into the low 32, so one minimum gives both.
        high_bits = shingles << 32
        positions = np.arange(len(shingles), dtype=np.uint64)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.sketches, dtype=np.uint64
            )
            | 1
        )
        packed = np.empty_like(high_bits)
        min_positions = np.empty((self.minima, len(padding), self.sketches), np.int64)
        for slot, multiplier in enumerate(multipliers):
            np.multiply(high_bits, multiplier, out=packed)
            packed |= positions
            for selected in min_positions:
                selected[:, slot] = (
                    np.minimum.reduceat(packed, offsets[:-1]) & _POSITION_MASK
                )
                packed[selected[:, slot]] = _SELECTED_SENTINEL
        sketches = multipliers
        for selected in np.sort(min_positions, axis=0):
            sketches = extend_hashes(sketches, shingles[selected])
        return sketches.view(np.int64)
