"""Vectorized word tokenization and hashing for batches of texts."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from launchodds.llm.batches import lengths_to_offsets, concat_ranges

GAP, LETTER, DIGIT, IDEOGRAPH = range(4)

_HASH_BASE = 0x9E3779B97F4A7C15
_SURROGATES = slice(0xD800, 0xE000)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one element. The result is order-sensitive."""
    return hashes * _HASH_BASE + next_values


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram within the segments delimited by ``offsets``."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))
    rolling_hashes = hashes
    for shift in range(1, n):
        rolling_hashes = extend_hashes(rolling_hashes[:-1], hashes[shift:])
    return mix64(rolling_hashes[starts]), starts


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _all_characters() -> str:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[_SURROGATES] = 0
    return code_points.tobytes().decode("utf-32-le")


def character_table(char_class: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a character class such as ``\\p{L}``."""
    table = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"[{char_class}]+", _all_characters()):
        table[match.start() : match.end()] = True
    return table


@dataclass(frozen=True)
class Runs:
    """Character runs in a batch of texts. Each run is a word or a gap between words.

    ``characters`` holds the concatenated texts, each starting at its offset in ``origins`` and followed by a newline.
    The runs of text ``i`` are at ``offsets[i]:offsets[i + 1]``. Run hashes are case-insensitive.
    """

    characters: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    hashes: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first run, followed by the total number of runs."""
        return np.searchsorted(self.starts, self.origins)

    def where(self, mask: np.ndarray) -> "Runs":
        """Filter the runs with a boolean mask."""
        idx = np.flatnonzero(mask)
        return Runs(
            self.characters,
            self.origins,
            self.starts[idx],
            self.ends[idx],
            self.kinds[idx],
            self.hashes[idx],
        )

    def total(self, values: np.ndarray, dtype: type) -> np.ndarray:
        """Sum per-character values within each word."""
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        return np.add.reduceat(values, boundaries, dtype=dtype)[::2]


class WordSplitter:
    """Tokenizes text into words: runs of letters, marks and digits, or single Chinese or Japanese characters.

    With ``digits_apart``, digit runs are separate words, so "5km" becomes "5" and "km".
    """

    def __init__(self, digits_apart: bool = False):
        self.kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self.kinds[character_table(r"\p{L}\p{M}")] = LETTER
        self.kinds[
            character_table(r"\p{Han}\p{Hiragana}\p{Katakana}") & (self.kinds == LETTER)
        ] = IDEOGRAPH
        self.kinds[character_table(r"\p{N}")] = DIGIT if digits_apart else LETTER
        self.lower = _code_points(pc.utf8_lower(pa.scalar(_all_characters())).as_py())
        self._powers = self._inverses = np.empty(0, np.uint64)

    def runs(self, texts: pa.Array) -> Runs:
        """Split texts into word and gap runs. ``texts`` must not contain nulls."""
        strings = texts.to_pylist()
        characters = _code_points("\n".join(strings) + "\n")
        size = len(characters)
        if size > len(self._powers):
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in strings])
        kinds = self.kinds.take(characters)
        is_run_start = kinds == IDEOGRAPH
        is_run_start[1:] |= kinds[1:] != kinds[:-1]
        is_run_start[text_offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        sums = np.add.reduceat(
            self.lower.take(characters) * self._powers[:size], starts
        )
        hashes = mix64(sums * self._inverses[starts])
        return Runs(
            characters,
            text_offsets,
            starts,
            np.append(starts[1:], size),
            kinds[starts],
            hashes,
        )

    def words(self, texts: pa.Array) -> Runs:
        """Split texts into words, dropping the gaps. ``texts`` must not contain nulls."""
        runs = self.runs(texts)
        return runs.where(runs.kinds != GAP)
