"""Word-level caching, so that each distinct word is tokenized once rather than on every occurrence."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21

_CACHE_SLOTS = 2**22
_MAX_CACHE_BYTES = 48 * 2**20
# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class ChunkCache:
    """Splits texts into roughly word-sized chunks and stores their ``compute`` results in a size-bounded cache.

    A chunk starts at a single space or newline between two words, or at any of the ASCII ``delimiters`` that follows
    an ASCII letter. The caller must ensure that tokens never span these boundaries.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], delimiters: str):
        self.compute = compute
        self.is_mark = _build_byte_mask(delimiters.encode())
        self.is_blank = _build_byte_mask(b" \n")
        self.is_letter = _build_byte_mask(string.ascii_letters.encode())
        self.may_be_space = _build_byte_mask(_WHITESPACE_LEAD_BYTES)
        self.known = pa.array([""], pa.large_string())
        self.results = compute([""])
        # Maps a chunk's hash slot to its index in ``known``. A colliding chunk may have overwritten the slot.
        self.places = np.zeros(_CACHE_SLOTS, np.int32)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = pa.concat_arrays([texts]).cast(pa.large_string())
        text_offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        candidates = np.flatnonzero((self.is_blank | self.is_mark).take(data[1:-1])) + 1
        prev_byte = data[candidates - 1]
        curr_byte = data[candidates]
        next_byte = data[candidates + 1]
        is_single_space = (
            self.is_blank[curr_byte]
            & (prev_byte > 0x20)
            & ~self.may_be_space[next_byte]
            & ~is_boundary[candidates + 1]
        )
        is_boundary[
            candidates[
                is_single_space | (self.is_mark[curr_byte] & self.is_letter[prev_byte])
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(boundaries, text_offsets)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for all chunks in order and each text's offset into them."""
        chunks, offsets = self._cut(texts)
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = (
            np.fromiter(map(hash, distinct_chunks), np.int64, len(distinct_chunks))
            % _CACHE_SLOTS
        )
        cache_indices = self.places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self.known.take(cache_indices), dict_encoded.dictionary)
        )
        cache_indices[misses] = self.places[slots[misses]] = len(
            self.known
        ) + np.arange(len(misses))
        self.results = pa.concat_arrays(
            [self.results, self.compute(distinct_chunks[misses].tolist())]
        )
        self.known = pa.concat_arrays(
            [self.known, dict_encoded.dictionary.take(misses)]
        )
        results = self.results.take(cache_indices).take(dict_encoded.indices)
        # Frequent words tend to be cached first, so evict the newer half.
        while (
            len(self.known) > 1
            and self.known.nbytes + self.results.nbytes > _MAX_CACHE_BYTES
        ):
            num_retained = len(self.known) // 2
            self.known, self.results = (
                self.known[:num_retained],
                self.results[:num_retained],
            )
            self.places[self.places >= num_retained] = 0
        return results, offsets
