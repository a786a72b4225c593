"""Length-delimited records in the TFRecord format.

A frame consists of the payload length (8 bytes), the length's checksum (4), the payload and its checksum (4), all
little-endian. Checksums are CRC-32C, masked so that checksums embedded in the data don't weaken them.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from launchodds.errors import InputError
from launchodds.llm.batches import lengths_to_offsets

# The reflected Castagnoli polynomial and the constant added during masking.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_ALL_BITS = 0xFFFFFFFF
_LANE_BYTES = 128
_HEAD_BYTES, _TAIL_BYTES = 12, 4


class CorruptRecordError(InputError):
    """Raised when a record file is truncated or fails checksum validation."""


def _mask_crc(crc: int) -> int:
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & _ALL_BITS


class Framer:
    """Frames and validates payloads in batches.

    Python has no built-in CRC-32C. Since CRCs are linear, payloads are split into fixed-size lanes whose CRCs are
    computed with vectorised NumPy operations and then combined using lookup tables.
    """

    def __init__(self):
        self.table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            self.table = (self.table >> 1) ^ (self.table & 1) * np.uint32(_POLYNOMIAL)
        zeros = np.zeros((_LANE_BYTES, 1), np.uint8)
        states_per_byte = [
            np.arange(256, dtype=np.uint32) << shift for shift in (0, 8, 16, 24)
        ]
        self.past_lane = [
            self._advance(states, zeros).tolist() for states in states_per_byte
        ]
        self.after_zeros = [
            int(self._advance(np.uint32([_ALL_BITS]), zeros[:n])[0])
            for n in range(_LANE_BYTES)
        ]
        self.steps = self.table.tolist()

    def _advance(self, states: np.ndarray, columns: np.ndarray) -> np.ndarray:
        for column in columns:
            states = self.table.take(states.astype(np.uint8) ^ column) ^ (states >> 8)
        return states

    def checksums(self, payloads: Sequence[bytes]) -> list[int]:
        """Compute the CRC-32C of each payload."""
        padded = b"".join(
            part
            for data in payloads
            for part in (bytes(_LANE_BYTES - len(data) % _LANE_BYTES), data)
        )
        columns = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T
        lane_crcs = self._advance(
            np.zeros(columns.shape[1], np.uint32), columns
        ).tolist()
        table0, table1, table2, table3 = self.past_lane
        lane_ranges = pairwise(
            lengths_to_offsets(
                [len(data) // _LANE_BYTES + 1 for data in payloads]
            ).tolist()
        )
        crcs = []
        for data, (start, stop) in zip(payloads, lane_ranges, strict=True):
            crc = self.after_zeros[len(data) % _LANE_BYTES] ^ lane_crcs[start]
            for lane_crc in lane_crcs[start + 1 : stop]:
                crc = (
                    table0[crc & 255]
                    ^ table1[crc >> 8 & 255]
                    ^ table2[crc >> 16 & 255]
                    ^ table3[crc >> 24]
                    ^ lane_crc
                )
            crcs.append(crc ^ _ALL_BITS)
        return crcs

    def _head(self, length: int) -> bytes:
        crc = _ALL_BITS
        for byte in length.to_bytes(8, "little"):
            crc = self.steps[(crc ^ byte) & 255] ^ (crc >> 8)
        return struct.pack("<QI", length, _mask_crc(crc ^ _ALL_BITS))

    def frames(self, payloads: Sequence[bytes]) -> list[bytes]:
        """Wrap each payload in a TFRecord frame."""
        payloads_with_crcs = zip(payloads, self.checksums(payloads), strict=True)
        return [
            b"".join((self._head(len(data)), data, struct.pack("<I", _mask_crc(crc))))
            for data, crc in payloads_with_crcs
        ]

    def payloads(self, frames: Sequence[bytes], source_name: str) -> list[bytes]:
        """Validate the checksums of complete frames and return their payloads."""
        payloads = [frame[_HEAD_BYTES:-_TAIL_BYTES] for frame in frames]
        if self.frames(payloads) != list(frames):
            raise CorruptRecordError(
                f"A record of {source_name} differs from its checksum."
            )
        return payloads

    def split(self, stream: BinaryIO, source_name: str) -> Iterator[bytes]:
        """Yield the frames of a stream, validating each length's checksum before reading the payload."""
        while header := stream.read(_HEAD_BYTES):
            length = int.from_bytes(header[:8], "little")
            if header != self._head(length):
                raise CorruptRecordError(
                    f"A record length of {source_name} differs from its checksum."
                )
            yield header + stream.read(length + _TAIL_BYTES)
