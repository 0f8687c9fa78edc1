"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access.

The low bits of the values are bit-packed. The high bits of the i-th value, plus i, give the position of the i-th set
bit in a bit vector. The position of every 64th set bit is sampled, so a select query reads only a few bytes.

Layout (little-endian): the count (32 bits), the number of low bits (8 bits), the samples (32 bits each), the low bits
padded to a byte boundary, and the bit vector.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_EVERY = 64


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of non-negative integers."""
    values = np.asarray(values, np.int64)
    if not len(values) or (np.diff(values, prepend=0) < 0).any():
        raise ValueError("give at least one number, none negative, in ascending order")
    n_low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    low_bits = (values[:, None] >> np.arange(n_low_bits)) & 1
    set_bit_positions = (values >> n_low_bits) + np.arange(len(values))
    bit_vector = np.zeros(set_bit_positions[-1] + 1, bool)
    bit_vector[set_bit_positions] = True
    samples = set_bit_positions[::_SAMPLE_EVERY].astype("<u4")
    parts = [
        samples,
        np.packbits(low_bits, bitorder="little"),
        np.packbits(bit_vector, bitorder="little"),
    ]
    return struct.pack(_HEADER, len(values), n_low_bits) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """Random-access reader that decodes only the requested values of an Elias-Fano sequence."""

    def __init__(self, encoded: bytes):
        self._count, self._n_low = struct.unpack_from(_HEADER, encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_EVERY), _HEADER_BYTES
        )
        packed_bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER_BYTES + self._samples.nbytes
        )
        self._low, self._vector = np.split(
            packed_bits, [-(-self._count * self._n_low // 8)]
        )

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"there are only {self._count} numbers")
        bit_offsets = indices[:, None] * self._n_low + np.arange(self._n_low)
        low_bits = (
            (self._low[bit_offsets >> 3] >> (bit_offsets & 7)) & 1
        ) << np.arange(self._n_low)
        return (self._select(indices) - indices) << self._n_low | low_bits.sum(axis=1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the bit vector positions of the set bits with the given ranks."""
        sample_indices, relative_ranks = np.divmod(ranks, _SAMPLE_EVERY)
        positions = np.empty(len(ranks), np.int64)
        for sample_index in np.unique(sample_indices):
            start = int(self._samples[sample_index])
            end = (
                self._samples[sample_index + 1] // 8 + 1
                if sample_index + 1 < len(self._samples)
                else None
            )
            set_bit_offsets = np.flatnonzero(
                np.unpackbits(self._vector[start // 8 : end], bitorder="little")[
                    start % 8 :
                ]
            )
            mask = sample_indices == sample_index
            positions[mask] = start + set_bit_offsets[relative_ranks[mask]]
        return positions
