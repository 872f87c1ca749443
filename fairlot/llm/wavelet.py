"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): an id sequence stored as bit planes with rank and select.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after the ids have been
stably sorted by the previous bit. The planes use as many bits as the ids themselves, and access, count and locate
queries take one rank or select operation per plane, without decoding the sequence.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_WORD_BITS = 64
# Planes are packed and unpacked in chunks that fit in the CPU cache.
_RUN = 1 << 16


class BitPlane:
    """A bit vector of length ``size``, packed into words with at least one bit of padding."""

    def __init__(self, data: bytes | np.ndarray, size: int):
        self.words = np.frombuffer(data, _WORD_DTYPE)
        self.n_zeros = size - int(np.bitwise_count(self.words).sum())

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.words)
        return np.cumsum(popcounts, dtype=np.int64) - popcounts

    def bits(self, start: int, count: int) -> np.ndarray:
        """Unpack ``count`` bits from position ``start``, which must be a multiple of 8."""
        return np.unpackbits(
            self.words.view(np.uint8)[start // 8 :], count=count, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        word_idx, bit_idx = np.divmod(positions, _WORD_BITS)
        return (self.words[word_idx] >> bit_idx.astype(_WORD_DTYPE) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx, bit_idx = np.divmod(positions, _WORD_BITS)
        return self._ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & ((1 << bit_idx.astype(_WORD_DTYPE)) - 1)
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        word_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self.words)) * _WORD_BITS - self._ones_before
        )
        word_idx = np.searchsorted(word_ranks, ranks, "right") - 1
        words = self.words[word_idx] if bit else ~self.words[word_idx]
        remaining = ranks - word_ranks[word_idx]
        positions = word_idx * _WORD_BITS
        for width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(words & ((1 << width) - 1))
            in_upper_half = remaining >= lower_count
            words = np.where(in_upper_half, words >> width, words)
            remaining = remaining - in_upper_half * lower_count
            positions = positions + in_upper_half * width
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` in this plane to positions in the next plane for ids with the given ``bits``."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


class WaveletMatrix:
    """A sequence of ``size`` ids, with one bit of each id stored per plane."""

    def __init__(self, planes: Sequence[bytes | np.ndarray], size: int):
        self.size = size
        self.planes = [BitPlane(data, size) for data in planes]
        self._levels = list(
            zip(range(len(planes) - 1, -1, -1), self.planes, strict=True)
        )

    @classmethod
    def build(cls, ids: np.ndarray, n_bits: int) -> Self:
        """Build a wavelet matrix from unsigned ``ids`` less than ``2 ** n_bits``."""
        planes = []
        for shift in reversed(range(n_bits)):
            plane = np.zeros(len(ids) // _WORD_BITS + 1, _WORD_DTYPE).view(np.uint8)
            zeros, ones = [ids[:0]], []
            for start in range(0, len(ids), _RUN):
                chunk = ids[start : start + _RUN]
                bits = chunk & (1 << shift) != 0
                packed = np.packbits(bits, bitorder="little")
                plane[start // 8 :][: len(packed)] = packed
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            planes.append(plane)
            ids = np.concatenate(zeros + ones)
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Reconstruct the full id sequence by inverting each plane's stable sort."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in reversed(self._levels):
            zeros = ids[: plane.n_zeros]
            ones = ids[plane.n_zeros :]
            ids = np.empty_like(ids)
            ones |= 1 << shift
            for start in range(0, self.size, _RUN):
                chunk = ids[start : start + _RUN]
                bits = plane.bits(start, len(chunk))
                zero_positions = np.flatnonzero(~bits)
                one_positions = np.flatnonzero(bits)
                chunk[zero_positions], zeros = (
                    zeros[: len(zero_positions)],
                    zeros[len(zero_positions) :],
                )
                chunk[one_positions], ones = (
                    ones[: len(one_positions)],
                    ones[len(one_positions) :],
                )
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, ids: np.ndarray, stop: int | None = None) -> np.ndarray:
        """Count the occurrences of each of ``ids``, optionally only those before position ``stop``."""
        start = self._bottom(ids, 0)
        end = self._bottom(ids, self.size if stop is None else stop)
        return np.where(ids >> len(self.planes) == 0, end - start, 0)

    def locate(self, target_id: int) -> np.ndarray:
        """Return all positions of ``target_id`` in ascending order."""
        ids = np.array([target_id])
        positions = self._bottom(ids, 0) + np.arange(self.count(ids)[0])
        for shift, plane in reversed(self._levels):
            bit = target_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _bottom(self, ids: np.ndarray, position: int) -> np.ndarray:
        """For each id, map ``position`` through all planes to the final sort order, where equal ids are contiguous."""
        positions = np.full(len(ids), position)
        for shift, plane in self._levels:
            positions = plane.descend(positions, ids >> shift & 1)
        return positions
