"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with the minima stored in a floating-point encoding.

The leading bits of a shingle's hash select a bucket. Each bucket encodes its minimum hash in a 16-bit register as the
leading-zero count and the ten bits after the first set bit. Empty buckets are densified by borrowing another bucket's
register, following a fixed per-bucket probe sequence, so that LSH banding also works for short texts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, expr

from fairlot.llm.batches import lengths_to_offsets
from fairlot.llm.shingles import Shingles

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER = np.dtype("<u2")
BORROWED_FLAG = 1 << 15
# Target false negative rate: the probability that two sets exactly at the threshold share no band.
MISS_RATE = 1e-5

_MAX_ZEROS = 30
_FLOAT_BITS = 53
# Registers of two disjoint, equal-sized sets collide with probability this coefficient times 2 ** -MANTISSA_BITS.
_COLLISION_COEFFICIENT = 0.169919487159739
_STANDARD_ERRORS = 6


def _compress_hashes(hashes: np.ndarray) -> np.ndarray:
    remaining_bits = np.maximum(
        (hashes << BUCKET_BITS) >> (64 - _FLOAT_BITS),
        1 << (_FLOAT_BITS - 1 - _MAX_ZEROS),
    )
    fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (_FLOAT_BITS - exponent + 1) << MANTISSA_BITS | mantissa


def _densify_registers(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one found by probing all buckets with a per-bucket stride."""
    rng = np.random.RandomState(0)
    source_buckets = rng.permutation(N_BUCKETS)
    strides = rng.permutation(N_BUCKETS) | 1
    original = registers.ravel()
    densified = registers.flatten()
    empty_slots = np.flatnonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    probes = np.arange(N_BUCKETS)
    while len(empty_slots):
        bucket = empty_slots % N_BUCKETS
        candidates = original[empty_slots - bucket + source_buckets[probes][bucket]]
        densified[empty_slots] = candidates | BORROWED_FLAG
        empty_slots = empty_slots[candidates == 0]
        probes = (probes + strides) % N_BUCKETS
    return densified.reshape(registers.shape)


def sketch(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count and a row of sketch registers for each text."""
    shingles = Shingles(texts, shingle_words)
    hashes = shingles.hashes()
    text_indices = shingles.owners()
    for text_hashes in np.split(hashes, lengths_to_offsets(shingles.counts)[1:-1]):
        text_hashes.sort()
    slots = text_indices * N_BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    is_minimum = np.diff(slots, prepend=-1) > 0
    is_duplicate = (hashes[1:] == hashes[:-1]) & ~is_minimum[1:]
    registers = np.zeros(len(texts) * N_BUCKETS, REGISTER)
    min_indices = np.flatnonzero(is_minimum)
    registers[slots[min_indices]] = _compress_hashes(hashes[min_indices])
    sizes = shingles.counts - np.bincount(
        text_indices[1:][is_duplicate], minlength=len(texts)
    )
    return sizes, _densify_registers(registers.reshape(-1, N_BUCKETS))


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one non-empty set to several others, correcting for register collisions."""
    occupied = registers < BORROWED_FLAG
    other_occupied = other_registers < BORROWED_FLAG
    n_matches = np.count_nonzero((other_registers == registers) & occupied, axis=1)
    n_both = np.count_nonzero(other_occupied & occupied, axis=1)
    n_either = np.count_nonzero(other_occupied | occupied, axis=1)
    size_balance = (
        4 * (size / (size + other_sizes)) * (other_sizes / (size + other_sizes))
    )
    return (
        n_matches
        - n_both * size_balance * _COLLISION_COEFFICIENT / (1 << MANTISSA_BITS)
    ) / n_either


def jaccard_estimate_cutoff(threshold: float) -> float:
    """Return the estimate below which the true similarity is extremely unlikely to reach ``threshold``."""
    return (
        threshold
        - _STANDARD_ERRORS * math.sqrt(threshold * (1 - threshold) / N_BUCKETS)
        - 1 / N_BUCKETS
    )


def band_keys(registers_col: str, threshold: float) -> Column:
    """Return one hash per LSH band, using the widest (most selective) bands that ``MISS_RATE`` allows."""
    widths = (
        n
        for n in range(1, N_BUCKETS + 1)
        if (1 - threshold**n) ** (N_BUCKETS // n) <= MISS_RATE
    )
    n_bytes = max(widths, default=1) * REGISTER.itemsize
    starts = range(1, N_BUCKETS * REGISTER.itemsize - n_bytes + 2, n_bytes)
    return array(
        *(
            expr(f"xxhash64({start}, substring({registers_col}, {start}, {n_bytes}))")
            for start in starts
        )
    )
