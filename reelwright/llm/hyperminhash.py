"""HyperMinHash sketches (Yu and Weber, 2017) of word shingle sets.

Each shingle is hashed into one of 256 buckets. A 16-bit register encodes each bucket's minimum hash like a small
float: the number of leading zeros (6 bits) and the 10 bits after the leading 1. A value of 0 marks an empty bucket.
"""

from itertools import pairwise

import numpy as np

from reelwright.llm.batches import (
    Words,
    lengths_to_offsets,
    hash_rows,
    concat_ranges,
    splitmix64_mix,
)
from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKETS = 256
PARITY_WORDS = 16

_MANTISSA_BITS = 10
# Number of hash bits compared within a bucket. A double represents them exactly.
_VALUE_BITS = 52


def hash_shingles(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the number of hashes per text."""
    counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - shingle_size + 1, 1), 0
    )
    # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
    starts = lengths_to_offsets(words.lengths + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.hashes[words.places]
    positions = concat_ranges(starts[:-1], counts)
    hashes = hash_rows(padded[positions + i] for i in range(shingle_size))
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])


def compute_set_digests(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return an order-independent 128-bit digest of each set."""
    prefix_sums = [
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(part)])
        for part in (hashes, splitmix64_mix(hashes))
    ]
    return np.column_stack(
        [np.diff(prefix_sum[lengths_to_offsets(sizes)]) for prefix_sum in prefix_sums]
    )


def parities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a parity bitmap of ``PARITY_WORDS`` 64-bit words per set, in which each element toggles one bit."""
    num_bits = 64 * PARITY_WORDS
    indices = (
        np.repeat(np.arange(len(sizes)) * num_bits, sizes)
        + hashes.view(np.int64) % num_bits
    )
    return (
        np.packbits(np.bincount(indices, minlength=len(sizes) * num_bits) % 2)
        .view(np.int64)
        .reshape(-1, PARITY_WORDS)
    )


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build the HyperMinHash sketches, one row of registers per set."""
    indices = np.repeat(np.arange(len(sizes)) * BUCKETS, sizes) + (
        hashes // np.uint64(2**64 // BUCKETS)
    ).view(np.int64)
    min_hashes = np.full(len(sizes) * BUCKETS, 2**_VALUE_BITS)
    np.minimum.at(min_hashes, indices, hashes.view(np.int64) & (2**_VALUE_BITS - 1) | 1)
    fraction, bit_length = np.frexp(min_hashes.reshape(-1, BUCKETS))
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    return ((_VALUE_BITS + 1 - bit_length) << _MANTISSA_BITS | mantissa).astype("<u2")


def rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``threshold`` is at most ``miss_rate``."""
    valid_sizes = (
        size
        for size in range(1, BUCKETS + 1)
        if (1 - threshold**size) ** (BUCKETS // size) <= miss_rate
    )
    return max(valid_sizes, default=1)


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Split each sketch into LSH bands of ``band_size`` registers and hash each band."""
    num_bands = BUCKETS // band_size
    bands = _densify(registers)[:, : num_bands * band_size].reshape(
        -1, num_bands, band_size
    )
    return hash_rows([np.arange(num_bands), *np.moveaxis(bands, 2, 0)]).view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and the number of buckets used for each pair of non-empty sketches.

    Different minimum hashes can truncate to the same register value, so the expected collisions are subtracted.
    """
    used_buckets = ((left | right) > 0).sum(axis=1)
    matches = ((left == right) & (left > 0)).sum(axis=1)
    return (
        matches - expected_collisions(left_sizes, right_sizes)
    ) / used_buckets, used_buckets


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    As a fraction of the hash range, a bucket's minimum hash is exponentially distributed. Between x and 2x, where x is
    a power of two, each register value covers an interval of width x / 1024.
    """
    a = left_sizes[:, None] / BUCKETS
    b = right_sizes[:, None] / BUCKETS
    x = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    density_overlap = (
        a * b / (a + b) * (np.exp(-(a + b) * x) - np.exp(-(a + b) * 2 * x))
    )
    return BUCKETS * (density_overlap * x).sum(axis=1) / 2**_MANTISSA_BITS


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own random probe sequence (Shrivastava, 2017).

    Without this, all short texts would collide on their empty bands.
    """
    dense = registers.copy()
    probes = (
        splitmix64_mix(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    sketches, buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probe in probes:
        dense[sketches, buckets] = fill_values = registers[sketches, probe[buckets]]
        sketches = sketches[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense
