"""HyperMinHash sketches (Yu and Weber, 2017) and locality-sensitive hashing (LSH) band keys.

The leading bits of a hash select its bucket. A 16-bit register encodes the bucket's minimum hash as
its leading-zero count and the bits after the first set bit. Empty buckets are stored as 0.
"""

import numpy as np
import pyarrow as pa

from fitrank.llm import arrays
from fitrank.llm.shingles import ShingleSets, mix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
NUM_REGISTERS = 1 << BUCKET_BITS

# Maximum probability that two sets exactly at the similarity threshold share no band.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# An estimate may fall this many standard errors below the threshold before the pair is pruned.
STANDARD_ERRORS = 5


def compute_sketches(shingle_sets: ShingleSets) -> np.ndarray:
    """Return one row of registers for each set of 64-bit hashes."""
    buckets = (shingle_sets.members >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    slots = (
        arrays.offsets_to_parent_indices(shingle_sets.offsets) * np.int64(NUM_REGISTERS)
        + buckets
    )
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    # The 52 bits after the bucket prefix, plus a trailing sentinel bit, fit exactly in a double.
    suffixes = shingle_sets.members[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(
        11
    ) | np.uint64(1)
    fraction, exponent = np.frexp(suffixes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(shingle_sets.sizes) * NUM_REGISTERS, np.uint16)
    registers[slots[min_indices]] = (54 - exponent) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, NUM_REGISTERS)


def to_binary(registers: np.ndarray) -> pa.Array:
    offsets = 2 * NUM_REGISTERS * np.arange(len(registers) + 1)
    return arrays.build_string_array(offsets, registers.astype("<u2"), pa.binary())


def from_binary(sketches: pa.Array) -> np.ndarray:
    return arrays.get_string_bytes(sketches).view("<u2").reshape(-1, NUM_REGISTERS)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width that meets `MAX_FALSE_NEGATIVE_RATE`, or 1 if none does."""
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = (
        w
        for w in widths
        if (1 - threshold**w) ** (NUM_REGISTERS // w) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return one 64-bit key per band of `band_width` registers for each non-empty set's sketch."""
    num_bands = NUM_REGISTERS // band_width
    densified = _densify(registers)[:, : num_bands * band_width].reshape(
        -1, band_width, num_bands
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for i in range(band_width):
        keys = mix64(keys ^ densified[:, i])
    return keys.view(np.int64)


def estimate_similarities(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of the others, corrected for collisions."""
    num_matches = np.count_nonzero((others == sketch) & (sketch > 0), axis=1)
    num_occupied = np.count_nonzero(others | sketch, axis=1)
    return (num_matches - expected_collisions(size, other_sizes)) / num_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate how many registers of disjoint sets collide due to mantissa truncation.

    A bucket's minimum hash x is exponentially distributed, and a register covers a range of about
    x / (2 ln 2 * 2^MANTISSA_BITS) around it. The result is that width integrated over both densities.
    """
    rate = size / NUM_REGISTERS
    other_rates = other_sizes / NUM_REGISTERS
    total_rates = rate + other_rates
    per_bucket = (
        rate
        * other_rates
        / total_rates**2
        * (1 - (1 + total_rates) * np.exp(-total_rates))
    )
    return NUM_REGISTERS * per_bucket / (2 * np.log(2) * (1 << MANTISSA_BITS))


def min_similarity_estimates(threshold: float, registers: np.ndarray) -> np.ndarray:
    """Return, per sketch, a lower confidence bound on the estimate for a pair at the threshold."""
    num_occupied = np.count_nonzero(registers, axis=1)
    return threshold - STANDARD_ERRORS * np.sqrt(
        threshold * (1 - threshold) / num_occupied
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first occupied one in its own fixed random probe order.

    Without densification, all short texts would collide on their empty bands (Shrivastava, 2017).
    Each value is tagged with the index of its source bucket.
    """
    random_keys = mix64(mix64(np.arange(1, NUM_REGISTERS**2 + 1, dtype=np.uint64)))
    probe_order = random_keys.reshape(NUM_REGISTERS, NUM_REGISTERS).argsort(axis=0)
    tagged = np.where(
        registers > 0, np.arange(NUM_REGISTERS, dtype=np.uint32) << 16 | registers, 0
    )
    densified = tagged.copy()
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in probe_order:
        candidates = tagged[rows, source_buckets[buckets]]
        found = candidates > 0
        densified[rows[found], buckets[found]] = candidates[found]
        rows, buckets = rows[~found], buckets[~found]
    return densified
