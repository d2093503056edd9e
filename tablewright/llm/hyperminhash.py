"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

The leading bits of a shingle's hash select a bucket. Each bucket stores only its minimum hash, in a compact
floating-point encoding: the number of leading zeros and the next few bits. A register therefore takes 16 bits where
MinHash needs 64. A register value of 0 marks an empty bucket.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm import arrays

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS
SKETCH_TYPE = "n_shingles long, fingerprint string, registers binary"

# Number of hash bits after the bucket bits that are interpreted as a fraction between 0 and 1.
_FRACTION_BITS = 52


def build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words, splitting on ASCII whitespace and lowercasing A-Z.

    A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def sketch(texts: pa.Array, width: int) -> pa.Array:
    """Return the size, 128-bit fingerprint and registers of each text's shingle set (see ``build_shingle_set``)."""
    hashes, counts = _hash_shingles(texts, width)
    for start, stop in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    rows = arrays.lengths_to_row_indices(counts)
    distinct = arrays.find_run_starts(rows, hashes)
    rows, hashes = rows[distinct], hashes[distinct]
    sizes = np.bincount(rows, minlength=len(texts))
    fingerprints = [
        xxhash.xxh3_128_hexdigest(hashes[a:b])
        for a, b in pairwise(arrays.lengths_to_offsets(sizes).tolist())
    ]

    buckets = hashes >> np.uint64(64 - BUCKET_BITS)
    bucket_starts = arrays.find_run_starts(rows, buckets)
    registers = np.zeros((len(texts), BUCKETS), "<u2")
    registers[rows[bucket_starts], buckets[bucket_starts]] = _compress_hashes(
        hashes[bucket_starts]
    )
    packed = arrays.from_flat_bytes(
        registers.view(np.uint8).ravel(), np.arange(len(texts) + 1) * 2 * BUCKETS
    )
    return pa.StructArray.from_arrays(
        [sizes, fingerprints, packed], ["n_shingles", "fingerprint", "registers"]
    )


def unpacked(registers: pa.Array) -> np.ndarray:
    return arrays.to_flat_bytes(registers)[0].view("<u2").reshape(-1, BUCKETS)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the most registers per LSH band with a false negative rate of at most ``miss_rate`` at ``similarity``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (BUCKETS // w) <= miss_rate),
        default=1,
    )


def band_keys(packed: pa.Array, width: int) -> pa.Array:
    """Return one hash per LSH band of ``width`` registers. The sketched sets must not be empty."""
    num_bands = BUCKETS // width
    densified = _densify_registers(unpacked(packed))[:, : num_bands * width].reshape(
        -1, num_bands, width
    )
    keys = arrays.splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(width):
        keys = arrays.splitmix64(keys ^ densified[:, :, offset])
    return arrays.to_list_array(
        keys.view(np.int64).ravel(), np.full(len(packed), num_bands)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and the number of occupied buckets for aligned rows of registers.

    Compressed registers can also collide by chance, so the expected number of matches for disjoint sets is subtracted.
    """
    occupied = np.count_nonzero(left | right, axis=1)
    matches = occupied - np.count_nonzero(left != right, axis=1)
    collisions = expected_collisions(left_sizes, right_sizes)
    return (matches - collisions) / (occupied - collisions), occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of equal registers for two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima collide if they fall into the same
    quantization step of the mantissa, and the step size halves with each leading zero.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    bin_edges = 0.5 ** np.arange(np.log2(np.max(left_rate + right_rate, initial=1)) + 8)
    bin_probs = np.diff(np.exp(-np.outer(left_rate + right_rate, bin_edges)), axis=1)
    return (
        BUCKETS
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * (bin_probs @ bin_edges[1:])
        / 2**MANTISSA_BITS
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle, including duplicates, and the shingle count of each text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    tokens = tokens.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_numpy(False)), np.uint64
    )
    word_counts = np.diff(
        arrays.lengths_to_offsets(is_word)[
            arrays.lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
    )

    # Zero-pad each text so that a short text still fills one shingle.
    offsets = arrays.lengths_to_offsets(word_counts + width)
    word_hashes = np.zeros(offsets[-1], np.uint64)
    word_hashes[arrays.concat_ranges(offsets[:-1], word_counts)] = vocab_hashes[
        tokens.indices.to_numpy()[is_word]
    ]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(offsets[:-1], shingle_counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for shift in range(width):
        hashes = arrays.splitmix64(hashes ^ word_hashes[shingle_starts + shift])
    return hashes, shingle_counts


def _compress_hashes(hashes: np.ndarray) -> np.ndarray:
    bits = (hashes << np.uint64(BUCKET_BITS)) >> np.uint64(64 - _FRACTION_BITS)
    significand, exponent = np.frexp(np.maximum(bits, 1) / 2.0**_FRACTION_BITS)
    leading_zeros = -exponent
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(int)
    return (leading_zeros + 1) << MANTISSA_BITS | mantissa


def _densify_registers(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe order (Shrivastava, 2017).

    Without densification, short texts would share bands merely by having the same empty buckets.
    """
    buckets = np.arange(BUCKETS, dtype=np.uint64)
    tagged_registers = np.where(
        registers > 0, buckets << np.uint64(16) | registers, np.uint64(0)
    )
    densified = tagged_registers.copy()
    rows, empty_buckets = np.nonzero(registers == 0)
    for probe_buckets in np.argsort(
        arrays.splitmix64(buckets[:, None] << np.uint64(16) | buckets), axis=0
    ):
        fill_values = tagged_registers[rows, probe_buckets[empty_buckets]]
        densified[rows, empty_buckets] = fill_values
        rows = rows[fill_values == 0]
        empty_buckets = empty_buckets[fill_values == 0]
    return densified
