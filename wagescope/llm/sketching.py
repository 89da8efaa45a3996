"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Two sketches match in a coordinate with probability equal to the Jaccard similarity of their sets. The match count
obeys the same Chernoff bounds as independent MinHash values, at a cost of ``n + t log t`` hashes instead of ``n t``.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wagescope.llm.tasks import byte_lengths, lengths_to_offsets, concat_ranges
from wagescope.runtime.arrays import hash_keys

SKETCH_SIZE = 256

# False negative rates for a pair exactly at the threshold: either no LSH band matches, or too few coordinates do.
BAND_MISS_PROBABILITY = 1e-5
AGREEMENT_MISS_PROBABILITY = 1e-7

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 10
# Polynomial hash multiplier that weights a shingle's words by position. Any large odd number works.
_POSITION_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    texts: pa.StringArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and a flat array of each text's sorted, distinct 64-bit shingle hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but fewer than
    ``shingle_size`` yields a single shingle.
    """
    word_counts, word_hashes = _word_hashes(texts)
    # Append zeros to each text so that shingles never cross text boundaries and short texts are padded.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for step in range(shingle_size):
        window_hashes *= _POSITION_MULTIPLIER
        window_hashes += padded[step : step + len(window_hashes)]

    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[offsets[:-1][counts > 0]] = True
    return lengths_to_offsets(is_distinct)[offsets], shingles[is_distinct]


def fast_sketches(
    offsets: np.ndarray, elements: np.ndarray, num_bins: int = SKETCH_SIZE
) -> np.ndarray:
    """Compute one sketch row of ``num_bins`` coordinates (at most 512) per set.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the first round that
    hits it. The first ``num_bins`` rounds choose bins at random. Later rounds assign all elements to each bin in turn,
    so every coordinate of a non-empty set is filled. A set is skipped once all its bins are filled.
    """
    set_sizes = np.diff(offsets)
    sketches = np.full((len(set_sizes), num_bins), _EMPTY_BIN)
    unfilled = np.flatnonzero(set_sizes)
    for round_idx in range(2 * num_bins):
        if not len(unfilled):
            break
        active_elements = (
            elements[concat_ranges(offsets[unfilled], set_sizes[unfilled])]
            if round_idx
            else elements
        )
        hashes = hash_keys(round_idx, active_elements)
        bins = (
            (hashes % np.uint64(num_bins)).astype(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = hashes >> np.uint64(_ROUND_BITS) | np.uint64(
            round_idx << 64 - _ROUND_BITS
        )
        np.minimum.at(
            sketches.ravel(),
            np.repeat(unfilled * num_bins, set_sizes[unfilled]) + bins,
            values,
        )
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_BIN]
    return sketches


def band_width(threshold: float) -> int:
    """Return the largest LSH band width whose miss rate at ``threshold`` is at most ``BAND_MISS_PROBABILITY``."""
    widths = range(1, SKETCH_SIZE + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (SKETCH_SIZE // width) <= BAND_MISS_PROBABILITY
        ),
        default=1,
    )


def min_matching_coordinates(threshold: float) -> int:
    """Return a Chernoff lower bound on the number of matching coordinates for a pair at ``threshold``.

    The pair falls below the bound with probability at most ``AGREEMENT_MISS_PROBABILITY``.
    """
    if threshold >= 1:
        return SKETCH_SIZE
    ratios = np.arange(1, math.ceil(threshold * SKETCH_SIZE)) / SKETCH_SIZE
    kl_divergence = ratios * np.log(ratios / threshold) + (1 - ratios) * np.log(
        (1 - ratios) / (1 - threshold)
    )
    return int(
        np.count_nonzero(
            np.exp(-SKETCH_SIZE * kl_divergence) <= AGREEMENT_MISS_PROBABILITY
        )
    )


def _word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and a flat array of all word hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = byte_lengths(tokens.flatten()) > 0
    return (
        np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
        hashes[encoded.indices.to_numpy()[is_word]],
    )
