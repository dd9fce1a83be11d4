"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the code's 4,096 codewords. Decoding a word and its
one-bit neighbours gives at most six codewords. Two words that differ in at most two bits share a neighbour, and
therefore one of those codewords.

A fingerprint is split into three segments of two halves each. For any four differing bits, some segment contains
at most two of them while two halves of the other segments contain none. Each key therefore combines a nearby codeword
of one segment with two exact halves from the others. This gives about 96 keys of 33 bits per fingerprint:
fingerprints within Hamming distance 4 always share a key, and about one in twenty million unrelated pairs collides.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np

from starhouse.llm.arrays import combine_hashes, mix64

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) code.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11

# The start bit of each half-segment, followed by the end of the last one.
_HALF_SEGMENT_BOUNDS = (0, 11, 22, 33, 43, 54, 64)

# Indexed by maximum distance: the number of halves guaranteed to match outside a segment with at most two errors.
_MIN_MATCHING_HALVES = (4, 4, 3, 2, 2, 1, 0, 0, 0)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(
    words: np.ndarray, num_bits: int = _WORD_BITS
) -> tuple[np.ndarray, np.ndarray]:
    """Decode each word and every one-bit flip of its low ``num_bits`` bits into distinct (row, codeword index) pairs."""
    flip_masks = np.array([0, *(1 << bit for bit in range(num_bits))], np.int32)
    error_patterns = _SYNDROME_TABLE[
        _compute_syndromes(words)[:, None] ^ _compute_syndromes(flip_masks)
    ]
    indices = np.sort((words[:, None] ^ flip_masks ^ error_patterns) >> _CHECK_BITS)
    is_run_start = np.diff(indices, prepend=-1) != 0
    return np.nonzero(is_run_start)[0], indices[is_run_start]


def build_key_layouts(max_distance: int) -> list[tuple[int, int, list[int]]]:
    """Return (start bit, width, exact-match bit masks) for each segment."""
    if not 0 <= max_distance < len(_MIN_MATCHING_HALVES):
        raise ValueError(
            f"Three Golay segments cover distances from 0 to {len(_MIN_MATCHING_HALVES) - 1}"
        )
    half_masks = [
        (1 << end) - (1 << start) for start, end in pairwise(_HALF_SEGMENT_BOUNDS)
    ]
    layouts = []
    for segment, (start, end) in enumerate(pairwise(_HALF_SEGMENT_BOUNDS[::2])):
        other_masks = half_masks[: 2 * segment] + half_masks[2 * segment + 2 :]
        layouts.append(
            (
                start,
                end - start,
                [
                    sum(subset)
                    for subset in combinations(
                        other_masks, _MIN_MATCHING_HALVES[max_distance]
                    )
                ],
            )
        )
    return layouts


def generate_blocking_keys(
    fingerprints: np.ndarray, layouts: list[tuple[int, int, list[int]]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (row, blocking key) pairs for unsigned 64-bit fingerprints, as two parallel arrays."""
    rows, keys = [], []
    for start, num_bits, masks in layouts:
        row_indices, codeword_indices = find_nearby_codewords(
            (fingerprints >> start & (1 << num_bits) - 1).astype(np.int32), num_bits
        )
        for mask in masks:
            rows.append(row_indices)
            keys.append(
                combine_hashes(
                    mix64(fingerprints & mask)[row_indices],
                    codeword_indices + (len(keys) << _WORD_BITS - _CHECK_BITS),
                )
            )
    return np.concatenate(rows), np.concatenate(keys)
