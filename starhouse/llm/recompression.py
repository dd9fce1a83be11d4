"""Recompression: repeatedly merge runs and pairs of symbols so that identical passages get the same inner symbols.

A run step replaces each run of one symbol with a new symbol. A pair step pseudo-randomly classifies every symbol as
left or right, and merges each left symbol with a right symbol that directly follows it. Symbol ids and left/right
assignments are content hashes, so all tasks in a job agree on them without sharing a dictionary.

Merges at the boundaries of a passage depend on the surrounding text: a run may extend beyond it, and a leading right
symbol or trailing left symbol may pair with a symbol outside it. The remaining symbols, its *core*, are the same
wherever the passage occurs.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from starhouse.llm.arrays import combine_hashes, mark_run_starts

# A round is one run step followed by this many pair steps. Run steps shrink a core fastest, and runs are rare.
_PAIR_STEPS = 5

_NUMBER_BITS = 34
_TIE_BITS = 10


def find_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the *anchor* of the ``window`` words at each start: the longest symbol in their core at any step.

    Returns each anchor's hash, which identical windows share, and an id that distinguishes its occurrences in
    ``word_hashes``. Identical windows at different starts get different occurrence ids.
    """
    symbols = word_hashes
    sizes = np.ones(len(word_hashes), np.uint64)
    occurrence_ids = np.arange(len(word_hashes), dtype=np.uint64)
    symbols_by_step = [word_hashes]
    next_id = len(word_hashes)
    best_priority = np.zeros(len(starts), np.uint64)
    active = np.arange(len(starts))
    first = starts
    last = starts + window - 1
    for step in count():
        if not len(active):
            break
        # Checking the core's two ends is enough: a symbol that stops merging reaches one before leaving the core.
        priority = (
            sizes << _TIE_BITS | symbols >> 64 - _TIE_BITS
        ) << _NUMBER_BITS | occurrence_ids
        best_priority[active] = np.maximum(
            best_priority[active], np.maximum(priority[first], priority[last])
        )

        is_group_start, merges_left, merges_right = (
            _find_merge_pairs(symbols, step)
            if step % (_PAIR_STEPS + 1)
            else (mark_run_starts(symbols), 1, 1)
        )
        parents = np.cumsum(is_group_start) - 1
        first = (parents + merges_left)[first]
        last = (parents - merges_right)[last]
        if not (has_core := first <= last).all():
            active = active[has_core]
            first = first[has_core]
            last = last[has_core]

        group_starts = np.flatnonzero(is_group_start)
        group_sizes = np.diff(group_starts, append=len(is_group_start))
        merged = np.flatnonzero(group_sizes > 1)
        new_symbols = combine_hashes(
            combine_hashes(
                symbols[group_starts[merged]], symbols[group_starts[merged] + 1]
            ),
            group_sizes[merged],
        )
        new_sizes = sizes[group_starts[merged]] + sizes[group_starts[merged] + 1] * (
            group_sizes[merged] - 1
        ).astype(np.uint64)
        symbols = symbols[group_starts]
        sizes = sizes[group_starts]
        occurrence_ids = occurrence_ids[group_starts]
        symbols[merged], sizes[merged], occurrence_ids[merged] = (
            new_symbols,
            new_sizes,
            np.arange(next_id, next_id + len(merged)),
        )
        symbols_by_step.append(new_symbols)
        next_id += len(merged)
    anchor_occurrences = (best_priority & (1 << _NUMBER_BITS) - 1).astype(np.int64)
    return np.concatenate(symbols_by_step)[anchor_occurrences], anchor_occurrences


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window: int, seed: int
) -> np.ndarray:
    """Hash the ``window`` words at each start by combining pairs of hashes over progressively longer spans."""
    hashes = combine_hashes(word_hashes, seed)
    width = 1
    while width < window:
        step = min(width, window - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes[starts]


def _find_merge_pairs(
    symbols: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the symbols that start a merge group, can merge leftwards, and can merge rightwards."""
    is_right = combine_hashes(symbols, step) >> 63 == 1
    is_group_start = ~is_right
    is_group_start[1:] |= is_right[:-1]
    is_group_start[0] = True
    return is_group_start, is_right, ~is_right
