"""Restores obfuscated words by noisy-channel decoding.

Words may be obfuscated with homoglyphs (``h3ll0``), separators (``h e l l o``, ``hel.lo``) or repeated letters
(``helloooo``). Each such character has a few candidate replacements, each with a cost. Together they form a lattice,
and the Viterbi algorithm finds the lowest-cost path using those costs and a character n-gram model trained on the
corpus. Words without such characters have only one path and skip the search. Unambiguous obfuscations, such as
invisible characters and styled letters, are normalized directly.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starhouse.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    find_true_spans,
)
from starhouse.llm.counting import count_hashed_features
from starhouse.llm.texts import TextBlock, sliding_uint64_view

# Homoglyphs and the letters they can represent. The last six are Cyrillic.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"!": "i", "$": "s", "*": "aeiou", "+": "t", "@": "a", "|": "il"},
    **{"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x"},
}
SEPARATORS = " .-_"

# Spacers act as separators when they alternate with letters. Emphasis marks apply when repeated at a word boundary.
SPACERS = "#*+,/:;=\\^|~"
EMPHASIS = "!*"

# Costs in nats of: replacing a homoglyph with a letter; keeping it, at a word boundary and inside a word;
# deleting a separator; and deleting a repeated character, in a run of two and in a longer run.
_SWAP = 3.0
_EDGE_SYMBOL = 2.0
_INNER_SYMBOL = 7.0
_JOIN = 0.5
_DOUBLE = 6.0
_STRETCH = 0.0

# The model conditions on up to four previous characters. Each order has a hash table indexed by this many bits.
_HISTORY, _TABLE_BITS = 4, 20
_BACKOFF_WEIGHT = 8.0

# Character class flags by code point. Code points beyond the Basic Multilingual Plane are clipped to its last entry.
_BMP_SIZE = 1 << 16
_LETTER = 1
_LOOK_ALIKE = 2
_SEPARATOR = 4
_SPACER = 8
_EMPHASIS = 16
_GLYPH = _LETTER | _LOOK_ALIKE
_WORD_BREAK = ord(" ")

# Styled and invisible characters start at this code point, except for the soft hyphen.
_STYLED_FROM, _SOFT_HYPHEN = 0x2000, 0xAD


def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    code_points = np.arange(_BMP_SIZE)
    is_letter = np.char.isalpha(code_points.astype(np.uint32).view("U1"))
    flags = is_letter * np.uint8(_LETTER)
    flags[[*map(ord, HOMOGLYPHS)]] |= _LOOK_ALIKE
    flags[[*map(ord, SEPARATORS)]] |= _SEPARATOR
    flags[[*map(ord, SPACERS)]] |= _SPACER
    flags[[*map(ord, EMPHASIS)]] |= _EMPHASIS
    symbols = np.where(
        is_letter,
        np.where(code_points < 256, code_points, 128 + code_points % 128),
        _WORD_BREAK,
    ).astype(np.uint8)
    row_indices = np.zeros(_BMP_SIZE, np.uint8)
    row_indices[[*map(ord, HOMOGLYPHS)]] = np.arange(len(HOMOGLYPHS)) + 1
    substitutions = np.array(["", *HOMOGLYPHS.values()])
    return (
        flags,
        symbols,
        row_indices,
        substitutions.view(np.uint32).reshape(len(substitutions), -1),
    )


# The model maps each letter to a one-byte symbol and treats every other character as a word break.
_KINDS, _SYMBOLS, _READING_ROW, _READINGS = _build_character_tables()


class Deobfuscator:
    """Decodes obfuscated text using character n-gram counts from ``docs``, broadcast as fixed-size tables (20 MB)."""

    def __init__(self, docs: DataFrame, text: str = "text"):
        counts = count_hashed_features(
            docs, text, _ngram_indices, _HISTORY + 1 << _TABLE_BITS, np.float32
        )
        self._total = float(counts[: 1 << _TABLE_BITS].sum())
        self._counts = docs.sparkSession.sparkContext.broadcast(counts)

    def restore(self, texts: TextBlock) -> TextBlock:
        """Return the most likely deobfuscated spelling of each text, in lowercase."""
        code_points = _normalize_code_points(_to_code_points(texts))
        flags = _KINDS.take(code_points, mode="clip")
        keep_mask = ~_mark_padding(code_points, flags)
        code_points = code_points[keep_mask]
        flags = flags[keep_mask]
        flags[_find_emphasis(flags)] = 0

        is_glyph = flags & _GLYPH > 0
        between_glyphs = np.roll(is_glyph, 1) & np.roll(is_glyph, -1)
        is_spaced_out = ~np.roll(is_glyph, 2) & ~np.roll(is_glyph, -2)
        is_separator = (
            (flags == _SEPARATOR)
            & between_glyphs
            & (is_spaced_out | (code_points != _WORD_BREAK))
        )
        spacer_positions = np.flatnonzero(between_glyphs & (flags & _SPACER > 0))
        is_separator[spacer_positions] = (
            code_points.take([spacer_positions - 2, spacer_positions + 2], mode="wrap")
            == code_points[spacer_positions]
        ).any(axis=0)
        is_repeat = ~mark_run_starts(code_points) & is_glyph
        is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))

        starts, ends = find_true_spans(is_glyph | is_separator)
        ambiguous_positions = np.flatnonzero(
            is_separator | is_repeat | (flags & _LOOK_ALIKE > 0)
        )
        ambiguous_words = np.searchsorted(ends, ambiguous_positions, "right")
        ambiguous_words = ambiguous_words[mark_run_starts(ambiguous_words)]
        starts, lengths = starts[ambiguous_words], (ends - starts)[ambiguous_words]
        has_letter = (
            np.bitwise_or.reduceat(
                flags[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[:-1]
            )
            & _LETTER
            > 0
        )
        positions = concat_ranges(starts[has_letter], lengths[has_letter])

        substitutions = _READINGS[_READING_ROW[code_points[positions]]]
        candidates = np.column_stack(
            [
                code_points[positions],
                np.zeros_like(code_points[positions]),
                substitutions,
            ]
        )
        costs = np.empty(candidates.shape, np.float32)
        costs[:, 0] = (flags[positions] & _GLYPH == _LOOK_ALIKE) * np.where(
            between_glyphs[positions], _INNER_SYMBOL, _EDGE_SYMBOL
        )
        costs[:, 1] = np.select(
            [is_separator[positions], is_elongated[positions], is_repeat[positions]],
            [_JOIN, _STRETCH, _DOUBLE],
            np.inf,
        )
        costs[:, 2:] = np.where(substitutions, np.float32(_SWAP), np.float32(np.inf))
        code_points[positions] = self.viterbi(
            candidates, costs, lengths_to_offsets(lengths[has_letter])
        )
        return _from_code_points(code_points[code_points != 0], texts)

    def surprise(self, history: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each symbol given its ``history``, whose lowest byte is the oldest."""
        counts = self._counts.value
        probs = np.float32(1 / 64)
        context_counts = np.float32(self._total)
        ngrams = history | symbols.astype(np.uint64) << 8 * _HISTORY
        for order in range(_HISTORY + 1):
            if order:
                context_counts = counts.take(
                    _ngram_table_index(history << 8, order - 1)
                )
            probs = (
                np.minimum(
                    counts.take(_ngram_table_index(ngrams, order)), context_counts
                )
                + _BACKOFF_WEIGHT * probs
            ) / (context_counts + _BACKOFF_WEIGHT)
        return -np.log(np.maximum(probs, np.float32(1e-6)))

    def viterbi(
        self, candidates: np.ndarray, costs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the best candidate (0 for deletion) at each lattice position, decoding all lattices in lockstep.

        A path's state is its lattice and its most recent symbols. Only the lowest-cost path to each state is kept.
        """
        positions, ends = offsets[:-1], offsets[1:]
        history = np.full(
            len(positions), int.from_bytes(bytes([_WORD_BREAK] * _HISTORY)), np.uint64
        )
        # Accumulate costs in float64 so that small differences are not lost at the end of a long lattice.
        path_costs = np.zeros(len(positions))
        backpointers = []
        active_paths = np.arange(len(positions))
        while len(active_paths):
            path_indices, candidate_indices = np.nonzero(
                costs[positions[active_paths]] < np.inf
            )
            parents = active_paths[path_indices]
            positions = positions[parents]
            ends = ends[parents]
            history = history[parents]
            path_costs = path_costs[parents] + costs[positions, candidate_indices]
            code_points = candidates[positions, candidate_indices]
            self._read(
                np.flatnonzero(code_points), _SYMBOLS[code_points], history, path_costs
            )
            is_finished = positions + 1 == ends
            self._read(
                np.flatnonzero(is_finished),
                np.full(len(positions), _WORD_BREAK, np.uint8),
                history,
                path_costs,
            )

            states = ends.astype(np.uint64) << 8 * _HISTORY | history
            order = np.argsort(states, kind="stable")
            state_ids = np.cumsum(is_run_start := mark_run_starts(states[order])) - 1
            is_min_cost = (
                path_costs[order]
                == np.minimum.reduceat(path_costs[order], np.flatnonzero(is_run_start))[
                    state_ids
                ]
            )
            best_paths = order[is_min_cost][mark_run_starts(state_ids[is_min_cost])]
            backpointers.append(
                (
                    parents[best_paths],
                    positions[best_paths],
                    code_points[best_paths],
                    np.flatnonzero(is_finished[best_paths]),
                )
            )
            positions = positions[best_paths] + 1
            ends = ends[best_paths]
            history = history[best_paths]
            path_costs = path_costs[best_paths]
            active_paths = np.flatnonzero(positions < ends)

        decoded = np.zeros(len(candidates), np.uint32)
        paths = np.zeros(0, np.int64)
        for parents, positions, code_points, finished_paths in reversed(backpointers):
            paths = np.concatenate([paths, finished_paths])
            decoded[positions[paths]] = code_points[paths]
            paths = parents[paths]
        return decoded

    def _read(
        self,
        paths: np.ndarray,
        symbols: np.ndarray,
        history: np.ndarray,
        path_costs: np.ndarray,
    ) -> None:
        """Extend ``paths`` by one symbol in place. A word break resets the history, and repeated breaks add no cost."""
        paths = paths[
            (symbols[paths] != _WORD_BREAK)
            | (history[paths] >> 8 * (_HISTORY - 1) != _WORD_BREAK)
        ]
        symbols = symbols[paths]
        prev_history = history[paths]
        path_costs[paths] += self.surprise(prev_history, symbols)
        next_history = prev_history >> 8 | symbols.astype(np.uint64) << 8 * (
            _HISTORY - 1
        )
        history[paths] = np.where(
            symbols == _WORD_BREAK,
            np.uint64(int.from_bytes(bytes([_WORD_BREAK] * _HISTORY))),
            next_history,
        )


def _to_code_points(texts: TextBlock) -> np.ndarray:
    """Decode a block to lowercase code points, replacing NULs with spaces and invalid UTF-8 with U+FFFD."""
    decoded = texts.data.tobytes().decode(errors="replace").replace("\0", " ")
    return np.frombuffer(pc.utf8_lower(decoded).as_py().encode("utf-32-le"), "<u4")


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Fold styled characters (full-width, bold, circled, etc.) to ASCII and drop invisible characters."""
    positions = np.flatnonzero(
        (code_points >= _STYLED_FROM) | (code_points == _SOFT_HYPHEN)
    )
    if not len(positions):
        return code_points
    unique_points, inverse = np.unique(code_points[positions], return_inverse=True)
    code_points = code_points.copy()
    code_points[positions] = np.array([*map(_fold_to_ascii, unique_points.tolist())])[
        inverse
    ]
    return code_points[code_points != 0]


@cache
def _fold_to_ascii(point: int) -> int:
    if unicodedata.category(chr(point)) == "Cf":
        return 0
    folded = unicodedata.normalize("NFKC", chr(point)).lower()
    return ord(folded) if len(folded) == 1 and folded.isascii() else point


def _mark_padding(code_points: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return a mask of redundant characters: letters after the third in a run, and extra separators in spaced-out words."""
    is_repeat = ~mark_run_starts(code_points) & (flags & _LETTER > 0)
    is_padding = is_repeat & np.roll(is_repeat, 1) & np.roll(is_repeat, 2)

    is_glyph = flags & _GLYPH > 0
    is_isolated = is_glyph & ~np.roll(is_glyph, 1) & ~np.roll(is_glyph, -1)
    starts, ends = find_true_spans(flags == _SEPARATOR)
    between_isolated = is_isolated[starts - 1] & is_isolated[ends]
    starts = starts[between_isolated]
    ends = ends[between_isolated]
    is_consecutive = (starts - 1 == np.roll(ends, 1)) | (
        ends + 1 == np.roll(starts, -1)
    )
    is_padding[
        concat_ranges(starts[is_consecutive], (ends - starts - 1)[is_consecutive])
    ] = True
    return is_padding


def _find_emphasis(flags: np.ndarray) -> np.ndarray:
    """Return the positions of emphasis marks in runs of two or more at a word boundary, which never represent letters."""
    starts, ends = find_true_spans(flags & _EMPHASIS > 0)
    is_boundary_run = (ends - starts > 1) & (
        (flags[starts - 1] & _GLYPH == 0) | (flags[ends] & _GLYPH == 0)
    )
    return concat_ranges(starts[is_boundary_run], (ends - starts)[is_boundary_run])


def _from_code_points(code_points: np.ndarray, original: TextBlock) -> TextBlock:
    """Encode code points as a block, split into texts at the same line feeds as ``original``."""
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    line_indices = np.searchsorted(
        np.flatnonzero(original.data == ord("\n")), original.offsets
    )
    return TextBlock(
        data, np.append(0, np.flatnonzero(data == ord("\n")) + 1)[line_indices]
    )


def _ngram_indices(texts: TextBlock) -> list[np.ndarray]:
    """Return table indices of the n-grams ending at each letter and word end. Words are left-padded with word breaks."""
    symbols = _SYMBOLS.take(_to_code_points(texts), mode="clip")
    starts, ends = find_true_spans(symbols != _WORD_BREAK)
    padded = np.full(len(symbols) + _HISTORY * len(starts) + 8, _WORD_BREAK, np.uint8)
    positions = concat_ranges(starts, ends - starts + 1)
    window_starts = positions + np.repeat(
        _HISTORY * np.arange(len(starts)), ends - starts + 1
    )
    padded[window_starts + _HISTORY] = symbols[positions]
    ngrams = sliding_uint64_view(padded)[window_starts] & (1 << 8 * (_HISTORY + 1)) - 1
    # The padding is the history of every first letter, so it is also counted once per word at the higher orders.
    padding = np.full(
        len(starts), int.from_bytes(bytes([_WORD_BREAK] * (_HISTORY + 1))), np.uint64
    )
    orders = range(_HISTORY + 1)
    return [
        *(_ngram_table_index(ngrams, order) for order in orders),
        *(_ngram_table_index(padding, order) for order in orders[1:-1]),
    ]


def _ngram_table_index(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Hash the last ``order + 1`` symbols of each n-gram to an index in the count table."""
    indices = ngrams >> 8 * (_HISTORY - order)
    indices *= GOLDEN
    indices >>= 64 - _TABLE_BITS
    indices += order << _TABLE_BITS
    return indices.view(np.int64)
