"""Vectorized recompression (Jeż, 2015) of word sequences.

Each round replaces maximal runs of a symbol, and then pairs of a "left" and a "right" symbol, with
new symbols. A symbol's id and side are hashes of its content, so every task assigns the same ids
without a shared dictionary. Equal substrings therefore get equal symbols except near their
boundaries. Each symbol records the range of words it depends on, which determines exactly when it
lies in the interior of a substring.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROUNDS = 4

_U = np.uint64
_HASH_BASES = (_U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F))
_HASH_MULTIPLIER = _U(0xBF58476D1CE4E5B9)


class Symbols(NamedTuple):
    """One level of the parse: consecutive symbols that together cover all words.

    Attributes:
        name: the symbol's content hash.
        start: the index of its first word.
        first_needed: the inclusive start of the word range that the symbol depends on.
        end_needed: the exclusive end of that range.
    """

    name: np.ndarray
    start: np.ndarray
    first_needed: np.ndarray
    end_needed: np.ndarray


def hash_window_cores(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the *core* of each window of ``width`` word hashes.

    The core is the window's highest-level interior symbol plus the few context words that prove
    it is interior. It depends only on the window's words, so equal windows have equal cores, and
    several consecutive windows usually share one.
    """
    n_windows = len(word_hashes) - width + 1
    if n_windows <= 0:
        return np.empty(0, _U)
    core_width = min(width // 2 + 2, width)
    ranks = _rank_symbols(word_hashes, core_width)
    best_ranks = ranks[:n_windows].copy()
    best_offsets = np.zeros(n_windows, np.intp)
    for offset in range(1, width - core_width + 1):
        candidate_ranks = ranks[offset : offset + n_windows]
        np.putmask(best_offsets, candidate_ranks > best_ranks, offset)
        np.maximum(best_ranks, candidate_ranks, out=best_ranks)
    return _combine_hashes(
        best_ranks,
        _rolling_hash(word_hashes, core_width, _HASH_BASES[0])[
            best_offsets + np.arange(n_windows)
        ],
    )


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the 128-bit hashes of the windows at ``starts``, as two 64-bit halves."""
    hashes = [np.full(len(starts), base) for base in _HASH_BASES]
    for offset in range(width):
        word_hash = word_hashes[starts + offset]
        hashes = [_combine_hashes(half, word_hash) for half in hashes]
    return hashes


def _rank_symbols(word_hashes: np.ndarray, core_width: int) -> np.ndarray:
    """Return the top symbol rank (level, then hash) determined by ``core_width`` words at each position."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions, positions + 1)
    ranks = word_hashes >> _U(8)
    for level in range(1, 2 * ROUNDS + 1):
        symbols, new_indices = (
            _compress_runs(symbols, word_hashes)
            if level % 2
            else _compress_pairs(symbols, level)
        )
        context_start = symbols.first_needed[new_indices]
        context_end = symbols.end_needed[new_indices]
        fits_core = (context_start >= 0) & (context_end - context_start <= core_width)
        new_ranks = _U(level << 56) | symbols.name[new_indices[fits_core]] >> _U(8)
        np.maximum.at(ranks, context_start[fits_core], new_ranks)
    return ranks


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge runs of the same symbol. Return the next level and the indices of its new symbols."""
    hashes, start, context_start, context_end = symbols
    end = np.append(start[1:], np.int32(len(word_hashes)))
    # A run ends where the adjacent symbol differs. That symbol's nearest word is usually enough
    # to show this; otherwise the run depends on that symbol's entire context.
    first_word = word_hashes[start]
    last_word = word_hashes[end - 1]
    left_bound = np.where(
        last_word[:-1] != last_word[1:], start[1:] - 1, context_start[:-1]
    )
    right_bound = np.where(
        first_word[1:] != first_word[:-1], end[:-1] + 1, context_end[1:]
    )
    context_start = np.minimum(context_start, np.append(np.int32(-1), left_bound))
    context_end = np.maximum(context_end, np.append(right_bound, end[-1] + 1))

    run_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    run_lengths = np.diff(run_starts, append=len(hashes))
    new_indices = np.flatnonzero(run_lengths > 1)
    merged_hashes = hashes[run_starts]
    merged_hashes[new_indices] = _combine_hashes(
        merged_hashes[new_indices], run_lengths[new_indices].astype(_U)
    )
    last_indices = run_starts + run_lengths - 1
    return (
        Symbols(
            merged_hashes,
            start[run_starts],
            context_start[run_starts],
            context_end[last_indices],
        ),
        new_indices,
    )


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair of symbols."""
    hashes, start, context_start, context_end = symbols
    is_left = (hashes & _U(1 << level)).astype(bool)
    # Merging depends on the next symbol for a left symbol, and the previous one for a right symbol.
    neighbors = (np.arange(len(hashes)) + 2 * is_left - 1).clip(0, len(hashes) - 1)
    context_start = np.minimum(context_start, context_start[neighbors])
    context_end = np.maximum(context_end, context_end[neighbors])

    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    group_starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    new_indices = np.flatnonzero(is_pair_start[group_starts])
    merged_hashes = hashes[group_starts]
    merged_hashes[new_indices] = _combine_hashes(
        merged_hashes[new_indices], hashes[group_starts[new_indices] + 1]
    )
    return (
        Symbols(
            merged_hashes,
            start[group_starts],
            context_start[group_starts],
            context_end[group_starts],
        ),
        new_indices,
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * _HASH_BASES[0] + right) * _HASH_MULTIPLIER
    return mixed ^ mixed >> _U(32)


def _rolling_hash(word_hashes: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    n_windows = len(word_hashes) - width + 1
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        hashes *= base
        hashes += word_hashes[offset : offset + n_windows]
    return hashes
