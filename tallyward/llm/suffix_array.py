"""Find long repeated n-grams in a sequence of integer tokens using a suffix array."""

from __future__ import annotations

import numpy as np


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    n_tokens = len(tokens)
    order = np.arange(n_tokens)
    tied_indices = np.arange(n_tokens)
    # The extra last rank is a sentinel for the empty suffix, which sorts first.
    rank = np.full(n_tokens + 1, -1)
    keys, prefix_length = tokens, 1
    while len(tied_indices):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[tied_indices][key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied_indices] = suffixes
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes] * (n_tokens + 1)
            + rank[np.minimum(suffixes + prefix_length, n_tokens)]
        )
        prefix_length *= 2
    return order


def count_ngram_owners(
    tokens: np.ndarray, owners: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the distinct ``owners`` that contain the n-gram starting at each position.

    Suffixes with a common prefix of ``ngram_size`` tokens are adjacent in the suffix array.
    """
    n_tokens = len(tokens)
    order = suffix_array(tokens)
    padded = np.append(tokens, -1 - np.arange(ngram_size))
    match_indices = np.arange(1, n_tokens)
    for offset in reversed(range(ngram_size)):
        match_indices = match_indices[
            padded[order[match_indices] + offset]
            == padded[order[match_indices - 1] + offset]
        ]
    matches_previous = np.zeros(n_tokens + 1, bool)
    matches_previous[match_indices] = True

    duplicate_indices = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    ngram_ids = np.cumsum(~matches_previous[duplicate_indices])
    starts = order[duplicate_indices]
    ngram_owner_pairs = np.sort(ngram_ids << 32 | owners[starts])
    distinct_pairs = ngram_owner_pairs[np.diff(ngram_owner_pairs, prepend=0) > 0]
    counts = np.ones(n_tokens, np.int64)
    counts[starts] = np.bincount(distinct_pairs >> 32)[ngram_ids]
    return counts
