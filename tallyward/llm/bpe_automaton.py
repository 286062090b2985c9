"""Exact byte-pair encoding of a word by dynamic programming over its prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*: the
concatenated text encodes to just those two tokens (Berglund and van der Merwe, 2023). So of the
tokens that end at a position, exactly one is compatible with the last token of the preceding
prefix. Storing that token for every prefix gives a chain of back-pointers from the end of the word.
"""

from __future__ import annotations

import ahocorasick

# Private-use code point offset marking a word's last character, and a "no token yet" sentinel.
_WORD_END = 0xF0000
_UNDECIDED = -1
_NO_MERGE_RANK = 2**31
_PAIR_CACHE_SIZE = 500_000


class PrefixEncoder:
    """Encodes words with the ``model`` section of a byte-level ``tokenizer.json``."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._marks_end = bool(suffix)
        self._size = max(vocabulary.values()) + 1
        self._ranks: dict[int, int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._verdicts: dict[int, bool] = {}

        id_to_text = {
            id_: token for token, id_ in vocabulary.items() if len(token) == 1
        }
        for token in list(id_to_text.values()):
            id_to_text[vocabulary[token + suffix]] = self._spelled(token)
        for rank, merge in enumerate(model["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged = (
                vocabulary[token] for token in (*parts, "".join(parts))
            )
            # Skip unreachable merges, whose two parts are never adjacent after earlier merges.
            if (
                left in id_to_text
                and right in id_to_text
                and self._compatible(left, right)
            ):
                id_to_text[merged] = id_to_text[left] + id_to_text[right]
                self._origins[merged] = (rank, left, right)
                self._ranks[left * self._size + right] = rank

        self._lengths = {id_: len(text) for id_, text in id_to_text.items()}
        self._suffixes = ahocorasick.Automaton()
        for id_, text in id_to_text.items():
            self._suffixes.add_word(text, (id_, len(text)))
        self._suffixes.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word written in the vocabulary's alphabet."""
        last_token = [_UNDECIDED] * len(word)
        pair_cache = self._verdicts
        vocab_size = self._size
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        for end, (token, length) in self._suffixes.iter(self._spelled(word)):
            if last_token[end] != _UNDECIDED:
                continue
            if length <= end:
                prev = last_token[end - length]
                is_compatible = pair_cache.get(prev * vocab_size + token)
                if is_compatible is None:
                    is_compatible = pair_cache[prev * vocab_size + token] = (
                        self._compatible(prev, token)
                    )
                if not is_compatible:
                    continue
            last_token[end] = token

        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= self._lengths[last_token[end]]
        return ids[::-1]

    def _spelled(self, word: str) -> str:
        return word[:-1] + chr(_WORD_END + ord(word[-1])) if self._marks_end else word

    def _compatible(self, left: int, right: int) -> bool:
        """Undo merges at the boundary, latest first, and check that none across it comes sooner."""
        rank_limit = _NO_MERGE_RANK
        while self._ranks.get(left * self._size + right, _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_tail = self._origins.get(left, (-1, 0, 0))
            right_rank, right_head, _ = self._origins.get(right, (-1, 0, 0))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so one across the boundary wins a tie.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False
