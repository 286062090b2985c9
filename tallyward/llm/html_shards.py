"""Size-bounded shards of parsed web pages and their token windows."""

from __future__ import annotations

import pickle
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyward.llm.batches import coverage_mask
from tallyward.llm.html_blocks import DomPath
from tallyward.llm.suffix_array import count_ngram_owners

# Each block is wrapped in two DOM path markers, so a three-word block is enough to form a repeat.
REPEAT_TOKENS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Shard(NamedTuple):
    """A batch of parsed pages from one or more hosts.

    Attributes:
        page_id, url: per page, the values from the input.
        host, edition: per page, hashes of its host and of the article it is a copy of.
        page, slot, text, link_chars: per block, the page index, DOM path key, text and link length.
        is_likely: per block, whether the markup alone classifies it as main content.
        layout: the fields of each DOM path, including its parent's key. Parents precede children.
        spread: per token, the number of editions in this shard containing the window starting there.
    """

    page_id: list[int | None]
    url: list[str | None]
    host: np.ndarray
    edition: np.ndarray
    page: np.ndarray
    slot: np.ndarray
    text: list[str]
    link_chars: list[int]
    is_likely: np.ndarray
    layout: list[tuple]
    spread: np.ndarray | None = None

    @classmethod
    def unpacked(cls, row: Mapping) -> Shard:
        """Deserialize a shard from a row with the columns produced by ``packed``."""
        return cls(*pickle.loads(pa.decompress(row["packed"], row["size"], "zstd")))

    def packed(self) -> dict:
        """Serialize the shard and return the compressed bytes with their uncompressed size."""
        data = pickle.dumps(tuple(self))
        return {
            "packed": pa.Codec("zstd", 3).compress(data, asbytes=True),
            "size": len(data),
        }

    def slots(self) -> dict[int, DomPath]:
        """Rebuild the DOM paths, indexed by key."""
        paths: dict[int, DomPath] = {}
        for key, parent_key, *fields in self.layout:
            paths[key] = DomPath(key, paths.get(parent_key), *fields)
        return paths


class Tokens(NamedTuple):
    """A shard's blocks as one token stream, with a DOM path marker before and after each block.

    Attributes:
        codes: per token, an ID shared by equal tokens from the same host in this shard.
        page: per token, the page index.
        is_word: per token, whether it is a word rather than a marker.
        sizes: per block, the token count.
        starts: start positions of the windows that fit entirely within one page.
        hashes: per entry in ``starts``, a hash of the host and window that is stable across shards.
    """

    codes: np.ndarray
    page: np.ndarray
    is_word: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, shard: Shard) -> Tokens:
        """Tokenize a shard's blocks and hash every window of ``REPEAT_TOKENS`` tokens."""
        words = pc.split_pattern(pa.array(shard.text, pa.large_string()), " ")
        encoded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy()
        path_keys, path_idx = np.unique(shard.slot, return_inverse=True)
        block_bounds = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        markers = np.repeat(len(encoded.dictionary) + path_idx, 2)
        codes = np.insert(encoded.indices.to_numpy(), block_bounds, markers)
        sizes = np.diff(offsets) + 2

        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        code_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        code_hashes = np.append(code_hashes, path_keys.view(np.uint64))
        page = np.repeat(shard.page, sizes)
        end_offset = REPEAT_TOKENS - 1
        starts = np.flatnonzero(page[:-end_offset] == page[end_offset:])
        hashes = shard.host.view(np.uint64)[page[:-end_offset]]
        token_hashes = code_hashes[codes]
        for step in range(REPEAT_TOKENS):
            hashes ^= token_hashes[step : step + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        host_idx = np.unique(shard.host, return_inverse=True)[1][page]
        is_word = codes < len(vocab)
        return cls(
            host_idx * len(code_hashes) + codes,
            page,
            is_word,
            sizes,
            starts,
            hashes[starts],
        )

    def spread(self, editions: np.ndarray) -> np.ndarray:
        """For each token, count the distinct page ``editions`` containing the window starting there."""
        owners = np.unique(editions, return_inverse=True)[1][self.page]
        # Insert a unique separator token between pages so that repeats cannot cross page boundaries.
        page_bounds = np.flatnonzero(np.diff(self.page)) + 1
        separator_idx = np.arange(len(page_bounds))
        delimited_codes = np.insert(
            self.codes, page_bounds, self.codes.max(initial=0) + 1 + separator_idx
        )
        counts = count_ngram_owners(
            delimited_codes, np.insert(owners, page_bounds, 0), REPEAT_TOKENS
        )
        return np.delete(counts, page_bounds + separator_idx).astype(np.uint32)

    def words_in(self, is_start: np.ndarray) -> np.ndarray:
        """Return a mask of the word tokens covered by the windows flagged in ``is_start``."""
        starts = np.flatnonzero(is_start)
        return (
            coverage_mask(starts, starts + REPEAT_TOKENS, len(self.codes))
            & self.is_word
        )

    def per_block(self, token_mask: np.ndarray) -> np.ndarray:
        """Count the tokens selected by ``token_mask`` in each block."""
        return np.add.reduceat(token_mask, np.cumsum(self.sizes) - self.sizes)
