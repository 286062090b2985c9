"""Exact token counts for documents of any size, computed by splicing overlapping chunks.

A large document is split into overlapping chunks that are encoded in parallel. Tokens near a
chunk's edge may be wrong, so adjacent chunks are spliced at a byte offset where both have a token
boundary and the tokenizer's pattern is guaranteed to split regardless of context. If an overlap
has no such offset, the segment between the nearest valid splice points is chunked again with a
larger overlap.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyward.llm.batches import limit_arrow_batch_size, iter_chunk_slices, iter_chunks
from tallyward.llm.rows import row_key
from tallyward.llm.text import indexes, null_to_empty
from tallyward.llm.tokenizer_files import byte_alphabet
from tallyward.operators.frames import alias_columns, union_all
from tallyward.scratch import materialize

CHUNK_BYTES = 32 * 2**10
OVERLAP_BYTES = 64
OVERLAP_GROWTH_FACTOR = 8
# The split pattern of the byte-level pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limit tiktoken's input size: its regex engine overflows on a million whitespace characters.
_FAST_CHARS = 2**18
_SPLICE_POINTS_SCHEMA = "map<long, long>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Count the tokens in each full ``text`` using a byte-level BPE tokenizer.

    No special tokens are added, and a special token in the text counts as one token. Texts of up
    to ``chunk_bytes`` are counted in their input partition. Longer ones are split into chunks of
    that size, extended by ``overlap_bytes`` on each side. Neither setting affects the counts.

    A null text is treated as empty. Duplicate rows are preserved, ``doc_id`` may be null, other
    columns are ignored, and empty input produces empty output.

    Returns:
        For each row: ``doc_id``, ``n_bytes`` of UTF-8, ``n_tokens``, and ``n_splices``.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_standard_split = pre_tokenizer.get("use_regex") and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        not uses_standard_split
        or config["normalizer"]
        or config["model"].get("type") != "BPE"
    ):
        raise ValueError(
            "splice points can only be proven for a plain byte-level BPE tokenizer"
        )
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    # Any special token in an overlap must fit entirely within one of the two chunks.
    special_token_lengths = [
        len(token["content"].encode()) for token in config["added_tokens"]
    ]
    overlap = max([overlap_bytes, 4, *special_token_lengths])

    data = F.col("data")
    texts = docs.select(
        "doc_id",
        *alias_columns(key=row_key(), data=null_to_empty("text").cast("binary")),
    )
    is_large = F.length(data) > chunk_bytes
    chunked_counts = _count_chunked_tokens(
        texts.filter(is_large).drop("doc_id"), tokenizer_broadcast, chunk_bytes, overlap
    )

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(tokenizer_broadcast.value)
        for contents in iter_chunks(batches):
            yield pa.array(
                [len(encoder.ids(content.decode())) for content in contents], pa.int64()
            )

    unchunked_count = token_count(F.when(is_large, F.lit(b"")).otherwise(data))
    size_cols = alias_columns(
        n_bytes=F.length(data).cast("long"), whole=unchunked_count
    )
    doc_counts = texts.select("doc_id", "key", *size_cols)
    return doc_counts.join(chunked_counts, "key", "left").select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_tokens=F.coalesce("tokens", "whole"),
            n_splices=F.coalesce("splices", F.lit(0)),
        ),
    )


def _count_chunked_tokens(
    large_docs: DataFrame, tokenizer_broadcast: Broadcast, chunk_size: int, overlap: int
) -> DataFrame:
    """Count ``tokens`` and ``splices`` per ``key``, retrying unresolved segments with more overlap."""
    segments = large_docs.withColumn("origin", F.lit(0).cast("long"))
    partial_counts = []
    while True:
        chunks = _split_into_chunks(segments, max(chunk_size, 2 * overlap), overlap)
        splices = materialize(
            _resolve_splices(_encode_chunks(chunks, tokenizer_broadcast, 2 * overlap))
        )
        is_resolved = F.col("from_byte").isNotNull() & F.col("to_byte").isNotNull()
        partial_counts.append(splices.filter(is_resolved).select("key", "tokens"))
        unresolved = splices.filter(~is_resolved)
        if unresolved.isEmpty():
            totals = alias_columns(tokens=F.sum("tokens"), splices=F.count("*") - 1)
            return union_all(partial_counts).groupBy("key").agg(*totals)

        gap_start = F.max("from_byte").over(
            Window.partitionBy("key", "origin").orderBy("number")
        )
        gaps = unresolved.select("key", gap_start.alias("origin"), "to_byte").dropna()
        gap_list = F.collect_list(F.struct("origin", "to_byte")).alias("gaps")
        retry_docs = large_docs.join(gaps.groupBy("key").agg(gap_list), "key")
        segments = retry_docs.select(
            "key", F.inline(F.transform("gaps", _gap_to_segment))
        )
        overlap *= OVERLAP_GROWTH_FACTOR


def _gap_to_segment(gap: Column) -> Column:
    data = F.substr("data", gap.origin + 1, gap.to_byte - gap.origin)
    return F.struct(*alias_columns(origin=gap.origin, data=data))


def _split_into_chunks(segments: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """Split each segment, starting at byte ``origin`` of its text, into chunks and repartition them."""
    n_chunks = F.greatest(
        F.ceil((F.length("data") - overlap) / chunk_size), F.lit(1)
    ).cast("int")

    def build_chunk(index: Column) -> Column:
        start = F.greatest(index * chunk_size - overlap, F.lit(0))
        data = F.substr("data", start + 1, (index + 1) * chunk_size + overlap - start)
        return F.struct(
            *alias_columns(
                number=index,
                is_last=index == n_chunks - 1,
                start=F.col("origin") + start,
            ),
            data.alias("data"),
        )

    chunks = segments.select(
        "key", "origin", F.inline(F.transform(indexes(n_chunks), build_chunk))
    )
    return chunks.repartition("key", "start")


def _encode_chunks(
    chunks: DataFrame, tokenizer_broadcast: Broadcast, search_bytes: int
) -> DataFrame:
    """Encode each chunk and replace its bytes with the candidate splice points at each end.

    ``head`` and ``tail`` map a byte offset in the text to the number of the chunk's tokens before it.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_broadcast.value)
        map_type = pa.map_(pa.int64(), pa.int64())
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["data"]):
                rows = batch[row_slice]
                heads, tails = zip(
                    *[
                        encoder.splice_points(row, search_bytes)
                        for row in rows.to_pylist()
                    ]
                )
                rows = rows.select(["key", "origin", "number"])
                rows = rows.append_column("head", pa.array(heads, map_type))
                yield rows.append_column("tail", pa.array(tails, map_type))

    schema = f"key binary, origin long, number int, head {_SPLICE_POINTS_SCHEMA}, tail {_SPLICE_POINTS_SCHEMA}"
    return chunks.mapInArrow(encode_batches, schema)


def _resolve_splices(encoded_chunks: DataFrame) -> DataFrame:
    """Find each chunk's splice points, ``from_byte`` and ``to_byte``, and count the ``tokens`` between."""
    chunk_window = Window.partitionBy("key", "origin").orderBy("number")
    is_duplicate = F.lag("number").over(chunk_window).eqNullSafe(F.col("number"))
    deduplicated = encoded_chunks.withColumn("is_repeat", is_duplicate).filter(
        ~F.col("is_repeat")
    )

    def find_splice_offset(points_col: str, neighbor_points: Column) -> Column:
        neighbor_offsets = F.map_keys(
            F.coalesce(neighbor_points.over(chunk_window), points_col)
        )
        return F.array_min(F.array_intersect(F.map_keys(points_col), neighbor_offsets))

    spliced = deduplicated.withColumns(
        {
            "from_byte": find_splice_offset("head", F.lag("tail")),
            "to_byte": find_splice_offset("tail", F.lead("head")),
        }
    )
    n_tokens = F.col("tail")[F.col("to_byte")] - F.col("head")[F.col("from_byte")]
    return spliced.select(
        "key", "origin", "number", "from_byte", "to_byte", n_tokens.alias("tokens")
    )


class _Encoder:
    """Encoder that prefers ``tiktoken``, which produces the same ids as ``tokenizers`` 4x as fast."""

    def __init__(self, tokenizer_json: str) -> None:
        self._json = tokenizer_json

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        config = json.loads(self._json)
        alphabet = byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            bytes(map(alphabet.get, t)): id_
            for t, id_ in vocabulary
            if t not in special_tokens
        }
        return tiktoken.Encoding(
            "",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            list(map(len, self._fast.decode_tokens_bytes(range(self._fast.n_vocab))))
        )

    def ids(self, text: str) -> np.ndarray:
        if len(text) <= _FAST_CHARS:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(self._general.encode(text, add_special_tokens=False).ids)

    def splice_points(self, chunk: dict, search_bytes: int) -> tuple[list, list]:
        """Return the guaranteed token boundaries within ``search_bytes`` of either end of a chunk."""
        data = chunk["data"]
        n_skipped_bytes = len(data) - len(data.lstrip(_CONTINUATION_BYTES))
        token_lengths = self._token_bytes[self.ids(data.decode(errors="ignore"))]
        offsets = n_skipped_bytes + np.append(0, np.cumsum(token_lengths))

        def find_boundaries(in_range: np.ndarray) -> list[int]:
            return [
                i
                for i in np.flatnonzero(in_range)
                if _is_guaranteed_boundary(data, offsets[i])
            ]

        # A segment starts and ends at a text boundary or a splice point, so both ends are valid.
        head = [0] if chunk["number"] == 0 else find_boundaries(offsets < search_bytes)
        tail = (
            [len(token_lengths)]
            if chunk["is_last"]
            else find_boundaries(offsets > len(data) - search_bytes)
        )
        return tuple(
            [(chunk["start"] + offsets[i], i) for i in boundaries]
            for boundaries in (head, tail)
        )


def _is_guaranteed_boundary(data: bytes, offset: int) -> bool:
    """Check whether the pattern splits at ``offset`` in any context, matching each side independently.

    No alternative in the pattern matches across a transition from non-whitespace to whitespace, or
    from a letter or digit to punctuation or a symbol. None uses lookbehind, and only whitespace runs
    use lookahead.
    """
    prev_char = data[max(offset - 4, 0) : offset].decode(errors="ignore")[-1:]
    next_char = data[offset : offset + 4].decode(errors="ignore")[:1]
    if (
        not prev_char
        or not next_char
        or prev_char.isspace()
        or data[offset] in _CONTINUATION_BYTES
    ):
        return False
    categories = unicodedata.category(prev_char)[0] + unicodedata.category(next_char)[0]
    return next_char in " \t\n\r" or categories in ("LN", "LP", "LS", "NL", "NP", "NS")
