"""Column functions that encode text as BPE token ids and decode them back to text.

The ids match those of the ``tokenizers`` library without added special tokens, truncation or
padding. That library only normalises and splits the text here; ``bpe_automaton`` finds the tokens.
Each row is processed independently, without a shuffle, and null is treated as empty.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyward.functions.logic import ColumnOrName, column
from tallyward.llm.batches import limit_arrow_batch_size, iter_chunks
from tallyward.llm.bpe_automaton import PrefixEncoder
from tallyward.llm.text import null_to_empty
from tallyward.llm.tokenizer_files import byte_alphabet

# Limits of the per-task token id cache: number of distinct words, and characters per word.
REMEMBERED_WORDS, REMEMBERED_CHARS = 300_000, 64
_DECODE_BATCH_ROWS = 256
# No token spans a transition from non-whitespace to Unicode whitespace, or from a letter to
# punctuation, so text can be split into words at those boundaries.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE}]*+(?:[{_LATIN_LETTERS}]++(?=[ .,;:!?])|[^{_WHITESPACE}]*+)"
)
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")


def encode(text: ColumnOrName, tokenizer_json: str) -> Column:
    """Encode a whole text as an array of token ids. Special tokens in it map to their own ids."""
    tokenizer_bc = _broadcast_tokenizer(tokenizer_json)

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _WordEncoder(tokenizer_bc.value)
        for texts in iter_chunks(batches):
            yield _unpack_ids(list(map(encoder.pack, texts)))

    return bpe_encode(null_to_empty(text))


def decode(ids: ColumnOrName, tokenizer_json: str) -> Column:
    """Decode an id array to text, including special tokens. Null and unknown ids are skipped."""
    tokenizer_bc = _broadcast_tokenizer(tokenizer_json)

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_batch = _build_decoder(tokenizer_bc.value)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                yield decode_batch(batch[start : start + _DECODE_BATCH_ROWS])

    vocab_size = len(_get_tokens_by_id(json.loads(tokenizer_json)))
    valid_ids = F.filter(column(ids), lambda id_: id_.between(0, vocab_size - 1)).cast(
        "array<int>"
    )
    return bpe_decode(F.coalesce(valid_ids, F.array()))


def encode_and_decode(text: ColumnOrName, tokenizer_json: str) -> Column:
    """Encode and decode in one step: ``packed_ids`` (little-endian uint32) and ``decoded``."""
    tokenizer_bc = _broadcast_tokenizer(tokenizer_json)

    @F.arrow_udf("packed_ids binary, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _WordEncoder(tokenizer_bc.value)
        decode_batch = _build_decoder(tokenizer_bc.value)
        for texts in iter_chunks(batches):
            packed = list(map(encoder.pack, texts))
            fields = [pa.array(packed, pa.binary()), decode_batch(_unpack_ids(packed))]
            yield pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

    return bpe_round_trip(null_to_empty(text))


class _WordEncoder(dict):
    """Caching encoder that maps a word, including its leading whitespace, to its packed ids."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        config = json.loads(tokenizer_json)
        self._encoder = PrefixEncoder(config["model"])
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(map(re.escape, self._special_ids), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._plain_spelling = self._spelling_table()

    def pack(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _WORD_PATTERN.findall(text)))

    def __missing__(self, word: str) -> bytes:
        if self._plain_spelling and _PLAIN_WORD_PATTERN.fullmatch(word):
            ids = self._encoder.encode(word.translate(self._plain_spelling))
        else:
            ids = [id_ for part in self._special.split(word) for id_ in self._ids(part)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_CHARS:
            self[word] = packed
        return packed

    def _ids(self, part: str) -> list[int]:
        if part in self._special_ids:
            return [self._special_ids[part]]
        return [
            id_ for piece in self._pieces(part) for id_ in self._encoder.encode(piece)
        ]

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self._split(self._normalize(text))]

    def _spelling_table(self) -> dict[int, str]:
        """Map each Latin letter to its pre-tokenized form. Empty if Latin words are split."""
        table = {
            ord(letter): "".join(self._pieces(letter))
            for letter in f" {_LATIN_LETTERS}"
        }
        sample = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
        return table if self._pieces(sample) == [sample.translate(table)] else {}


def _broadcast_tokenizer(tokenizer_json: str) -> Broadcast:
    """Validate that the tokenizer is a plain byte-level BPE and broadcast it (a few megabytes)."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    decoder_type = (config["decoder"] or {"type": "ByteLevel"})["type"]
    types = (model.get("type"), last_step.get("type"), decoder_type)
    if (
        types != ("BPE", "ByteLevel", "ByteLevel")
        or last_step["add_prefix_space"]
        or any(options)
    ):
        raise ValueError(
            "only byte-level BPE without dropout, prefixes or stripping is supported"
        )
    limit_arrow_batch_size(SparkSession.active())
    return SparkSession.active().sparkContext.broadcast(tokenizer_json)


def _get_tokens_by_id(config: dict) -> list[str]:
    id_to_token = {id_: token for token, id_ in config["model"]["vocab"].items()}
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    return [id_to_token.get(id_, "") for id_ in range(max(id_to_token) + 1)]


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))


def _build_decoder(tokenizer_json: str) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that restores the bytes, or space-joins the tokens if no decoder is set."""
    config = json.loads(tokenizer_json)
    tokens = _get_tokens_by_id(config)
    alphabet = byte_alphabet()
    if config["decoder"]:
        token_bytes = [
            bytes(map(alphabet.get, t)) if set(t) <= alphabet.keys() else t
            for t in tokens
        ]
        lookup, separator = pa.array(token_bytes, pa.binary()), b""
    else:
        lookup, separator = pa.array(tokens, pa.binary()), b" "

    def decode_batch(ids: pa.ListArray) -> pa.Array:
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        token_lists = pa.ListArray.from_arrays(offsets, lookup.take(ids.flatten()))
        joined = pc.binary_join(token_lists, separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode_batch
