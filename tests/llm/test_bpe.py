"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import random
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyward.llm import bpe
from tallyward.llm.bpe_automaton import PrefixEncoder
from tallyward.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyward.llm.tokenizer_files import read_tokenizer
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_json(request):
    return read_tokenizer(request.param)


def test_prefix_encoder_matches_reference_bpe(tokenizer_json):
    model = json.loads(tokenizer_json)["model"]
    rng = random.Random(0)
    encoder = PrefixEncoder(model)
    reference = Tokenizer.from_str(tokenizer_json).model
    words = [token.removesuffix("</w>") for token in model["vocab"]]
    words += ["".join(rng.choices(words, k=3)) for _ in range(20_000)]
    for alphabet in ("a", "ab", "el", ".", "!?", "01"):
        words += [
            "".join(rng.choices(alphabet, k=size))
            for size in range(1, 80)
            for _ in range(9)
        ]
    mismatches = [
        w
        for w in words
        if encoder.encode(w) != [token.id for token in reference.tokenize(w)]
    ]
    assert mismatches == []


def test_encode_and_decode_match_reference(spark, data_root, tokenizer_json):
    rng = random.Random(1)
    characters = "".join(text for text in EDGE_CASE_TEXTS if text)
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [*EDGE_CASE_TEXTS, "ab" * 100_000, " ".join(texts), " " * 5000]
    texts += ["".join(rng.choices(characters, k=200)) for _ in range(100)]
    texts += [
        "".join(chr(rng.randrange(0x3100)) for _ in range(200)) for _ in range(100)
    ]
    reference = Tokenizer.from_str(tokenizer_json)
    token_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    decoded = [reference.decode(ids, skip_special_tokens=False) for ids in token_ids]

    docs_df = make_documents_df(spark, texts)
    two_step_df = docs_df.select(
        "doc_id", bpe.encode("text", tokenizer_json).alias("ids")
    )
    two_step_df = two_step_df.withColumn("decoded", bpe.decode("ids", tokenizer_json))
    assert collect_sorted_rows(two_step_df) == list(
        zip(range(len(texts)), token_ids, decoded)
    )
    round_trip_df = docs_df.select(
        "doc_id", bpe.encode_and_decode("text", tokenizer_json).alias("trip")
    )
    packed = [struct.pack(f"<{len(ids)}I", *ids) for ids in token_ids]
    assert collect_sorted_rows(round_trip_df, "doc_id", "trip.*") == list(
        zip(range(len(texts)), packed, decoded)
    )


def test_decode_skips_invalid_ids_and_otherwise_matches_reference(
    spark, tokenizer_json
):
    rows = [
        (0, None),
        (1, []),
        (2, [None, -1, 64, 10**12]),
        (3, [127, 127, 64]),
        (3, [127, 127, 64]),
    ]
    df = spark.createDataFrame(rows, "number int, ids array<long>")
    reference = Tokenizer.from_str(tokenizer_json)
    expected = [
        (0, ""),
        (1, ""),
        (2, "a"),
        *[(3, reference.decode([127, 127, 64]))] * 2,
    ]
    assert (
        collect_sorted_rows(df.select("number", bpe.decode("ids", tokenizer_json)))
        == expected
    )


def test_empty_input_returns_no_rows(spark, tokenizer_json):
    assert (
        make_documents_df(spark, [])
        .select(bpe.encode_and_decode("text", tokenizer_json))
        .collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark, tokenizer_json):
    unsupported_config = json.loads(tokenizer_json) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(F.lit("a"), json.dumps(unsupported_config))
