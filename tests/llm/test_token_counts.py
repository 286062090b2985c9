"""Tests that token counts from spliced chunks match encoding each text in full."""

import random

import pytest
from tokenizers import Tokenizer

from tallyward.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyward.llm.token_counts import count_tokens
from tallyward.llm.tokenizer_files import read_tokenizer
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer(BYTE_TOKENIZER)


def reference_token_counts(texts, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("session", "chunk_bytes"), [("spark", 31), ("large_spark", 100)]
)
def test_small_chunks_of_edge_case_texts_match_reference(
    request, tokenizer_json, session, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    parts = [text for text in EDGE_CASE_TEXTS if text] + [
        "<|endoftext|>",
        "'ll",
        " ",
        "\n\n",
        "=" * 70,
        "7",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(80)]
    texts += ["".join(rng.choices("".join(parts[:-2]), k=300)) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, *[random_text(1, 60)[:size] for size in range(20, 140)]]
    docs = make_documents_df(request.getfixturevalue(session), texts)
    result = count_tokens(docs, tokenizer_json, chunk_bytes, overlap_bytes=1)
    assert collect_sorted_rows(result.drop("n_splices")) == reference_token_counts(
        texts, tokenizer_json
    )


def test_large_texts_are_spliced_and_unbroken_runs_widen_overlap(spark, tokenizer_json):
    plain_text = random_text(0, 100_000)
    texts = [plain_text, f"{plain_text} {'漢' * 20_000} {plain_text}", " " * 1_200_000]
    result = collect_sorted_rows(
        count_tokens(make_documents_df(spark, texts), tokenizer_json)
    )
    assert [row[:3] for row in result] == reference_token_counts(texts, tokenizer_json)
    assert [row[3] for row in result] == [17, 35, 0]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer_json):
    rows = [
        (1, " a" * 100),
        (1, " a" * 100),
        (1, " a" * 90),
        (None, " a" * 80),
        (None, None),
    ]
    result = count_tokens(
        make_documents_df(spark, rows), tokenizer_json, chunk_bytes=40, overlap_bytes=16
    )
    assert collect_sorted_rows(result, "doc_id", "n_tokens") == [
        (None, 0),
        (None, 80),
        (1, 90),
        (1, 100),
        (1, 100),
    ]
    assert count_tokens(make_documents_df(spark, []), tokenizer_json).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, []), read_tokenizer(WORD_TOKENIZER))
