"""Tests for recompression and substring deduplication."""

import numpy as np
import pytest

from tallyward.llm.recompression import hash_window_cores
from tallyward.llm.substring_dedup import remove_repeats
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_overlapping_texts,
    random_text,
)


def brute_force_dedup(texts, width):
    seen = set()
    for doc_id, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_indices = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, deduplicated_text, len(words), len(removed_indices)


def random_word_hashes(vocab_size, count):
    rng = np.random.default_rng(vocab_size)
    return rng.integers(0, 2**64, vocab_size, np.uint64)[
        rng.integers(0, vocab_size, count)
    ]


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 6, 1000])
@pytest.mark.parametrize("width", [1, 5, 13, 30])
def test_window_core_is_context_independent(vocabulary, width):
    word_hashes = random_word_hashes(vocabulary, 500)
    isolated_cores = [
        hash_window_cores(word_hashes[i : i + width], width)[0]
        for i in range(501 - width)
    ]
    assert hash_window_cores(word_hashes, width).tolist() == isolated_cores


def test_consecutive_windows_share_cores():
    cores = hash_window_cores(random_word_hashes(10_000, 50_000), 13)
    assert len(set(cores.tolist())) < len(cores) / 3


@pytest.mark.parametrize(
    ("session", "vocabulary", "width"),
    [("spark", 1000, 13), ("large_spark", 2, 13), ("spark", 6, 4)],
)
def test_remove_repeats_matches_brute_force(request, session, vocabulary, width):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_overlapping_texts(vocabulary, 200, vocabulary),
        *EDGE_CASE_TEXTS,
        "x " * 13,
        "x " * 40,
    ]
    result = remove_repeats(
        make_documents_df(request.getfixturevalue(session), texts), width
    )
    assert collect_sorted_rows(result.drop("removed")) == list(
        brute_force_dedup(texts, width)
    )


def test_long_document_reports_removed_spans_and_keeps_internal_repeats(spark):
    passage = random_text(1, 13)
    body = random_text(2, 150_000)
    truncated_passage = passage.rpartition(" ")[0]
    texts = [passage, f"{passage} {body} {truncated_passage} {body} {passage}"]
    first, second = (
        remove_repeats(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert first.removed == []
    assert [tuple(span) for span in second.removed] == [(0, 13), (300_025, 300_038)]
    assert second.text == f"{body} {truncated_passage} {body}"


def test_rows_with_same_id_are_not_deduplicated_and_null_ids_sort_last(spark):
    first = random_text(1, 20)
    second = random_text(2, 20)
    rows = [
        (1, first),
        (1, first),
        (2, f"{first} x"),
        (2, second),
        (2, f"y {second}"),
        (None, second),
    ]
    result = collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows)), "doc_id", "n_words", "n_removed"
    )
    assert result == [
        (None, 20, 20),
        (1, 20, 0),
        (1, 20, 0),
        (2, 20, 0),
        (2, 21, 0),
        (2, 21, 20),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0
    assert collect_sorted_rows(remove_repeats(make_documents_df(spark, [None]))) == [
        (0, "", 0, 0, [])
    ]
