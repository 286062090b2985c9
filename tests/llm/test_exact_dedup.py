"""Tests for exact deduplication."""

import pytest

from tallyward.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_documents_df, random_text


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_each_refinement_step_separates_distinct_texts(request, session):
    long_text = random_text(1, 50_000)
    texts = [
        "ab c",
        "abc",
        "a b\tc\n",
        " a b c",
        "abd",
        "abcd",
        long_text + " x",
        long_text + " y",
        long_text + "x",
    ]
    groups_df = find_exact_duplicates(
        make_documents_df(request.getfixturevalue(session), texts)
    )
    assert collect_sorted_rows(groups_df) == [
        (0, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (8, 6, 2, False),
    ]


def test_groups_null_empty_and_blank_texts_but_not_non_ascii_whitespace(spark):
    groups_df = find_exact_duplicates(
        make_documents_df(spark, [None, "", " \x0b", "\N{NO-BREAK SPACE}"])
    )
    assert collect_sorted_rows(groups_df) == [
        (0, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (5, "b"), (None, "c"), (None, "c")]
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_rows(find_exact_duplicates(docs_df).filter("kept")) == [
        (None, None, 2, True),
        (5, 5, 1, True),
        (5, 5, 3, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (5, "a"),
        (5, "b"),
    ]


def test_skewed_duplicate_group_is_not_split(large_spark):
    texts = ["same text" if i % 2 else f"text {i}" for i in range(4000)]
    counts_df = (
        find_exact_duplicates(make_documents_df(large_spark, texts))
        .groupBy("group_size", "kept")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (1, True, 2000),
        (2000, False, 1999),
        (2000, True, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
