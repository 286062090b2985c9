"""Tests for benchmark decontamination."""

import re

import pytest
from pyspark.sql import functions as F

from tallyward.llm.decontamination import (
    _find_candidates,
    find_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_overlapping_texts,
    random_text,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "x") for item in items], "item_id long, text string, size string"
    )


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        n = min(len(item), 10)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1) if n}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("session", "vocabulary", "shortest"),
    [("spark", 500, 10), ("large_spark", 2, 7), ("spark", 40, 1)],
)
def test_overlap_matches_brute_force(request, session, vocabulary, shortest):
    spark = request.getfixturevalue(session)
    texts = [*make_overlapping_texts(vocabulary, 90, vocabulary), *EDGE_CASE_TEXTS]
    items = list(enumerate(texts[:12]))
    items += [
        (100 + size, " ".join(texts[size + 20].split()[:size]))
        for size in range(shortest, 11)
    ]
    items += [(3, texts[40]), (None, texts[41]), (200, None), (201, "?!")]
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, texts[6:]), make_benchmark_df(spark, items)
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts[6:])
    ]
    assert (
        collect_sorted_rows(overlap_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_extends_matches_to_maximal_spans_at_end_of_long_text(spark):
    item = "One two three four five six seven eight nine ten eleven twelve"
    short_prefix = " ".join(item.split()[:9])
    text = f"{random_text(0, 100_000)} {item.upper().replace(' ', ', ')} and {short_prefix}"
    (row,) = find_benchmark_overlap(
        make_documents_df(spark, [text]), make_benchmark_df(spark, [(1, item)])
    ).collect()
    assert [tuple(span) for span in row.spans] == [(100_000, 100_012)]


def test_matches_suffix_of_long_benchmark_item(spark):
    item = random_text("item", 100_000)
    docs_df = make_documents_df(spark, [" ".join(item.split()[-12:])])
    assert collect_sorted_rows(
        find_benchmark_overlap(docs_df, make_benchmark_df(spark, [(1, item)])), "n_hit"
    ) == [(12,)]


def test_text_is_not_copied_per_fingerprint(spark):
    index_df = spark.createDataFrame([(1,)], "hash long")
    candidates_df = _find_candidates(
        make_documents_df(spark, [random_text(0, 50)]), index_df, [10], 10
    )
    candidates_df.collect()
    # An asterisk marks whole-stage codegen operators, which pass values without materialising rows.
    assert re.search(
        r"\*\(\d+\) Generate",
        candidates_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_winnowing_keeps_expected_fraction_of_ngrams(spark):
    words_df = spark.createDataFrame(
        [(random_text(0, 5000).split(),)], "words array<string>"
    )
    assert 1200 < words_df.select(F.size(winnow(F.col("words"), 10))).first()[0] < 1700


def test_duplicate_rows_and_null_ids_are_checked_independently(spark):
    rows = [
        (1, "Élan x"),
        (1, "Élan x"),
        (1, "élan"),
        (None, "Élan"),
        (None, None),
        (None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(7, "Élan")])
    hits = collect_sorted_rows(
        find_benchmark_overlap(docs_df, benchmark_df), "doc_id", "n_hit"
    )
    assert hits == [(None, 0), (None, 0), (None, 1), (1, 0), (1, 1), (1, 1)]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (None, None),
        (1, "élan"),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_benchmark_overlap(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(overlap_df) == [(0, 2, 0, [], [])]
