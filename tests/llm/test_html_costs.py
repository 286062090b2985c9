"""Tests for the shuffle cost of main text extraction."""

from random import Random

from tallyward.llm.html_extraction import extract_main_text
from tests.helpers import collect_as_dict, sum_plan_metric


def test_join_with_counts_does_not_shuffle_stored_pages(large_spark):
    # Use random words so shuffle compression cannot shrink the articles by more than half.
    rng = Random(0)
    texts = {i: rng.randbytes(2000).hex(" ", 4) for i in range(60)}
    rows = [
        (i, f"https://a.example/{i}", f"<article><p>{text}")
        for i, text in texts.items()
    ]
    pages_df = large_spark.createDataFrame(
        rows, "page_id long, url string, html string"
    )
    extracted_df = extract_main_text(pages_df, shard_pages=10)
    text_bytes = sum(map(len, texts.values()))
    assert (
        sum_plan_metric(extracted_df, "Exchange", "shuffleBytesWritten")
        < text_bytes / 10
    )
    assert collect_as_dict(extracted_df, "page_id", "text") == texts
    assert all(table.isTemporary for table in large_spark.catalog.listTables())
