"""Tests comparing the built-in corpus queries with reference SQL and the tokenizers library."""

import hashlib
import struct

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyward.llm import crosscheck, queries
from tallyward.llm.tokenizer_files import read_tokenizer
from tests.helpers import assert_same_table, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def corpus_dir(data_root, tmp_path_factory):
    """Copy the smallest sample corpus, adding edge-case texts and short benchmark items."""
    output_dir = tmp_path_factory.mktemp("corpus")
    notices = [
        "MIT license; mit LICENSE",
        "Lesser General-Public License, Apache\nLicense",
    ]
    for table_name, id_col, texts in (
        ("documents", "doc_id", [*EDGE_CASE_TEXTS, *notices]),
        ("benchmark", "item_id", [None, "", "X", "apache license", EDGE_CASE_TEXTS[6]]),
    ):
        table = pq.read_table(data_root / "sf0.001" / f"{table_name}.parquet")
        extra_rows = [{id_col: 10**6 + i, "text": text} for i, text in enumerate(texts)]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(combined, output_dir / f"{table_name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, crosscheck.EXACT_DUPLICATE_GROUPS),
        (queries.repeated_passages, crosscheck.REPEATED_PASSAGES),
        (queries.benchmark_contamination, crosscheck.BENCHMARK_CONTAMINATION),
        (queries.document_licenses, crosscheck.BASE_LICENSE_MATCHES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(statement).to_arrow_table()
    assert_same_table(
        query(spark, corpus_dir).select(expected.column_names).toArrow(), expected
    )


def test_token_queries_match_reference_tokenizers(spark, corpus_dir):
    word_tokenizer, byte_tokenizer = (
        Tokenizer.from_str(read_tokenizer(name))
        for name in (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
    )
    digests, counts = [], []
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        text = row["text"] or ""
        ids = word_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            word_tokenizer.decode(ids, False).encode(),
        )
        digests.append(
            (
                row["doc_id"],
                len(ids),
                *[hashlib.sha256(p).hexdigest() for p in payloads],
            )
        )
        num_tokens = len(byte_tokenizer.encode(text, add_special_tokens=False))
        counts.append(
            (row["doc_id"], len(text.encode()), num_tokens, num_tokens > 1024)
        )
    assert collect_sorted_rows(queries.document_token_ids(spark, corpus_dir)) == sorted(
        digests
    )
    assert collect_sorted_rows(
        queries.document_token_counts(spark, corpus_dir).drop("n_splices")
    ) == sorted(counts)
