"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyward.scratch import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_documents_df, random_text

BENCHMARK_TEXT = random_text("item", 15)
LONG_TEXT = random_text("long", 50_000)
ROWS = [
    (1, random_text(1, 80)),
    (2, None),
    (3, "123 456"),
    (4, random_text(4, 80)),
    (5, random_text(4, 80).replace(" ", "  ")),
    (6, LONG_TEXT),
    (7, f"{LONG_TEXT} more"),
    (8, f"{random_text(8, 80)} {BENCHMARK_TEXT}"),
    (1, random_text(1, 80)),
    (None, random_text(9, 80)),
]


def make_parquet_corpus(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") != 4, "xx")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def collect_doc_ids(docs_df):
    return [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    docs_df = make_parquet_corpus(spark, tmp_path, ROWS)
    input_dtypes, ids_per_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_per_stage.append(collect_doc_ids(docs_df))
    assert ids_per_stage == [
        [None, 1, 1, 4, 5, 6, 7, 8],
        [None, 1, 5, 6, 7, 8],
        [None, 1, 5, 6, 8],
        [None, 1, 5, 6],
        [None, 1, 5, 6],
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(docs_df)


@pytest.mark.parametrize(
    ("stage", "expected"),
    list(
        zip(
            dict(corpus_pipeline.STAGES).values(),
            [[], [1], [1], [None, 1, 1, 2], [None, 1, 1, 2]],
        )
    ),
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, tmp_path, stage, expected
):
    docs_df = make_parquet_corpus(
        spark, tmp_path, [(1, None), (1, None), (2, ""), (None, None)]
    )
    assert collect_doc_ids(stage(spark, docs_df, str(tmp_path))) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_parquet_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
