"""Pipeline stages that turn raw documents into token ids for a training corpus.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last only filter rows. See each stage's operator in ``tallyward.llm`` for how it handles null or
empty text, null ids and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.llm import language_id
from tallyward.llm.decontamination import drop_contaminated
from tallyward.llm.exact_dedup import drop_exact_duplicates
from tallyward.llm.queries import is_held_out, read_table, tokenize_documents
from tallyward.llm.simhash import drop_near_duplicates
from tallyward.scratch import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return language_id.drop_unidentified(
        docs, language_id.fit(docs.filter(~is_held_out()))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties)."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
