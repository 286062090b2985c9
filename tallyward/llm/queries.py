"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm import bpe, language_id
from tallyward.llm.decontamination import find_benchmark_overlap
from tallyward.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tallyward.llm.html_extraction import extract_main_text
from tallyward.llm.license_rules import RULES, Rule
from tallyward.llm.license_scan import scan_licenses
from tallyward.llm.simhash import find_near_duplicates
from tallyward.llm.substring_dedup import remove_repeats
from tallyward.llm.text import sorted_set
from tallyward.llm.token_counts import count_tokens
from tallyward.llm.tokenizer_files import read_tokenizer
from tallyward.operators.frames import alias_columns

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# Every occurrence of these phrases is reported, even when a better rule matches the same text.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from language ID training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read_table(spark, data_dir, "documents")
    prediction = language_id.predict_language(
        language_id.fit(docs.filter(~is_held_out()))
    )
    return docs.select(
        "doc_id", *alias_columns(held_out=is_held_out(), verdict=prediction)
    ).select(
        "doc_id",
        "held_out",
        F.col("verdict.lang").alias("lang_pred"),
        *[f"verdict.{name}" for name in ("score", "runner_up", "ambiguous")],
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, removing per-host boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed by substring deduplication and hash the remaining text."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and locate mentions of the three most common ones."""
    base_rules = [
        Rule(label, "license", phrase, 0, 0.5) for phrase, label in BASE_PHRASES.items()
    ]
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), [*base_rules, *RULES]
    )
    base_matches = F.filter("matches", lambda match: match.rule < len(base_rules))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=F.size("base").cast("long"),
            first_word=F.array_min("base.start").cast("long"),
            last_word=F.array_max("base.start").cast("long"),
            base_labels=_join_sorted_distinct(F.col("base.label")),
            labels=_join_sorted_distinct(F.concat("base.label", "detections.label")),
            score=F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
        ),
    )


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "packed_ids"
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``packed_ids``, token count, and digests of the ids and decoded text."""
    round_trip = bpe.encode_and_decode("text", read_tokenizer(WORD_TOKENIZER))
    return docs.select("doc_id", round_trip.alias("trip")).select(
        "doc_id",
        *alias_columns(
            n_tokens=(F.length("trip.packed_ids") / 4).cast("long"),
            ids_sha256=F.sha2("trip.packed_ids", 256),
            decoded_sha256=F.sha2("trip.decoded", 256),
        ),
        "trip.packed_ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), read_tokenizer(BYTE_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_splices")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the items they match."""
    tables = [read_table(spark, data_dir, name) for name in ("documents", "benchmark")]
    return find_benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=F.size("item_ids").cast("long"),
            items_sha256=F.sha2(
                _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
            ),
            contaminated=F.col("n_hit") > 0,
        ),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the digest of its text without whitespace."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(
        docs, text_sha256=F.sha2(remove_whitespace("text"), 256)
    )


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(sorted_set(values), ",")
