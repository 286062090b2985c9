"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import ColumnOrName
from tallyward.llm.rows import filter_by_decisions, row_key
from tallyward.llm.text import null_to_empty
from tallyward.operators.frames import alias_columns
from tallyward.operators.joins import lookup_join, with_bloom_filter_flag
from tallyward.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
_GROUP_KEYS = ["length", "prefix"]


def remove_whitespace(text: ColumnOrName) -> Column:
    """Normalize text for comparison by removing ASCII whitespace and treating null as empty."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, null_to_empty(text)
    )


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 256, **extra_columns: Column
) -> DataFrame:
    """Group documents whose texts are identical after removing whitespace.

    The first pass computes each text's length and a hash of its first ``prefix_chars`` characters.
    A document with a unique length, or a unique length and prefix, cannot be a duplicate. Only the
    remaining candidates are fully hashed, in a second pass. No text is shuffled, and skew from large
    groups is handled with partial aggregation and salted joins.

    Each group keeps the row with the most code points, breaking ties by the smallest ``doc_id``
    (nulls last). Exactly one row is kept even if rows are identical. Null, empty and blank texts
    form one group. Columns other than ``doc_id`` and ``text`` are ignored.

    Returns:
        One row per input row: ``doc_id``, its group's ``keep_id``, ``group_size``, ``kept``, and the
        named ``extra_columns`` evaluated on ``docs``. Empty input yields an empty result.
    """
    normalized_text = F.col("bare")
    keyed_docs = docs.select(
        "doc_id",
        *alias_columns(text=null_to_empty("text"), bare=remove_whitespace("text")),
        F.struct("doc_id", *alias_columns(**extra_columns)).alias("payload"),
    ).withColumns(
        {
            "length": F.octet_length(normalized_text),
            "prefix": F.xxhash64(normalized_text[1:prefix_chars]),
        }
    )
    row_id = F.monotonically_increasing_id().alias("serial")

    signatures = materialize(keyed_docs.select(row_id, "payload", *_GROUP_KEYS))
    same_length = _join_groups(
        signatures, _find_duplicate_keys(signatures, ["length"]), "left_semi"
    )
    candidate_keys = _find_duplicate_keys(same_length, _GROUP_KEYS)
    unique_docs = _join_groups(signatures, candidate_keys, "left_anti").select(
        "payload",
        *alias_columns(
            keep_id="payload.doc_id", group_size=F.lit(1).cast("long"), kept=F.lit(True)
        ),
    )

    ranking_columns = alias_columns(
        shortness=-F.length("text"),
        nameless=F.col("doc_id").isNull(),
        doc_id="doc_id",
        spelling=F.xxhash64("text"),
    )
    hashed = materialize(
        with_bloom_filter_flag(keyed_docs, candidate_keys, _GROUP_KEYS)
        .filter("maybe")
        .select(
            row_id,
            "payload",
            *_GROUP_KEYS,
            F.unhex(F.sha2(normalized_text, 256)).alias("digest"),
            *ranking_columns,
        )
    )
    candidates = _join_groups(hashed, candidate_keys, "left_semi")
    sort_key = F.struct("shortness", "nameless", "doc_id", "spelling", "serial")
    groups = candidates.groupBy("digest").agg(
        *alias_columns(best=F.min(sort_key), group_size=F.count("*"))
    )
    joined = lookup_join(
        candidates, materialize(groups), ["digest"], "inner", spread_by="serial"
    )
    decisions = joined.select(
        "payload",
        "group_size",
        *alias_columns(
            keep_id="best.doc_id", kept=F.col("serial") == F.col("best.serial")
        ),
    )
    return unique_docs.unionByName(decisions).select(
        "payload.doc_id",
        "keep_id",
        "group_size",
        "kept",
        *[f"payload.{name}" for name in extra_columns],
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_by_decisions(docs, find_exact_duplicates(docs, key=row_key()))


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the values of ``keys`` that occur in more than one row."""
    return materialize(
        df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )


def _join_groups(df: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, groups, groups.columns, how, spread_by="serial")
