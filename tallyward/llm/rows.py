"""Filter documents by keep/drop decisions while avoiding a shuffle of unaffected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import with_bloom_filter_flag
from tallyward.operators.ordered import top_n_per_group
from tallyward.scratch import materialize


def row_key() -> Column:
    """Return a non-null 128-bit hash of a document's id and text. Duplicate rows share a key."""
    parts = [
        F.col("doc_id").cast("string"),
        F.col("text").isNull().cast("string"),
        "text",
    ]
    return F.unhex(F.md5(F.concat_ws(":", *parts)))


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` for each row ``key`` that any row of ``decisions`` marks as ``kept``.

    ``decisions`` has one row per row of ``docs``. Apart from Bloom filter false positives, only
    the texts of dropped and duplicate rows are shuffled.
    """
    key_stats = decisions.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    flagged = with_bloom_filter_flag(keyed, affected_keys, ["key"])
    candidates = top_n_per_group(
        flagged.filter("maybe"), ["key"], [F.xxhash64(F.to_json("row"))]
    )
    retained = candidates.join(affected_keys.filter(~F.col("kept")), "key", "left_anti")
    return flagged.filter(~F.col("maybe")).unionByName(retained).select("row.*")
