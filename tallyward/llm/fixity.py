"""Audit the integrity of WARC archive replicas using Merkle trees.

Each archive has one tree: its leaves are records, and each internal node hashes the ordered child
nodes in one byte range. Comparison starts at the roots and descends only into branches that differ.
Trees are stored by level, so the cost of a comparison scales with the amount of corruption.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when
from tallyward.llm.warc import list_records
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.joins import apply_bloom_filter
from tallyward.scratch import materialize

# log2 of a node's byte range at each level above the leaves. The root covers the whole archive.
RANGE_BITS = (16, 22, 28, 62)
ROOT_LEVEL = len(RANGE_BITS)
_NODE_KEYS = ["archive", "offset"]


def build_merkle_trees(records: DataFrame) -> DataFrame:
    """Build the Merkle tree nodes for every archive from the output of ``warc.list_records``.

    Each node has an ``archive``, a ``level``, the start ``offset`` of its range, the total ``length``
    and count of the ``records`` starting in that range, and a ``digest`` of its children's offsets
    and digests. Ranges are fixed, which bounds the fan-out and makes any two trees comparable.
    Write the result with ``partitionBy("level")`` to use it as a manifest for later audits.
    """
    levels = [materialize(records.withColumn("records", F.lit(1).cast("long")))]
    children = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    serialized_children = F.transform(
        children, lambda c: F.concat_ws(":", c.offset, F.hex(c.digest))
    )
    for bits in RANGE_BITS:
        parents = (
            levels[-1]
            .groupBy("archive", _range_start(bits).alias("start"))
            .agg(
                F.unhex(F.sha2(F.array_join(serialized_children, ","), 256)).alias(
                    "digest"
                ),
                *alias_columns(length=F.sum("length"), records=F.sum("records")),
            )
        )
        levels.append(materialize(parents.withColumnRenamed("start", "offset")))
    return union_all(
        nodes.withColumn("level", F.lit(level)) for level, nodes in enumerate(levels)
    )


def compare_trees(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Report the differences between a replica's ``actual`` trees and the ``expected`` trees.

    Returns:
        Rows of ``archive``, ``finding``, ``offset``, ``length``, ``records``, ``shift``,
        ``record_id`` and ``target_uri``, where ``finding`` is one of:

        - ``intact``: the whole archive is identical;
        - ``altered``: the replica has a record with the same id but different content;
        - ``missing``: the record is absent from the replica's archive;
        - ``moved``: ``records`` records are unchanged but shifted by ``shift`` bytes;
        - ``extra``: the replica has an unexpected record; ``offset`` refers to the replica.

        If an archive exists on only one side, all of its records are missing or extra.
    """
    roots = _join_trees_at_level(expected, actual, ROOT_LEVEL)
    is_mismatch = ~F.col("wanted.digest").eqNullSafe(F.col("found.digest"))
    intact = roots.filter(~is_mismatch).select(
        *_NODE_KEYS, F.lit("intact").alias("finding"), "wanted.length", "wanted.records"
    )
    mismatches = materialize(roots.filter(is_mismatch))
    for level in reversed(range(ROOT_LEVEL)):
        children = [
            _get_child_nodes(tree, mismatches, level) for tree in (expected, actual)
        ]
        mismatches = materialize(
            _join_trees_at_level(*children, level).filter(is_mismatch)
        )
    return union_all([intact, *_classify_mismatches(mismatches)]).select(
        "archive",
        "finding",
        "offset",
        "length",
        "records",
        "shift",
        "record_id",
        "target_uri",
    )


def audit_replica(
    spark: SparkSession, master_folder: str, replica_folder: str
) -> DataFrame:
    """Hash two folders of archives and compare them; see ``compare_trees``."""
    expected = build_merkle_trees(list_records(spark, master_folder))
    return compare_trees(
        expected, build_merkle_trees(list_records(spark, replica_folder))
    )


def _range_start(bits: int) -> Column:
    return F.shiftleft(F.shiftright("offset", bits), bits)


def _join_trees_at_level(
    expected: DataFrame, actual: DataFrame, level: int
) -> DataFrame:
    node = F.struct("digest", "length", "records", "record_id", "target_uri")
    expected_nodes = expected.filter(F.col("level") == level).select(
        *_NODE_KEYS, node.alias("wanted")
    )
    actual_nodes = actual.filter(F.col("level") == level).select(
        *_NODE_KEYS, node.alias("found")
    )
    return expected_nodes.join(actual_nodes, _NODE_KEYS, "full")


def _get_child_nodes(tree: DataFrame, parents: DataFrame, level: int) -> DataFrame:
    join_keys = ["archive", "parent"]
    parent_offset = _range_start(RANGE_BITS[level])
    nodes = tree.filter(F.col("level") == level).withColumn("parent", parent_offset)
    parent_keys = parents.select("archive", F.col("offset").alias("parent"))
    return apply_bloom_filter(nodes, parent_keys, join_keys).join(
        parent_keys, join_keys, "left_semi"
    )


def _classify_mismatches(leaves: DataFrame) -> list[DataFrame]:
    """Separate records shifted by an insertion or deletion from altered, missing and extra ones."""
    content_keys = ["archive", "digest"]
    expected, actual = (
        leaves.filter(F.col(side).isNotNull()).select(*_NODE_KEYS, f"{side}.*")
        for side in ("wanted", "found")
    )
    actual_offsets = actual.groupBy(*content_keys).agg(
        F.min("offset").alias("found_at")
    )
    joined = expected.join(actual_offsets, content_keys, "left")
    moved = (
        joined.filter(F.col("found_at").isNotNull())
        .groupBy("archive", (F.col("found_at") - F.col("offset")).alias("shift"))
        .agg(
            *alias_columns(
                offset=F.min("offset"), length=F.sum("length"), records=F.count("*")
            )
        )
        .withColumn("finding", F.lit("moved"))
    )
    matched_offsets = joined.select(
        "archive", F.col("found_at").alias("offset")
    ).dropna()
    unmatched_expected = _add_record_keys(
        joined.filter(F.col("found_at").isNull()), "lost"
    )
    unmatched_actual = _add_record_keys(
        actual.join(matched_offsets, _NODE_KEYS, "left_anti"), "strange"
    )
    finding = case_when(
        {"missing": F.col("strange").isNull(), "extra": F.col("lost").isNull()},
        "altered",
    )
    corrupted = unmatched_expected.join(
        unmatched_actual, ["archive", "identity", "number"], "full"
    ).select(
        "archive", *alias_columns(finding=finding, record=F.coalesce("lost", "strange"))
    )
    return [moved, corrupted.select("archive", "finding", "record.*")]


def _add_record_keys(records: DataFrame, struct_name: str) -> DataFrame:
    """Key records by id, or by offset if the id is unreadable, plus a row number for duplicates."""
    record_key = F.coalesce("record_id", F.col("offset").cast("string"))
    row_number = F.row_number().over(
        Window.partitionBy("archive", record_key).orderBy("offset")
    )
    record = F.struct("offset", "length", "records", "record_id", "target_uri")
    return records.select(
        "archive",
        *alias_columns(identity=record_key, number=row_number),
        record.alias(struct_name),
    )
