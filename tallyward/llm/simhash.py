"""SimHash near-duplicate detection using meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant that is at most ``r // 2`` bits from
one and ``r - r // 2`` bits from the other. Each fingerprint therefore emits its Hamming ball of
half the radius, and colliding variants identify matching fingerprints.

The shuffle key is a variant's bit prefix, called its *cell*. One row represents all variants of a
fingerprint in one cell, and the task that processes the cell enumerates them. For radius 3 and an
8-bit prefix, 37 rows represent all 2,081 variants.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import ColumnOrName
from tallyward.llm.batches import limit_arrow_batch_size, iter_chunks
from tallyward.llm.rows import filter_by_decisions, row_key
from tallyward.llm.text import null_to_empty
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.graph import connected_components
from tallyward.operators.joins import lookup_join
from tallyward.scratch import materialize

BITS = 64
SHINGLE_SEED = 42
# Maximum rows per cell in a task; larger cells are split on a longer prefix.
CELL_ROWS = 40_000
FIRST_CELL_BITS, CELL_STEP_BITS = 8, 8
_BLOCK_SIZE = 2**18
_FILTER_BITS = 25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    A to Z are lowercased and words are split on ASCII whitespace. Each shingle occurrence is hashed
    with XXH64, and an output bit is set if it is set in more than half of the hashes. A text shorter
    than ``shingle_words`` is a single shingle. A null or blank text has fingerprint 0.
    """

    def compute_simhash(content: str) -> int:
        words = content.encode().lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*[islice(words, offset, None) for offset in range(shingle_size)]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _BLOCK_SIZE):
            bits = np.unpackbits(hashes[start : start + _BLOCK_SIZE].view(np.uint8))
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches):
            yield pa.array(map(compute_simhash, texts), pa.int64())

    return simhash(null_to_empty(text))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    **extra_columns: Column,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Documents without words have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null ``doc_id`` are included, but a group's id is null only if no member
    has an id. Other columns are ignored, and empty input produces empty output.

    Returns:
        For each row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id) and
        the ``extra_columns``, evaluated on ``docs`` and aliased to their keyword names.
    """
    limit_arrow_batch_size(docs.sparkSession)
    node = fingerprint("text", shingle_words).alias("node")
    hashed_docs = materialize(
        docs.select(
            node, F.struct("doc_id", *alias_columns(**extra_columns)).alias("payload")
        )
    )
    # Deduplicate fingerprints so that each one is a single graph node.
    nodes = materialize(
        hashed_docs.groupBy("node").agg(F.min("payload.doc_id").alias("first_id"))
    )
    components = connected_components(
        find_spanning_edges(nodes.select("node"), max_distance)
    )

    linked_nodes = materialize(nodes.join(components, "node"))
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("linked_id")
    )
    labeled_nodes = lookup_join(
        linked_nodes,
        materialize(component_ids),
        ["component"],
        "inner",
        spread_by="node",
    )
    groups = nodes.join(
        labeled_nodes.select("node", "linked_id"), "node", "left"
    ).select("node", F.coalesce("linked_id", "first_id").alias("component_id"))
    return lookup_join(
        hashed_docs, materialize(groups), ["node"], "inner", spread_by="payload"
    ).select(
        "payload.doc_id",
        F.col("node").alias("fingerprint"),
        "component_id",
        *[f"payload.{name}" for name in extra_columns],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` group.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by a hash
    of the text.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", row_key().alias("key")
    )
    groups = find_near_duplicates(
        docs.select(sort_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    is_first = F.col("doc_id.key") == F.col("component_id.key")
    return filter_by_decisions(
        docs, groups.select("doc_id.key", is_first.alias("kept"))
    )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return verified (``source``, ``target``) edges between the distinct fingerprints in ``node``.

    The edges are a subset of the pairs within ``max_distance`` with the same connected components.
    """

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        fingerprints, variants = (
            cell[name].to_numpy().view(np.uint64) for name in ("node", "variant")
        )
        pairs = _find_collisions(
            fingerprints, variants, cell["cell_bits"][0].as_py(), max_distance
        )
        source, target = fingerprints.view(np.int64)[
            _spanning_forest(pairs, len(fingerprints))
        ].T
        return pa.table({"source": source, "target": target})

    cells = _assign_cells(nodes, max_distance - max_distance // 2, max_cell_rows)
    return cells.groupBy("cell_bits", "cell").applyInArrow(
        find_cell_edges, "source long, target long"
    )


def _assign_cells(nodes: DataFrame, radius: int, max_cell_rows: int) -> DataFrame:
    """Assign each ``node`` to every ``cell`` containing a variant within ``radius`` bits of it."""
    n_nodes = nodes.count()
    prefix_bits = FIRST_CELL_BITS
    assignments = []
    while (
        n_nodes * len(_bit_flip_masks(prefix_bits, range(radius + 1)))
        > max_cell_rows << prefix_bits
    ):
        prefix_bits += 1
    rows = _refine_cells(
        nodes.withColumn("variant", F.col("node")), 0, prefix_bits, radius
    )
    while prefix_bits < BITS:
        cell_sizes = rows.groupBy("cell").count()
        skewed_cells = materialize(
            cell_sizes.filter(F.col("count") > max_cell_rows).select("cell")
        )
        if skewed_cells.isEmpty():
            break
        assignments.append(
            lookup_join(rows, skewed_cells, ["cell"], "left_anti", spread_by="node")
        )
        skewed_rows = materialize(
            lookup_join(rows, skewed_cells, ["cell"], "left_semi", spread_by="node")
        )
        new_prefix_bits = min(prefix_bits + CELL_STEP_BITS, BITS)
        rows = _refine_cells(skewed_rows, prefix_bits, new_prefix_bits, radius)
        prefix_bits = new_prefix_bits
    return union_all([*assignments, rows])


def _refine_cells(
    rows: DataFrame, prefix_bits: int, new_prefix_bits: int, radius: int
) -> DataFrame:
    """Extend cell prefixes to ``new_prefix_bits``, enumerating flips of the new bits within ``radius``."""
    masks_by_distance = [
        _bit_flip_masks(new_prefix_bits - prefix_bits, range(radius - distance + 1))
        for distance in range(radius + 1)
    ]
    distance = F.bit_count(F.col("variant").bitwiseXOR(F.col("node")))
    flip_mask = F.explode(
        F.lit(masks_by_distance).cast("array<array<long>>")[distance]
    ).alias("pattern")
    variant = F.col("variant").bitwiseXOR(
        F.shiftleft("pattern", BITS - new_prefix_bits)
    )
    expanded = rows.select("node", "variant", flip_mask).select(
        "node", variant.alias("variant")
    )
    cell = F.shiftrightunsigned("variant", BITS - new_prefix_bits)
    return expanded.withColumns({"cell": cell, "cell_bits": F.lit(new_prefix_bits)})


def _bit_flip_masks(n_bits: int, flip_counts: Iterable[int]) -> list[int]:
    single_bit_masks = [1 << bit for bit in range(n_bits)]
    return [
        sum(masks)
        for n_flips in flip_counts
        for masks in combinations(single_bit_masks, n_flips)
    ]


def _iter_variants_at_distance(
    fingerprints: np.ndarray, variants: np.ndarray, suffix_bits: int, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of row indices with a matrix of each row's variants at exactly ``distance`` bits."""
    prefix_distances = np.bitwise_count(fingerprints ^ variants)
    for n_flips in range(min(distance, suffix_bits) + 1):
        rows = np.flatnonzero(prefix_distances == distance - n_flips)
        masks = np.array(_bit_flip_masks(suffix_bits, [n_flips]), np.uint64)
        rows_per_block = max(_BLOCK_SIZE // len(masks), 1)
        for start in range(0, len(rows), rows_per_block):
            block = rows[start : start + rows_per_block]
            yield block, variants[block, None] ^ masks


def _find_collisions(
    fingerprints: np.ndarray, variants: np.ndarray, prefix_bits: int, max_distance: int
) -> np.ndarray:
    """Return the distinct pairs of a cell's rows that share a variant, verified by Hamming distance.

    A variant's *hub* is one of the rows within ``max_distance // 2`` bits of it. Every row that
    generates the variant is within ``max_distance`` of the hub, so a star graph centered on the hub
    replaces all-pairs matching.
    """
    suffix_bits = BITS - prefix_bits
    inner_radius = max_distance // 2
    inner_blocks = [
        block
        for distance in range(inner_radius + 1)
        for block in _iter_variants_at_distance(
            fingerprints, variants, suffix_bits, distance
        )
    ]
    if not inner_blocks:
        return np.empty((0, 2), np.int64)
    hub_variants = np.concatenate(
        [variant_matrix.ravel() for _, variant_matrix in inner_blocks]
    )
    hubs = np.concatenate(
        [
            np.repeat(rows, variant_matrix.shape[1])
            for rows, variant_matrix in inner_blocks
        ]
    )
    order = np.argsort(hub_variants)
    hub_variants = hub_variants[order]
    hubs = hubs[order]
    bloom_filter = np.zeros(2**_FILTER_BITS, bool)
    bloom_filter[_filter_index(hub_variants)] = True

    encoded_pairs = []
    for distance in range(max_distance - inner_radius + 1):
        for rows, variant_matrix in _iter_variants_at_distance(
            fingerprints, variants, suffix_bits, distance
        ):
            row_indices, col_indices = np.nonzero(
                bloom_filter[_filter_index(variant_matrix)]
            )
            candidates = variant_matrix[row_indices, col_indices]
            positions = np.searchsorted(hub_variants, candidates).clip(
                max=len(hub_variants) - 1
            )
            is_match = (hub_variants[positions] == candidates) & (
                hubs[positions] != rows[row_indices]
            )
            encoded_pairs.append(
                np.unique(
                    rows[row_indices[is_match]] * len(fingerprints)
                    + hubs[positions[is_match]]
                )
            )
    pairs = np.column_stack(
        np.divmod(np.unique(np.concatenate(encoded_pairs)), len(fingerprints))
    )
    return pairs[
        np.bitwise_count(fingerprints[pairs[:, 0]] ^ fingerprints[pairs[:, 1]])
        <= max_distance
    ]


def _filter_index(variants: np.ndarray) -> np.ndarray:
    return ((variants * _HASH_MULTIPLIER) >> np.uint64(BITS - _FILTER_BITS)).view(
        np.int64
    )


def _spanning_forest(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Build a spanning forest with union-find, keeping only edges that join separate components."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    forest_indices = []
    for index, (left, right) in enumerate(edges.tolist()):
        left, right = find_root(left), find_root(right)
        if left != right:
            parent[left] = right
            forest_indices.append(index)
    return edges[forest_indices]
