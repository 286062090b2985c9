"""Count the pages that contain each token window across all shards of a host.

Each shard emits all its windows, including those seen only once, with the counts from its suffix
array. Counts are aggregated by hash bucket, so no task has to hold an entire host, and the totals
for repeated windows are joined back to the shards that contain them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.html_shards import Shard, Tokens
from tallyward.operators.frames import union_all
from tallyward.scratch import materialize

# The hashes are larger than the compressed pages, so shuffle them in passes to limit disk usage.
NUM_PASSES = 4
# Target number of windows per bucket, and minimum number of buckets per pass.
BUCKET_WINDOWS, LEAST_BUCKETS = 2**20, 32

# The edition is set only if it also appears in other shards; the rest are summed under edition 0.
_OCCURRENCE_DTYPES = {"hashes": np.uint64, "editions": np.int64, "counts": np.uint32}
_TOTAL_DTYPE = np.dtype([("hash", "<u8"), ("count", "<u4")])
_OCCURRENCE_SCHEMA = (
    "shard long, bucket long, hashes binary, editions binary, counts binary"
)


def map_shards(
    shards: DataFrame, func: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each row of ``shards`` and concatenate the resulting rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from func(row).to_batches()

    return shards.mapInArrow(map_batches, schema)


def with_window_totals(shards: DataFrame, shared_editions: DataFrame) -> DataFrame:
    """Add the ``totals`` column used by ``count_host_editions``.

    ``shared_editions`` lists the ``shard`` and ``edition`` pairs of editions that span shards.
    """
    n_tokens = shards.agg(F.sum("tokens")).first()[0] or 0
    buckets = max(LEAST_BUCKETS, n_tokens // (NUM_PASSES * BUCKET_WINDOWS))
    shared_by_shard = materialize(
        shared_editions.groupBy("shard").agg(F.collect_list("edition").alias("shared"))
    )
    payloads = shards.select("shard", "packed", "size")
    # A sort-merge join reads the shards with one task per stored bucket, not per few small files.
    joined = payloads.join(shared_by_shard.hint("merge"), "shard", "left")
    pass_totals = []
    for pass_idx in range(NUM_PASSES):
        occurrences = map_shards(
            joined,
            partial(_bucket_occurrences, turn=pass_idx, buckets=buckets),
            _OCCURRENCE_SCHEMA,
        )
        bucket_totals = occurrences.groupBy("bucket").applyInArrow(
            _aggregate_bucket_totals, "shard long, totals binary"
        )
        pass_totals.append(materialize(bucket_totals))
    totals = (
        union_all(pass_totals)
        .groupBy("shard")
        .agg(F.collect_list("totals").alias("totals"))
    )
    return payloads.join(totals, "shard", "left")


def count_host_editions(tokens: Tokens, totals: list[bytes] | None) -> np.ndarray:
    """For each token, count the editions on its host that contain the window starting there."""
    repeats = np.frombuffer(b"".join(totals or []), _TOTAL_DTYPE)
    repeat_idx = pc.index_in(tokens.hashes, pa.array(repeats["hash"].copy())).fill_null(
        len(repeats)
    )
    edition_counts = np.ones(len(tokens.codes), np.int64)
    edition_counts[tokens.starts] = np.append(repeats["count"], 1)[
        repeat_idx.to_numpy()
    ]
    return edition_counts


def _bucket_occurrences(row: dict, turn: int, buckets: int) -> pa.Table:
    """Hash-partition a shard's window counts for pass ``turn`` into one row per bucket."""
    shard = Shard.unpacked(row)
    tokens = Tokens.of(shard)
    in_pass = tokens.hashes % NUM_PASSES == turn
    starts = tokens.starts[in_pass]
    hashes, window_idx = np.unique(tokens.hashes[in_pass], return_inverse=True)
    counts = np.zeros(len(hashes), np.int64)
    counts[window_idx] = shard.spread[starts]

    is_shared = np.isin(shard.edition, np.array(row["shared"] or [], np.int64))[
        tokens.page[starts]
    ]
    shared_idx, editions = _distinct_window_editions(
        window_idx[is_shared], shard.edition[tokens.page[starts[is_shared]]]
    )
    counts -= np.bincount(shared_idx, minlength=len(hashes))
    local_idx = np.flatnonzero(counts)
    columns = {
        "hashes": hashes[np.append(local_idx, shared_idx)],
        "editions": np.append(np.zeros_like(local_idx), editions),
        "counts": np.append(counts[local_idx], np.ones_like(shared_idx)),
    }
    bucket_ids = ((columns["hashes"] >> 32) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sorted_columns = {
        name: columns[name][order].astype(dtype)
        for name, dtype in _OCCURRENCE_DTYPES.items()
    }
    occurrences = _pack_by_key(
        "bucket", bucket_ids[order].astype(np.int64), sorted_columns
    )
    return occurrences.add_column(
        0, "shard", pa.array([row["shard"]] * len(occurrences), pa.int64())
    )


def _aggregate_bucket_totals(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's window counts and return the totals of repeated windows, grouped by shard."""
    hashes, editions, counts = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in _OCCURRENCE_DTYPES.items()
    )
    unique_hashes, window_idx = np.unique(hashes, return_inverse=True)
    is_shared = editions != 0
    shared_idx, _ = _distinct_window_editions(
        window_idx[is_shared], editions[is_shared]
    )
    sums = np.bincount(window_idx, counts * ~is_shared) + np.bincount(
        shared_idx, minlength=len(unique_hashes)
    )
    repeat_idx = np.flatnonzero(sums[window_idx] > 1)
    totals = np.empty(len(repeat_idx), _TOTAL_DTYPE)
    totals["hash"], totals["count"] = hashes[repeat_idx], sums[window_idx[repeat_idx]]
    sizes = pc.binary_length(bucket["hashes"]).to_numpy() // hashes.itemsize
    shard_ids = np.repeat(bucket["shard"].to_numpy(), sizes)
    return _pack_by_key("shard", shard_ids[repeat_idx], {"totals": totals})


def _distinct_window_editions(
    window_idx: np.ndarray, editions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (window index, edition) pairs."""
    unique_editions, edition_idx = np.unique(editions, return_inverse=True)
    pairs = np.sort(edition_idx << 32 | window_idx)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs & 0xFFFFFFFF, unique_editions[pairs >> 32]


def _pack_by_key(
    key_name: str, keys: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.Table:
    """Pack each run of equal ``keys`` into one row of binary values. Keys must be non-negative."""
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    packed = {
        column: pa.array(
            [run.tobytes() for run in np.split(values, run_starts)[1:]], pa.binary()
        )
        for column, values in columns.items()
    }
    return pa.table({key_name: keys[run_starts]} | packed)
