"""Table size estimation and hot key detection for handling data skew.

These estimates only affect how work is distributed, never the query results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.scratch import materialize

# Fraction of rows sampled to estimate key frequencies.
SAMPLE_FRACTION = 0.01
# Use several splits per task's worth of rows so that a hot key is distributed evenly.
SPLITS_PER_TASK = 4
# Tables within this fraction of the broadcast threshold are not worth materializing or sampling.
TINY_TABLE_FRACTION = 0.1
# Measured in stored bytes; the in-memory hash table is several times larger and cannot spill.
HASH_BYTES_PER_TASK = 16 * 2**20
# Key frequencies cannot be measured on a stream, so every key gets this many splits.
STREAM_SPLITS = 16
# Approximate ratio of in-memory row size to shuffled row size.
SHUFFLE_COMPRESSION_RATIO = 4

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Cache hot key estimates per DataFrame so that a job does not repeat the sampling.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values that have too many rows for a single task.

    Attributes:
        keys: the key columns.
        digest: the hash of a row's key columns.
        pieces: the number of splits for each hot key, by key hash.
        other_pieces: the number of splits for all other keys.
    """

    keys: Sequence[str]
    digest: Column
    pieces: dict[int, int]
    other_pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.pieces) or self.other_pieces > 1

    def is_hot(self) -> Column:
        """Return whether a row has a hot key. Never null."""
        return self.digest.isin(list(self.pieces))

    def piece_count(self) -> Column:
        """Return the number of splits for a row's key."""
        if not self.pieces:
            return F.lit(self.other_pieces)
        splits_by_hash = F.map_from_arrays(
            F.lit(list(self.pieces)), F.lit(list(self.pieces.values()))
        )
        return F.when(self.is_hot(), splits_by_hash[self.digest]).otherwise(
            self.other_pieces
        )


def get_key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the types used to compare and hash ``keys``, with integers widened to bigint."""
    return [
        "bigint" if dtype in _INTEGER_TYPES else dtype
        for _, dtype in df.select(*keys).dtypes
    ]


def hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` consistently across tables with the same ``get_key_types`` result."""
    typed_keys = zip(keys, get_key_types(df, keys))
    return F.xxhash64(
        *[
            F.col(key).cast(dtype) if dtype == "bigint" else key
            for key, dtype in typed_keys
        ]
    )


def fits_broadcast(df: DataFrame, fraction: float = 1) -> bool:
    """Return whether Spark's size estimate is within ``fraction`` of the broadcast threshold.

    The threshold is ``spark.sql.autoBroadcastJoinThreshold``. False if broadcasts are disabled.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= fraction * threshold


def fits_hash_join(df: DataFrame, tasks: int | None = None) -> bool:
    """Return whether each shuffle partition of ``df`` fits in memory, assuming no skew."""
    return _estimate_size_bytes(df) <= HASH_BYTES_PER_TASK * (
        tasks or _get_shuffle_partitions(df)
    )


def estimate_sort_partitions(df: DataFrame, *joined_dfs: DataFrame) -> int | None:
    """Estimate how many partitions of the session's advisory size are needed to sort ``df``.

    Row width is the combined width of ``joined_dfs``. Returns None if the session's shuffle
    partitions are enough: Spark coalesces small partitions, but never adds any.
    """
    if df.isStreaming or fits_broadcast(df, TINY_TABLE_FRACTION):
        return None
    spark = df.sparkSession
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_bytes = df.count() * sum(
        joined_df._jdf.schema().defaultSize() for joined_df in joined_dfs
    )
    num_partitions = math.ceil(
        size_bytes / SHUFFLE_COMPRESSION_RATIO / parse_bytes(spark.conf.get(conf_key))
    )
    return num_partitions if num_partitions > _get_shuffle_partitions(df) else None


def materialize_unless_tiny(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its estimated size is tiny."""
    return df if fits_broadcast(df, TINY_TABLE_FRACTION) else materialize(df)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    task_share: float = 0.5,
    tasks: int | None = None,
) -> HotKeys:
    """Estimate which key values have more rows than ``task_share`` of an average shuffle partition.

    Only a few such keys can exist per partition, which bounds the data collected to the driver.
    ``tasks`` is the number of shuffle partitions and defaults to the session's setting.
    """
    key_hash = hash_keys(df, keys)
    if df.isStreaming:
        return HotKeys(keys, key_hash, {}, STREAM_SPLITS)
    if fits_broadcast(df, TINY_TABLE_FRACTION):
        return HotKeys(keys, key_hash, {})
    tasks = tasks or _get_shuffle_partitions(df)
    cache = _hot_key_cache.setdefault(df, {})
    cache_key = (*keys, task_share, tasks)
    if cache_key not in cache:
        cache[cache_key] = _estimate_hot_key_splits(
            df.select(key_hash.alias("key")), task_share, tasks
        )
    return HotKeys(keys, key_hash, cache[cache_key])


def _estimate_hot_key_splits(
    key_hashes: DataFrame, task_share: float, tasks: int
) -> dict[int, int]:
    """Estimate splits per hot key, computing the sample size and top key counts in one pass."""
    counts = key_hashes.sample(SAMPLE_FRACTION, seed=0).rollup("key").count()
    top_counts = dict(
        counts.orderBy(F.desc("count")).take(math.ceil(tasks / task_share) + 1)
    )
    rows_per_task = top_counts.pop(None, 0) / tasks
    threshold = max(task_share * rows_per_task, 1)
    return {
        k: math.ceil(SPLITS_PER_TASK * n / rows_per_task)
        for k, n in top_counts.items()
        if n > threshold
    }


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
