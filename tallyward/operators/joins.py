"""Equi-joins from a large, possibly skewed table to a table with one row per key.

All joins are null-safe: a null key matches a null key. Join keys must have the same type on both
sides, except that integers may differ in width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.skew import (
    HotKeys,
    find_hot_keys,
    fits_hash_join,
    fits_broadcast,
    hash_keys,
    get_key_types,
    estimate_sort_partitions,
)
from tallyward.scratch import materialize

# Maximum rows (two longs each) in a Bloom filter table, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20
_SALT = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left columns first and in order."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str = "ledger_seq",
    profile: DataFrame | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup`` without sending all rows of a hot key to a single task.

    A lookup table within the session's broadcast threshold is left for Spark to broadcast. Above
    the threshold both sides are shuffled, and the hot keys of ``df`` are salted.

    Args:
        df: the large side of the join.
        lookup: a table with at most one row per key.
        keys: join keys, present on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        spread_by: a column of ``df`` that varies within a key, used to derive the salt.
        profile: a DataFrame with roughly the key distribution of ``df`` that is cheaper to scan.
            Without one, all keys of a stream are salted.
        grouped: co-locate each key's rows in one partition, or in a few for a hot key. This
            shuffles ``df`` exactly once, before the join adds columns, whatever the size of
            ``lookup``. The partition count scales with the input so each can be sorted in memory.
    """
    _require_same_key_types(df, lookup, keys)
    if fits_broadcast(lookup):
        return join_null_safe(
            df.hint("rebalance", *keys) if grouped else df, lookup, keys, how
        )
    profile = df if profile is None else profile
    num_partitions = estimate_sort_partitions(profile, df, lookup) if grouped else None
    hot_keys = find_hot_keys(profile, keys, tasks=num_partitions)
    return salted_join(df, lookup, hot_keys, how, spread_by, grouped, num_partitions)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    how: str,
    spread_by: str,
    grouped: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join on ``hot_keys.keys``, salting hot keys and replicating their lookup rows per salt value.

    The salt is a deterministic hash, so a retried task sends every row to the same partition. If
    ``lookup`` fits in task memory, a shuffle hash join avoids sorting the large side.
    ``num_partitions`` overrides the session's number of shuffle partitions.
    """
    keys = list(hot_keys.keys)
    # A hint would prevent Spark from broadcasting a table that is small after column pruning.
    if fits_hash_join(lookup, num_partitions) and (
        grouped or not fits_broadcast(lookup.select(*keys))
    ):
        lookup = lookup.hint("shuffle_hash")
    elif grouped:
        lookup = lookup.hint("merge")
    if hot_keys:
        keys.append(_SALT)
        df = df.withColumn(_SALT, F.pmod(F.hash(spread_by), hot_keys.piece_count()))
        lookup = lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), hot_keys.piece_count() - 1))
        )
    if num_partitions:
        return _repartition_and_join(df, lookup, keys, how, num_partitions).drop(_SALT)
    return join_null_safe(df, lookup, keys, how).drop(_SALT)


def with_key_exists_flag(
    df: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key occurs in ``parent``.

    ``parent`` may have duplicate keys. Above the broadcast threshold, rows are joined to the
    usually small set of keys missing from ``parent``. If that set also exceeds the threshold, only
    rows with a missing key and Bloom filter false positives are shuffled.
    """
    parent_keys = parent.select(key).distinct().withColumn(flag_col, F.lit(True))
    if df.isStreaming or fits_broadcast(parent_keys):
        joined = lookup_join(df, parent_keys, [key], profile=profile)
        return joined.withColumn(flag_col, F.col(flag_col).isNotNull())
    _require_same_key_types(df, parent_keys, [key])
    missing_keys = materialize(
        join_null_safe(df.select(key).distinct(), parent_keys, [key], "left_anti")
    )
    joined = sparse_lookup_join(
        df, missing_keys.withColumn(flag_col, F.lit(False)), [key], profile=profile
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNull())


def sparse_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Left join to a materialized table that few rows match, shuffling only candidate matches."""
    if fits_broadcast(lookup):
        return lookup_join(df, lookup, keys)
    candidates, unmatched = split_by_bloom_filter(df, lookup, keys)
    joined = lookup_join(
        candidates, lookup, keys, profile=df if profile is None else profile
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def semi_join(
    df: DataFrame,
    parent: DataFrame,
    key: str,
    *,
    spread_by: str = "ledger_seq",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows whose key is in ``parent``. For ``profile``, see ``lookup_join``.

    Above the broadcast threshold, only the rows that pass a Bloom filter are shuffled.
    """
    parent_keys = parent.select(key).distinct()
    if fits_broadcast(parent_keys):
        return lookup_join(df, parent_keys, [key], "left_semi")
    # Use an inner join because Spark may push a semi join below the Bloom filter.
    candidates = apply_bloom_filter(df, parent_keys, [key])
    profile = df if profile is None else profile
    return lookup_join(
        candidates, parent_keys, [key], "inner", spread_by=spread_by, profile=profile
    )


def anti_join(
    df: DataFrame, parent: DataFrame, key: str, *, spread_by: str = "ledger_seq"
) -> DataFrame:
    """Keep the rows whose key is not in ``parent``."""
    return lookup_join(
        df, parent.select(key).distinct(), [key], "left_anti", spread_by=spread_by
    )


def with_bloom_filter_flag(
    df: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str = "maybe"
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if no row of ``members`` has the same keys.

    ``df`` is not shuffled. It is checked against a single-hash Bloom filter, stored as a table of
    64-bit words that is always small enough to broadcast. The few false positives must be removed
    by an exact join.
    """
    _require_same_key_types(df, members, keys)
    key_hash = hash_keys(df, keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = members.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
    return joined.withColumn(flag_col, is_set).drop("_word", "_bits")


def apply_bloom_filter(
    df: DataFrame, members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows with keys in ``members``, plus false positives; see ``with_bloom_filter_flag``."""
    packed = df.select(*keys, F.struct("*").alias("_row"))
    return (
        with_bloom_filter_flag(packed, members, keys).filter("maybe").select("_row.*")
    )


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and definite non-matches. Equal keys stay together."""
    flagged = with_bloom_filter_flag(df, members, keys, "_maybe")
    is_candidate = F.col("_maybe")
    return flagged.filter(is_candidate).drop("_maybe"), flagged.filter(
        ~is_candidate
    ).drop("_maybe")


def _repartition_and_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Join like ``join_null_safe``, with an explicit number of partitions.

    Keys are compared as structs, which treats null fields as equal. Unlike a null-safe comparison,
    struct equality lets Spark recognise that both sides are already partitioned for the join.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    fields = ", ".join(
        f"key_{i}: {dtype}" for i, dtype in enumerate(get_key_types(left, keys))
    )
    left_key, right_key = (
        F.struct(*names).cast(f"struct<{fields}>") for names in (keys, aliases.values())
    )
    renamed = right.withColumnsRenamed(aliases).repartition(num_partitions, right_key)
    return (
        left.repartition(num_partitions, left_key)
        .join(renamed, left_key == right_key, how)
        .drop(*aliases.values())
    )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    left_types = get_key_types(left, keys)
    right_types = get_key_types(right, keys)
    if left_types != right_types:
        raise TypeError(
            f"cannot join on {list(keys)}: the types {left_types} and {right_types} differ"
        )
