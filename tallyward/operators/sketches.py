"""Approximate aggregations using sketches whose size does not grow with the ledger."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.times import month_of

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
HLL_PRECISION = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# Counters per potential heavy hitter; keeps the error below a fifth of the share threshold.
COUNTERS_PER_HEAVY_ACCOUNT = 20
# Scan tasks per partial merge, so that no single task has to merge every sketch.
TASKS_PER_MERGE = 1000


def build_account_sketches(fact: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of active accounts per jurisdiction and month."""
    dated_txns = fact.filter(F.col("txn_time").isNotNull())
    return dated_txns.groupBy(
        "jurisdiction", month_of("txn_time").alias("month_start")
    ).agg(
        F.count("*").alias("row_count"),
        # Hash first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("account_id"), HLL_PRECISION).alias("accounts"),
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct accounts from ``build_account_sketches`` output."""
    cumulative_window = Window.partitionBy("jurisdiction").orderBy("month_start")
    estimates = {
        "monthly_accounts": F.hll_sketch_estimate("accounts"),
        "cumulative_accounts": F.hll_sketch_estimate(
            F.hll_union_agg("accounts").over(cumulative_window)
        ),
    }
    return sketches.withColumns(estimates).drop("accounts")


def estimate_amount_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of USD amounts per account type and transaction type."""
    group_keys = ["account_type", "transaction_type"]
    estimates = F.percentile_approx(
        "amount_usd", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    priced_txns = fact.filter(F.col("amount_usd").isNotNull())
    return priced_txns.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def find_heavy_hitter_accounts(
    ledger: DataFrame, share_threshold: float = 0.001
) -> DataFrame:
    """Find the most frequent account ids in the ledger, in one scan that shuffles only sketches.

    Every id with at least ``share_threshold`` of the rows is reported, and none below half of it.
    """
    top_k = math.ceil(2 / share_threshold)
    num_counters = math.ceil(COUNTERS_PER_HEAVY_ACCOUNT / share_threshold)
    merge_group = F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("merge_group")
    account_ids = ledger.filter(F.col("account_id").isNotNull()).select(
        "account_id", merge_group
    )
    partial_sketches = account_ids.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(account_id, {num_counters})").alias("sketch"),
        F.count("*").alias("row_count"),
    )
    # Group by a constant so that an empty ledger yields no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("row_count").alias("total_rows"),
    )
    top_accounts = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged.select(
        top_accounts.alias("account_id", "estimated_rows"), "total_rows"
    )
    return estimates.filter(
        F.col("estimated_rows") >= 0.75 * share_threshold * F.col("total_rows")
    )
