"""Test that skew handling redistributes work without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyward.operators import ordered
from tallyward.operators.joins import join_null_safe, lookup_join
from tallyward.operators.skew import find_hot_keys, fits_broadcast
from tallyward.operators.structuring import structuring_flags
from tallyward.plans import accounts, detection, quality
from tallyward.scratch import materialize
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_table,
    make_fact_df,
    physical_plan,
    session_with_conf,
    txn,
)

ROW_COUNT = 60_000


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have key 7 and another third have a null key."""
    row_id = F.col("id")
    return spark.range(ROW_COUNT).select(
        row_id.alias("ledger_seq"),
        F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 1000).alias("key"),
        F.hash(row_id).alias("place"),
        F.when(row_id % 4001 < 3, row_id).alias("rare"),
    )


def names(spark):
    key = F.nullif(F.col("id"), F.lit(0))
    return spark.range(500).select(key.alias("key"), F.hex("id").alias("name"))


def test_fits_broadcast_respects_threshold(spark, large_spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(large_spark.range(1000))


def test_only_frequent_keys_are_hot(large_spark):
    skewed_df = make_skewed_df(large_spark)
    hot_keys = find_hot_keys(skewed_df, ["key"])
    assert {
        row.key
        for row in skewed_df.filter(hot_keys.is_hot())
        .select("key")
        .distinct()
        .collect()
    } == {
        None,
        7,
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_spark, how):
    skewed_df = make_skewed_df(large_spark)
    lookup_df = names(large_spark)
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "ShuffledHashJoin" in physical_plan(salted_df)
    assert_same_table(
        salted_df.toArrow(),
        join_null_safe(skewed_df, lookup_df, ["key"], how).toArrow(),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_int_and_long_keys_join_identically_with_and_without_broadcast(
    spark, large_spark, how
):
    def run_join(session):
        int_key_df = make_skewed_df(session).withColumn("key", F.col("key").cast("int"))
        return lookup_join(int_key_df, names(session), ["key"], how).toArrow()

    assert_same_table(run_join(large_spark), run_join(spark))


def test_rejects_incompatible_join_key_types_with_and_without_broadcast(
    spark, large_spark
):
    for session in (spark, large_spark):
        string_key_df = make_skewed_df(session).withColumn(
            "key", F.col("key").cast("string")
        )
        with pytest.raises(TypeError, match="differ"):
            lookup_join(string_key_df, names(session), ["key"])


def test_stream_without_profile_salts_all_keys(large_spark):
    stream_df = large_spark.readStream.format("rate").load()
    assert find_hot_keys(stream_df, ["value"]).other_pieces > 1


def test_structuring_detection_shuffles_unskewed_accounts_once(spark):
    fact_df = materialize(make_fact_df(spark, map(txn, range(3))))
    assert physical_plan(structuring_flags(fact_df)).count("Exchange") == 1


def test_validation_scans_ledger_twice(spark, awkward_dir):
    session = session_with_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(quality.validation_report(session, awkward_dir))
    assert plan.count("ledger.parquet") == 2


def test_oversized_lookup_table_falls_back_to_sort_merge_join(spark):
    oversized_df = spark.range(10**12).withColumnRenamed("id", "key")
    assert "SortMergeJoin" in physical_plan(
        lookup_join(make_skewed_df(spark), oversized_df, ["key"])
    )


def test_salted_join_spreads_hot_keys_across_partitions(spark):
    session = session_with_conf(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    )
    joined_df = lookup_join(make_skewed_df(session), names(session), ["key"])
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < ROW_COUNT / 4


def test_sliced_window_measures_match_native_windows(large_spark):
    skewed_df = make_skewed_df(large_spark)
    sliced_df = ordered.with_window_measures(
        skewed_df,
        ["key"],
        ["place", "ledger_seq"],
        total=ordered.cumulative_sum("rare"),
        latest=ordered.last_non_null("rare"),
        previous=ordered.lag_non_null("rare"),
        following=ordered.lead_non_null("rare"),
    )
    asc_window = Window.partitionBy("key").orderBy("place", "ledger_seq")
    desc_window = Window.partitionBy("key").orderBy(
        F.desc("place"), F.desc("ledger_seq")
    )
    last_non_null = F.last("rare", ignorenulls=True)
    expected_columns = {
        "total": F.coalesce(F.sum("rare").over(asc_window), F.lit(0)),
        "latest": last_non_null.over(asc_window),
        "previous": last_non_null.over(
            asc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "following": last_non_null.over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    assert "_slice" in physical_plan(sliced_df)
    assert_same_table(
        sliced_df.toArrow(), skewed_df.withColumns(expected_columns).toArrow()
    )


@pytest.mark.parametrize(
    "query", [accounts.account_summary, detection.structuring_flags]
)
def test_core_reports_scan_once_and_deduplicate_before_shuffle(
    spark, awkward_dir, query
):
    session = session_with_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(query(session, awkward_dir))
    assert plan.count("ledger.parquet") == 1
    assert "row_number(), 1, Partial" in plan
    assert "memo" not in plan


def test_structuring_detection_sorts_unskewed_accounts_once(spark):
    fact_df = materialize(make_fact_df(spark, map(txn, range(3))))
    assert physical_plan(structuring_flags(fact_df)).count("Sort [") == 1
