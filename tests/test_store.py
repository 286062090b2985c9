from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyward import scratch
from tallyward.sources import store as store_module
from tallyward.sources.store import TableStore, TableWrite
from tests.helpers import collect_as_dict, sum_plan_metric, collect_sorted_rows


def make_labelled_df(spark, start, end, label):
    return spark.range(start, end, numPartitions=1).withColumn("label", F.lit(label))


def test_append_upsert_and_replace(spark, store):
    store.commit(TableWrite("t", make_labelled_df(spark, 0, 2, "a")))
    first_snapshot_df = store.read("t")
    store.commit(TableWrite("t", make_labelled_df(spark, 2, 3, "b"), "append"))
    store.commit(
        TableWrite("t", make_labelled_df(spark, 1, 2, "c"), "upsert", keys=["id"])
    )
    assert collect_as_dict(store.read("t"), "id", "label") == {0: "a", 1: "c", 2: "b"}
    assert store.unused_folders("t") == []
    previous_folders = store.folders("t")
    store.commit(TableWrite("t", make_labelled_df(spark, 9, 10, "d")))
    assert store.unused_folders("t") == previous_folders
    assert collect_sorted_rows(store.read("t")) == [(9, "d")]
    assert collect_sorted_rows(first_snapshot_df) == [(0, "a"), (1, "a")]


def test_readers_see_latest_commit_unless_version_is_pinned(spark, store):
    reader = TableStore(spark, store.root)
    for label in "ab":
        store.commit(TableWrite("t", make_labelled_df(spark, 0, 1, label)))
    assert (reader.version(), collect_sorted_rows(reader.read("t"))) == (2, [(0, "b")])
    assert collect_sorted_rows(TableStore(spark, store.root, as_of=1).read("t")) == [
        (0, "a")
    ]


def test_multi_table_commit_is_atomic_on_failure(spark, store):
    store.commit(TableWrite("t", make_labelled_df(spark, 0, 1, "old")))
    failing_df = spark.range(1).filter(F.raise_error("cut off").isNull())
    with pytest.raises(PySparkException):
        store.commit(
            TableWrite("t", make_labelled_df(spark, 0, 1, "new")),
            TableWrite("u", failing_df),
            step="both",
        )
    assert (store.tables(), store.is_done("both")) == (["t"], False)
    assert collect_sorted_rows(store.read("t")) == [(0, "old")]
    with pytest.raises(LookupError):
        store.read("u")


def test_upserts_are_compacted_at_folder_limit(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 2)
    for n in range(4):
        store.commit(
            TableWrite("t", make_labelled_df(spark, n, n + 2, n), "upsert", keys=["id"])
        )
    assert len(store.folders("t")) == 2
    assert collect_as_dict(store.read("t"), "id", "label") == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 3,
    }


def test_key_filtered_read_prunes_rows_before_shuffle(large_spark, tmp_path):
    store = TableStore(large_spark, str(tmp_path))
    for label, end in (("old", 50_000), ("new", 5)):
        store.commit(
            TableWrite(
                "t", make_labelled_df(large_spark, 0, end, label), "upsert", keys=["id"]
            )
        )
    pruned_df = store.read("t", near=large_spark.range(4, 6))
    assert (
        collect_as_dict(pruned_df, "id", "label").items()
        >= {4: "new", 5: "old"}.items()
    )
    assert sum_plan_metric(pruned_df, "Exchange", "shuffleRecordsWritten") < 20


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables():
        temp_file = Path(urlparse(scratch.materialize(outer_df).inputFiles()[0]).path)
        assert temp_file.exists() and temp_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not temp_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
