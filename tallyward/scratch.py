"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor and gives Spark a true size to plan joins by.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyward.files import TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
# Cap the row group size so that files written by a few tasks can be read by many in parallel.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": "100000"}
# For tables as large as the full input dataset.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("block_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path)
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subdirectory of the shared directory that is deleted on process exit."""
    return TemporaryFolder(spark, shared_folder(spark), label).path


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    The table is read with ``spark``, which defaults to the DataFrame's session. It is deleted when
    the enclosing ``temporary_tables`` block exits, or on process exit if there is no such block.
    ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    folder = _create_table_folder(spark)
    rows.write.options(**SPLITTABLE_PARQUET_OPTIONS, **options).mode("append").parquet(
        folder.path
    )
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so joins on that key shuffle only the other side.

    Spark reads bucketing metadata from the catalog, so the table is registered there temporarily
    and dropped once the DataFrame has been resolved.
    """
    spark = rows.sparkSession
    table_name = f"tallyward_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key
    )
    try:
        writer.saveAsTable(table_name, "parquet", path=_create_table_folder(spark).uri)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete all tables materialized inside the block when it exits."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def _create_table_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder
