"""Table storage with atomic multi-table commits.

Spark writes every change to a new directory. A small manifest, written last, lists each table's
directories and the completed steps. Readers use the latest manifest, so they never see a partial
commit, and an interrupted job can tell where to resume. Nothing is overwritten or deleted: earlier
versions are retained for auditing. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.files import HadoopPath
from tallyward.operators.joins import apply_bloom_filter
from tallyward.operators.ordered import top_n_per_group
from tallyward.session import run_in_parallel

# Version directories are read as a partition column, which identifies the latest row for each key.
_VERSION_COLUMN = "store_version"
# An upserted table with more directories than this is compacted to keep reads cheap.
MAX_UPSERT_FOLDERS = 16


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table.

    Attributes:
        table: the table name.
        rows: the DataFrame to write.
        mode: ``replace`` the table, ``append`` to it, ``upsert`` by ``keys``, or
            ``replace_partitions`` to overwrite only the partitions present in ``rows``.
        keys: the key columns for an upsert.
        partition_by: the partition column. Filters on it benefit from partition pruning.
        retires: values of ``partition_by`` whose existing rows are dropped, regardless of mode.
        options: Parquet writer options.
        staged: the directories that already contain ``rows``; see ``TableStore.stage``.
    """

    table: str
    rows: DataFrame
    mode: Literal["replace", "append", "upsert", "replace_partitions"] = "replace"
    keys: Sequence[str] = ()
    partition_by: str | None = None
    retires: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    staged: Sequence[str] | None = None


@dataclass
class _Table:
    file_format: str
    schema: dict
    keys: list[str]
    folders: list[str]


@dataclass
class _Manifest:
    number: int = 0
    steps: list[str] = field(default_factory=list)
    tables: dict[str, _Table] = field(default_factory=dict)


class TableStore:
    """A set of versioned tables under one root directory.

    Args:
        spark: the session used for reads and writes.
        root: the root directory.
        catalog: the catalog name. A run stages tables in its own catalog, then promotes them to
            the published catalog without copying data.
        as_of: a ``version`` to pin reads to, ignoring later commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: str = "published",
        as_of: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog
        self._as_of = as_of
        self._manifests = HadoopPath(spark, f"{self.root}/manifests/{catalog}")
        names = [name.removesuffix(".json") for name in self._manifests.names()]
        self._newest_seen = max(
            (int(name) for name in names if name.isdigit()), default=0
        )
        # Manifests are immutable, so they are safe to cache.
        self._manifest_text = lru_cache(maxsize=1)(
            lambda n: self._manifest_file(n).read_text()
        )

    def version(self) -> int:
        """Return the commit number visible to reads. Commits are numbered from 1."""
        if self._as_of is not None:
            return self._as_of
        while self._manifest_file(self._newest_seen + 1).exists():
            self._newest_seen += 1
        return self._newest_seen

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._manifest().tables)

    def steps(self) -> list[str]:
        """Return the completed steps in commit order."""
        return self._manifest().steps

    def is_done(self, step: str) -> bool:
        """Return whether ``step`` has been committed."""
        return step in self.steps()

    def folders(self, table: str) -> list[str]:
        """Return a table's current data directories, for tools that read the files directly."""
        return self._paths(table, self._manifest().tables[table])

    def unused_folders(self, table: str) -> list[str]:
        """Return the version directories a table no longer references, for a retention policy.

        Age alone is not enough, since appended directories stay in use. Call this only while no
        job is writing.
        """
        active_versions = {
            folder.partition("/")[0]
            for folder in self._manifest().tables[table].folders
        }
        table_dir = HadoopPath(self.spark, f"{self.root}/{table}")
        return [
            f"{table_dir.path}/{name}"
            for name in table_dir.names()
            if name not in active_versions
        ]

    def read(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the result.

        If ``near`` provides key column values, a Bloom filter drops most rows with other keys
        before any shuffle.
        """
        df = self.read_if_present(table, near)
        if df is None:
            raise LookupError(f"there is no table {table} in {self.root}")
        return df

    def read_if_present(
        self, table: str, near: DataFrame | None = None
    ) -> DataFrame | None:
        """Like ``read``, but return None if the table does not exist yet."""
        metadata = self._manifest().tables.get(table)
        if metadata is None:
            return None
        return self._read(table, metadata, near)

    def read_appended(self, table: str, since: int) -> DataFrame | None:
        """Return rows appended after version ``since``, or None if changes were not append-only."""
        snapshot = TableStore(self.spark, self.root, self.catalog, since)
        previous = snapshot._manifest().tables.get(table)
        current = self._manifest().tables[table]
        if previous is None or previous.schema != current.schema or current.keys:
            return None
        retained = current.folders[: len(previous.folders)]
        appended = current.folders[len(previous.folders) :]
        return (
            self._read(table, replace(current, folders=appended))
            if retained == previous.folders
            else None
        )

    def stage(self, write: TableWrite) -> TableWrite:
        """Write data ahead of the next commit so that other writes in that commit can read it.

        Commit the returned value in place of ``write``. Until then, readers cannot see the data.
        """
        folders = self._write(write, _next_version(self._manifest()))
        metadata = _Table("parquet", write.rows.schema.jsonValue(), [], folders)
        return replace(write, rows=self._read(write.table, metadata), staged=folders)

    def commit(self, *writes: TableWrite, step: str | None = None) -> None:
        """Run the writes in parallel, then atomically commit them and mark ``step`` complete."""
        manifest = self._manifest()
        version = _next_version(manifest)
        written_folders = run_in_parallel(
            self.spark, lambda write: self._write(write, version), writes
        )
        for write, folders in zip(writes, written_folders):
            retained = _get_retained_folders(
                manifest.tables.get(write.table), write, folders
            )
            manifest.tables[write.table] = _Table(
                "parquet",
                write.rows.schema.jsonValue(),
                list(write.keys),
                retained + folders,
            )
        self._save(manifest, step)
        for write in writes:
            if (
                write.keys
                and len(manifest.tables[write.table].folders) > MAX_UPSERT_FOLDERS
            ):
                self.commit(TableWrite(write.table, self.read(write.table)))

    def adopt(
        self, source: TableStore, tables: Iterable[str], step: str | None = None
    ) -> None:
        """Atomically replace ``tables`` with those from another catalog under the same root."""
        manifest = self._manifest()
        source_tables = source._manifest().tables
        manifest.tables |= {table: source_tables[table] for table in tables}
        self._save(manifest, step)

    def _read(
        self, table: str, metadata: _Table, near: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        paths = self._paths(table, metadata)
        reader = self.spark.read.format(metadata.file_format).schema(schema)
        if not paths:
            return reader.load()
        df = reader.option("basePath", f"{self.root}/{table}").load(paths)
        if near is not None:
            df = apply_bloom_filter(df, near, near.columns)
        if metadata.keys and len(paths) > 1:
            df = top_n_per_group(df, metadata.keys, [F.desc(_VERSION_COLUMN)])
        return df.drop(_VERSION_COLUMN)

    def _write(self, write: TableWrite, version: str) -> list[str]:
        """Write the data and return its directories, relative to the table directory."""
        if write.staged is not None:
            return list(write.staged)
        path = f"{self.root}/{write.table}/{version}"
        write.rows.write.options(**write.options).parquet(
            path, partitionBy=write.partition_by
        )
        if not write.partition_by:
            return [version]
        return [
            f"{version}/{name}"
            for name in HadoopPath(self.spark, path).names()
            if "=" in name
        ]

    def _paths(self, table: str, metadata: _Table) -> list[str]:
        return [f"{self.root}/{table}/{folder}" for folder in metadata.folders]

    def _manifest_file(self, number: int) -> HadoopPath:
        return self._manifests / f"{number:010d}.json"

    def _manifest(self) -> _Manifest:
        version = self.version()
        if version == 0:
            return _Manifest()
        content = json.loads(self._manifest_text(version))
        tables = {
            name: _Table(**metadata) for name, metadata in content["tables"].items()
        }
        return _Manifest(content["number"], content["steps"], tables)

    def _save(self, manifest: _Manifest, step: str | None) -> None:
        manifest.number += 1
        if step is not None:
            manifest.steps.append(step)
        self._manifest_file(manifest.number).write_text(json.dumps(asdict(manifest)))


def _next_version(manifest: _Manifest) -> str:
    return f"{_VERSION_COLUMN}={manifest.number + 1:010d}-{uuid.uuid4().hex[:12]}"


def _get_retained_folders(
    before: _Table | None, write: TableWrite, new_folders: Sequence[str]
) -> list[str]:
    """Return the existing directories that remain part of the table after ``write``."""
    if before is None or write.mode == "replace":
        return []
    dropped_partitions = {f"{write.partition_by}={value}" for value in write.retires}
    if write.mode == "replace_partitions":
        dropped_partitions |= {folder.rpartition("/")[2] for folder in new_folders}
    return [
        folder
        for folder in before.folders
        if folder.rpartition("/")[2] not in dropped_partitions
    ]
