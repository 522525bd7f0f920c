"""Warehouse tables on plain Parquet, using the write-audit-publish pattern.

A job writes to new folders, validates the output, and publishes it atomically by adding a manifest.
If the job fails or is stopped before that, readers still see the previous versions. Data is never
overwritten or deleted, so a table can be rebuilt from itself and concurrent readers are unaffected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hiremart.operators.constraints import build_constraint_checks, enforce_constraints
from hiremart.operators.merge import ACTION, DELETE, INSERT, UPSERT
from hiremart.operators.sizing import shuffle_partitions
from hiremart.runtime.filesystem import Location
from hiremart.runtime.session import default_settings, run_concurrently
from hiremart.sources.manifest import Manifest, Version
from hiremart.sources.table_files import (
    TableFiles,
    bucket_count,
    task_settings,
    estimate_uncompressed_bytes,
)
from hiremart.tables import POSTINGS, STAR_SCHEMA, StarSchema, Table


class TableNotFoundError(LookupError):
    """The table has not been published in this warehouse."""


class ConcurrentWriteError(RuntimeError):
    """Another job published a table while this transaction was modifying it."""


class Warehouse:
    """The published tables stored under ``root``.

    ``buckets`` is the bucket count for subsequent writes and defaults to that of the fact table.
    For a new warehouse, the default is derived from the size of the data at the ``sized_for`` path
    or paths, falling back to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        sized_for: str | Sequence[str] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._tables, self._manifests = self.root / "tables", self.root / "manifests"
        self._manifest = Manifest().latest(self._manifests)
        bucket_counts = {
            name: version.buckets for name, version in self._manifest.tables.items()
        }
        existing_buckets = bucket_counts.get(POSTINGS.name) or max(
            bucket_counts.values(), default=0
        )
        self._chosen_buckets = buckets
        self.buckets = buckets or existing_buckets or shuffle_partitions(spark)
        if sized_for and not existing_buckets:
            self.size_for(*([sized_for] if isinstance(sized_for, str) else sized_for))
        self._registered: dict[str, Table] = {}
        self._lock = RLock()

    def size_for(self, *paths: str) -> None:
        """Derive the bucket count from the data size at ``paths``, unless it was set explicitly."""
        data_bytes = sum(
            estimate_uncompressed_bytes(Location(self.spark, path)) for path in paths
        )
        self.buckets = self._chosen_buckets or bucket_count(self.spark, data_bytes)

    @property
    def shuffle_settings(self) -> dict[str, str]:
        """Session settings that match the shuffle partition count to the bucket count."""
        return {"spark.sql.shuffle.partitions": str(self.buckets)}

    def bucket_sized_tasks(self) -> AbstractContextManager[None]:
        """Return a context manager that sizes tasks to about one bucket, as in every transaction."""
        return default_settings(self.spark, task_settings(self.spark, self.buckets))

    def as_published(self) -> Draft:
        """Return a snapshot of all published tables, isolated from later changes."""
        return Draft(self.spark, self._files, self._current())

    def has(self, table: Table) -> bool:
        return self.as_published().has(table)

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of a table; later changes do not affect the result."""
        return self.as_published().read(table)

    def star(self) -> StarSchema:
        """Read the four star schema tables from a single consistent snapshot."""
        return self.as_published().star()

    def progress(self, job_name: str) -> int:
        """Return an incremental job's last committed position, or -1 if there is none."""
        return self._current().progress.get(job_name, -1)

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Yield a draft and publish its writes atomically on exit, unless the block raises."""
        draft = self.as_published()
        with self.bucket_sized_tasks():
            yield draft
        if draft.versions or draft.progress:
            self._publish(draft)

    def store(self, tables: Mapping[Table, DataFrame]) -> None:
        """Replace the given tables in one transaction, without checking constraints."""
        with self.transaction() as draft:
            draft.replace_all(tables)

    def register(self, *tables: Table) -> None:
        """Expose the tables as Spark catalog views for SQL users and BI tools, refreshed on publish."""
        self._registered.update({table.name: table for table in tables})
        self._show_in_catalog([table.name for table in tables if self.has(table)])

    def unused_folders(self) -> list[str]:
        """List the folders of superseded versions and unpublished drafts, for retention cleanup."""
        return self._files.folders_outside(self._current().tables.values())

    @property
    def _files(self) -> TableFiles:
        return TableFiles(self.spark, self._tables, self.buckets)

    def _current(self) -> Manifest:
        with self._lock:
            self._manifest = self._manifest.latest(self._manifests)
            return self._manifest

    def _publish(self, draft: Draft) -> None:
        with self._lock:
            current = self._current()
            for name in draft.versions:
                if current.tables.get(name) != draft.start.tables.get(name):
                    raise ConcurrentWriteError(name)
            new_manifest = Manifest(
                current.number + 1,
                current.tables | draft.versions,
                current.progress | draft.progress,
            )
            new_manifest.save(self._manifests)
            self._manifest = new_manifest
            self._show_in_catalog(
                [name for name in draft.versions if name in self._registered]
            )
            for name, version in current.tables.items():
                if version.base != new_manifest.tables[name].base:
                    self._files.forget(version)

    def _show_in_catalog(self, table_names: list[str]) -> None:
        for name in table_names:
            self._files.create_view(self._registered[name], self._manifest.tables[name])


class Draft:
    """A transaction's view of the warehouse: a published snapshot plus its own uncommitted writes."""

    def __init__(self, spark: SparkSession, files: TableFiles, start: Manifest):
        self.spark = spark
        self.start = start
        self.buckets = files.buckets
        self.versions: dict[str, Version] = {}
        self.progress: dict[str, int] = {}
        self._files = files

    def has(self, table: Table) -> bool:
        return table.name in self.versions or table.name in self.start.tables

    def read(self, table: Table) -> DataFrame:
        return self._files.read(table, self._version(table))

    def star(self) -> StarSchema:
        return StarSchema(*map(self.read, STAR_SCHEMA))

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not already exist."""
        for table in tables:
            if not self.has(table):
                self.versions[table.name] = Version()

    def clear(self, table: Table) -> None:
        """Truncate the table if it exists."""
        if self.has(table):
            self.versions[table.name] = Version()

    def discard(self, *tables: Table) -> None:
        """Roll back this transaction's writes to the given tables."""
        for table in tables:
            self.versions.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, conformed to the table schema."""
        self.versions[table.name] = self._files.write_base(table, df)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark, [partial(self.replace, *entry) for entry in tables.items()]
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, conformed to the table schema, without rewriting the table."""
        self._add_changes(table, df.withColumn(ACTION, lit(INSERT)), appends_only=True)

    def apply(
        self, table: Table, changes: DataFrame, keep_as: Table | None = None
    ) -> None:
        """Apply a change set (see ``operators.merge``), writing only the changed rows.

        If ``keep_as`` is given, the written change set is also exposed as that table.
        """
        folder = self._add_changes(table, changes, appends_only=False)
        if keep_as:
            self.versions[keep_as.name] = Version(folder)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert new rows and replace existing ones, matching on the primary key."""
        self.apply(table, df.withColumn(ACTION, lit(UPSERT)))

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows by primary key, writing only tombstones."""
        null_columns = {name: lit(None) for name in table.attributes}
        self.apply(
            table,
            keys.select(*table.key).withColumns({ACTION: lit(DELETE), **null_columns}),
        )

    def rules(self, *tables: Table) -> dict[str, DataFrame]:
        """Return the violations of each constraint on the tables, including foreign keys between them."""
        return build_constraint_checks({table: self.read(table) for table in tables})

    def check(self, *tables: Table) -> None:
        """Raise ``ConstraintViolation`` if any constraint from ``rules`` is violated."""
        enforce_constraints(self.rules(*tables))

    def _version(self, table: Table) -> Version:
        if not self.has(table):
            raise TableNotFoundError(f"The warehouse has no table {table.name}.")
        return self.versions.get(table.name) or self.start.tables[table.name]

    def _add_changes(self, table: Table, changes: DataFrame, appends_only: bool) -> str:
        old_version = self._version(table)
        folder = self._files.write_changes(
            table, changes, change_no=len(old_version.changes)
        )
        new_version = replace(
            old_version,
            changes=[*old_version.changes, folder],
            appends_only=old_version.appends_only and appends_only,
        )
        self.versions[table.name] = self._files.compact_if_due(table, new_version)
        return folder
