"""Parquet storage layout, reads and writes for table versions.

Tables with one row per posting are bucketed and sorted by ``job_id``, so joins, merges and key
checks between them need no shuffle. Change sets are stored separately from the base
(merge-on-read), so a small change to a large table only requires a small write.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from math import ceil
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hiremart.operators.merge import ACTION, DELETE, latest_per_key
from hiremart.operators.sizing import (
    PARQUET_EXPANSION,
    hint_if_large,
    shuffle_partitions,
)
from hiremart.runtime.filesystem import Location
from hiremart.sources.manifest import Version
from hiremart.tables import Table

BUCKET_COLUMN = "job_id"

# Measured as CSV text, because tasks sort and join each bucket uncompressed.
BYTES_PER_BUCKET = 64 * 2**20

# Spark only detects that changes and base are co-partitioned if the first branch of their union
# derives the bucket column by aliasing another column. Change sets therefore store a copy of it.
_BUCKET_KEY_COPY = "bucket_key"

# Spark stores bucketing metadata in the catalog, so each bucketed folder is registered as an
# external table in this namespace.
BUCKETED_NAMESPACE = "hiremart_versions"

# Change sets are merged into one at MAX_CHANGE_SETS. They are compacted into a new base once their
# total size reaches both MIN_FOLD_BYTES and COMPACTION_THRESHOLD times the size of the current base.
MAX_CHANGE_SETS = 12
MIN_FOLD_BYTES = 64 * 2**20
COMPACTION_THRESHOLD = 0.25

# Namespace folder for tables with unqualified names.
DEFAULT_NAMESPACE = "main"

# Spark's check-then-create of a catalog entry is not atomic, so serialize access across threads.
_CATALOG_LOCK = RLock()


def estimate_uncompressed_bytes(location: Location) -> int:
    """Estimate the size of a file or folder as text, treating ``*.parquet`` paths as compressed."""
    return location.size() * (
        PARQUET_EXPANSION if location.uri.endswith(".parquet") else 1
    )


def bucket_count(spark: SparkSession, data_bytes: int) -> int:
    """Choose enough buckets to use every core and stay within the target size, up to Spark's limit."""
    target_buckets = max(
        spark.sparkContext.defaultParallelism, ceil(data_bytes / BYTES_PER_BUCKET)
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def task_settings(spark: SparkSession, buckets: int) -> dict[str, str]:
    """Return session settings that give each task about one bucket of data.

    Without them, the shuffle partition count does not scale with table size, and AQE coalesces
    partitions up to 64 MB of compressed rows, which can be many millions of keys.
    """
    num_partitions = max(buckets, shuffle_partitions(spark))
    advisory_bytes = BYTES_PER_BUCKET // PARQUET_EXPANSION
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
        # Spark removes the shuffle before a write if the input has the same bucketing. It would then
        # also disable the bucketed scan, leaving a single task to sort many buckets.
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    }


class TableFiles:
    """Reads and writes table versions under ``root``. Existing folders are never modified."""

    def __init__(self, spark: SparkSession, root: Location, buckets: int):
        self._spark = spark
        self._root = root
        self.buckets = buckets

    def write_base(self, table: Table, rows: DataFrame) -> Version:
        folder = _new_folder(table)
        rows = table.conform(rows)
        if not _is_bucketed(table):
            sorted_df = rows.sortWithinPartitions(*table.key) if table.key else rows
            sorted_df.write.parquet(self._path(folder))
            return Version(folder)
        self._create_namespace(BUCKETED_NAMESPACE)
        (
            rows.repartition(self.buckets, BUCKET_COLUMN)
            .write.bucketBy(self.buckets, BUCKET_COLUMN)
            .sortBy(*table.key)
            .saveAsTable(
                _catalog_name(folder), format="parquet", path=self._path(folder)
            )
        )
        return Version(folder, self.buckets)

    def write_changes(self, table: Table, changes: DataFrame, change_no: int) -> str:
        folder = _new_folder(table)
        rows = changes.withColumn("change_no", lit(change_no))
        if _is_bucketed(table):
            # Rebalance so that changes computed per bucket don't produce one small file per bucket.
            rows = rows.withColumn(_BUCKET_KEY_COPY, col(BUCKET_COLUMN)).hint(
                "rebalance"
            )
        _change_set_table(table).conform(rows).write.parquet(self._path(folder))
        return folder

    def compact_if_due(self, table: Table, version: Version) -> Version:
        """Compact change sets as needed to keep reads fast, at constant amortized cost per changed row."""
        change_bytes = sum((self._root / folder).size() for folder in version.changes)
        if change_bytes >= MIN_FOLD_BYTES:
            base_bytes = (self._root / version.base).size() if version.base else 0
            if change_bytes >= COMPACTION_THRESHOLD * base_bytes:
                return self.write_base(table, self.read(table, version))
        if len(version.changes) < MAX_CHANGE_SETS:
            return version
        changes = self._scan(_change_set_table(table), version.changes)
        if not version.appends_only:
            changes = latest_per_key(changes, table.key, "change_no")
        return replace(
            version, changes=[self.write_changes(table, changes.hint("rebalance"), 0)]
        )

    def read(self, table: Table, version: Version) -> DataFrame:
        relations = {}
        if version.buckets:
            with _CATALOG_LOCK:
                relations["base"] = self._spark.table(
                    self._declare_base(table, version)
                )
        elif version.base:
            relations["base"] = self._scan(table, [version.base])
        if version.changes:
            relations["changes"] = relations["keys"] = self._scan(
                _change_set_table(table), version.changes
            )
            if version.buckets and table.key == (BUCKET_COLUMN,):
                # Compaction limits the changed keys per bucket, so they fit in a hash table.
                relations["keys"] = hint_if_large(relations["changes"], "shuffle_hash")
        if list(relations) == ["base"]:
            return relations["base"]
        return self._spark.sql(_merge_on_read_sql(table, version), **relations)

    def create_view(self, table: Table, version: Version) -> None:
        """Create or update a catalog view that exposes a version under the table's name."""
        namespace, _, name = table.name.rpartition(".")
        namespace = namespace or self._spark.catalog.currentDatabase()
        base = f"parquet.`{self._path(version.base)}`"
        scans = (
            f"SELECT * FROM parquet.`{self._path(folder)}`"
            for folder in version.changes
        )
        changes = f"({' UNION ALL '.join(scans)})"
        with _CATALOG_LOCK:
            self._create_namespace(namespace)
            if version.buckets:
                base = self._declare_base(table, version)
            relations = {"base": base, "changes": changes, "keys": changes}
            query = _merge_on_read_sql(table, version).format(**relations)
            # Unlike CREATE OR REPLACE, ALTER never leaves the view temporarily missing.
            command = (
                "ALTER"
                if self._spark.catalog.tableExists(f"{namespace}.{name}")
                else "CREATE"
            )
            self._spark.sql(f"{command} VIEW {namespace}.{name} AS {query}")

    def forget(self, version: Version) -> None:
        """Drop a superseded base from the catalog. The table is external, so its files are kept."""
        if version.buckets:
            with _CATALOG_LOCK:
                self._spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(version.base)}")

    def folders_outside(self, versions: Iterable[Version]) -> list[str]:
        """List the data folders that none of the given versions reference."""
        referenced_paths = {
            self._path(folder) for version in versions for folder in version.folders
        }
        return [
            uri for uri in self._root.matching("*/*/*") if uri not in referenced_paths
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(table.ddl).parquet(*map(self._path, folders))

    def _declare_base(self, table: Table, version: Version) -> str:
        """Register a bucketed base in the catalog if it is missing, and return its table name."""
        name = _catalog_name(version.base)
        if not self._spark.catalog.tableExists(name):
            self._create_namespace(BUCKETED_NAMESPACE)
            self._spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet
                CLUSTERED BY ({BUCKET_COLUMN}) SORTED BY ({", ".join(table.key)})
                INTO {version.buckets} BUCKETS LOCATION :folder""",
                args={"folder": self._path(version.base)},
            )
        return name

    def _create_namespace(self, name: str) -> None:
        if not self._spark.catalog.databaseExists(name):
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION :folder",
                args={"folder": self._path(f"_namespaces/{name}")},
            )

    def _path(self, folder: str) -> str:
        return f"{self._root.uri}/{folder}"


def _new_folder(table: Table) -> str:
    namespace, _, name = table.name.rpartition(".")
    return f"{namespace or DEFAULT_NAMESPACE}/{name}/{uuid4().hex}"


def _catalog_name(folder: str) -> str:
    return f"{BUCKETED_NAMESPACE}.{folder.replace('/', '_')}"


def _is_bucketed(table: Table) -> bool:
    return table.key[:1] == (BUCKET_COLUMN,)


def _change_set_table(table: Table) -> Table:
    columns = {ACTION: "string", **table.columns, "change_no": "int"}
    if _is_bucketed(table):
        columns[_BUCKET_KEY_COPY] = columns[BUCKET_COLUMN]
    return Table(table.name, columns)


def _merge_on_read_sql(table: Table, version: Version) -> str:
    """Build the SQL that reads a version, with ``base``, ``changes`` and ``keys`` placeholders."""
    queries = [_changed_rows_sql(table, version)] if version.changes else []
    if version.base:
        queries.append(f"SELECT {', '.join(table.columns)} FROM {{base}}")
        if not version.appends_only:
            queries[-1] += f" ANTI JOIN {{keys}} USING ({', '.join(table.key)})"
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return " UNION ALL ".join(queries) or f"SELECT {null_columns} WHERE false"


def _changed_rows_sql(table: Table, version: Version) -> str:
    """Build the SQL for the change sets' inserted and updated rows, co-partitioned with the base."""
    changes = "{changes}"
    source_columns = {name: name for name in table.columns}
    if version.buckets:
        source_columns[BUCKET_COLUMN] = _BUCKET_KEY_COPY
        changes = f"(SELECT /*+ REPARTITION({version.buckets}, {_BUCKET_KEY_COPY}) */ * FROM {changes})"
    if not version.appends_only and len(version.changes) > 1:
        key = ", ".join(source_columns[name] for name in table.key)
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {key} ORDER BY change_no DESC) AS recency"
        )
        changes = f"(SELECT * FROM (SELECT *, {row_number_sql} FROM {changes}) WHERE recency = 1)"
    columns = ", ".join(
        f"{source_column} AS {name}" for name, source_column in source_columns.items()
    )
    return f"SELECT {columns} FROM {changes} WHERE {ACTION} <> '{DELETE}'"
