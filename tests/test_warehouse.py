from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from hiremart.operators.constraints import ConstraintViolation
from hiremart.sources import table_files
from hiremart.sources.warehouse import (
    ConcurrentWriteError,
    TableNotFoundError,
    Warehouse,
)
from hiremart.tables import COMPANIES, Table
from tests.builders import create_df, create_df_from_ddl
from tests.comparison import assert_rows

NOTES_TABLE = Table(
    "desk.notes", {"job_id": "bigint", "note": "string"}, key=("job_id",)
)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, NOTES_TABLE, rows)


def test_store_casts_to_declared_schema(spark, warehouse):
    source_df = create_df_from_ddl(
        spark, "extra int, note int, job_id string", [(0, 5, "1")]
    )
    warehouse.store({NOTES_TABLE: source_df})
    assert warehouse.read(NOTES_TABLE).dtypes == list(NOTES_TABLE.columns.items())
    assert_rows(warehouse.read(NOTES_TABLE), [(1, "5")])


def test_table_is_visible_only_after_commit(warehouse):
    with warehouse.transaction() as txn:
        txn.create(NOTES_TABLE)
        with pytest.raises(TableNotFoundError):
            warehouse.read(NOTES_TABLE)
    assert warehouse.read(NOTES_TABLE).dtypes == list(NOTES_TABLE.columns.items())
    assert warehouse.read(NOTES_TABLE).isEmpty()


def test_failed_transaction_commits_nothing(spark, warehouse, notes):
    warehouse.store({NOTES_TABLE: notes((1, "old"))})
    with pytest.raises(ConstraintViolation), warehouse.transaction() as txn:
        txn.replace(COMPANIES, create_df(spark, COMPANIES, [(1, "Acme")]))
        txn.append(NOTES_TABLE, notes((1, "again")))
        txn.progress["job"] = 7
        txn.check(COMPANIES, NOTES_TABLE)
    assert_rows(warehouse.read(NOTES_TABLE), [(1, "old")])
    assert not warehouse.has(COMPANIES)
    assert warehouse.progress("job") == -1
    assert len(warehouse.unused_folders()) == 2


def test_overwriting_table_from_itself_preserves_reader_snapshot(warehouse, notes):
    warehouse.store({NOTES_TABLE: notes((1, "a"), (2, "b"))})
    snapshot_df = warehouse.read(NOTES_TABLE)
    warehouse.store({NOTES_TABLE: snapshot_df.filter("job_id = 2")})
    assert_rows(warehouse.read(NOTES_TABLE), [(2, "b")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b")])


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_CHANGE_SETS": 2}, {"MIN_FOLD_BYTES": 0}], ids=str
)
def test_merged_rows_are_independent_of_compaction(
    spark, warehouse, notes, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(table_files, name, value)
    warehouse.register(NOTES_TABLE)
    warehouse.store(
        {NOTES_TABLE: notes((1, "kept"), (2, "old"), (3, "old"), (4, "old"))}
    )
    with warehouse.transaction() as txn:
        txn.append(NOTES_TABLE, notes((5, "brief"), (6, "new")))
        txn.upsert(NOTES_TABLE, notes((2, "first")))
        txn.delete(NOTES_TABLE, notes((3, None), (4, None), (5, None), (9, None)))
        txn.upsert(NOTES_TABLE, notes((2, None)))
        txn.append(NOTES_TABLE, notes((4, "back")))
    expected = [(1, "kept"), (2, None), (4, "back"), (6, "new")]
    assert_rows(warehouse.read(NOTES_TABLE), expected)
    assert_rows(spark.sql("SELECT * FROM desk.notes"), expected)
    assert bool(warehouse.unused_folders()) == bool(limits)


def test_copied_warehouse_reopens_with_empty_catalog(spark, tmp_path: Path, notes):
    original = Warehouse(spark, str(tmp_path / "first"), buckets=3)
    with original.transaction() as txn:
        txn.replace(NOTES_TABLE, notes((1, "a"), (2, "b")))
        txn.upsert(NOTES_TABLE, notes((2, "c")))
        txn.progress["job"] = 4
    spark.sql(f"DROP SCHEMA {table_files.BUCKETED_NAMESPACE} CASCADE")
    copy_path = shutil.copytree(tmp_path / "first", tmp_path / "the team's copy")
    reopened = Warehouse(spark, str(copy_path))
    assert_rows(reopened.read(NOTES_TABLE), [(1, "a"), (2, "c")])
    assert all("copy" in path for path in reopened.read(NOTES_TABLE).inputFiles())
    assert reopened.progress("job") == 4


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse, notes):
    other_writer = Warehouse(spark, warehouse.root.uri)
    with warehouse.transaction() as txn:
        txn.replace(NOTES_TABLE, notes((1, "mine")))
        other_writer.store({COMPANIES: create_df(spark, COMPANIES, [(1, "Acme")])})
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as txn:
        txn.append(NOTES_TABLE, notes((2, "too late")))
        other_writer.store({NOTES_TABLE: notes((1, "theirs"))})
    assert_rows(warehouse.read(COMPANIES), [(1, "Acme")])
    assert_rows(warehouse.read(NOTES_TABLE), [(1, "theirs")])
