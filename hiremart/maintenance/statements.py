"""INSERT, UPDATE, DELETE and MERGE operations for any warehouse table with a primary key.

Each runs as one transaction that validates and writes only the affected rows. A primary or foreign
key violation raises ``ConstraintViolationError`` and nothing is committed. ``unchecked`` lists the
parent or child tables for which the caller deliberately skips foreign key checks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when

from hiremart.maintenance.screening import ConstraintValidator, ConstraintViolationError
from hiremart.operators import merge
from hiremart.operators.constraints import enforce_constraints, find_key_violations
from hiremart.operators.ordering import Order, with_global_row_number
from hiremart.operators.sizing import hint_if_large
from hiremart.runtime.scratch import materialize
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import Table, get_child_tables

logger = logging.getLogger(__name__)

REJECTED_ROWS = Table(
    "quarantine.statements",
    {
        "statement": "string",
        "table_name": "string",
        "reason": "string",
        "row_json": "string",
    },
)

Tables = Collection[Table]
Statement = Callable[[Warehouse, Table, DataFrame], None]


def insert_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, unchecked: Tables = ()
) -> None:
    """Append rows, cast to the table's schema."""
    with warehouse.transaction() as draft:
        validator = ConstraintValidator(draft, table, rows).new_keys().required_values()
        draft.append(
            table,
            validator.known_parents(
                _exclude_tables(table.parents, unchecked)
            ).sound_rows(),
        )


def insert_with_sequential_keys(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    order_by: Order,
    unchecked: Tables = (),
) -> DataFrame:
    """Append rows with sequential keys after the table's maximum, and return them with those keys.

    Keys follow ``order_by``, which must define a total order. In an empty table they start at 1.
    """
    (key,) = table.key
    max_key = warehouse.read(table).agg(F.max(key)).first()[0] or 0
    keyed = with_global_row_number(rows.drop(key), order_by, key).withColumn(
        key, col(key) + max_key
    )
    insert_rows(warehouse, table, keyed, unchecked)
    return keyed


def update_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, unchecked: Tables = ()
) -> None:
    """Overwrite existing rows by primary key. The keys in ``rows`` must be unique."""
    _enforce_primary_key(warehouse, table, rows, "update")
    with warehouse.transaction() as draft:
        matched = rows.join(draft.read(table), list(table.key), "left_semi")
        _update(draft, table, matched, _exclude_tables(table.parents, unchecked))


def update_where(
    warehouse: Warehouse,
    table: Table,
    condition: Column,
    assignments: Mapping[str, Column],
    unchecked: Tables = (),
) -> None:
    """Update the rows matching the condition, evaluating all assignments on the old values."""
    invalid_columns = set(assignments) - set(table.attributes)
    if invalid_columns:
        raise ValueError(
            f"Not non-key columns of {table.name}: {', '.join(sorted(invalid_columns))}."
        )
    affected_parents = [
        parent for parent in table.parents if set(parent.key) & set(assignments)
    ]
    with warehouse.transaction() as draft:
        updated = draft.read(table).filter(condition).withColumns(dict(assignments))
        _update(draft, table, updated, _exclude_tables(affected_parents, unchecked))


def delete_rows(
    warehouse: Warehouse,
    table: Table,
    keys: DataFrame,
    children: Tables = (),
    unchecked: Tables = (),
) -> None:
    """Delete the rows with the given keys; see ``delete_where``."""
    with warehouse.transaction() as draft:
        rows_to_delete = draft.read(table).join(keys, list(table.key), "left_semi")
        _delete(draft, table, rows_to_delete, children, unchecked)


def delete_where(
    warehouse: Warehouse,
    table: Table,
    condition: Column,
    children: Tables = (),
    unchecked: Tables = (),
) -> None:
    """Delete the rows matching the condition.

    The delete cascades to rows in ``children`` that reference them, directly or transitively.
    It is rejected if any other table references a deleted row.
    """
    with warehouse.transaction() as draft:
        _delete(draft, table, draft.read(table).filter(condition), children, unchecked)


def delete_matching(draft: Draft, table: Table, keys: DataFrame) -> None:
    """Delete the rows that match ``keys`` on all of its columns, without constraint checks."""
    draft.delete(table, draft.read(table).join(keys, keys.columns, "left_semi"))


def sync_to_extract(
    warehouse: Warehouse,
    table: Table,
    extract: DataFrame,
    actions: Sequence[str] = (merge.INSERT, merge.UPDATE, merge.DELETE),
    unchecked: Tables = (),
) -> DataFrame:
    """Synchronize the table with a full extract, applying only the given merge ``actions``.

    An extract with duplicate or null keys is rejected. Returns every source or target key with the
    ``merge_action`` it requires and, for an update, the names of its ``changed_columns``.
    """
    _enforce_primary_key(warehouse, table, extract, "extract")
    action = col(merge.ACTION)
    changed_columns = when(
        action == merge.UPDATE, merge.differing_column_names(table.attributes)
    )
    with warehouse.transaction() as draft:
        target = draft.read(table)
        comparison = merge.compare_tables(target, table.conform(extract), table.key)
        changes = materialize(
            merge.extract_changes(
                comparison, table.key, changed_columns.alias("changed_columns")
            )
        )
        changes_to_apply = changes.filter(action.isin(*actions))
        if (parents := _exclude_tables(table.parents, unchecked)) or table.required:
            upsert_validator = ConstraintValidator(
                draft, table, changes_to_apply.filter(action != merge.DELETE)
            )
            upsert_validator.required_values().known_parents(parents).sound_rows()
        if children := _existing_child_tables(draft, table, unchecked):
            delete_validator = ConstraintValidator(
                draft, table, changes_to_apply.filter(action == merge.DELETE)
            )
            delete_validator.unreferenced(children).sound_rows()
        draft.apply(table, changes_to_apply)
    affected = changes.select(*table.key, action, "changed_columns")
    unchanged = target.join(hint_if_large(changes), list(table.key), "left_anti")
    return affected.union(unchanged.select(*table.key, lit(merge.UNCHANGED), lit(None)))


def run_with_quarantine(
    warehouse: Warehouse, name: str, statement: Statement, table: Table, rows: DataFrame
) -> dict[str, int]:
    """Run a statement, quarantining any invalid rows in ``REJECTED_ROWS`` and retrying the rest.

    Returns the number of rejected rows per violated constraint; empty if the first run succeeded.
    """
    try:
        statement(warehouse, table, rows)
    except ConstraintViolationError as violation:
        logger.warning("Statement %s was refused. %s", name, violation)
        quarantine_columns = {
            "statement": lit(name),
            "table_name": lit(table.name),
            "row_json": to_json(struct(*table.columns)),
        }
        with warehouse.transaction() as draft:
            draft.create(REJECTED_ROWS)
            draft.append(
                REJECTED_ROWS, violation.offenders.withColumns(quarantine_columns)
            )
        statement(warehouse, table, violation.others)
        return violation.counts
    return {}


def _enforce_primary_key(
    warehouse: Warehouse, table: Table, rows: DataFrame, input_name: str
) -> None:
    """Reject null or duplicate keys.

    Valid keys are unique, so partial aggregation before the shuffle would only waste task memory.
    """
    keys = rows.select(*table.key).repartition(warehouse.buckets, *table.key)
    with warehouse.bucket_sized_tasks():
        enforce_constraints(
            {
                f"key of the {input_name} for {table.name}": find_key_violations(
                    keys, table.key
                )
            }
        )


def _update(draft: Draft, table: Table, rows: DataFrame, parents: Tables) -> None:
    if parents or table.required:
        rows = (
            ConstraintValidator(draft, table, rows)
            .required_values()
            .known_parents(parents)
            .sound_rows()
        )
    draft.apply(table, rows.withColumn(merge.ACTION, lit(merge.UPDATE)))


def _delete(
    draft: Draft,
    table: Table,
    rows_to_delete: DataFrame,
    cascade_tables: Tables,
    unchecked: Tables,
) -> None:
    if restrict_tables := _existing_child_tables(
        draft, table, [*cascade_tables, *unchecked]
    ):
        rows_to_delete = (
            ConstraintValidator(draft, table, rows_to_delete)
            .unreferenced(restrict_tables)
            .sound_rows()
        )
    for child in cascade_tables:
        if table in child.parents:
            child_rows = draft.read(child).join(
                rows_to_delete, list(table.key), "left_semi"
            )
            _delete(draft, child, child_rows, cascade_tables, unchecked)
    draft.delete(table, rows_to_delete)


def _existing_child_tables(draft: Draft, table: Table, excluded: Tables) -> list[Table]:
    return _exclude_tables(filter(draft.has, get_child_tables(table)), excluded)


def _exclude_tables(tables: Iterable[Table], excluded: Tables) -> list[Table]:
    return [table for table in tables if table not in excluded]
