"""Validate a DML statement's rows against key constraints, checking only the affected keys.

Checked rows have a ``reason`` column, which is null for valid rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from hiremart.operators.constraints import ConstraintViolation, any_null, mark_orphans
from hiremart.operators.joins import join_lookup
from hiremart.operators.sizing import materialize_if_large
from hiremart.runtime.scratch import materialize
from hiremart.sources.warehouse import Draft
from hiremart.tables import Table


class ConstraintViolationError(ConstraintViolation):
    """``offenders`` holds the invalid rows with their ``reason``; ``others`` holds the valid rows."""

    def __init__(self, violation_counts: Mapping[str, int], checked_df: DataFrame):
        super().__init__(violation_counts)
        self.offenders = checked_df.filter(col("reason").isNotNull())
        self.others = checked_df.filter(col("reason").isNull()).drop("reason")


class ConstraintValidator:
    """Chainable constraint checks on a statement's rows, recording each row's first violation."""

    def __init__(self, draft: Draft, table: Table, rows: DataFrame):
        self._draft, self._table = draft, table
        numbered_df = table.conform(rows).withColumn(
            "row_no", monotonically_increasing_id()
        )
        self._given = materialize(numbered_df)
        self._rows = self._given.withColumn("reason", lit(None).cast("string"))

    def new_keys(self) -> ConstraintValidator:
        """Check that primary keys are non-null, unique in the input and not already stored."""
        key_cols = list(self._table.key)
        constraint_name = f"primary key of {self._table.name}"
        input_keys_df = self._given.select(key_cols)
        stored_keys_df = self._draft.read(self._table).select(key_cols)
        # Semi-join on the leading key column to use the stored table's bucketing.
        candidate_keys_df = stored_keys_df.join(
            materialize(input_keys_df.select(key_cols[0]).distinct()),
            key_cols[0],
            "left_semi",
        )
        duplicate_keys_df = (
            input_keys_df.withColumn("is_stored", lit(False))
            .union(candidate_keys_df.withColumn("is_stored", lit(True)))
            .groupBy(key_cols)
            .agg(count("*").alias("uses"), bool_or("is_stored").alias("is_stored"))
            .filter(col("uses") > 1)
        )
        self._rows = join_lookup(
            self._rows,
            materialize_if_large(duplicate_keys_df),
            key_cols,
            spread_by="row_no",
        )
        self._fail(any_null(key_cols), f"null {constraint_name}")
        self._fail(col("is_stored"), f"existing {constraint_name}")
        return self._fail(col("uses").isNotNull(), f"repeated {constraint_name}")

    def required_values(self) -> ConstraintValidator:
        return self._fail(
            any_null(self._table.required), f"required columns of {self._table.name}"
        )

    def known_parents(self, parents: Iterable[Table]) -> ConstraintValidator:
        for parent in parents:
            parent_df = self._draft.read(parent)
            rows = self._rows.drop("is_orphan")
            self._rows = mark_orphans(rows, parent_df, parent.key, spread_by="row_no")
            self._fail(col("is_orphan"), _describe_foreign_key(self._table, parent))
        return self

    def unreferenced(self, children: Iterable[Table]) -> ConstraintValidator:
        key_cols = list(self._table.key)
        for child in children:
            referenced_keys_df = (
                self._draft.read(child)
                .select(*key_cols, lit(True).alias("is_used"))
                .distinct()
            )
            self._rows = self._rows.drop("is_used").join(
                referenced_keys_df, key_cols, "left"
            )
            self._fail(col("is_used"), _describe_foreign_key(child, self._table))
        return self

    def sound_rows(self) -> DataFrame:
        """Return the rows, or raise ``ConstraintViolationError`` if any failed a check."""
        checked_df = self._rows.select(*self._table.columns, "reason")
        violation_counts = dict(
            checked_df.dropna(subset="reason").groupBy("reason").count().collect()
        )
        if violation_counts:
            raise ConstraintViolationError(violation_counts, materialize(checked_df))
        return self._given.drop("row_no")

    def _fail(self, condition: Column, reason: str) -> ConstraintValidator:
        first_reason = coalesce("reason", when(condition, reason))
        self._rows = self._rows.withColumn("reason", first_reason)
        return self


def _describe_foreign_key(child: Table, parent: Table) -> str:
    return f"foreign key from {child.name} to {parent.name}"
