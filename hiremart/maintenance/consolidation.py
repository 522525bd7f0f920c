"""Deduplicate the company and skill dimensions so each employer or skill is counted once.

Names are normalized by lowercasing A-Z and removing spaces, commas and periods; an empty normalized
name never matches. Skills must also have the same type. The lowest id is the survivor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, translate

from hiremart.functions.fields import ascii_lower
from hiremart.operators.joins import join_lookup
from hiremart.operators.merge import ACTION, DELETE, UPSERT
from hiremart.operators.sizing import materialize_if_large
from hiremart.runtime.scratch import materialize
from hiremart.runtime.session import run_concurrently
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import COMPANIES, PAIRS, POSTINGS, SKILLS, Table

# Audit tables mapping each removed id to its survivor at the time of the merge.
MERGED_COMPANIES = Table(
    "merged_companies", {"company_id": "bigint", "survivor_id": "bigint"}
)
MERGED_SKILLS = Table("merged_skills", {"skill_id": "bigint", "survivor_id": "bigint"})


def consolidate(warehouse: Warehouse) -> None:
    """Remove duplicates and remap the foreign keys in postings and pairs, in one transaction.

    Only affected rows are written, so no rows are written if there are no duplicates.
    """
    with warehouse.transaction() as draft:
        run_concurrently(
            draft.spark, [lambda: _merge_companies(draft), lambda: _merge_skills(draft)]
        )


def map_duplicates_to_survivors(
    df: DataFrame, key_col: str, name_col: str, *extra_match_cols: str
) -> DataFrame:
    """Return the ``key_col`` and ``survivor_id`` of each duplicate to remove."""
    match_cols = ["plain_name", *extra_match_cols]
    normalized_name = translate(ascii_lower(name_col), " ,.", "").alias("plain_name")
    normalized_df = df.select(key_col, normalized_name, *extra_match_cols).filter(
        col("plain_name") != ""
    )
    groups_df = normalized_df.groupBy(*match_cols).agg(
        F.min(key_col).alias("survivor_id"), count("*").alias("n")
    )
    duplicate_groups_df = materialize_if_large(groups_df.filter(col("n") > 1))
    matched_df = join_lookup(
        normalized_df,
        duplicate_groups_df,
        match_cols,
        spread_by=key_col,
        how="inner",
        match_nulls=True,
    )
    return matched_df.filter(col(key_col) != col("survivor_id")).select(
        key_col, "survivor_id"
    )


def _merge_companies(draft: Draft) -> None:
    mapping_df = _remove_duplicates(draft, COMPANIES, MERGED_COMPANIES, "company_name")
    if mapping_df is not None:
        affected_df = _find_referencing_rows(
            draft.read(POSTINGS), mapping_df, COMPANIES
        )
        draft.upsert(POSTINGS, affected_df.withColumn("company_id", col("survivor_id")))


def _merge_skills(draft: Draft) -> None:
    mapping_df = _remove_duplicates(
        draft, SKILLS, MERGED_SKILLS, "skill_name", "skill_type"
    )
    if mapping_df is not None:
        delete_and_upsert = stack(
            lit(2), lit(DELETE), "skill_id", lit(UPSERT), "survivor_id"
        )
        affected_df = _find_referencing_rows(draft.read(PAIRS), mapping_df, SKILLS)
        draft.apply(
            PAIRS,
            affected_df.select(
                "job_id", delete_and_upsert.alias(ACTION, "skill_id")
            ).distinct(),
        )


def _remove_duplicates(
    draft: Draft, table: Table, audit_table: Table, *match_cols: str
) -> DataFrame | None:
    mapping_df = materialize(
        map_duplicates_to_survivors(draft.read(table), *table.key, *match_cols)
    )
    draft.create(audit_table)
    if mapping_df.isEmpty():
        return None
    draft.append(audit_table, mapping_df)
    draft.delete(table, mapping_df)
    return mapping_df


def _find_referencing_rows(
    df: DataFrame, mapping_df: DataFrame, parent: Table
) -> DataFrame:
    return join_lookup(df, mapping_df, parent.key, spread_by="job_id", how="inner")
