"""Ingest posting changes and new posting-skill pairs into the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from hiremart.maintenance.change_feed import compute_net_changes
from hiremart.maintenance.statements import delete_matching
from hiremart.operators.constraints import any_null, enforce_constraints
from hiremart.operators.joins import join_lookup
from hiremart.operators.merge import ACTION, DELETE, latest_per_key
from hiremart.operators.sizing import hint_if_large
from hiremart.runtime.scratch import materialize
from hiremart.runtime.session import run_concurrently
from hiremart.sources.warehouse import Draft
from hiremart.tables import APPLIED_CHANGES, PAIRS, POSTINGS

APPENDED = "appended"
ALREADY_PRESENT = "already_present"


def apply_posting_changes(draft: Draft, changes: DataFrame) -> None:
    """Apply a change feed batch to the fact table, cascading deletes to the bridge table.

    Reapplying a batch is idempotent. Changes are reduced to one row per posting, so only a null id
    can violate the primary key. The company foreign key is not checked here.
    """
    enforce_constraints(
        {f"primary key of {POSTINGS.name}": changes.filter(any_null(POSTINGS.key))}
    )
    net_changes_df = compute_net_changes(changes)
    deleted_ids_df = net_changes_df.filter(col(ACTION) == DELETE).select("job_id")
    run_concurrently(
        draft.spark,
        [
            lambda: delete_matching(draft, PAIRS, deleted_ids_df),
            lambda: draft.apply(POSTINGS, net_changes_df),
        ],
    )


def get_unapplied_changes(draft: Draft, changes: DataFrame) -> DataFrame:
    """Return each posting's latest change, unless it or a newer one has already been applied."""
    last_change_id = col("last_change_id")
    return (
        latest_per_key(changes, POSTINGS.key, "change_id")
        .join(hint_if_large(draft.read(APPLIED_CHANGES)), "job_id", "left")
        .filter(last_change_id.isNull() | (col("change_id") > last_change_id))
        .drop("last_change_id")
    )


def record_as_applied(draft: Draft, changes: DataFrame) -> None:
    """Update each posting's high-water mark from the output of ``get_unapplied_changes``."""
    draft.upsert(
        APPLIED_CHANGES, changes.withColumnRenamed("change_id", "last_change_id")
    )


def classify_pairs(
    incoming_df: DataFrame, pairs: DataFrame, postings: DataFrame, skills: DataFrame
) -> DataFrame:
    """Label incoming pairs with an append ``outcome``. Expects distinct pairs with ``times_sent``."""
    match_flag = lit(True)
    pairs = pairs.join(incoming_df.select("job_id"), "job_id", "left_semi")
    known_skills_df = skills.select("skill_id", match_flag.alias("skill"))
    joined_df = (
        join_lookup(incoming_df, known_skills_df, ["skill_id"], spread_by="job_id")
        .join(postings.select("job_id", match_flag.alias("posting")), "job_id", "left")
        .join(
            pairs.select(*PAIRS.key, match_flag.alias("pair")).distinct(),
            list(PAIRS.key),
            "left",
        )
    )
    outcome = (
        when(any_null(PAIRS.key), "null_key")
        .when(col("posting").isNull(), "unknown_job")
        .when(col("skill").isNull(), "unknown_skill")
        .when(col("pair"), ALREADY_PRESENT)
        .otherwise(APPENDED)
    )
    return joined_df.select(*PAIRS.key, "times_sent", outcome.alias("outcome"))


def append_pairs(
    draft: Draft,
    new_pairs: DataFrame,
    postings: DataFrame,
    skills: DataFrame,
    retry_df: DataFrame | None = None,
) -> DataFrame:
    """Append new pairs that satisfy the bridge's key constraints, and return every pair's outcome.

    ``retry_df`` holds earlier outcomes to retry. A pair in both inputs keeps its higher ``times_sent``.
    """
    incoming_df = new_pairs.groupBy(*PAIRS.key).agg(count("*").alias("times_sent"))
    if retry_df is not None:
        combined_df = incoming_df.union(retry_df.select(*incoming_df.columns))
        incoming_df = combined_df.groupBy(*PAIRS.key).agg(
            F.max("times_sent").alias("times_sent")
        )
    outcomes_df = materialize(
        classify_pairs(incoming_df, draft.read(PAIRS), postings, skills)
    )
    draft.append(PAIRS, outcomes_df.filter(col("outcome") == APPENDED))
    return outcomes_df
