"""Incremental load that applies one batch to the star schema and all marts between full builds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hiremart.loading.tolerant import INCOMPLETE, ORPHAN
from hiremart.maintenance import intake
from hiremart.maintenance.change_feed import DELETE_OP, IncrementalBatch
from hiremart.marts.flat import update_flat_mart
from hiremart.marts.opportunity import merge_scores, score_postings
from hiremart.marts.skills import KEY_SOURCE_COLUMNS, update_skill_demand
from hiremart.operators.constraints import any_null, mark_orphans
from hiremart.runtime.scratch import materialize
from hiremart.runtime.session import run_concurrently
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import APPLIED_CHANGES, PAIRS, POSTING_CHANGES, POSTINGS, Table

# Quarantine tables for batch rows that violate key constraints of the star schema or the marts.
REJECTED_CHANGES = Table(
    "quarantine.posting_changes", {"reason": "string", **POSTING_CHANGES.columns}
)
REJECTED_PAIRS = Table(
    "quarantine.new_job_skills",
    {"outcome": "string", **PAIRS.columns, "times_sent": "bigint"},
)


def apply_incremental_batch(
    warehouse: Warehouse, changes_df: DataFrame, new_pairs_df: DataFrame, as_of: date
) -> None:
    """Apply changes and new job-skill pairs to an existing warehouse, writing only affected rows.

    The star schema and the three marts are committed atomically, so they stay consistent, and
    reapplying a batch is idempotent. Rejected rows stay in quarantine. Rejected pairs are retried
    with every batch, so a pair that arrives before its posting is loaded along with that posting.
    """
    with warehouse.transaction() as txn:
        old_star = txn.star()
        txn.create(APPLIED_CHANGES, REJECTED_CHANGES, REJECTED_PAIRS)
        accepted_df = materialize(
            intake.get_unapplied_changes(
                txn, _quarantine_invalid_changes(txn, changes_df, old_star.companies)
            )
        )
        intake.record_as_applied(txn, accepted_df)
        intake.apply_posting_changes(txn, accepted_df)
        postings_df = txn.read(POSTINGS)

        retry_df = txn.read(REJECTED_PAIRS)
        outcomes_df = intake.append_pairs(
            txn, new_pairs_df, postings_df, old_star.skills, retry_df
        )
        outcome = col("outcome")
        rejected_df = outcomes_df.filter(
            ~outcome.isin(intake.APPENDED, intake.ALREADY_PRESENT)
        )
        batch = IncrementalBatch(
            accepted_df, outcomes_df.filter(outcome == intake.APPENDED)
        )
        run_concurrently(
            txn.spark,
            [
                lambda: txn.replace(REJECTED_PAIRS, rejected_df),
                lambda: update_flat_mart(txn, old_star, batch),
                lambda: update_skill_demand(
                    txn, old_star.postings, old_star.pairs, old_star.skills, batch
                ),
                lambda: merge_scores(txn, score_postings(postings_df), as_of),
            ],
        )


def _quarantine_invalid_changes(
    txn: Draft, changes_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Quarantine upserts with an unknown company or a null date or title; return valid changes."""
    reason = (
        when(col("op") == DELETE_OP, None)
        .when(col("is_orphan"), ORPHAN)
        .when(any_null(KEY_SOURCE_COLUMNS), INCOMPLETE)
    )
    flagged_df = mark_orphans(
        changes_df, companies_df, ["company_id"], spread_by="change_id"
    )
    validated_df = flagged_df.withColumn("reason", reason)
    rejected_df = validated_df.filter(col("reason").isNotNull()).dropDuplicates(
        ["change_id"]
    )
    txn.append(
        REJECTED_CHANGES,
        rejected_df.join(txn.read(REJECTED_CHANGES), "change_id", "anti"),
    )
    return POSTING_CHANGES.conform(validated_df.filter(col("reason").isNull()))
