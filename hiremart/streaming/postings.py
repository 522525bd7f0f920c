"""Streaming jobs that update the fact table and opportunity snapshot from the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hiremart.maintenance.change_feed import to_change_set
from hiremart.maintenance.intake import record_as_applied, get_unapplied_changes
from hiremart.marts.opportunity import merge_scores, score_postings
from hiremart.runtime.session import run_concurrently
from hiremart.sources.warehouse import Draft
from hiremart.streaming.sink import StreamJob
from hiremart.tables import APPLIED_CHANGES, POSTINGS


def posting_upserts_job(changes: DataFrame) -> StreamJob:
    """Build a job that applies a change stream to the fact table.

    Changes may be late, duplicated or out of order. A deleted posting keeps its job-skill pairs,
    since a later change may reopen it.
    """
    return StreamJob(
        "posting_upserts", changes, _apply_newer_changes, creates=(APPLIED_CHANGES,)
    )


def opportunity_refresh_job(changes: DataFrame, as_of: date | None = None) -> StreamJob:
    """Build a job that updates the fact table and refreshes the opportunity snapshot on each batch.

    The refresh is dated ``as_of``, which defaults to the day the batch is processed.
    """

    def apply_and_refresh(draft: Draft, batch_df: DataFrame) -> None:
        _apply_newer_changes(draft, batch_df)
        merge_scores(draft, score_postings(draft.read(POSTINGS)), as_of or date.today())

    return StreamJob(
        "opportunity_refresh", changes, apply_and_refresh, creates=(APPLIED_CHANGES,)
    )


def _apply_newer_changes(draft: Draft, changes: DataFrame) -> None:
    """Apply changes newer than those already applied, without reading the fact table."""
    unapplied_changes = get_unapplied_changes(draft, changes)
    run_concurrently(
        draft.spark,
        [
            lambda: draft.apply(POSTINGS, to_change_set(unapplied_changes)),
            lambda: record_as_applied(draft, unapplied_changes),
        ],
    )
