"""The opportunity mart: a snapshot of all postings with their score and tier.

A refresh rescores every posting, because inserts and deletes shift the medians and can change the
tiers of unchanged postings. It then rewrites a row only if its tier differs, so
``snapshot_date`` is the date of the last tier change and the other columns may be stale.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from hiremart.functions.dates import timestamp_ntz_literal
from hiremart.functions.scoring import with_score
from hiremart.maintenance.change_feed import get_current_postings
from hiremart.operators import merge
from hiremart.operators.constraints import enforce_constraints, find_row_count_mismatch
from hiremart.operators.joins import join_lookup
from hiremart.operators.quantiles import exact_quantiles
from hiremart.operators.sizing import materialize_if_large
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import SNAPSHOT, SNAPSHOT_CHANGES, STAGING

SCHEDULED_REFRESH = "scheduled_refresh"


def compute_title_medians(postings: DataFrame) -> DataFrame:
    """Return the exact median yearly salary per title with salary data; null titles form a group."""
    medians = exact_quantiles(
        postings,
        ["job_title_short"],
        "salary_year_avg",
        {"median_salary_for_title": 0.5},
    )
    return medians.select("job_title_short", "median_salary_for_title")


def join_by_title(postings: DataFrame, title_stats: DataFrame) -> DataFrame:
    """Join per-title statistics, which are usually small enough to avoid shuffling the postings."""
    return join_lookup(
        postings,
        materialize_if_large(title_stats),
        ["job_title_short"],
        spread_by="job_id",
        match_nulls=True,
    )


def with_title_median(postings: DataFrame) -> DataFrame:
    return join_by_title(postings, compute_title_medians(postings))


def score_postings(postings: DataFrame) -> DataFrame:
    """Add the four flags, the score and the tier to every posting."""
    return with_score(with_title_median(postings), col("median_salary_for_title"))


def tier_distribution(scored: DataFrame) -> DataFrame:
    """Count the postings per tier, largest tier first."""
    counts = scored.groupBy("opportunity_tier").agg(count("*").alias("posting_count"))
    return counts.orderBy(desc("posting_count"), "opportunity_tier")


def build_snapshot(warehouse: Warehouse, postings: DataFrame, as_of: date) -> None:
    """Score all postings and overwrite the snapshot with the result, dated ``as_of``."""
    with warehouse.transaction() as draft:
        draft.replace(SNAPSHOT, _with_snapshot_date(score_postings(postings), as_of))
        draft.check(SNAPSHOT)


def refresh_snapshot(warehouse: Warehouse, postings: DataFrame, as_of: date) -> None:
    """Stage the rescored postings and merge them into the snapshot.

    The result is committed only if its primary key is valid and its row count matches staging.
    """
    with warehouse.transaction() as draft:
        draft.replace(STAGING, score_postings(postings))
        staging = draft.read(STAGING)
        merge_scores(draft, staging, as_of)
        count_mismatch = find_row_count_mismatch(draft.read(SNAPSHOT), staging)
        enforce_constraints(
            draft.rules(SNAPSHOT)
            | {"snapshot as large as its staging table": count_mismatch}
        )


def merge_scores(draft: Draft, scored: DataFrame, as_of: date) -> None:
    """Insert new postings, update those whose tier changed and delete those no longer scored.

    ``scored`` must contain all current postings. The change set is saved as ``SNAPSHOT_CHANGES``.
    """
    changes = merge.compute_change_set(
        draft.read(SNAPSHOT),
        _with_snapshot_date(scored, as_of),
        SNAPSHOT.key,
        update_on=["opportunity_tier"],
    )
    draft.apply(SNAPSHOT, changes, keep_as=SNAPSHOT_CHANGES)


def replay_refreshes(
    warehouse: Warehouse, postings: DataFrame, changes: DataFrame, days: Iterable[date]
) -> None:
    """Run the refreshes scheduled for ``days``, each on the changes received before that day.

    Progress is committed atomically with each snapshot, so a restart skips the completed days.
    """
    for day in sorted(days):
        if day.toordinal() <= warehouse.progress(SCHEDULED_REFRESH):
            continue
        received_changes = changes.filter(
            col("received_at") < timestamp_ntz_literal(day)
        )
        with warehouse.transaction() as draft:
            merge_scores(
                draft,
                score_postings(get_current_postings(postings, received_changes)),
                day,
            )
            draft.progress[SCHEDULED_REFRESH] = day.toordinal()


def find_stale_rows(snapshot: DataFrame, rescored: DataFrame) -> DataFrame:
    """List the rows that a refresh leaves stale: same tier, but other values differ."""
    compare_columns = [
        name for name in STAGING.attributes if not name.startswith("opportunity_")
    ]
    joined = merge.join_old_and_new(STAGING.conform(snapshot), rescored, STAGING.key)
    same_tier = col("old.opportunity_tier") == col("new.opportunity_tier")
    return joined.filter(same_tier & merge.any_column_differs(compare_columns)).select(
        "job_id",
        col("old.opportunity_tier").alias("opportunity_tier"),
        col("old.opportunity_score").alias("stored_score"),
        col("new.opportunity_score").alias("fresh_score"),
        merge.differing_column_names(compare_columns).alias("stale_columns"),
    )


def tier_transitions(
    snapshot: DataFrame, rescored: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count the postings per old and new tier, and how many of them have no change record.

    A posting missing from one side gets the tier ``None`` there. If a posting changed tier without
    a change record, the only cause is a shift in its title's median.
    """
    joined = merge.join_old_and_new(
        snapshot.select("job_id", "opportunity_tier"), rescored, ["job_id"]
    )
    changed_ids = changes.select("job_id", lit(True).alias("touched")).distinct()
    tier_columns = [
        coalesce(f"{side}.opportunity_tier", lit("None")).alias(f"{side}_tier")
        for side in ("old", "new")
    ]
    return (
        joined.join(changed_ids, "job_id", "left")
        .groupBy(*tier_columns)
        .agg(
            count("*").alias("postings"),
            count_if(col("touched").isNull()).alias("untouched_postings"),
        )
    )


def _with_snapshot_date(scored: DataFrame, as_of: date) -> DataFrame:
    return scored.withColumn("snapshot_date", timestamp_ntz_literal(as_of).cast("date"))
