"""The skills mart: posting counts by skill, month and job title.

The counts are additive across months and titles, but not across skills, because a posting is
counted once for each of its skills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    month,
    quarter,
    size,
    when,
    year,
)

from hiremart.functions.dates import posting_month, quarter_name, year_quarter
from hiremart.maintenance.change_feed import IncrementalBatch, deduplicate_pairs
from hiremart.operators.joins import join_lookup
from hiremart.operators.merge import ACTION, compute_change_set
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import MART_SKILLS, MONTHS, SKILL_DEMAND, StarSchema, Table

DEMAND_KEY = SKILL_DEMAND.key

# SQL predicate for each measure. A null job_work_from_home counts as neither on-site nor remote.
MEASURES = {
    "total_postings_count": "true",
    "onsite_postings_count": "NOT job_work_from_home",
    "remote_postings_count": "job_work_from_home",
    "health_insurance_postings_count": "job_health_insurance",
    "no_degree_mention_postings_count": "job_no_degree_mention",
}

# The posting columns that the mart's keys are derived from.
KEY_SOURCE_COLUMNS = ("job_posted_date", "job_title_short")

DEMAND_CHANGES = Table(
    "skills_mart.latest_changes", {ACTION: "string", **SKILL_DEMAND.columns}
)


def build_month_dimension(postings: DataFrame) -> DataFrame:
    """Build one dimension row per month with a posting. Null dates produce one all-null row."""
    return _with_month_attributes(postings.select(posting_month()).distinct())


def aggregate_skill_demand(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the given postings' job-skill pairs per skill, month and title, as 64-bit integers."""
    measures = [
        count_if(expr(predicate)).alias(name) for name, predicate in MEASURES.items()
    ]
    postings_with_month = postings.select("*", posting_month())
    return pairs.join(postings_with_month, "job_id").groupBy(*DEMAND_KEY).agg(*measures)


def filter_complete_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that have both a date and a title."""
    return postings.dropna(subset=KEY_SOURCE_COLUMNS)


def filter_known_skill_pairs(pairs: DataFrame, skills: DataFrame) -> DataFrame:
    """Keep the pairs whose skill is in the dimension."""
    skill_ids = skills.select("skill_id")
    return join_lookup(pairs, skill_ids, ["skill_id"], spread_by="job_id", how="inner")


def filter_valid_star(star: StarSchema, buckets: int | None = None) -> StarSchema:
    """Keep the postings and deduplicated pairs that satisfy the mart's key constraints.

    ``buckets`` is the bucket count of the target warehouse.
    """
    postings = filter_complete_postings(star.postings)
    pairs = deduplicate_pairs(
        filter_known_skill_pairs(star.pairs, star.skills), buckets
    )
    return star._replace(
        postings=postings, pairs=pairs.join(postings, "job_id", "left_semi")
    )


def aggregate_valid_demand(
    postings: DataFrame, pairs: DataFrame, skills: DataFrame
) -> DataFrame:
    """Aggregate skill demand over only the pairs that satisfy the mart's key constraints."""
    return aggregate_skill_demand(
        filter_complete_postings(postings), filter_known_skill_pairs(pairs, skills)
    )


def find_missing_key_values(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``job_id``, ``column_name`` and ``skill_count`` for nulls that would violate a key.

    Every posting needs a date, for the month dimension. It needs a title only if it has skills.
    """
    null_columns = [when(col(name).isNull(), name) for name in KEY_SOURCE_COLUMNS]
    nulls_by_posting = postings.select(
        "job_id", array_compact(array(*null_columns)).alias("names")
    )
    skill_counts = (
        nulls_by_posting.filter(size("names") > 0)
        .join(pairs, "job_id", "left")
        .groupBy("job_id", "names")
        .agg(count_distinct("skill_id").alias("skill_count"))
    )
    return skill_counts.select(
        "job_id", explode("names").alias("column_name"), "skill_count"
    ).filter((col("column_name") == "job_posted_date") | (col("skill_count") > 0))


def build_skills_mart(
    warehouse: Warehouse, postings: DataFrame, pairs: DataFrame, skills: DataFrame
) -> None:
    """Replace the mart's three tables atomically.

    A primary or foreign key violation raises ``ConstraintViolation``, and readers continue to see
    the previous version.
    """
    tables = {
        MART_SKILLS: skills,
        MONTHS: build_month_dimension(postings),
        SKILL_DEMAND: aggregate_skill_demand(postings, pairs),
    }
    with warehouse.transaction() as draft:
        draft.replace_all(tables)
        draft.check(*tables)


def update_skill_demand(
    draft: Draft,
    postings: DataFrame,
    pairs: DataFrame,
    skills: DataFrame,
    batch: IncrementalBatch,
) -> None:
    """Apply an incremental batch to the demand table built from ``postings`` and ``pairs``.

    The counts are additive, so only the affected postings are aggregated: their old counts are
    subtracted and their new counts are added.
    """
    old_demand = aggregate_valid_demand(
        batch.touched(postings), batch.touched(pairs), skills
    )
    updated_pairs = batch.pairs_after(pairs, draft.buckets)
    new_demand = aggregate_valid_demand(
        batch.postings_after(postings), updated_pairs, skills
    )
    retractions = old_demand.withColumns({name: -col(name) for name in MEASURES})
    apply_demand_deltas(draft, new_demand.unionByName(retractions))


def apply_demand_deltas(draft: Draft, deltas: DataFrame) -> None:
    """Add signed deltas to the demand counts, deleting rows whose total drops to zero.

    The change set is saved as ``DEMAND_CHANGES``. If the month dimension exists, new months are
    added to it to preserve referential integrity.
    """
    existing = draft.read(SKILL_DEMAND)
    totals = (
        existing.unionByName(deltas)
        .groupBy(*DEMAND_KEY)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .filter(col("total_postings_count") != 0)
    )
    changes = compute_change_set(existing, SKILL_DEMAND.conform(totals), DEMAND_KEY)
    draft.apply(SKILL_DEMAND, changes, keep_as=DEMAND_CHANGES)
    if draft.has(MONTHS):
        changed_months = draft.read(DEMAND_CHANGES).select(*MONTHS.key)
        existing_months = draft.read(MONTHS).select(*MONTHS.key)
        draft.replace(
            MONTHS,
            _with_month_attributes(changed_months.union(existing_months).distinct()),
        )


def _with_month_attributes(months: DataFrame) -> DataFrame:
    month_start = col("month_start_date")
    return months.withColumns(
        {
            "year": year(month_start),
            "month": month(month_start),
            "quarter": quarter(month_start),
            "quarter_name": quarter_name(month_start),
            "year_quarter": year_quarter(month_start),
        }
    )
