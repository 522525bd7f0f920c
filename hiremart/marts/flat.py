"""The flat mart: postings denormalized with their company and skills, for queries without joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
)

from hiremart.maintenance.change_feed import IncrementalBatch
from hiremart.operators.constraints import enforce_constraints, find_row_count_mismatch
from hiremart.operators.joins import join_lookup, join_lookup_by_id
from hiremart.operators.merge import compute_change_set
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import FLAT_MART, StarSchema


def flatten(star: StarSchema) -> DataFrame:
    """Return one row per posting, with its skills sorted in ``skills_and_types``.

    A posting without skills gets one struct with null fields, so exploding the array keeps it.
    Only the narrow job-skill pairs are grouped; the wide posting rows are joined once, one to one.
    """
    skills = sort_array(collect_list(struct("skill_type", "skill_name")))
    skills_by_posting = (
        _pairs_with_skill_details(star).groupBy("job_id").agg(skills.alias("skills"))
    )
    placeholder_skills = expr(
        "array(named_struct('skill_type', string(NULL), 'skill_name', string(NULL)))"
    )
    # Join the grouped skills first, so Spark preserves the postings' partitioning. Joining the
    # companies first would let it choose a new partitioning and shuffle the nested rows back later.
    nested = star.postings.join(skills_by_posting, "job_id", "left")
    nested = nested.withColumn(
        "skills_and_types", coalesce("skills", placeholder_skills)
    )
    return FLAT_MART.conform(_with_company(star._replace(postings=nested)))


def posting_skill_rows(star: StarSchema) -> DataFrame:
    """Return one row per posting and skill, for tools that cannot read arrays."""
    return (
        _with_company(star)
        .join(_pairs_with_skill_details(star), "job_id", "left")
        .select(
            "job_id",
            "skill_id",
            "job_title_short",
            "job_posted_date",
            "company_name",
            "skill_name",
            "skill_type",
        )
    )


def build_flat_mart(warehouse: Warehouse, star: StarSchema) -> None:
    """Replace the flat mart, committing only if its row count matches the posting count."""
    with warehouse.transaction() as draft:
        draft.replace(FLAT_MART, flatten(_repartition_by_bucket(star, draft.buckets)))
        count_mismatch = find_row_count_mismatch(draft.read(FLAT_MART), star.postings)
        enforce_constraints(
            {f"one row per posting in {FLAT_MART.name}": count_mismatch}
        )


def update_flat_mart(draft: Draft, star: StarSchema, batch: IncrementalBatch) -> None:
    """Rebuild the rows of the postings affected by a batch, from ``star`` and that batch.

    Only changed rows are written, so the update is idempotent.
    """
    updated_star = star._replace(
        postings=batch.postings_after(star.postings),
        pairs=batch.pairs_after(star.pairs, draft.buckets),
    )
    existing = batch.touched(draft.read(FLAT_MART))
    draft.apply(
        FLAT_MART, compute_change_set(existing, flatten(updated_star), FLAT_MART.key)
    )


def search_by_skills(
    mart: DataFrame, required_skills: Sequence[str], excluded_type: str
) -> DataFrame:
    """Find the postings that list all ``required_skills`` and no skill of ``excluded_type``."""
    skills = col("skills_and_types")
    # A null skill type can make array_contains return null, which must not exclude the posting.
    condition = ~array_contains(skills.skill_type, excluded_type).eqNullSafe(True)
    for name in required_skills:
        condition &= array_contains(skills.skill_name, name)
    return mart.filter(condition).select(
        "job_id", "job_title_short", "company_name", size(skills).alias("skill_count")
    )


def _repartition_by_bucket(star: StarSchema, buckets: int) -> StarSchema:
    """Repartition to match the mart's bucketing before nesting, to avoid shuffling the wider rows.

    Spark skips the shuffle for tables that are already bucketed this way.
    """
    return star._replace(
        postings=star.postings.repartition(buckets, "job_id"),
        pairs=star.pairs.repartition(buckets, "job_id"),
    )


def _with_company(star: StarSchema) -> DataFrame:
    """Add the company name and the dimension's id as ``company_id_1`` (null if unmatched)."""
    companies = star.companies.withColumn("company_id_1", col("company_id"))
    return join_lookup_by_id(star.postings, companies, "company_id", row_id="job_id")


def _pairs_with_skill_details(star: StarSchema) -> DataFrame:
    return join_lookup(star.pairs, star.skills, ["skill_id"], spread_by="job_id")
