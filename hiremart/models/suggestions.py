"""Suggest skills for new postings whose skill records have not arrived yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    trim,
)

from hiremart.functions.fields import ascii_lower
from hiremart.maintenance.change_feed import compute_net_changes
from hiremart.operators.joins import join_lookup
from hiremart.operators.merge import ACTION, DELETE
from hiremart.operators.ordering import paginate, top_n_per_group
from hiremart.runtime.scratch import materialize

# Minimum number of postings per role and skill; lower counts are mostly noise.
MIN_EVIDENCE = 3


def find_new_postings(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the postings that are upserted in the change feed but missing from the fact table."""
    upserts = compute_net_changes(changes).filter(col(ACTION) != DELETE)
    return upserts.join(postings, "job_id", "left_anti")


def suggest_skills(
    targets: DataFrame, postings: DataFrame, pairs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Suggest the most frequent skills for each target posting's role, ranked by ``place``.

    Roles are lowercased and trimmed before grouping. Remaining positions fall back to the most
    frequent skills overall, so unknown and rare roles also get a full list.
    """
    role = ascii_lower(trim("job_title_short")).alias("role")
    sort_order = [desc("count"), "skill_id"]
    skill_counts = materialize(
        pairs.join(postings.select("job_id", role), "job_id")
        .groupBy("role", "skill_id")
        .count()
    )
    top_overall = paginate(
        skill_counts.groupBy("skill_id").agg(F.sum("count").alias("count")),
        sort_order,
        top_n,
    )
    frequent_skills = skill_counts.filter(col("count") >= MIN_EVIDENCE)
    top_by_role = (
        top_n_per_group(frequent_skills, ["role"], sort_order, top_n)
        .groupBy("role")
        .agg(_collect_ranked_skills())
    )
    role_skills = coalesce("skills", array())
    skills = F.slice(
        array_union(role_skills, top_overall.agg(_collect_ranked_skills()).scalar()),
        1,
        top_n,
    )
    return (
        join_lookup(
            targets.select("job_id", role), top_by_role, ["role"], spread_by="job_id"
        )
        .select("job_id", skills.alias("skills"))
        .select("job_id", posexplode("skills").alias("index", "skill_id"))
        .select("job_id", (col("index") + 1).alias("place"), "skill_id")
    )


def with_hits(suggestions: DataFrame, actual_pairs: DataFrame) -> DataFrame:
    """Add ``hit``: whether the suggested skill is one of the posting's actual skills."""
    join_keys = ["job_id", "skill_id"]
    actual = actual_pairs.select(*join_keys, lit(True).alias("hit")).distinct()
    return (
        suggestions.join(actual, join_keys, "left")
        .select(*suggestions.columns, "hit")
        .fillna(False)
    )


def _collect_ranked_skills() -> Column:
    return sort_array(collect_list(struct("place", "skill_id")))["skill_id"].alias(
        "skills"
    )
