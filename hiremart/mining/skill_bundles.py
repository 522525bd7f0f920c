"""Skill co-occurrence analysis. Postings with many skills are counted without truncation."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count_distinct, size

from hiremart.operators.baskets import Baskets
from hiremart.operators.components import connected_components
from hiremart.operators.joins import join_lookup
from hiremart.runtime.scratch import materialize


def compute_skill_pair_lift(pairs: DataFrame, min_postings: int = 5) -> DataFrame:
    """Count postings per skill pair; ``lift`` above 1 means more co-occurrence than by chance."""
    baskets = _build_baskets(pairs)
    counts = baskets.co_occurrences(min_postings).toDF(
        "skill_a", "skill_b", "postings_both", "postings_a", "postings_b"
    )
    expected_count = col("postings_a") * (col("postings_b") / max(baskets.count, 1))
    return counts.withColumn("lift", col("postings_both") / expected_count)


def find_skill_families(pairs: DataFrame, min_jaccard_percent: int = 7) -> DataFrame:
    """Group skills into families, the connected components of the skill similarity graph.

    Two skills share an edge if the Jaccard similarity of their posting sets is at least
    ``min_jaccard_percent``. Each family is identified by its lowest skill id.
    """
    baskets = _build_baskets(pairs)
    intersection_size = col("baskets_both")
    union_size = col("baskets_a") + col("baskets_b") - intersection_size
    edges = baskets.co_occurrences().filter(
        intersection_size * 100 >= union_size * min_jaccard_percent
    )
    families = materialize(
        connected_components(
            baskets.items.select("item"), edges.select("item_a", "item_b")
        )
    ).toDF("skill_id", "family_id", "family_size")
    posting_counts = (
        join_lookup(pairs, families, ["skill_id"], spread_by="job_id")
        .groupBy("family_id")
        .agg(count_distinct("job_id").alias("family_postings"))
    )
    return families.join(posting_counts, "family_id").select(
        *families.columns, "family_postings"
    )


def find_frequent_skill_sets(
    pairs: DataFrame,
    min_support: Fraction = Fraction(2, 1000),
    min_postings: int = 5,
    max_size: int = 5,
) -> DataFrame:
    """Find frequent skill itemsets, measuring support over the postings that have skills."""
    baskets = _build_baskets(pairs)
    itemsets = baskets.frequent_sets(
        max(min_postings, ceil(min_support * baskets.count)), max_size
    )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("skill_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("postings"),
        (col("baskets") / max(baskets.count, 1)).alias("support"),
    )


def _build_baskets(pairs: DataFrame) -> Baskets:
    return Baskets(pairs, basket="job_id", item="skill_id")
