"""PageRank on the bipartite graph of companies and the skills they require."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from hiremart.operators.joins import join_lookup
from hiremart.runtime.scratch import cached, materialize

DAMPING = 0.85


def rank_skills_and_companies(
    postings: DataFrame, pairs: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute the total edge ``weight`` and PageRank ``score`` of each connected company and skill.

    An edge's weight is the number of the company's postings that require the skill. Companies and
    skills each account for half of the total score.
    """
    if iterations < 2 or iterations % 2:
        raise ValueError("The number of iterations must be even and positive.")
    company_weight = F.sum("edge_weight").over(Window.partitionBy("company_id"))
    edges = (
        pairs.join(postings.filter(col("company_id").isNotNull()), "job_id")
        .groupBy("company_id", "skill_id")
        .agg(F.count("*").alias("edge_weight"))
        .withColumn("company_part", col("edge_weight") / company_weight)
    )
    with cached(edges):
        graph = _BipartiteGraph(edges)
        skills = graph.advance(graph.start(), ["even"])
        for _ in range(iterations // 2 - 1):
            skills = graph.advance(skills, ["odd", "even"])
        companies = graph.companies_after(skills, "odd")
    return (
        companies.select(lit("company"), "company_id", "weight", "score")
        .union(skills.select(lit("skill"), "skill_id", "weight", "even"))
        .toDF("node_type", "node_id", "weight", "score")
    )


class _BipartiteGraph:
    """Company-skill edges partitioned by company, so only skill scores move between executors.

    Scores propagate from skills to companies and back, so two iterations run in one pass without
    shuffling the edges. Each skill stores its scores from the latest ``odd`` and ``even``
    iterations, because the final company scores are derived from the odd one.
    """

    def __init__(self, edges: DataFrame):
        self._edges = edges
        node_counts = edges.agg(
            count_distinct("company_id"), count_distinct("skill_id")
        ).first()
        self._company_base, self._skill_base = (
            0.5 / max(count, 1) for count in node_counts
        )

    def start(self) -> DataFrame:
        """Return each skill's weight and its scores for iterations 0 and 1."""
        contributions = self._company_base * F.sum("company_part")
        return materialize(
            self._edges.groupBy("skill_id").agg(
                F.sum("edge_weight").alias("weight"),
                lit(self._skill_base).alias("even"),
                _apply_damping(self._skill_base, contributions).alias("odd"),
            )
        )

    def advance(self, skills: DataFrame, score_columns: Sequence[str]) -> DataFrame:
        """Advance the given skill score columns by two iterations."""
        company_window = Window.partitionBy("company_id")
        aggregations = {name: F.max(name) for name in ("weight", "even", "odd")}
        company_scores = {}
        for name in score_columns:
            company_scores[name] = _apply_damping(
                self._company_base, _sum_contributions(name).over(company_window)
            )
            aggregations[name] = _apply_damping(
                self._skill_base, F.expr(f"sum({name} * company_part)")
            )
        return materialize(
            self._edges_with(skills)
            .withColumns(company_scores)
            .groupBy("skill_id")
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )

    def companies_after(self, skills: DataFrame, score_column: str) -> DataFrame:
        """Return each company's weight and its score one iteration after the given skill scores."""
        return materialize(
            self._edges_with(skills)
            .groupBy("company_id")
            .agg(
                F.sum("edge_weight").alias("weight"),
                _apply_damping(
                    self._company_base, _sum_contributions(score_column)
                ).alias("score"),
            )
        )

    def _edges_with(self, skills: DataFrame) -> DataFrame:
        return join_lookup(
            self._edges, skills, ["skill_id"], spread_by="company_id", how="inner"
        )


def _sum_contributions(score_column: str) -> Column:
    """Sum the skills' weighted score contributions over a group of edges."""
    return F.sum(F.expr(f"{score_column} * edge_weight / weight"))


def _apply_damping(base_score: float, contributions: Column) -> Column:
    return (1 - DAMPING) * base_score + DAMPING * contributions
