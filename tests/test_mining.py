from __future__ import annotations

import pytest

from hiremart.mining import queries, skill_bundles, sql
from hiremart.tables import PAIRS
from tests.builders import create_df
from tests.comparison import assert_query_matches, assert_rows, query_cases


@query_cases(
    (queries.skill_pairs, sql.SKILL_PAIR_LIFTS),
    (queries.skill_families, sql.SKILL_FAMILIES),
    (queries.frequent_skill_sets, sql.FREQUENT_SKILL_SETS),
    (queries.company_groups, sql.COMPANY_GROUPS),
    (queries.skill_company_rank, sql.CENTRALITY_SCORES),
)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches(spark, query, expected, data_dirs)


@pytest.mark.parametrize(
    ("postings", "expected"),
    [(100, [(1, 1, 2, 100), (2, 1, 2, 100)]), (101, [(1, 1, 1, 101), (2, 2, 1, 7)])],
)
def test_skill_family_overlap_threshold_includes_exactly_seven_percent(
    spark, postings, expected
):
    pairs = [(job_id, 1) for job_id in range(postings)] + [
        (job_id, 2) for job_id in range(7)
    ]
    assert_rows(
        skill_bundles.find_skill_families(create_df(spark, PAIRS, pairs)), expected
    )
