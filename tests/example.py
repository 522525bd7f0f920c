"""A synthetic dataset of eight postings, small enough to compute every mart by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from hiremart.tables import STAR_SCHEMA, StarSchema
from tests.builders import Rows, create_df

ENGINEER = "Data Engineer"
ANALYST = "Data Analyst"
SCIENTIST = "Data Scientist"

_COLUMNS = (
    "job_id",
    "company_id",
    "job_title_short",
    "job_posted_date",
    "job_work_from_home",
    "job_no_degree_mention",
    "job_health_insurance",
    "salary_year_avg",
)

COMPANY_ROWS = [(1, "Acme"), (2, 'Birch, "B" Ltd'), (3, "Unused")]
SKILL_ROWS = [
    (10, "sql", "programming"),
    (11, "python", "programming"),
    (12, "aws", "cloud"),
    (13, "cobol", "programming"),
]
POSTING_ROWS = [
    dict(zip(_COLUMNS, values))
    for values in [
        (1, 1, ENGINEER, datetime(2023, 1, 15, 9), True, True, True, 150_000.0),
        (
            2,
            1,
            ENGINEER,
            datetime(2023, 1, 31, 23, 59, 59),
            False,
            False,
            False,
            100_000.0,
        ),
        (3, 2, ENGINEER, datetime(2023, 2, 1), None, None, None, None),
        (4, 2, ENGINEER, datetime(2023, 4, 10, 12), True, False, False, 120_000.0),
        (5, None, ANALYST, datetime(2023, 12, 31, 12), False, True, True, 60_000.0),
        (6, 1, ANALYST, datetime(2024, 1, 1), True, False, False, 80_000.0),
        (7, 2, SCIENTIST, datetime(2024, 1, 20, 12), False, False, True, None),
        (8, 1, None, datetime(2024, 1, 21, 12), False, False, False, 90_000.0),
    ]
]
PAIR_ROWS = [
    (1, 10),
    (1, 11),
    (1, 12),
    (2, 10),
    (3, 10),
    (4, 11),
    (5, 10),
    (6, 10),
    (6, 11),
]


def build_example_star(
    spark: SparkSession,
    skills: Rows = SKILL_ROWS,
    postings: Rows = POSTING_ROWS,
    pairs: Rows = PAIR_ROWS,
) -> StarSchema:
    tables = zip(STAR_SCHEMA, (COMPANY_ROWS, skills, postings, pairs))
    return StarSchema(*(create_df(spark, table, rows) for table, rows in tables))


def get_modified_postings(job_id: int, **overrides) -> list[dict]:
    """Return the example postings with ``overrides`` applied to the row matching ``job_id``."""
    return [row | overrides if row["job_id"] == job_id else row for row in POSTING_ROWS]
