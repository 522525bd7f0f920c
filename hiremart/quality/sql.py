"""DuckDB reference SQL for the data quality reports. Provides the expected results for tests."""

from hiremart.maintenance.sql import CURRENT_PAIRS, CURRENT_POSTINGS

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{title}' AS table_name, count(*) AS row_count, max(#1) AS max_key FROM {table}"
    for title, table in [
        ("Dim Company", "dim_company"),
        ("Dim Skills", "dim_skills"),
        ("Fact Job Postings", "fact_job_postings"),
        ("Bridge Job Skills", "bridge_job_skills"),
    ]
)

PREVIEW_ROWS = """
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY key_1, key_2)::INT AS row_no,
    key_1, key_2, label
FROM (
    SELECT 'dim_company', company_id, NULL, company_name FROM dim_company
    UNION ALL SELECT 'dim_skills', skill_id, NULL, skill_name FROM dim_skills
    UNION ALL SELECT 'fact_job_postings', job_id, NULL, job_title_long FROM fact_job_postings
    UNION ALL SELECT 'bridge_job_skills', job_id, skill_id, NULL FROM bridge_job_skills
) AS all_rows (table_name, key_1, key_2, label)
QUALIFY row_no <= 5
"""

PAIR_KEY_VIOLATIONS = """
SELECT job_id, skill_id,
    if(job_id IS NULL OR skill_id IS NULL, 'null_key', 'duplicate') AS violation,
    count(*) AS row_count, count(received_at) AS new_rows
FROM (FROM bridge_job_skills UNION ALL BY NAME FROM new_job_skills)
GROUP BY job_id, skill_id HAVING violation = 'null_key' OR row_count > 1
"""

ORPHAN_KEYS = "UNION ALL".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_value,
        count(*) AS row_count
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for child, column, parent in [
        ("fact_job_postings", "company_id", "dim_company"),
        ("posting_changes", "company_id", "dim_company"),
        ("bridge_job_skills", "skill_id", "dim_skills"),
        ("new_job_skills", "skill_id", "dim_skills"),
        ("bridge_job_skills", "job_id", "fact_job_postings"),
        (
            "new_job_skills",
            "job_id",
            "(FROM fact_job_postings UNION BY NAME FROM posting_changes)",
        ),
    ]
)

MISSING_KEY_VALUES = f"""
WITH counted AS (
    SELECT job_id, job_posted_date, job_title_short, count(skill_id) AS skill_count
    FROM ({CURRENT_POSTINGS}) LEFT JOIN ({CURRENT_PAIRS}) USING (job_id) GROUP BY ALL
)
SELECT job_id, 'job_posted_date' AS column_name, skill_count
FROM counted WHERE job_posted_date IS NULL
UNION ALL
SELECT job_id, 'job_title_short', skill_count
FROM counted WHERE job_title_short IS NULL AND skill_count > 0
"""
