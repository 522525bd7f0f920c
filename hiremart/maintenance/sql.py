"""DuckDB reference queries that give the tests the expected results of table maintenance."""

from string import ascii_lowercase, ascii_uppercase

from hiremart.tables import POSTINGS


def apply_changes_sql(postings_table: str, changes_table: str) -> str:
    """Build a query for the rows of ``postings_table`` with ``changes_table`` applied."""
    return f"""
    FROM {postings_table} WHERE job_id NOT IN (SELECT job_id FROM {changes_table})
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM {changes_table}
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY change_id DESC) = 1 AND op <> 'delete'
    """


def changed_columns_sql(columns: list[str]) -> str:
    """Build SQL for a comma-separated list of the columns that differ between ``a`` and ``b``."""
    diff_exprs = (
        f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)" for name in columns
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


def survivor_mapping_sql(
    table: str, key_col: str, name_col: str, *extra_match_cols: str
) -> str:
    """Build a query mapping each id with a non-empty normalized name to the lowest matching id."""
    normalized_name = (
        f"translate({name_col}, '{ascii_uppercase} ,.', '{ascii_lowercase}')"
    )
    return f"""
    SELECT {key_col}, min({key_col}) OVER (PARTITION BY {", ".join([normalized_name, *extra_match_cols])}) AS survivor
    FROM {table} WHERE {normalized_name} <> ''
    """


CURRENT_POSTINGS = apply_changes_sql("fact_job_postings", "posting_changes")

CURRENT_PAIRS = """
FROM bridge_job_skills
UNION SELECT job_id, skill_id FROM new_job_skills WHERE job_id IS NOT NULL AND skill_id IS NOT NULL
"""

NEW_PAIR_OUTCOMES = f"""
SELECT job_id, skill_id, times_sent, CASE
    WHEN job_id IS NULL OR skill_id IS NULL THEN 'null_key'
    WHEN job_id NOT IN (SELECT job_id FROM ({CURRENT_POSTINGS})) THEN 'unknown_job'
    WHEN skill_id NOT IN (SELECT skill_id FROM dim_skills) THEN 'unknown_skill'
    WHEN EXISTS (
        FROM bridge_job_skills b WHERE b.job_id = sent.job_id AND b.skill_id = sent.skill_id
    ) THEN 'already_present'
    ELSE 'appended' END AS outcome
FROM (SELECT job_id, skill_id, count(*) AS times_sent FROM new_job_skills GROUP BY ALL) AS sent
"""

INSERTS_WITH_GENERATED_KEYS = """
SELECT * EXCLUDE (op, changed_at, received_at) REPLACE (
    (SELECT coalesce(max(job_id), 0) FROM fact_job_postings)
        + row_number() OVER (ORDER BY change_id) AS job_id)
FROM (SELECT DISTINCT * FROM posting_changes WHERE op = 'insert')
"""

CONTRACTOR_REMOTE_UPDATE = """
SELECT * EXCLUDE (chosen) REPLACE (
    if(chosen, true, job_work_from_home) AS job_work_from_home,
    if(chosen, true, job_health_insurance) AS job_health_insurance)
FROM (
    SELECT *, job_work_from_home IS NOT TRUE AND job_schedule_type = 'Contractor' AS chosen
    FROM fact_job_postings)
"""

POSTINGS_AFTER_PURGE = """
SELECT job_id, in_fact IS NOT NULL AS in_fact, count(skill_id) AS pair_count
FROM (SELECT job_id, job_posted_date, true AS in_fact FROM fact_job_postings)
FULL JOIN bridge_job_skills USING (job_id)
WHERE (job_posted_date < '2023-07-01') IS NOT TRUE
GROUP BY 1, 2
"""

SYNC_ACTIONS = f"""
SELECT coalesce(a.job_id, b.job_id) AS job_id,
    CASE WHEN a.job_id IS NULL THEN 'INSERT' WHEN b.job_id IS NULL THEN 'DELETE'
        WHEN {changed_columns_sql(POSTINGS.attributes)} <> '' THEN 'UPDATE'
        ELSE 'UNCHANGED' END AS merge_action,
    if(merge_action = 'UPDATE', {changed_columns_sql(POSTINGS.attributes)}, NULL) AS changed_columns
FROM fact_job_postings a FULL JOIN ({CURRENT_POSTINGS}) b ON a.job_id = b.job_id
"""

POSTINGS_AFTER_MERGE_INSERT = f"""
FROM fact_job_postings
UNION ALL FROM ({CURRENT_POSTINGS}) ANTI JOIN fact_job_postings USING (job_id)
"""

POSTINGS_AFTER_MERGE_UPDATE = f"""
SELECT unnest(if(b.job_id IS NULL, a, b))
FROM fact_job_postings a LEFT JOIN ({CURRENT_POSTINGS}) b ON a.job_id = b.job_id
"""

POSTINGS_AFTER_MERGE_DELETE = (
    f"FROM fact_job_postings SEMI JOIN ({CURRENT_POSTINGS}) USING (job_id)"
)

_POSTING_STRUCT = f"struct_pack({', '.join(POSTINGS.columns)})"

POSTING_VERSIONS = f"""
WITH events AS (
    SELECT DISTINCT job_id, change_id, changed_at, if(op = 'delete', NULL, {_POSTING_STRUCT}) AS posting
    FROM posting_changes
    UNION ALL SELECT job_id, NULL, NULL, {_POSTING_STRUCT} FROM fact_job_postings
), altering AS (
    FROM events WINDOW replay AS (PARTITION BY job_id ORDER BY change_id NULLS FIRST)
    QUALIFY posting IS DISTINCT FROM lag(posting) OVER replay
)
SELECT unnest(posting), * EXCLUDE (posting) FROM (
    SELECT posting, (count(posting) OVER replay)::INT AS version_no,
        changed_at AS valid_from, lead(changed_at) OVER replay AS valid_to,
        lead(if(posting IS NULL, 'delete', 'update')) OVER replay AS ended_by
    FROM altering WINDOW replay AS (PARTITION BY job_id ORDER BY change_id NULLS FIRST)
) WHERE posting IS NOT NULL
"""

CONSOLIDATED_REFERENCES = f"""
SELECT job_id, p.company_id AS old_company_id, coalesce(survivor, p.company_id) AS company_id,
    coalesce(old_count, 0) AS old_skill_count, coalesce(ids, []) AS skill_ids
FROM fact_job_postings p
LEFT JOIN ({survivor_mapping_sql("dim_company", "company_id", "company_name")}) USING (company_id)
LEFT JOIN (
    SELECT job_id, count(DISTINCT skill_id) AS old_count,
        list_sort(list(DISTINCT coalesce(survivor, skill_id))) AS ids
    FROM bridge_job_skills
    LEFT JOIN ({survivor_mapping_sql("dim_skills", "skill_id", "skill_name", "skill_type")}) USING (skill_id)
    GROUP BY job_id
) USING (job_id)
"""
