"""DuckDB reference queries that give the tests the expected mart contents for a dataset."""

from hiremart.maintenance.sql import (
    CURRENT_PAIRS,
    CURRENT_POSTINGS,
    changed_columns_sql,
    apply_changes_sql,
)
from hiremart.tables import SKILL_DEMAND, STAGING


def flat_mart_sql(postings: str, pairs: str) -> str:
    return f"""
    SELECT p.*, c.company_id AS company_id_1, c.company_name, coalesce(
        (SELECT list({{'skill_type': skill_type, 'skill_name': skill_name}}
                     ORDER BY skill_type NULLS FIRST, skill_name NULLS FIRST)
         FROM ({pairs}) b LEFT JOIN dim_skills USING (skill_id) WHERE b.job_id = p.job_id),
        [{{'skill_type': NULL, 'skill_name': NULL}}]) AS skills_and_types
    FROM ({postings}) p LEFT JOIN dim_company c ON c.company_id = p.company_id
    """


def demand_sql(postings: str, pairs: str) -> str:
    return f"""
    SELECT skill_id, date_trunc('month', job_posted_date)::DATE AS month_start_date,
        job_title_short,
        count(*)::INT AS total_postings_count,
        (count(*) FILTER (NOT job_work_from_home))::INT AS onsite_postings_count,
        (count(*) FILTER (job_work_from_home))::INT AS remote_postings_count,
        (count(*) FILTER (job_health_insurance))::INT AS health_insurance_postings_count,
        (count(*) FILTER (job_no_degree_mention))::INT AS no_degree_mention_postings_count
    FROM ({postings}) JOIN ({pairs}) USING (job_id) GROUP BY ALL
    """


def valid_demand_sql(postings: str, pairs: str) -> str:
    return f"""
    FROM ({demand_sql(postings, pairs)}) SEMI JOIN dim_skills USING (skill_id)
    WHERE month_start_date IS NOT NULL AND job_title_short IS NOT NULL
    """


def scored_postings_sql(postings: str) -> str:
    return f"""
    SELECT p.*, middle AS median_salary_for_title,
        job_work_from_home IS TRUE AS is_remote,
        job_no_degree_mention IS TRUE AS no_degree_required,
        job_health_insurance IS TRUE AS has_health_insurance,
        (salary_year_avg > middle) IS TRUE AS pays_above_title_median,
        is_remote::INT + no_degree_required::INT + has_health_insurance::INT
            + pays_above_title_median::INT AS opportunity_score,
        ['Low', 'Low', 'Medium', 'High', 'High'][opportunity_score + 1] AS opportunity_tier
    FROM ({postings}) p JOIN (
        SELECT job_title_short AS title, quantile_cont(salary_year_avg, 0.5) AS middle
        FROM ({postings}) GROUP BY ALL
    ) ON title IS NOT DISTINCT FROM job_title_short
    """


def snapshot_sql(postings: str, as_of: str) -> str:
    return f"""
    SELECT {", ".join(STAGING.columns)}, DATE '{as_of}' AS snapshot_date FROM ({scored_postings_sql(postings)})
    """


def refreshed_snapshot_sql(target: str, source: str) -> str:
    return f"""
    SELECT unnest(if(a.opportunity_tier = b.opportunity_tier, a, b))
    FROM ({target}) a RIGHT JOIN ({source}) b ON a.job_id = b.job_id
    """


def change_set_sql(
    target: str, source: str, key: tuple[str, ...], compare_columns: list[str]
) -> str:
    return f"""
    SELECT CASE WHEN a.{key[0]} IS NULL THEN 'INSERT' WHEN b.{key[0]} IS NULL THEN 'DELETE'
        ELSE 'UPDATE' END AS merge_action, unnest(if(b.{key[0]} IS NULL, a, b))
    FROM ({target}) a FULL JOIN ({source}) b ON {" AND ".join(f"a.{k} = b.{k}" for k in key)}
    WHERE {changed_columns_sql(compare_columns)} <> ''
    """


def replayed_snapshot_sql(snapshot: str, *days: str) -> str:
    for day in days:
        received_changes = f"(FROM posting_changes WHERE received_at < '{day}')"
        snapshot = refreshed_snapshot_sql(
            snapshot,
            snapshot_sql(apply_changes_sql("fact_job_postings", received_changes), day),
        )
    return snapshot


STORED_POSTINGS = "FROM fact_job_postings"
STORED_PAIRS = "FROM bridge_job_skills"

FLAT_POSTINGS = flat_mart_sql(STORED_POSTINGS, STORED_PAIRS)

UPDATED_FLAT_POSTINGS = flat_mart_sql(CURRENT_POSTINGS, CURRENT_PAIRS)

POSTING_SKILL_ROWS = """
SELECT job_id, skill_id, job_title_short, job_posted_date, company_name, skill_name, skill_type
FROM fact_job_postings LEFT JOIN bridge_job_skills USING (job_id)
LEFT JOIN dim_skills USING (skill_id) LEFT JOIN dim_company USING (company_id)
"""

POSTINGS_WITH_TWO_SKILLS_AND_NO_CLOUD = f"""
SELECT job_id, job_title_short, company_name, count(*)::INT AS skill_count
FROM ({POSTING_SKILL_ROWS}) GROUP BY ALL
HAVING bool_or(skill_name = 'quervel') AND bool_or(skill_name = 'sarnith')
    AND count(*) FILTER (skill_type = 'cloud') = 0
"""

MONTHLY_DEMAND = demand_sql(STORED_POSTINGS, STORED_PAIRS)

DEMAND_CHANGES = change_set_sql(
    valid_demand_sql(STORED_POSTINGS, STORED_PAIRS),
    valid_demand_sql(CURRENT_POSTINGS, CURRENT_PAIRS),
    SKILL_DEMAND.key,
    SKILL_DEMAND.attributes,
)

POSTING_MONTHS = """
SELECT day AS month_start_date, year(day)::INT AS year, month(day)::INT AS month,
    quarter(day)::INT AS quarter, format('Q-{}', quarter(day)) AS quarter_name,
    format('{}-Q{}', year(day), quarter(day)) AS year_quarter
FROM (SELECT DISTINCT date_trunc('month', job_posted_date)::DATE AS day FROM fact_job_postings)
WHERE day IS NOT NULL
"""

SCORED_POSTINGS = scored_postings_sql(STORED_POSTINGS)

SCORED_CURRENT_POSTINGS = scored_postings_sql(CURRENT_POSTINGS)

POSTINGS_WITH_TITLE_MEDIAN = f"""
SELECT job_id, job_title_short, salary_year_avg, median_salary_for_title FROM ({SCORED_POSTINGS})
"""

POSTING_SCORES = f"""
SELECT job_id, is_remote, no_degree_required, has_health_insurance, pays_above_title_median,
    opportunity_score, opportunity_tier
FROM ({SCORED_POSTINGS})
"""

POSTINGS_PER_TIER = f"""
SELECT opportunity_tier, count(*) AS posting_count FROM ({SCORED_POSTINGS}) GROUP BY ALL
"""

INITIAL_SNAPSHOT = snapshot_sql(STORED_POSTINGS, "2025-01-01")

REBUILT_SNAPSHOT = snapshot_sql(CURRENT_POSTINGS, "2025-01-15")

REFRESHED_SNAPSHOT = refreshed_snapshot_sql(INITIAL_SNAPSHOT, REBUILT_SNAPSHOT)

SNAPSHOT_CHANGES = change_set_sql(
    INITIAL_SNAPSHOT, REBUILT_SNAPSHOT, ("job_id",), ["opportunity_tier"]
)

REPLAYED_SNAPSHOT = f"""
SELECT job_id, salary_year_avg, opportunity_score, opportunity_tier, snapshot_date
FROM ({replayed_snapshot_sql(INITIAL_SNAPSHOT, "2025-01-05", "2025-01-10", "2025-01-15")})
"""

REFRESH_COUNTS = f"""
SELECT count(a.job_id) AS previous_row_count,
    count(*) - count(a.job_id) AS inserted_rows, count(*) - count(b.job_id) AS deleted_rows,
    count(b.job_id) AS staging_row_count, count(b.job_id) AS mart_row_count
FROM fact_job_postings a FULL JOIN ({CURRENT_POSTINGS}) b ON a.job_id = b.job_id
"""

STALE_SNAPSHOT_ROWS = f"""
SELECT job_id, opportunity_tier, a.opportunity_score AS stored_score,
    b.opportunity_score AS fresh_score, {changed_columns_sql(STAGING.attributes[:-2])} AS stale_columns
FROM ({INITIAL_SNAPSHOT}) a JOIN ({REBUILT_SNAPSHOT}) b USING (job_id, opportunity_tier)
WHERE stale_columns <> ''
"""

TIER_TRANSITIONS = f"""
SELECT coalesce(a.opportunity_tier, 'None') AS old_tier,
    coalesce(b.opportunity_tier, 'None') AS new_tier, count(*) AS postings,
    count(*) FILTER (job_id NOT IN (SELECT job_id FROM posting_changes)) AS untouched_postings
FROM ({INITIAL_SNAPSHOT}) a FULL JOIN ({REBUILT_SNAPSHOT}) b USING (job_id) GROUP BY 1, 2
"""

TIERS_AFTER_REFRESH = f"""
SELECT opportunity_tier, count(*) AS posting_count,
    count(*) FILTER (snapshot_date = '2025-01-15') AS refreshed_count,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS size_rank
FROM ({REFRESHED_SNAPSHOT}) GROUP BY opportunity_tier
"""

# All columns except ``row_text``, whose format is Spark-specific.
MART_PREVIEW_ROWS = f"""
WITH used AS (
    FROM fact_job_postings WHERE job_posted_date IS NOT NULL AND job_title_short IS NOT NULL
), pairs AS (
    SELECT DISTINCT * FROM bridge_job_skills SEMI JOIN dim_skills USING (skill_id)
), marts (table_name, shown, job_id, skill_id, month_start_date, label, pair_count) AS (
    SELECT 'flat_mart.job_postings', 10, job_id, NULL, NULL, company_name,
        (SELECT count(*) FROM pairs WHERE pairs.job_id = used.job_id)
    FROM used LEFT JOIN dim_company USING (company_id)
    UNION ALL SELECT 'skills_mart.dim_skills', 5, NULL, skill_id, NULL, skill_name, NULL
    FROM dim_skills
    UNION ALL SELECT DISTINCT 'skills_mart.dim_date_month', 5, NULL, NULL,
        date_trunc('month', job_posted_date)::DATE AS day, year(day) || '-Q' || quarter(day), NULL
    FROM used
    UNION ALL SELECT 'skills_mart.fact_skill_demand_monthly', 5, NULL, skill_id, month_start_date,
        job_title_short, total_postings_count
    FROM ({demand_sql("FROM used", "FROM pairs")})
)
SELECT table_name,
    (row_number() OVER (whole ORDER BY job_id, skill_id, month_start_date, label))::INT AS row_no,
    count(*) OVER whole AS table_rows, * EXCLUDE (table_name, shown)
FROM marts WINDOW whole AS (PARTITION BY table_name) QUALIFY row_no <= shown
"""
