"""DuckDB reference queries that produce the expected test results for the exact reports."""

from hiremart.marts.sql import MONTHLY_DEMAND, SCORED_POSTINGS

_POSTING_SKILL_JOIN = "fact_job_postings JOIN bridge_job_skills USING (job_id)"
_MONTH = "date_trunc('month', job_posted_date)::DATE"
_RANKING_ORDER = "opportunity_score DESC, salary_year_avg DESC NULLS LAST, job_id"

MONTHLY_SKILL_TREND = f"""
WITH months AS (
    SELECT {_MONTH} AS month_start_date, count(*) AS total
    FROM fact_job_postings WHERE job_posted_date IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT skill_id, {_MONTH} AS month_start_date, count(*) AS asked
    FROM {_POSTING_SKILL_JOIN} WHERE job_posted_date IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT skill_id, month_start_date, coalesce(asked, 0) AS postings, postings / total AS share
    FROM (SELECT *, unnest((SELECT list(DISTINCT skill_id) FROM cells)) AS skill_id FROM months)
    LEFT JOIN cells USING (skill_id, month_start_date)
)
SELECT a.*, a.postings - b.postings AS postings_change
FROM grid a LEFT JOIN grid b
    ON a.skill_id = b.skill_id AND a.month_start_date = b.month_start_date + INTERVAL 1 MONTH
"""

SHARE_FORECAST = f"""
WITH lines AS (
    SELECT skill_id, regr_slope(share, x) AS slope, regr_intercept(share, x) AS intercept,
        max(x) AS last_x, max(month_start_date) AS last_month
    FROM (
        SELECT *, 12 * year(month_start_date) + month(month_start_date) AS x
        FROM ({MONTHLY_SKILL_TREND}))
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT skill_id, (last_month + to_months(ahead))::DATE AS month_start_date,
    least(greatest(intercept + slope * (last_x + ahead), 0), 1) AS forecast_share
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM lines)
"""

TOP_SKILLS_BY_TITLE = f"""
SELECT job_title_short, year, row_number() OVER (
        PARTITION BY job_title_short, year ORDER BY postings DESC, skill_id)::INT AS place,
    skill_id, skill_name, postings
FROM (
    SELECT job_title_short, year(job_posted_date)::INT AS year, skill_id, skill_name,
        count(*) AS postings
    FROM {_POSTING_SKILL_JOIN} JOIN dim_skills USING (skill_id) GROUP BY ALL)
WHERE job_title_short IS NOT NULL AND year IS NOT NULL QUALIFY place <= 10
"""

DEMAND_ROLLUP = f"""
SELECT skill_id, period, title AS job_title_short,
    sum(COLUMNS('(.*_postings_count)'))::BIGINT AS "\\1"
FROM (
    SELECT *, unnest([job_title_short, NULL]) AS title FROM (
        SELECT *, unnest([
            year(month_start_date) || '-Q' || quarter(month_start_date),
            year(month_start_date)::VARCHAR, 'all']) AS period
        FROM ({MONTHLY_DEMAND})
        WHERE month_start_date IS NOT NULL AND job_title_short IS NOT NULL))
GROUP BY 1, 2, 3
"""

SHARE_CHANGES_BY_TITLE = """
WITH titled AS (
    SELECT job_id, job_title_short, year(job_posted_date) AS year,
        count(*) FILTER (year = 2023) OVER (PARTITION BY job_title_short) AS all_2023,
        count(*) FILTER (year = 2024) OVER (PARTITION BY job_title_short) AS all_2024
    FROM fact_job_postings WHERE job_title_short IS NOT NULL
)
SELECT job_title_short, skill_id, count(*) FILTER (year = 2023) AS postings_2023,
    count(*) FILTER (year = 2024) AS postings_2024, postings_2023 / max(all_2023) AS share_2023,
    postings_2024 / nullif(max(all_2024), 0) AS share_2024, share_2024 / share_2023 AS share_ratio
FROM titled JOIN bridge_job_skills USING (job_id) GROUP BY 1, 2 HAVING postings_2023 >= 10
"""

MONTHLY_TYPE_DEMAND = f"""
SELECT skill_type, {_MONTH} AS month_start_date, count(*) AS skill_mentions,
    count(DISTINCT job_id) AS postings, count(DISTINCT company_id) AS companies
FROM {_POSTING_SKILL_JOIN} LEFT JOIN dim_skills USING (skill_id)
WHERE job_posted_date IS NOT NULL GROUP BY ALL
"""

PAY_BY_TITLE_AND_SKILL = f"""
SELECT job_title_short, skill_id, skill_name, count(*) AS salaried_postings,
    avg(salary_year_avg) AS mean_salary, quantile_cont(salary_year_avg, 0.5) AS median_salary,
    max(median_salary_for_title) AS title_median,
    median_salary / nullif(title_median, 0) AS pay_ratio
FROM ({SCORED_POSTINGS}) JOIN bridge_job_skills USING (job_id) LEFT JOIN dim_skills USING (skill_id)
WHERE salary_year_avg IS NOT NULL GROUP BY 1, 2, 3 HAVING salaried_postings >= 5
"""

PAY_BANDS = """
SELECT job_title_short, job_country, pay_basis, count(*) AS postings, min(pay) AS lowest,
    quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50,
    quantile_cont(pay, 0.75) AS p75, max(pay) AS highest
FROM (
    SELECT *, 'year' AS pay_basis, salary_year_avg AS pay FROM fact_job_postings
    UNION ALL SELECT *, 'hour', salary_hour_avg FROM fact_job_postings)
WHERE pay IS NOT NULL GROUP BY ALL
"""

TOP_OPPORTUNITIES = f"""
SELECT row_number() OVER (ORDER BY {_RANKING_ORDER})::INT AS place, job_id, company_name,
    job_title_short, salary_year_avg, opportunity_score, opportunity_tier
FROM ({SCORED_POSTINGS}) LEFT JOIN dim_company USING (company_id) QUALIFY place <= 100
"""

TOP_POSTINGS_PER_MARKET = f"""
SELECT job_title_short, job_country, row_number() OVER (
        PARTITION BY job_title_short, job_country ORDER BY {_RANKING_ORDER})::INT AS place,
    job_id, salary_year_avg, opportunity_score, opportunity_tier
FROM ({SCORED_POSTINGS}) WHERE job_title_short IS NOT NULL AND job_country IS NOT NULL
QUALIFY place <= 3
"""

MONTHLY_ADVANTAGE_SHARES = f"""
SELECT job_title_short, {_MONTH} AS month_start_date, count(*) AS postings,
    avg(is_remote::INT) AS remote_share, avg(no_degree_required::INT) AS no_degree_share,
    avg(has_health_insurance::INT) AS insured_share,
    avg(pays_above_title_median::INT) AS above_median_share,
    avg((opportunity_tier = 'High')::INT) AS high_share, avg(opportunity_score) AS mean_score
FROM ({SCORED_POSTINGS}) WHERE job_posted_date IS NOT NULL GROUP BY ALL
"""

TIERS_BY_SKILL = f"""
SELECT skill_id, skill_name, count(opportunity_tier) AS postings,
    count(*) FILTER (opportunity_tier = 'High') AS high_postings,
    count(*) FILTER (opportunity_tier = 'Medium') AS medium_postings,
    count(*) FILTER (opportunity_tier = 'Low') AS low_postings,
    avg(opportunity_score) AS mean_score
FROM dim_skills LEFT JOIN bridge_job_skills USING (skill_id)
LEFT JOIN ({SCORED_POSTINGS}) USING (job_id) GROUP BY ALL
"""

HIRING_PROFILES = f"""
WITH asked AS (SELECT company_id, skill_id, count(*) AS times FROM {_POSTING_SKILL_JOIN} GROUP BY ALL)
SELECT c.company_id, company_name, count(job_id) AS postings,
    count(*) FILTER (opportunity_score >= 3) AS high_postings,
    quantile_cont(salary_year_avg, 0.5) AS median_salary, max(job_posted_date) AS last_posted,
    (SELECT count(*) FROM asked WHERE company_id = c.company_id) AS distinct_skills,
    (SELECT first(skill_id ORDER BY times DESC, skill_id) FROM asked
     WHERE company_id = c.company_id) AS top_skill_id
FROM dim_company c LEFT JOIN ({SCORED_POSTINGS}) USING (company_id) GROUP BY 1, 2
"""

REPOST_CHAINS = """
WITH dated AS (
    SELECT job_id, company_id, job_title_long, job_location, job_posted_date AS posted
    FROM fact_job_postings
), gaps AS (
    SELECT *, posted > lag(posted) OVER advert + INTERVAL 720 HOURS AS breaks
    FROM dated WHERE COLUMNS(*) IS NOT NULL
    WINDOW advert AS (PARTITION BY company_id, job_title_long, job_location ORDER BY posted, job_id)
), chains AS (
    SELECT *, count(*) FILTER (breaks) OVER advert AS chain FROM gaps
    WINDOW advert AS (PARTITION BY company_id, job_title_long, job_location ORDER BY posted, job_id)
)
SELECT first(job_id ORDER BY posted, job_id) AS first_job_id,
    last(job_id ORDER BY posted, job_id) AS last_job_id, company_id, count(*) AS postings,
    min(posted) AS first_posted, max(posted) AS last_posted
FROM chains GROUP BY company_id, job_title_long, job_location, chain HAVING postings >= 2
"""

HIGH_PAYING_NON_FULL_TIME_JOBS = """
SELECT job_id, job_title_short, job_schedule_type, job_work_from_home, job_posted_date,
    salary_year_avg, salary_hour_avg
FROM fact_job_postings
WHERE year(job_posted_date) = 2024 AND job_work_from_home IS NOT TRUE
    AND job_schedule_type <> 'Full-time' AND (salary_year_avg >= 100000 OR salary_hour_avg > 50)
"""

LATEST_MONTH_POSTINGS = f"""
SELECT job_id, job_title_short, job_posted_date,
    (max(job_posted_date::DATE) OVER () - job_posted_date::DATE)::INT AS age_days,
    count(*) OVER () AS total_postings
FROM fact_job_postings QUALIFY {_MONTH} = max({_MONTH}) OVER ()
"""

ELEVENTH_PAGE = """
SELECT row_number() OVER (ORDER BY job_posted_date DESC NULLS LAST, job_id DESC) AS place,
    job_id, job_posted_date, job_title_long, company_id
FROM fact_job_postings QUALIFY place BETWEEN 1001 AND 1100
"""

POSTINGS_BY_TITLE_AND_PAY = """
SELECT row_number() OVER (
        ORDER BY job_title_short NULLS LAST, salary_year_avg DESC NULLS LAST, job_id
    ) AS sort_position, job_id, job_title_short, salary_year_avg, company_id, job_location
FROM fact_job_postings
"""

HEAVY_HITTER_EMPLOYERS = """
SELECT company_id, count(*) AS postings_estimate
FROM fact_job_postings WHERE company_id IS NOT NULL GROUP BY company_id
HAVING postings_estimate >= 0.005 * (SELECT count(company_id) FROM fact_job_postings)
"""
