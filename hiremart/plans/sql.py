"""DuckDB reference SQL for builds and run reports. Provides the expected results for tests."""

from hiremart.loading.sql import LOADED_PAIRS, LOADED_POSTINGS
from hiremart.maintenance.sql import CURRENT_POSTINGS
from hiremart.marts.sql import MONTHLY_DEMAND, POSTING_MONTHS, scored_postings_sql
from hiremart.quality.sql import ORPHAN_KEYS

BUILD_LOG = f"""
WITH size AS (SELECT count(*) FROM fact_job_postings), failure AS (
    SELECT CASE
        WHEN EXISTS (FROM ({ORPHAN_KEYS})
                     WHERE child_table IN ('fact_job_postings', 'bridge_job_skills')) THEN 2
        WHEN EXISTS (SELECT * FROM bridge_job_skills GROUP BY ALL HAVING count(*) > 1) THEN 2
        WHEN EXISTS (FROM fact_job_postings WHERE job_posted_date IS NULL)
            OR EXISTS (FROM ({MONTHLY_DEMAND}) WHERE coalesce(job_title_short, '') = '') THEN 4
        ELSE 7 END AS step
)
SELECT step_name, table_name, if(step = (FROM failure), 'FAILED', 'SUCCESS') AS status,
    if(step < (FROM failure), table_size, NULL) AS rows_affected
FROM (VALUES
    (1, 'create_tables_dw', NULL, NULL),
    (2, 'load_schema_dw', 'fact_job_postings', (FROM size)),
    (3, 'flat_mart', 'flat_mart.job_postings', (FROM size)),
    (4, 'skills_mart', 'skills_mart.dim_skills', (SELECT count(*) FROM dim_skills)),
    (4, 'skills_mart', 'skills_mart.dim_date_month', (SELECT count(*) FROM ({POSTING_MONTHS}))),
    (4, 'skills_mart', 'skills_mart.fact_skill_demand_monthly',
        (SELECT count(*) FROM ({MONTHLY_DEMAND}))),
    (5, 'opportunity_mart', 'opportunity_mart.snapshot_job_opportunity', (FROM size)),
    (6, 'update_opportunity_mart', 'staging_job_opportunities', (FROM size)),
    (6, 'update_opportunity_mart', 'opportunity_mart.snapshot_job_opportunity', (FROM size))
) AS steps (step, step_name, table_name, table_size)
WHERE step <= (FROM failure)
"""

DELIVERED_MARTS_BY_TITLE = f"""
WITH kept AS (
    FROM ({LOADED_POSTINGS}) WHERE job_posted_date IS NOT NULL AND job_title_short IS NOT NULL
)
SELECT job_title_short, count(*) AS postings, coalesce(sum(pairs), 0)::BIGINT AS skill_mentions,
    count(*) FILTER (opportunity_tier = 'High') AS high_postings,
    count(*) FILTER (opportunity_tier = 'Medium') AS medium_postings,
    count(*) FILTER (opportunity_tier = 'Low') AS low_postings
FROM ({scored_postings_sql("FROM kept")})
LEFT JOIN (SELECT job_id, count(*) AS pairs FROM ({LOADED_PAIRS}) GROUP BY ALL) USING (job_id)
GROUP BY ALL
"""

ROW_COUNTS_AFTER_REFRESH_STEP = f"""
WITH size AS (SELECT count(*) FROM ({CURRENT_POSTINGS}))
FROM (VALUES
    ('fact_job_postings', (FROM size), false),
    ('flat_mart.job_postings', (SELECT count(*) FROM fact_job_postings), false),
    ('staging_job_opportunities', (FROM size), true),
    ('opportunity_mart.snapshot_job_opportunity', (FROM size), true)
) AS sizes (table_name, row_count, logged)
"""

STEP_EXECUTIONS = """
SELECT run_id, step_name, bool_or(status = 'FAILED') AS failed, min(started_at) AS started_at,
    max(finished_at) AS finished_at, max(duration_sec) AS seconds
FROM run_log GROUP BY ALL
"""

RUN_HISTORY = f"""
SELECT run_id, if(bool_or(failed), 'FAILED', 'SUCCESS') AS status, count(*) AS steps_run,
    (SELECT step_name FROM run_log l WHERE l.run_id = e.run_id AND l.status = 'FAILED'
     ORDER BY l.started_at, l.step_name LIMIT 1) AS failed_step,
    min(started_at) AS started_at, max(finished_at) AS finished_at, sum(seconds) AS busy_sec
FROM ({STEP_EXECUTIONS}) e GROUP BY run_id
"""

MONTHLY_STEP_DURATIONS = f"""
SELECT step_name, date_trunc('month', started_at)::DATE AS month_start_date,
    count(*) AS executions, count(*) FILTER (failed) AS failures,
    quantile_cont(seconds, 0.5) FILTER (NOT failed) AS median_sec,
    quantile_cont(seconds, 0.95) FILTER (NOT failed) AS p95_sec,
    max(seconds) FILTER (NOT failed) AS max_sec
FROM ({STEP_EXECUTIONS}) GROUP BY ALL
"""

ROW_COUNT_REGRESSIONS = """
SELECT *, lag(run_id) OVER series AS previous_run_id,
    lag(rows_affected) OVER series AS previous_rows
FROM (
    SELECT run_id, step_name, table_name, min(started_at) AS started_at,
        max(rows_affected) AS rows_affected
    FROM run_log WHERE status = 'SUCCESS' AND table_name IS NOT NULL AND rows_affected IS NOT NULL
    GROUP BY ALL)
WINDOW series AS (PARTITION BY step_name, table_name ORDER BY started_at, run_id)
QUALIFY rows_affected < 0.9 * previous_rows
"""

FAILURE_RECOVERIES = f"""
SELECT f.run_id, f.step_name, f.finished_at AS failed_at, s.run_id AS recovered_by,
    (epoch_us(s.finished_at) - epoch_us(f.finished_at)) / 1e6 AS recovery_sec
FROM ({STEP_EXECUTIONS}) f LEFT JOIN ({STEP_EXECUTIONS}) s
    ON s.step_name = f.step_name AND NOT s.failed AND s.started_at >= f.finished_at
WHERE f.failed
QUALIFY row_number() OVER (PARTITION BY f.run_id, f.step_name ORDER BY s.started_at, s.run_id) = 1
"""
