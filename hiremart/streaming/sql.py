"""DuckDB reference queries for the streaming jobs' expected final state, used by the tests."""

from hiremart.maintenance.sql import CURRENT_PAIRS, CURRENT_POSTINGS
from hiremart.marts.sql import valid_demand_sql

POSTINGS_WITH_LAST_CHANGE = f"""
SELECT *, (SELECT max(change_id) FROM posting_changes WHERE job_id = p.job_id) AS last_change_id
FROM ({CURRENT_POSTINGS}) p
"""

CURRENT_DEMAND = valid_demand_sql(CURRENT_POSTINGS, CURRENT_PAIRS)

HOURLY_CHANGE_COUNTS = """
SELECT date_trunc('hour', changed_at) AS window_start, op, count(*) AS changes,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM posting_changes) GROUP BY ALL
"""

SKILLS_IN_TIME = """
SELECT change_id, c.job_id, c.received_at, count(DISTINCT skill_id) AS skills_in_time
FROM posting_changes c LEFT JOIN new_job_skills s ON s.job_id = c.job_id
    AND s.received_at BETWEEN c.received_at - INTERVAL 1 HOUR AND c.received_at + INTERVAL 1 HOUR
WHERE op = 'insert' GROUP BY ALL
"""
