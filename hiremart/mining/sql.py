"""Brute-force DuckDB reference queries that give the mining jobs' expected results in tests."""

_DISTINCT_PAIRS = "(SELECT DISTINCT * FROM bridge_job_skills)"

SKILL_COOCCURRENCES = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY skill_id) AS postings FROM {_DISTINCT_PAIRS})
SELECT a.skill_id AS skill_a, b.skill_id AS skill_b, count(*) AS postings_both,
    a.postings AS postings_a, b.postings AS postings_b
FROM sized a JOIN sized b ON a.job_id = b.job_id AND a.skill_id < b.skill_id GROUP BY ALL
"""

SKILL_PAIR_LIFTS = f"""
SELECT *, postings_both * (SELECT count(DISTINCT job_id) FROM bridge_job_skills)
    / postings_a / postings_b AS lift
FROM ({SKILL_COOCCURRENCES}) WHERE postings_both >= 5
"""

SKILL_FAMILIES = f"""
WITH RECURSIVE links AS (
    SELECT unnest([skill_a, skill_b]) AS skill_id, unnest([skill_b, skill_a]) AS neighbour
    FROM ({SKILL_COOCCURRENCES}) WHERE postings_both >= 0.07 * (postings_a + postings_b - postings_both)
), reached (origin, skill_id) AS (
    SELECT DISTINCT skill_id, skill_id FROM bridge_job_skills
    UNION SELECT origin, neighbour FROM reached JOIN links USING (skill_id)
), families AS (
    SELECT skill_id, min(origin) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
)
SELECT families.*, family_postings FROM families JOIN (
    SELECT family_id, count(DISTINCT job_id) AS family_postings
    FROM bridge_job_skills JOIN families USING (skill_id) GROUP BY ALL
) USING (family_id)
"""

FREQUENT_SKILL_SETS = f"""
WITH RECURSIVE total AS (SELECT count(DISTINCT job_id) FROM bridge_job_skills),
held (job_id, ids) AS (
    SELECT job_id, [skill_id] FROM {_DISTINCT_PAIRS}
    UNION ALL
    SELECT job_id, list_append(ids, skill_id)
    FROM held JOIN {_DISTINCT_PAIRS} USING (job_id) WHERE skill_id > ids[-1] AND len(ids) < 5
    QUALIFY count(*) OVER (PARTITION BY ids, skill_id) >= greatest(5, 0.002 * (FROM total))
)
SELECT array_to_string(ids, ',') AS skill_ids, len(ids)::INT AS set_size, count(*) AS postings,
    count(*) / (FROM total) AS support
FROM held WHERE len(ids) >= 2 GROUP BY ids
"""

COMPANY_GROUPS = """
WITH RECURSIVE records AS (
    SELECT TRY_CAST(company_id AS BIGINT) AS id, nullif(link, '') AS link,
        nullif(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ,.', 'abcdefghijklmnopqrstuvwxyz'), '')
            AS name_key
    FROM raw_companies WHERE regexp_full_match(company_id, ' *[+-]?[0-9]+ *') AND id IS NOT NULL
), links (id, neighbour) AS (
    SELECT a.id, b.id FROM records a JOIN records b USING (name_key)
    UNION SELECT a.id, b.id FROM records a JOIN records b USING (link)
), reached (origin, id) AS (
    SELECT DISTINCT id, id FROM records
    UNION SELECT origin, neighbour FROM reached JOIN links USING (id)
)
SELECT id AS company_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

CENTRALITY_SCORES = """
WITH RECURSIVE asks AS (
    SELECT {'type': 'company', 'id': company_id} AS company,
        {'type': 'skill', 'id': skill_id} AS skill, count(*) AS strength
    FROM fact_job_postings JOIN bridge_job_skills USING (job_id)
    WHERE company_id IS NOT NULL GROUP BY ALL
), edges (sender, node, strength) AS (
    FROM asks UNION ALL SELECT skill, company, strength FROM asks
), nodes AS (
    SELECT node, sum(strength)::BIGINT AS weight,
        0.5 / count(*) OVER (PARTITION BY node.type) AS base
    FROM edges GROUP BY node
), scores (iteration, sender, sender_weight, score) AS (
    SELECT 0, node, weight, base FROM nodes
    UNION ALL
    SELECT iteration + 1, node, weight, 0.15 * base + 0.85 * sum(score * strength / sender_weight)
    FROM scores JOIN edges USING (sender) JOIN nodes USING (node)
    WHERE iteration < 10 GROUP BY iteration, node, weight, base
)
SELECT sender.type AS node_type, sender.id AS node_id, sender_weight AS weight, score
FROM scores WHERE iteration = 10
"""
