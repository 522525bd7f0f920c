"""Brute-force DuckDB reference queries that the tests use to verify the exact jobs."""

from string import ascii_lowercase, ascii_uppercase


def words(pattern: str) -> str:
    lowered = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"regexp_extract_all({lowered}, '{pattern}')"


TERMS = words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {TERMS} AS words FROM documents
), items AS (
    SELECT item_id, {TERMS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, words[start + 1:start + size] AS phrase
    FROM items, unnest(range(len(words) - size + 1)) AS starts(start) WHERE size > 0
), phrases AS (
    SELECT doc_id, unnest([{{'start': start, 'phrase': words[start + 1:start + size]}}
                           FOR start IN range(len(words) - size + 1)], max_depth := 2)
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list(DISTINCT item_id::VARCHAR) AS quoted
    FROM (SELECT *, unnest(range(start, start + size)) AS place
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(quoted), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(quoted), ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, if(len(words) < 2, words,
        list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])) AS shingles
    FROM (SELECT doc_id, {words(r"[^\x20\x09-\x0D]+")} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY source, target, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""
