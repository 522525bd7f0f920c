"""DuckDB reference queries that compute a dataset's expected load results for the tests."""

from collections.abc import Callable

from hiremart.sources.deliveries import (
    COMPANY_FILE,
    PAIR_FILE,
    POSTING_FILE,
    SKILL_FILE,
    SOURCE_FILES,
    SourceFile,
)

_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "boolean": "[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]",
    "double": r"[+-]?\d+(\.\d+)?",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}
_SOURCE_BY_TABLE = {source.table: source for source in SOURCE_FILES}


def _field_text_sql(field: str, dtype: str) -> str:
    return (
        f"nullif(r.{field}, '')"
        if dtype == "string"
        else f"nullif(trim(r.{field}, ' '), '')"
    )


def _parse_field_sql(field: str, dtype: str) -> str:
    text = _field_text_sql(field, dtype)
    if dtype == "string":
        return text
    is_valid = (
        f"regexp_full_match({text}, '{_PATTERNS[dtype]}') AND {text} NOT LIKE '0000-%'"
    )
    return f"if({is_valid}, TRY_CAST({text} AS {dtype.removesuffix('_ntz')}), NULL)"


def _is_malformed_sql(field: str, dtype: str) -> str:
    return f"({_field_text_sql(field, dtype)} IS NOT NULL AND {_parse_field_sql(field, dtype)} IS NULL)"


def typed(source: SourceFile) -> str:
    """Build a query for each record's typed values and ``malformed`` and ``null_key`` flags."""
    types = source.table.columns
    headers = source.headers
    return f"""
    SELECT {", ".join(f"{_parse_field_sql(headers[name], types[name])} AS {name}" for name in types)},
        {" OR ".join(_is_malformed_sql(headers[name], types[name]) for name in types)} AS malformed,
        {" OR ".join(f"{_parse_field_sql(k, 'bigint')} IS NULL" for k in source.table.key)} AS null_key
    FROM {source.raw_table.name} r
    """


def _is_orphan_sql(
    source: SourceFile, build_parent_sql: Callable[[SourceFile], str]
) -> str:
    conditions = [
        f"{key} IS NOT NULL AND {key} NOT IN "
        f"(SELECT {key} FROM ({build_parent_sql(_SOURCE_BY_TABLE[parent])}) WHERE {key} IS NOT NULL)"
        for parent in source.table.parents
        for key in parent.key
    ]
    return " OR ".join(conditions) or "false"


def classify_records_sql(source: SourceFile) -> str:
    """Build a query for each record's typed values and load ``outcome``."""
    columns = ", ".join(source.table.columns)
    key = ", ".join(source.table.key)
    return f"""
    SELECT {columns}, coalesce(fault, CASE
        WHEN count(DISTINCT row({columns})) OVER same_key > 1 THEN 'conflicting'
        WHEN row_number() OVER same_key > 1 THEN 'repeated' ELSE 'loaded' END) AS outcome
    FROM (
        SELECT *, CASE WHEN malformed THEN 'malformed' WHEN null_key THEN 'null_key'
            WHEN {_is_orphan_sql(source, loaded)} THEN 'orphan' END AS fault
        FROM ({typed(source)}))
    WINDOW same_key AS (PARTITION BY {key}, fault)
    """


def loaded(source: SourceFile) -> str:
    return f"SELECT * EXCLUDE (outcome) FROM ({classify_records_sql(source)}) WHERE outcome = 'loaded'"


LOADED_COMPANIES = loaded(COMPANY_FILE)
LOADED_SKILLS = loaded(SKILL_FILE)
LOADED_POSTINGS = loaded(POSTING_FILE)
LOADED_PAIRS = loaded(PAIR_FILE)

RECORD_OUTCOMES = "UNION ALL".join(f"""
    SELECT '{source.table.name}' AS table_name, count(*) AS source_rows,
        count(*) FILTER (outcome = 'malformed') AS malformed_rows,
        count(*) FILTER (outcome = 'null_key') AS null_key_rows,
        count(*) FILTER (outcome = 'orphan') AS orphan_rows,
        count(*) FILTER (outcome = 'conflicting') AS conflicting_rows,
        count(*) FILTER (outcome = 'loaded') AS loaded_rows,
        count(*) FILTER (outcome = 'repeated') AS repeated_rows
    FROM ({classify_records_sql(source)})
    """ for source in SOURCE_FILES)

_VIOLATION_COUNTS = "UNION ALL".join(f"""
    SELECT '{source.table.name}' AS table_name, {load_order} AS load_order, count(*) AS source_rows,
        count(*) FILTER (malformed OR null_key OR sharing > 1 OR {_is_orphan_sql(source, typed)})
            AS violating_rows
    FROM (
        SELECT *, count(*) OVER (PARTITION BY {", ".join(source.table.key)}) AS sharing
        FROM ({typed(source)}))
    """ for load_order, source in enumerate(SOURCE_FILES, start=1))

STRICT_LOAD_OUTCOMES = f"""
SELECT *, CASE WHEN sum(violating_rows) OVER (ORDER BY load_order) > violating_rows THEN 'SKIPPED'
    WHEN violating_rows > 0 THEN 'FAILED' ELSE 'LOADED' END AS status
FROM ({_VIOLATION_COUNTS})
"""

FIELD_PROFILE = "UNION ALL".join(f"""
    SELECT '{source.raw_table.name}' AS source_table, '{field}' AS column_name,
        count(*) FILTER ({_field_text_sql(field, dtype)} IS NULL) AS null_values,
        count(*) FILTER ({_is_malformed_sql(field, dtype)}) AS malformed_values,
        count(DISTINCT {field}) AS distinct_values, max(length({field}))::INT AS max_length
    FROM {source.raw_table.name} r
    """ for source in SOURCE_FILES for field, dtype in source.field_types.items())

DUPLICATE_POSTING_IDS = f"""
SELECT job_id, count(*) AS row_count, count(DISTINCT keyed) AS version_count
FROM (SELECT * REPLACE ({_parse_field_sql("job_id", "bigint")} AS job_id) FROM raw_postings r) AS keyed
WHERE job_id IS NOT NULL GROUP BY job_id HAVING row_count > 1
"""
