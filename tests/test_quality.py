from __future__ import annotations

from hiremart.quality import queries, sql
from tests.builders import write_dataset
from tests.comparison import assert_query_matches, query_cases


@query_cases(
    (queries.row_count_report, sql.TABLE_ROW_COUNTS),
    (queries.preview_rows, sql.PREVIEW_ROWS),
    (queries.primary_key_violations, sql.PAIR_KEY_VIOLATIONS),
    (queries.foreign_key_violations, sql.ORPHAN_KEYS),
    (queries.not_null_violations, sql.MISSING_KEY_VALUES),
)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches(spark, query, expected, data_dirs)


def test_row_count_report_includes_empty_tables(spark, tmp_path):
    report = queries.row_count_report(spark, write_dataset(tmp_path, {}))
    assert report.select("row_count", "max_key").collect() == [(0, None)] * 4
