"""Tests for loading CSV directories that mix empty part files with a file that Spark splits."""

from __future__ import annotations

import pytest

from hiremart.loading import queries as loading
from hiremart.runtime.filesystem import Location
from hiremart.sources import deliveries
from hiremart.sources.csv_tables import write_csv
from tests.builders import write_dataset
from tests.comparison import assert_rows


@pytest.fixture
def with_empty_parts(spark, tmp_path, settings, monkeypatch) -> str:
    """Create a dataset of 1,000 postings, with empty part files added to each CSV directory."""

    def write_csv_with_empty_parts(df, path: str) -> None:
        write_csv(df, path)
        for part in range(4):
            Location(spark, f"{path}/empty-{part}.csv").create_text("")

    monkeypatch.setattr(deliveries, "write_csv", write_csv_with_empty_parts)
    settings({"spark.sql.files.openCostInBytes": 8000})
    return write_dataset(
        tmp_path, {"raw_postings": [{"job_id": str(n)} for n in range(1000)]}
    )


def test_loads_postings_with_empty_part_files(spark, with_empty_parts):
    postings_df = loading.load_fact_job_postings(spark, with_empty_parts)
    assert_rows(postings_df.select("job_id"), [(n,) for n in range(1000)])


def test_load_report_counts_all_records_with_empty_part_files(spark, with_empty_parts):
    report_df = loading.warehouse_load(spark, with_empty_parts).select(
        "source_rows", "loaded_rows"
    )
    assert_rows(report_df, [(0, 0), (0, 0), (0, 0), (1000, 1000)])
