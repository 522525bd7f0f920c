from __future__ import annotations

import pytest

from hiremart.loading import queries, sql
from hiremart.loading.posting_files import FILE_QUARANTINE, scan_folder
from hiremart.loading.strict import LoadFailed, load_strictly
from hiremart.loading.tolerant import load_delivery, quarantine_of
from hiremart.sources.deliveries import (
    COMPANY_FILE,
    POSTING_FILE,
    SKILL_FILE,
    read_records,
    star_to_delivery,
)
from hiremart.tables import COMPANIES, POSTINGS, STAR_SCHEMA
from tests import plain_csv
from tests.builders import create_df
from tests.comparison import assert_query_matches, assert_rows, query_cases
from tests.example import (
    PAIR_ROWS,
    POSTING_ROWS,
    get_modified_postings,
    build_example_star,
)


@query_cases(
    (queries.warehouse_load, sql.RECORD_OUTCOMES),
    (queries.warehouse_load_strict, sql.STRICT_LOAD_OUTCOMES),
    (queries.load_dim_company, sql.LOADED_COMPANIES),
    (queries.load_dim_skills, sql.LOADED_SKILLS),
    (queries.load_fact_job_postings, sql.LOADED_POSTINGS),
    (queries.load_bridge_job_skills, sql.LOADED_PAIRS),
    (queries.delivery_field_profile, sql.FIELD_PROFILE),
    (queries.duplicate_keys, sql.DUPLICATE_POSTING_IDS),
)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches(spark, query, expected, data_dirs)


def test_csv_scan_matches_reference_parser(spark, data_dir):
    assert_rows(
        queries.csv_scan(spark, data_dir), plain_csv.read_typed_postings(data_dir)
    )


def test_inferred_types_match_reference_parser(spark, data_dir):
    expected = []
    for file_name, header, records in plain_csv.read_csv_files(data_dir):
        for index, column in enumerate(header):
            values = [
                r[index]
                for r in records
                if len(r) == len(header) and r[index].strip(" ")
            ]
            matching_types = (
                sql_type.removesuffix("_ntz")
                for sql_type in ("boolean", "bigint", "double", "timestamp_ntz")
                if values
                and all(
                    plain_csv.parse_field(value, sql_type) is not None
                    for value in values
                )
            )
            expected.append(
                (
                    file_name,
                    index + 1,
                    column,
                    len(values),
                    next(matching_types, "string"),
                )
            )
    assert_rows(queries.csv_infer_types(spark, data_dir), expected)


def test_scan_quarantines_records_with_wrong_field_count(warehouse, tmp_path):
    # Synthetic file: records with too few and too many fields, plus a very long field full of quotes.
    long_title = 'a "b",\r\n' * 20_000
    escaped_title = long_title.replace('"', '""')
    (tmp_path / "drop").mkdir()
    content = f'job_id,Job_Title\n1\n2,"{escaped_title}"\n3,x,\n4,a\rb'
    (tmp_path / "drop/50% off.csv").write_bytes(content.encode())
    postings_df = scan_folder(warehouse, str(tmp_path / "drop"))
    assert_rows(
        postings_df.select("job_id", "job_title_long"), [(2, long_title), (4, "a\rb")]
    )
    assert_rows(
        warehouse.read(FILE_QUARANTINE).select(
            "file_name", "record_no", "misshapen_record"
        ),
        [("50% off.csv", 1, "1"), ("50% off.csv", 3, "3,x,")],
    )


def test_loads_external_file_by_header_name(spark, warehouse, tmp_path):
    # Synthetic records covering each quarantine reason for companies.
    lines = ["NAME,a.b,Company_Id", '"B, ""b""",, 1', "A,,2"]
    lines += ["A,,+2", "C,,3", "D,,3", "E,,x", "F,,", "G,4"]
    path = tmp_path / "companies.csv"
    path.write_text("\r\n".join(lines), encoding="utf-8-sig", newline="")
    for _ in range(2):
        raw_df = read_records(spark, str(path), COMPANY_FILE)
        load_delivery(warehouse, {COMPANY_FILE: raw_df})
    assert_rows(warehouse.read(COMPANIES), [(1, 'B, "b"'), (2, "A")])
    assert_rows(
        warehouse.read(quarantine_of(COMPANY_FILE)),
        [
            ("repeated", "+2", "A", None),
            ("conflicting", "3", "C", None),
            ("conflicting", "3", "D", None),
            ("malformed", "x", "E", None),
            ("null_key", None, "F", None),
            ("malformed", None, "G", "G,4"),
        ],
    )


def test_rejects_file_missing_required_column(spark, tmp_path):
    (tmp_path / "skills.csv").write_text("skill_id,skills\n1,sql\n")
    with pytest.raises(ValueError, match="no column named type"):
        read_records(spark, str(tmp_path / "skills.csv"), SKILL_FILE)


def test_partial_delivery_checks_foreign_keys_against_warehouse(spark, warehouse):
    warehouse.store({COMPANIES: build_example_star(spark).companies})
    records = [
        ("1", "1", "Analyst"),
        ("2", "99", "Analyst"),
        ("3", "", "Analyst"),
        ("4", "1", ""),
    ]
    delivery = {POSTING_FILE: create_df(spark, POSTING_FILE.raw_table, records)}
    load_delivery(warehouse, delivery, required={POSTINGS: ["job_title_short"]})
    assert_rows(warehouse.read(POSTINGS).select("job_id"), [(1,), (3,)])
    quarantined_df = warehouse.read(quarantine_of(POSTING_FILE)).select(
        "job_id", "reason"
    )
    assert_rows(quarantined_df, [("2", "orphan"), ("4", "incomplete")])


@pytest.mark.parametrize(
    ("fault", "sizes"),
    [
        ({"postings": [*POSTING_ROWS, POSTING_ROWS[0]]}, [3, 4, 0, 0]),
        ({"postings": get_modified_postings(1, company_id=99)}, [3, 4, 0, 0]),
        ({"pairs": [*PAIR_ROWS, (1, 10)]}, [3, 4, 8, 0]),
        ({"pairs": [*PAIR_ROWS, (99, 10)]}, [3, 4, 8, 0]),
    ],
    ids=["repeated posting", "unknown company", "repeated pair", "unknown posting"],
)
def test_strict_load_stops_at_first_invalid_table(spark, warehouse, fault, sizes):
    with pytest.raises(LoadFailed, match=STAR_SCHEMA[sizes.index(0)].name):
        load_strictly(warehouse, star_to_delivery(build_example_star(spark, **fault)))
    assert [df.count() for df in warehouse.star()] == sizes


def test_failed_strict_load_preserves_previous_delivery(spark, warehouse):
    valid_star = build_example_star(spark)
    load_strictly(warehouse, star_to_delivery(valid_star))
    with pytest.raises(LoadFailed):
        load_strictly(
            warehouse,
            star_to_delivery(build_example_star(spark, postings=POSTING_ROWS[:2])),
        )
    for stored_df, expected_df in zip(warehouse.star(), valid_star):
        assert_rows(stored_df, expected_df.collect())
