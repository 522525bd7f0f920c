from __future__ import annotations

import csv
from random import Random

import pytest

from hiremart.sources.csv_tables import read_csv, write_csv
from tests.awkward import TEXTS
from tests.builders import create_df_from_ddl
from tests.comparison import assert_rows

# Synthetic values that CSV writers and readers often mishandle.
EDGE_CASE_TEXTS = [
    *TEXTS,
    "\r",
    "ends\r",
    '"',
    '\\"',
    '"\n\n"',
    "\0",
    "\N{BYTE ORDER MARK}x",
    "a",
    "b",
]
ROWS = [(first, second) for first in EDGE_CASE_TEXTS for second in EDGE_CASE_TEXTS]


@pytest.fixture(params=["whole", "split"])
def any_file_size(request, settings) -> None:
    if request.param == "split":
        settings({"spark.sql.files.maxPartitionBytes": 500})


def to_expected_rows(rows: list[tuple]) -> list[tuple]:
    return [(*(text or None for text in row), None) for row in rows]


@pytest.mark.usefixtures("any_file_size")
def test_csv_round_trip_preserves_text(spark, tmp_path):
    write_csv(
        create_df_from_ddl(spark, "a string, b string", ROWS).coalesce(1),
        str(tmp_path / "table"),
    )
    assert_rows(read_csv(spark, str(tmp_path / "table")), to_expected_rows(ROWS))


@pytest.mark.usefixtures("any_file_size")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_external_file_with_record_larger_than_split(spark, tmp_path, line_end):
    rows = [*ROWS, ("long", 'line "n"\n' * 300), *ROWS]
    with open(tmp_path / "table.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("A", "B"), *rows, (), ("short",)]
        )
    df = read_csv(spark, str(tmp_path / "table.csv"))
    assert df.columns == ["a", "b", "misshapen_record"]
    assert_rows(df, [*to_expected_rows(rows), ("short", None, "short")])


def test_splits_large_file_without_multiline_records(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    (tmp_path / "table.csv").write_text(
        "a,b\n" + "".join(f'{n},"x"\n' for n in range(500))
    )
    df = read_csv(spark, str(tmp_path / "table.csv"))
    assert df.rdd.getNumPartitions() > 5
    assert_rows(df, [(str(n), "x", None) for n in range(500)])


@pytest.mark.usefixtures("any_file_size")
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n" + '1,"two\nlines"\n' * 500)
    (tmp_path / "2.csv").write_text("b,a\nx,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def minimally_quoted(text: str) -> str:
    needs_quotes = text.startswith('"') or any(char in text for char in ",\r\n")
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


@pytest.mark.usefixtures("any_file_size")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
@pytest.mark.parametrize(
    "odd_names",
    [
        {500: "Acme\rLtd"},
        {100: 'Acme 27" Displays'},
        {100: 'Acme 27" Displays', 900: 'A 3"'},
    ],
    ids=["quoted CR", "one stray quote", "two stray quotes"],
)
def test_reads_all_records_for_any_split_size_and_line_ending(
    spark, tmp_path, line_end, odd_names
):
    rows = [(str(n), odd_names.get(n, f"Company {n}")) for n in range(1000)]
    lines = (",".join(map(minimally_quoted, row)) for row in [("id", "name"), *rows])
    (tmp_path / "table.csv").write_text(line_end.join(lines), newline="")
    assert_rows(
        read_csv(spark, str(tmp_path / "table.csv")).coalesce(2), to_expected_rows(rows)
    )


@pytest.mark.usefixtures("any_file_size")
def test_reads_multiple_files_with_random_quotes_and_mixed_line_endings(
    spark, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = Random(1)

    def random_text() -> str:
        return "".join(rng.choices('"",\n\r é', k=rng.randrange(9)))

    rows = [(random_text(), random_text(), random_text()) for _ in range(900)]
    for part in range(2):
        lines = [",".join(map(minimally_quoted, row)) for row in rows[part::2]]
        content = "".join(
            line + rng.choice(["\n", "\r\n"]) for line in ["", "a,b,c", *lines]
        )
        (tmp_path / f"{part}.csv").write_text(content, encoding="utf-8", newline="")
    assert_rows(read_csv(spark, str(tmp_path)), to_expected_rows(rows))


@pytest.mark.usefixtures("any_file_size")
def test_unclosed_quote_is_bounded_by_max_record_bytes(spark, tmp_path):
    unclosed_field = "open" + "\n2,x" * 1000
    (tmp_path / "table.csv").write_text(f'a,b\n0,first\n1,"{unclosed_field}')
    assert_rows(
        read_csv(spark, str(tmp_path)),
        to_expected_rows([("0", "first"), ("1", unclosed_field)]),
    )
    with pytest.raises(Exception, match="is a quote never closed"):
        read_csv(spark, str(tmp_path), max_record_bytes=2000).collect()


def test_detects_split_file_among_empty_part_files(spark, tmp_path, settings):
    settings({"spark.sql.files.openCostInBytes": 2000})
    (tmp_path / "full.csv").write_text(
        "a,b\n" + "".join(f'{n},"x\ny"\n' for n in range(500))
    )
    for part in range(4):
        (tmp_path / f"empty-{part}.csv").touch()
    assert_rows(
        read_csv(spark, str(tmp_path)), [(str(n), "x\ny", None) for n in range(500)]
    )
