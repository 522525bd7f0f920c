"""Independent reference reader for delivered posting files, using Python's csv module."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from datetime import datetime

from hiremart.sources.deliveries import POSTING_FILE
from tests.comparison import fetch_sql_rows


def read_csv_files(data_dir: str) -> Iterator[tuple[str, list[str], list[list[str]]]]:
    """Yield the name, header and data records of each file that has a header."""
    for name, content in fetch_sql_rows(
        "SELECT file_name, content FROM posting_files", data_dir
    ):
        buffer = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        if records := [record for record in csv.reader(buffer) if record]:
            yield name, records[0], records[1:]


def read_typed_postings(data_dir: str) -> Iterator[dict]:
    """Yield each parsed record with its file name and malformed field count.

    Records whose field count differs from the header's are skipped.
    """
    for name, header, records in read_csv_files(data_dir):
        for record in (record for record in records if len(record) == len(header)):
            fields = dict(zip(map(str.lower, header), record))
            values, malformed_count = {}, 0
            for column, data_type in POSTING_FILE.table.columns.items():
                field = fields.get(POSTING_FILE.headers[column], "")
                values[column] = parse_field(field, data_type)
                malformed_count += values[column] is None and field.strip(" ") != ""
            yield {"file_name": name, **values, "malformed_fields": malformed_count}


def parse_field(field: str, data_type: str):
    text = field.strip(" ")
    if data_type == "string":
        return field or None
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if data_type == "bigint" and re.fullmatch(r"[+-]?[0-9]+", text):
        return int(text) if -(2**63) <= int(text) < 2**63 else None
    if data_type == "double" and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return float(text)
    if data_type == "timestamp_ntz":
        try:
            value = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return value if str(value) == text else None
    return None
