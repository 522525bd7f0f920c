"""Read the small posting files that arrive between full deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hiremart.loading.tolerant import record_rejection_reason, quarantine_of
from hiremart.runtime.scratch import materialize
from hiremart.sources.csv_files import parse_records_by_header, read_files
from hiremart.sources.csv_tables import CORRUPT_RECORD_COLUMN
from hiremart.sources.deliveries import POSTING_FILE, cast_records
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import POSTINGS, Table

FILE_QUARANTINE = Table(
    "quarantine.posting_files",
    {"file_name": "string", "record_no": "int", **quarantine_of(POSTING_FILE).columns},
)


def parse_file_records(records: DataFrame) -> DataFrame:
    """Cast ``parse_records_by_header`` output and add a rejection ``reason`` (null if valid)."""
    typed_records = cast_records(records, POSTING_FILE, "file_name", "record_no")
    return typed_records.withColumn("reason", record_rejection_reason(POSTINGS))


def quarantine_file_records(txn: Draft, rejected: DataFrame) -> None:
    txn.create(FILE_QUARANTINE)
    txn.append(
        FILE_QUARANTINE, rejected.select("file_name", "record_no", "reason", "fields.*")
    )


def scan_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return the postings in a folder's files, with ``file_name`` and ``malformed_fields``.

    Malformed fields are read as null. Records with the wrong number of fields cannot be mapped to
    the header and are written to the warehouse's quarantine table instead.
    """
    records = materialize(
        parse_records_by_header(read_files(warehouse.spark, folder), POSTING_FILE)
    )
    is_well_formed = col(CORRUPT_RECORD_COLUMN).isNull()
    with warehouse.transaction() as txn:
        quarantine_file_records(
            txn, parse_file_records(records.filter(~is_well_formed))
        )
    postings = parse_file_records(records.filter(is_well_formed))
    return postings.select("file_name", *POSTINGS.columns, "malformed_fields")
