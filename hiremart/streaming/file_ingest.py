"""Streaming ingestion of posting files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from hiremart.loading.posting_files import (
    FILE_QUARANTINE,
    quarantine_file_records,
    parse_file_records,
)
from hiremart.sources.csv_files import parse_records_by_header
from hiremart.sources.deliveries import POSTING_FILE
from hiremart.sources.warehouse import Draft
from hiremart.streaming.sink import StreamJob
from hiremart.tables import POSTINGS, Table

INGESTED_POSTINGS = Table(
    "ingested_postings",
    {
        **POSTINGS.columns,
        "file_name": "string",
        "record_no": "int",
        "times_seen": "bigint",
    },
    key=POSTINGS.key,
)


def file_ingest_job(files: DataFrame) -> StreamJob:
    """Build a job that deduplicates postings from a file stream and quarantines invalid records.

    For each posting, the valid record with the highest ``(file_name, record_no)`` is kept, so the
    result does not depend on file arrival order.
    """
    records = parse_file_records(parse_records_by_header(files, POSTING_FILE))
    return StreamJob(
        "file_ingest",
        records,
        _ingest_batch,
        creates=(INGESTED_POSTINGS, FILE_QUARANTINE),
    )


def _ingest_batch(draft: Draft, records: DataFrame) -> None:
    is_valid = col("reason").isNull()
    quarantine_file_records(draft, records.filter(~is_valid))
    incoming_df = INGESTED_POSTINGS.conform(
        records.filter(is_valid).withColumn("times_seen", lit(1))
    )
    existing_df = draft.read(INGESTED_POSTINGS).join(
        incoming_df.select("job_id").distinct(), "job_id"
    )
    value_columns = [
        name for name in INGESTED_POSTINGS.attributes if name != "times_seen"
    ]
    merged_df = (
        existing_df.unionByName(incoming_df)
        .groupBy("job_id")
        .agg(
            max_by(struct(*value_columns), struct("file_name", "record_no")).alias(
                "latest"
            ),
            F.sum("times_seen").alias("times_seen"),
        )
    )
    draft.upsert(
        INGESTED_POSTINGS, merged_df.select("job_id", "latest.*", "times_seen")
    )
