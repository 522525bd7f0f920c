"""Read and write CSV tables: a single file or a directory of part files with the same header.

In multiline mode, Spark's CSV source reads each file in a single task and rewrites embedded line
breaks in CRLF files. This module instead reads files of any size with Spark's text source,
reassembles multiline records within each split, and parses them with Spark's CSV parser. Only
fragments of records that span split boundaries are shuffled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    from_csv,
    inline,
    length,
    lit,
    octet_length,
    raise_error,
    sort_array,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from hiremart.functions.fields import ascii_lower
from hiremart.operators.sizing import pin_max_split_bytes
from hiremart.runtime.scratch import materialize
from hiremart.runtime.session import create_literal_df
from hiremart.sources.csv_lines import Split, split_edges, iter_complete_records

# Holds the raw text of a record whose field count differs from the header's; otherwise null.
CORRUPT_RECORD_COLUMN = "misshapen_record"

MAX_RECORD_BYTES = 16 * 2**20

# Quotes are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

_SPLIT_BOUNDARY_SCHEMA = (
    "file bigint, offset bigint, starts_open boolean, has_head boolean, ends_open boolean, "
    "head binary, tail binary"
)


def read_csv(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all fields as strings with lowercase header names, plus ``CORRUPT_RECORD_COLUMN``.

    Records end in LF or CRLF, and quotes are special only in fields that start with one. The read
    fails if part files have different headers or a record exceeds ``max_record_bytes``, as happens
    when a large file has an unterminated quote.
    """
    text_df = spark.read.text(path, lineSep="\n")
    header = _read_header(text_df)
    large_file_lines = text_df.filter(
        col("_metadata.file_size") > pin_max_split_bytes(text_df)
    )
    # Spark derives the split size from the files being scanned, so both passes must scan all files.
    lines = _lines_with_split_metadata(text_df)
    starts_open, spanning_records = {}, None
    if not large_file_lines.isEmpty():
        starts_open, spanning_records = _resolve_split_boundaries(
            lines, max_record_bytes
        )

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_complete_records(batches, starts_open, max_record_bytes)

    records = lines.mapInArrow(join_lines, "text binary, is_header boolean")
    if spanning_records is not None:
        records = records.union(spanning_records)
    column_names = [*(name.lower() for name in header), CORRUPT_RECORD_COLUMN]
    return _parse_records(records, header, max_record_bytes).toDF(*column_names)


def write_csv(records: DataFrame, path: str) -> None:
    """Write CSV part files that round-trip through ``read_csv``. Empty strings become null."""
    records.write.options(
        **_CSV_OPTIONS,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def _read_header(text_df: DataFrame) -> list[str]:
    """Return the column names from the first line of any file, or ``[]`` if all files are empty."""
    in_first_split = (col("_metadata.file_block_start") == 0) & ~col("value").isin(
        "", "\r"
    )
    return next(
        csv.reader(line.value for line in text_df.filter(in_first_split).head(1)), []
    )


def _lines_with_split_metadata(text_df: DataFrame) -> DataFrame:
    is_split = col("_metadata.file_block_length") < col("_metadata.file_size")
    return text_df.select(
        xxhash64("_metadata.file_path").alias("file"),
        when(is_split, col("_metadata.file_block_start")).alias("offset"),
        col("value").cast("binary").alias("line"),
    )


def _resolve_split_boundaries(
    lines: DataFrame, max_bytes: int
) -> tuple[dict[Split, bool], DataFrame | None]:
    """Determine which splits start inside quotes and reassemble records that span splits."""
    scan_splits = partial(split_edges, max_bytes=max_bytes)
    boundaries = materialize(
        lines.filter("offset IS NOT NULL").mapInArrow(
            scan_splits, _SPLIT_BOUNDARY_SCHEMA
        )
    )

    # Collect only three flags per split and start state. This takes no more driver memory than
    # Spark already uses to schedule the scan.
    starts_open = {}
    in_quotes = {}
    fragments = []
    record_id = 0
    for file_hash, offset, assumed_open, has_head, ends_open in sorted(
        boundaries.drop("head", "tail").collect()
    ):
        if assumed_open == starts_open.setdefault(
            (file_hash, offset), in_quotes.get(file_hash, False)
        ):
            in_quotes[file_hash] = ends_open
            fragment = {
                "file": file_hash,
                "offset": offset,
                "starts_open": assumed_open,
            }
            if has_head:
                fragments.append(fragment | {"record": record_id, "is_head": True})
            if ends_open:
                record_id += has_head or not assumed_open
                fragments.append(fragment | {"record": record_id, "is_head": False})
    if not fragments:
        return starts_open, None

    ddl = "file bigint, offset bigint, starts_open boolean, record bigint, is_head boolean"
    text = when(col("is_head"), col("head")).otherwise(col("tail")).cast("string")
    fragments_df = boundaries.join(
        create_literal_df(lines.sparkSession, fragments, ddl), boundaries.columns[:3]
    )
    fragments_df = fragments_df.select("record", "offset", text.alias("text"))
    record_bytes = F.sum(coalesce(octet_length("text"), lit(max_bytes + 1)))
    size_checks = fragments_df.groupBy("record").agg(
        (record_bytes <= max_bytes).alias("fits")
    )
    sorted_fragments = sort_array(
        collect_list(when(col("fits"), struct("offset", "text")))
    )
    record_text = when(col("fits"), array_join(sorted_fragments["text"], "\n")).cast(
        "binary"
    )
    spanning_records = (
        fragments_df.join(size_checks, "record")
        .groupBy("record", "fits")
        .agg(record_text.alias("text"))
    )
    return starts_open, materialize(
        spanning_records.select("text", lit(False).alias("is_header"))
    )


def _parse_records(records: DataFrame, header: list[str], max_bytes: int) -> DataFrame:
    """Parse records into fields, then validate and drop each file's header."""
    fields = [f"field_{index}" for index in range(len(header))]
    ddl = ", ".join(
        f"{name} string" for name in ["lead", *fields, CORRUPT_RECORD_COLUMN]
    )
    text = col("text").cast("string")
    record_bytes = length("text")
    record = (
        when(
            record_bytes.isNull() | (record_bytes > max_bytes),
            raise_error(
                f"A CSV record has over {max_bytes} bytes; is a quote never closed?"
            ),
        )
        .when(
            text.endswith("\r"), substring("text", 1, record_bytes - 1).cast("string")
        )
        .otherwise(text)
    )
    # Prepend an empty field so the parser does not strip U+FEFF (BOM) from a task's first record.
    parsed_record = from_csv(concat(lit(","), record), ddl, _CSV_OPTIONS)
    parsed_df = records.select("is_header", inline(array(parsed_record)))
    actual_header = concat_ws(",", *fields)
    is_data_row = (
        when(~col("is_header"), True)
        .when(
            ascii_lower(actual_header)
            == ascii_lower(lit(",".join(filter(None, header)))),
            False,
        )
        .otherwise(
            raise_error(concat(lit("CSV header does not conform: "), actual_header))
        )
    )
    return parsed_df.filter(is_data_row).select(
        *fields, substr(CORRUPT_RECORD_COLUMN, lit(2))
    )
