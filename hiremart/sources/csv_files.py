"""Read and write directories of many small CSV files, each with its own header.

Spark's CSV reader applies one header to all files, cannot distinguish missing fields from empty
ones, and rewrites line breaks inside quotes. This module loads each file as one row and splits it
into records and fields with built-in regex functions. Use ``csv_tables`` for large files.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    explode_outer,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    substring,
    substring_index,
    transform,
    trim,
    try_url_decode,
    when,
)

from hiremart.functions.fields import FIELD_PATTERNS, ascii_lower, parse_field
from hiremart.operators.sizing import shuffle_partitions
from hiremart.runtime.filesystem import Location
from hiremart.sources.csv_tables import CORRUPT_RECORD_COLUMN
from hiremart.sources.deliveries import SourceFile

# A field is an optional quoted part (quotes escaped by doubling) followed by any text up to the
# next comma or line ending. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# Marks a landed file whose name was percent-encoded because it was not safe to use in a path.
_ENCODED_PREFIX = "encoded="


def land_files(files: DataFrame, directory: str) -> None:
    """Write each row's ``content`` to ``file_name`` in a shared directory, from the executors.

    Writes are atomic per file and idempotent across task retries.
    """
    location = Location(files.sparkSession, directory)
    location.create_folder()
    # Arrow supports the s3:// scheme but not s3a://.
    uri = quote(location.uri.replace("s3a://", "s3://", 1), safe=":/@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(*(column.to_pylist() for column in batch.columns)):
                safe_name = quote(name, safe="")
                if safe_name != name or not (name[:1].isalnum() and name[-1].isalnum()):
                    safe_name = _ENCODED_PREFIX + safe_name.replace("_", "%5F")
                temp_path = f"{path}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.encode())
                fs.move(temp_path, f"{path}/{safe_name}")
            yield pa.record_batch({"landed": [batch.num_rows]})

    file_counts = files.select("file_name", "content").mapInArrow(
        write_files, "landed bigint"
    )
    file_counts.write.format("noop").mode("append").save()


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``file_name`` and ``content`` of every file in a directory."""
    return decode_binary_files(spark.read.format("binaryFile").load(directory))


def decode_binary_files(binary_files: DataFrame) -> DataFrame:
    """Decode rows from Spark's ``binaryFile`` source into ``file_name`` and ``content``."""
    name = substring_index("path", "/", -1)
    decoded = when(
        name.startswith(_ENCODED_PREFIX), try_url_decode(substring_index(name, "=", -1))
    )
    return binary_files.select(
        coalesce(decoded, name).alias("file_name"), col("content").cast("string")
    )


def parse_records_by_header(files: DataFrame, source: SourceFile) -> DataFrame:
    """Parse files into records, mapping fields by header name regardless of case or order.

    Returns ``file_name``, a 1-based ``record_no``, a string column per source header (null if
    missing from the file) and ``misshapen_record``, the raw text of any record with the wrong
    field count.
    """
    names = list(source.headers.values())
    lowercase_header = transform("header", ascii_lower)
    positions = transform(
        lit(names), lambda name: array_position(lowercase_header, name) - 1
    )
    records = _split_records(files, positions=positions.cast("array<int>"))
    return records.filter("record_no > 0").selectExpr(
        "file_name",
        "record_no",
        *(
            f"get(`values`, positions[{index}]) AS {name}"
            for index, name in enumerate(names)
        ),
        f"CASE WHEN size(`values`) <> width THEN record END AS {CORRUPT_RECORD_COLUMN}",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-blank values of each column in each file.

    Records with the wrong field count are ignored. Columns with no values default to string.
    """
    cells = (
        _split_records(files, names=col("header"))
        .filter(size("values") == col("width"))
        .select("*", posexplode("values").alias("position", "value"))
    )
    value = col("value")
    has_value = (col("record_no") > 0) & (trim(value) != "")
    inferred_type = when(count_if(has_value) == 0, "string")
    for sql_type in FIELD_PATTERNS:
        all_parseable = bool_and(~has_value | parse_field(value, sql_type).isNotNull())
        inferred_type = inferred_type.when(all_parseable, sql_type.removesuffix("_ntz"))
    return cells.groupBy(
        "file_name",
        (col("position") + 1).alias("column_position"),
        get("names", "position").alias("column_name"),
    ).agg(
        count_if(has_value).alias("filled_values"),
        inferred_type.otherwise("string").alias("inferred_type"),
    )


def _split_records(files: DataFrame, **header_exprs: Column) -> DataFrame:
    """Return each ``record`` with its ``values`` and ``record_no`` (0 for the header).

    The ``header_exprs`` columns and ``width`` (the header's field count) are computed once per file
    from ``header``. Records are repartitioned so that long files are parsed in parallel.
    """
    lines = array_remove(regexp_extract_all("content", lit(_RECORD), 1), "")
    file_columns = {"width": size("header"), **header_exprs}
    return (
        files.select("file_name", _evaluate_once(lines).alias("lines"))
        .withColumn("header", _split_fields(get("lines", 0)))
        .withColumns(file_columns)
        .select(
            "file_name", *file_columns, posexplode("lines").alias("record_no", "record")
        )
        .repartition(shuffle_partitions(files.sparkSession), "file_name", "record_no")
        .withColumn("values", _evaluate_once(_split_fields(col("record"))))
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap a costly expression in a generator so the optimizer cannot inline it into filters."""
    return explode_outer(array(expr))


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
