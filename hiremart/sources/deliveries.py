"""Read and write deliveries: the four CSV files that the star schema is loaded from.

In memory, a delivery maps each source file to a DataFrame with one string column per header name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from hiremart.functions.fields import (
    FIELD_PATTERNS,
    FieldPatterns,
    format_field,
    is_non_empty,
    parse_field,
)
from hiremart.operators.sizing import repartition_small_scan
from hiremart.runtime.scratch import scratch_path
from hiremart.runtime.session import run_concurrently
from hiremart.sources.csv_tables import CORRUPT_RECORD_COLUMN, read_csv, write_csv
from hiremart.sources.datasets import read_table
from hiremart.tables import COMPANIES, PAIRS, POSTINGS, SKILLS, StarSchema, Table


@dataclass(frozen=True, eq=False)
class SourceFile:
    """A CSV file in a delivery and its target table.

    ``renamed`` maps column names to header names where they differ. ``ignored`` lists the headers
    that are not loaded.
    """

    name: str
    table: Table
    renamed: Mapping[str, str] = field(default_factory=dict)
    ignored: tuple[str, ...] = ()

    @property
    def headers(self) -> dict[str, str]:
        """Mapping of table column names to CSV header names."""
        return {name: self.renamed.get(name, name) for name in self.table.columns}

    @property
    def field_types(self) -> dict[str, str]:
        """Mapping of CSV header names to data types."""
        loaded_types = {
            header: self.table.columns[name] for name, header in self.headers.items()
        }
        return loaded_types | dict.fromkeys(self.ignored, "string")

    @property
    def raw_table(self) -> Table:
        """The dataset table that stores this file's raw records as strings."""
        return Table(f"raw_{self.name}", dict.fromkeys(self.field_types, "string"))

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.name}.csv"


COMPANY_FILE = SourceFile(
    "companies", COMPANIES, {"company_name": "name"}, ignored=("link",)
)
SKILL_FILE = SourceFile(
    "skills", SKILLS, {"skill_name": "skills", "skill_type": "type"}
)
POSTING_FILE = SourceFile("postings", POSTINGS, {"job_title_long": "job_title"})
PAIR_FILE = SourceFile("job_skills", PAIRS)

# Ordered so that parent tables precede the tables that reference them.
SOURCE_FILES = (COMPANY_FILE, SKILL_FILE, POSTING_FILE, PAIR_FILE)

Delivery = Mapping[SourceFile, DataFrame]


class DeliveryPaths(NamedTuple):
    """Paths to the four source files. Each may have any name or be a folder of part files."""

    companies: str
    skills: str
    postings: str
    job_skills: str


def resolve_delivery_paths(delivery: str | DeliveryPaths) -> DeliveryPaths:
    """Expand a delivery folder into file paths, or return explicit paths unchanged.

    A folder must contain ``companies.csv``, ``skills.csv``, ``postings.csv`` and ``job_skills.csv``.
    """
    if isinstance(delivery, str):
        return DeliveryPaths(*(source.path_in(delivery) for source in SOURCE_FILES))
    return delivery


def read_records(spark: SparkSession, path: str, source: SourceFile) -> DataFrame:
    """Read the required columns of a CSV file by header name, ignoring case and column order."""
    raw_df = read_csv(spark, path)
    missing_headers = set(source.headers.values()) - set(raw_df.columns)
    if missing_headers:
        raise ValueError(
            f"{path} has no column named {', '.join(sorted(missing_headers))}."
        )
    return raw_df.select(*source.headers.values(), CORRUPT_RECORD_COLUMN)


def read_delivery(
    spark: SparkSession,
    delivery: str | DeliveryPaths,
    sources: Sequence[SourceFile] = SOURCE_FILES,
) -> Delivery:
    """Read a delivery from a folder or from explicit file paths."""
    paths = dict(zip(SOURCE_FILES, resolve_delivery_paths(delivery)))
    read_tasks = [
        partial(read_records, spark, paths[source], source) for source in sources
    ]
    return dict(zip(sources, run_concurrently(spark, read_tasks)))


def write_delivery(
    spark: SparkSession, delivery: Delivery, folder: str | None = None
) -> str:
    """Write a delivery as CSV files to ``folder`` (a scratch folder by default) and return its path."""
    folder = folder or scratch_path(spark, "delivery")
    write_tasks = [
        partial(write_csv, df, source.path_in(folder))
        for source, df in delivery.items()
    ]
    run_concurrently(spark, write_tasks)
    return folder


def read_dataset_delivery(
    spark: SparkSession, data_dir: str, sources: Sequence[SourceFile] = SOURCE_FILES
) -> Delivery:
    """Read a delivery from a dataset's ``raw_`` tables."""
    return {
        source: repartition_small_scan(read_table(spark, data_dir, source.raw_table))
        for source in sources
    }


def star_to_delivery(star: StarSchema) -> Delivery:
    """Convert a star schema to a delivery of formatted strings with CSV header names."""
    return {
        source: repartition_small_scan(df).select(
            *(
                format_field(col(name), source.table.columns[name]).alias(header)
                for name, header in source.headers.items()
            )
        )
        for source, df in zip(SOURCE_FILES, star)
    }


def cast_records(
    raw_df: DataFrame,
    source: SourceFile,
    *passthrough_cols: Column | str,
    formats: FieldPatterns = FIELD_PATTERNS,
) -> DataFrame:
    """Cast raw records to the target table's schema.

    The result also includes ``passthrough_cols``, a ``fields`` struct with the raw record, and
    ``malformed_fields``, the number of fields that failed to parse and were set to null.
    """
    column_types = source.table.columns
    headers = source.headers
    corrupt = (
        col(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in raw_df.columns
        else lit(None).cast("string")
    )
    parsed_df = raw_df.select(
        *passthrough_cols,
        struct(*headers.values(), corrupt.alias(CORRUPT_RECORD_COLUMN)).alias("fields"),
        *(
            parse_field(col(headers[name]), column_types[name], formats).alias(name)
            for name in column_types
        ),
    )
    malformed_flags = [
        (
            col(name).isNull() & is_non_empty(col(f"fields.{headers[name]}"), data_type)
        ).cast("int")
        for name, data_type in column_types.items()
        if data_type != "string"
    ]
    return parsed_df.withColumn("malformed_fields", sum(malformed_flags))
