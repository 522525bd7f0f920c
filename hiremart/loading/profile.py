"""Profile a delivery before it is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, length, lit, posexplode, when

from hiremart.functions.fields import (
    FIELD_PATTERNS,
    is_non_empty,
    is_malformed,
    parse_field,
)
from hiremart.operators.constraints import any_null
from hiremart.operators.joins import union_all
from hiremart.sources.deliveries import Delivery, SourceFile


def profile_fields(delivery: Delivery) -> DataFrame:
    """Compute each column's empty, malformed and distinct value counts and its maximum length.

    Values are aggregated first, so each distinct value is validated only once.
    """
    value_counts = union_all(
        _value_counts(records, source) for source, records in delivery.items()
    )
    value = col("value")
    sql_type = col("sql_type")
    non_empty = is_non_empty(value, "string")
    malformed = lit(False)
    for dtype in FIELD_PATTERNS:
        non_empty = when(sql_type == dtype, is_non_empty(value, dtype)).otherwise(
            non_empty
        )
        malformed = when(sql_type == dtype, is_malformed(value, dtype)).otherwise(
            malformed
        )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("source_table", "column_name").agg(
        count_where(~non_empty).alias("null_values"),
        count_where(malformed).alias("malformed_values"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def find_duplicate_keys(records: DataFrame, source: SourceFile) -> DataFrame:
    """Return the valid keys that appear in more than one record.

    ``row_count`` is the number of records per key and ``version_count`` the number of distinct
    records, compared on raw values. A ``version_count`` of 1 means exact duplicates.
    """
    table, headers = source.table, source.headers
    key = [
        parse_field(col(headers[name]), table.columns[name]).alias(name)
        for name in table.key
    ]
    attribute_cols = [headers[name] for name in table.attributes]
    keyed_records = records.select(*key, *attribute_cols).filter(~any_null(table.key))
    return (
        keyed_records.groupBy(*table.key, *attribute_cols)
        .count()
        .groupBy(*table.key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def _value_counts(records: DataFrame, source: SourceFile) -> DataFrame:
    """Count values per column, adding a zero-count null so columns appear even for empty input."""
    types = {
        name: dtype
        for name, dtype in source.field_types.items()
        if name in records.columns
    }
    unpivoted = records.select(posexplode(array(*types)).alias("position", "value"))
    placeholders = records.sparkSession.range(len(types), numPartitions=1).selectExpr(
        "CAST(id AS int)", "CAST(NULL AS string)", "0L"
    )
    counts = unpivoted.groupBy("position", "value").count().union(placeholders)
    return counts.select(
        lit(source.raw_table.name).alias("source_table"),
        get(lit(list(types)), "position").alias("column_name"),
        get(lit(list(types.values())), "position").alias("sql_type"),
        "value",
        "count",
    )
