"""Distributed ranking, pagination, row numbering and lag operations.

Every ``order_by`` must define a total order, so that task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from hiremart.runtime.scratch import checkpoint_partitions, materialize

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so a group contributes at most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def paginate(df: DataFrame, order_by: Order, limit: int, offset: int = 0) -> DataFrame:
    """Return up to ``limit`` rows after ``offset``, with their global row number in ``place``.

    Each partition contributes only its first ``offset + limit`` rows. For deep pagination of a
    large table, filter the result of ``with_global_row_number`` instead.
    """
    page_df = df.orderBy(*order_by).offset(offset).limit(limit)
    return page_df.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by)) + offset
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1. The result is range-partitioned by ``order_by``."""
    sorted_df = checkpoint_partitions(_sort_into_slices(df, order_by))
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_start = expr(
        f"array({', '.join(f'{start}L' for start in starts)})[_slice]"
    )
    return sorted_df.select(
        *df.columns, (partition_start + col("_offset")).alias(output_col)
    )


def with_previous_non_null(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows of the same group.

    This acts as ``lag`` for a value that is never null, and as an as-of join over the union of two
    inputs. A plain window would send each group to one task. Here the window runs within range
    partitions, and only the last non-null value per partition and group is carried forward.
    """
    keyed_df = df.withColumns({"_group": struct(*keys), "_value": value})
    sorted_df = materialize(_sort_into_slices(keyed_df, [*keys, *order_by]))

    def previous_non_null(window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return last("_value", ignorenulls=True).over(preceding_rows)

    last_value = max_by("_value", when(col("_value").isNotNull(), col("_offset")))
    carryover_df = (
        sorted_df.groupBy("_group", "_slice")
        .agg(last_value.alias("_value"))
        .withColumn(
            "_handed_on",
            previous_non_null(Window.partitionBy("_group").orderBy("_slice")),
        )
        .drop("_value")
    )
    local_previous = previous_non_null(
        Window.partitionBy("_group", "_slice").orderBy("_offset")
    )
    return sorted_df.join(carryover_df, ["_group", "_slice"]).select(
        *df.columns, coalesce(local_previous, "_handed_on").alias(output_col)
    )


def _sort_into_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort, adding each row's partition id (``_slice``) and ``_offset`` in it.

    Partition boundaries are sampled, so materialize the result before relying on them.
    """
    # The lower 33 bits of monotonically_increasing_id are the row's offset within its partition.
    offset = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumns({"_slice": spark_partition_id(), "_offset": offset})
