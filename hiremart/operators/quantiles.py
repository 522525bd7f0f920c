"""Exact quantiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log1p,
    percentile,
    struct,
    when,
)

from hiremart.operators.sizing import fits_broadcast

# A band is a log-scale histogram bin about 0.05% wide. The log of any finite double is below 710.
BANDS_PER_LOG_UNIT = 2048
INFINITE_LOG = 710.0


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``keys``, ``value_count``, ``value_mean`` and one quantile per named probability.

    The quantile for probability p lies at position p * (n - 1) of a group's sorted non-null values,
    interpolated linearly. Null keys form groups; groups with no non-null values are omitted.

    Spark's ``percentile`` keeps all of a group's distinct values in one task's memory, so it is
    used only when the whole input is small enough to be broadcast.
    """
    values_df = df.selectExpr(*keys, f"CAST({value_col} AS double) AS value").filter(
        "value IS NOT NULL"
    )
    if not fits_broadcast(values_df):
        return _quantiles_by_bands(values_df, keys, probabilities)
    quantiles = percentile("value", list(probabilities.values()))
    return values_df.groupBy(*keys).agg(
        count("*").alias("value_count"),
        avg("value").alias("value_mean"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def _quantiles_by_bands(
    values_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from a histogram, sorting only the bands that contain a quantile position.

    These bands are located by a cumulative count within each group. The number of bands is bounded
    regardless of the row count.
    """
    histogram_df = (
        values_df.groupBy(*keys, "value")
        .count()
        .select(
            struct(*keys).alias("group"),
            _band_index("value").alias("band"),
            "value",
            "count",
        )
    )
    positions = {
        name: (col("value_count") - 1) * p for name, p in probabilities.items()
    }
    band_window = Window.partitionBy("group", "band").orderBy("value")
    ranked_df = histogram_df.join(
        _find_quantile_bands(histogram_df, list(positions.values())), ["group", "band"]
    ).withColumn(
        "values_up_to", col("values_before") + F.sum("count").over(band_window)
    )
    quantiles = [
        _interpolate(position).alias(name) for name, position in positions.items()
    ]
    return (
        ranked_df.groupBy("group", "value_count")
        .agg(F.min("value_mean").alias("value_mean"), *quantiles)
        .select("group.*", "value_count", "value_mean", *probabilities)
    )


def _band_index(value_col: str) -> Column:
    """Map values to order-preserving band indices, with infinities and NaN in the outermost bands."""
    magnitude = least(log1p(F.abs(value_col)), lit(INFINITE_LOG))
    signed_log = when(col(value_col) < 0, -magnitude).otherwise(magnitude)
    # A non-nullable band lets Spark reuse one shuffle exchange for both uses of the histogram.
    return coalesce(floor(signed_log * BANDS_PER_LOG_UNIT), lit(0))


def _find_quantile_bands(
    histogram_df: DataFrame, positions: Sequence[Column]
) -> DataFrame:
    """Return the bands that contain the floor or ceiling of any quantile position."""
    window = Window.partitionBy("group")
    bands_df = (
        histogram_df.groupBy("group", "band")
        .agg(F.sum("count").alias("size"), expr("sum(value * count)").alias("total"))
        .select(
            "group",
            "band",
            "size",
            (F.sum("size").over(window.orderBy("band")) - col("size")).alias(
                "values_before"
            ),
            F.sum("size").over(window).alias("value_count"),
            (F.sum("total").over(window) / F.sum("size").over(window)).alias(
                "value_mean"
            ),
        )
    )
    start = col("values_before")
    end = col("values_before") + col("size")
    return bands_df.filter(
        reduce(or_, ((start <= ceil(p)) & (floor(p) < end) for p in positions))
    )


def _interpolate(position: Column) -> Column:
    def value_at(index: Column) -> Column:
        return F.min(when(col("values_up_to") > index, col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    weight = position - floor(position)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
