"""Skew-aware many-to-one joins that broadcast small lookups and salt hot keys for large ones."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hiremart.operators.sizing import fits_broadcast, initial_shuffle_partitions
from hiremart.runtime.scratch import materialize

# Any key outside the 1,000 most frequent has less than 0.1% of the rows, which AQE's skew join
# optimization can handle.
MAX_SALTED_KEYS = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All of them must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per join key.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise a shuffle join is used,
    with hot keys salted by the hash of ``spread_by``, a column that must vary within each hot key.
    ``how`` is ``left`` or ``inner``. With ``match_nulls``, keys are compared using null-safe
    equality.
    """
    output_columns = rows.columns + [
        name for name in lookup_df.columns if name not in keys
    ]
    join_keys = list(keys)
    if fits_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    else:
        rows, lookup_df = _salt_hot_keys(rows, lookup_df, keys, spread_by)
        join_keys.append("_salt")
    lookup_df = lookup_df.withColumnsRenamed(
        {key: f"_lookup_{key}" for key in join_keys}
    )
    equality_op = "<=>" if match_nulls else "="
    condition = expr(
        " AND ".join(f"{key} {equality_op} _lookup_{key}" for key in join_keys)
    )
    return rows.join(lookup_df, condition, how).select(*output_columns)


def join_lookup_by_id(
    rows: DataFrame, lookup_df: DataFrame, key: str, *, row_id: str
) -> DataFrame:
    """Left-join like ``join_lookup``, for wide rows that should stay partitioned by ``row_id``.

    For a large lookup, only the ids and join keys are shuffled, and the matches are joined back by
    id. Null ids cannot be joined back, so if there are any, this falls back to ``join_lookup``.
    """
    if fits_broadcast(lookup_df) or not rows.filter(col(row_id).isNull()).isEmpty():
        return join_lookup(rows, lookup_df, [key], spread_by=row_id)
    row_keys_df = rows.select(row_id, key).distinct()
    matches_df = join_lookup(
        row_keys_df, lookup_df, [key], spread_by=row_id, how="inner"
    )
    matches_df = matches_df.withColumnsRenamed({row_id: "_found_id", key: "_found_key"})
    # An equality predicate would add the key to the shuffle keys and reshuffle the wide rows.
    keys_match = col(key).between(col("_found_key"), col("_found_key"))
    joined_df = rows.join(
        matches_df, (col(row_id) == col("_found_id")) & keys_match, "left"
    )
    return joined_df.drop("_found_id", "_found_key")


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a salt and replicate each lookup row once per salt of its key."""
    key_hash = xxhash64(*keys)
    salt_counts_df = broadcast(_salt_counts(rows.select(key_hash.alias("_key_hash"))))
    salt_count = coalesce("_salt_count", lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(
            salt_counts_df, "_key_hash", "left"
        )

    salted_df = with_salt_count(rows).select(
        *rows.columns, pmod(xxhash64(spread_by), salt_count).alias("_salt")
    )
    replicated_lookup_df = with_salt_count(lookup_df).select(
        *lookup_df.columns, explode(sequence(lit(0), salt_count - 1)).alias("_salt")
    )
    return salted_df, replicated_lookup_df


def _salt_counts(key_hashes_df: DataFrame) -> DataFrame:
    """Compute salt counts for the top keys, targeting a quarter of a shuffle partition per salt."""
    num_splits = 4 * initial_shuffle_partitions(key_hashes_df.sparkSession)
    key_counts_df = key_hashes_df.groupBy("_key_hash").count()
    total_rows = key_counts_df.agg(F.sum("count")).scalar()
    hot_keys_df = key_counts_df.orderBy(desc("count"), "_key_hash").limit(
        MAX_SALTED_KEYS
    )
    salt_count = ceil(col("count") / total_rows * num_splits).alias("_salt_count")
    return materialize(hot_keys_df.select("_key_hash", salt_count))
