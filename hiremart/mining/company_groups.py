"""Entity resolution: group the raw company records that belong to the same employer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, translate

from hiremart.functions.fields import ascii_lower, parse_field
from hiremart.operators.components import connected_components
from hiremart.operators.joins import join_lookup
from hiremart.operators.sizing import materialize_if_large


def group_companies(raw_companies: DataFrame) -> DataFrame:
    """Group the ids of raw company records that match on name or link, directly or transitively.

    Name matching ignores case, spaces, commas and periods. Each id is connected only to the lowest
    id with the same name or link, so even a very common name produces just one edge per record.
    """
    companies = raw_companies.select(
        parse_field(col("company_id"), "bigint").alias("company_id"),
        translate(ascii_lower("name"), " ,.", "").alias("name"),
        "link",
    ).dropna(subset=["company_id"])
    join_keys = ["kind", "text"]
    match_keys = companies.unpivot("company_id", ["name", "link"], *join_keys).filter(
        col("text") != ""
    )
    shared_keys = (
        match_keys.groupBy(*join_keys)
        .agg(F.min("company_id").alias("lowest"), F.max("company_id").alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    edges = join_lookup(
        match_keys,
        materialize_if_large(shared_keys),
        join_keys,
        spread_by="company_id",
        how="inner",
    )
    return connected_components(
        companies.select("company_id").distinct(), edges.select("company_id", "lowest")
    ).toDF("company_id", "group_id", "group_size")
