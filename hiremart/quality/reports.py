"""Summary reports for validating a load or refresh."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    rank,
    struct,
    to_json,
)

from hiremart.functions.dates import timestamp_ntz_literal
from hiremart.functions.scoring import tier_counts
from hiremart.operators.constraints import find_key_violations, find_orphan_keys
from hiremart.operators.joins import join_lookup_by_id, union_all
from hiremart.operators.ordering import paginate
from hiremart.sources.warehouse import Warehouse
from hiremart.tables import (
    FLAT_MART,
    MART_SKILLS,
    MONTHS,
    PAIRS,
    SKILL_DEMAND,
    StarSchema,
    Table,
)

# Row limit and label column for each mart table's preview.
MART_PREVIEWS = {
    FLAT_MART: (10, "company_name"),
    MART_SKILLS: (5, "skill_name"),
    MONTHS: (5, "year_quarter"),
    SKILL_DEMAND: (5, "job_title_short"),
}
_PREVIEW_KEYS = {"job_id": "bigint", "skill_id": "bigint", "month_start_date": "date"}


def row_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's display name (e.g. ``Dim Company``), row count and max leading key."""
    return union_all(
        df.agg(
            lit(table.name.replace("_", " ").title()).alias("table_name"),
            count("*").alias("row_count"),
            F.max(table.key[0]).alias("max_key"),
        )
        for table, df in tables.items()
    )


def row_counts_wide(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword."""
    spark = next(iter(dfs.values())).sparkSession
    counts = [df.agg(count("*")).scalar().alias(name) for name, df in dfs.items()]
    return spark.range(1, numPartitions=1).select(*counts)


def preview_table(
    table: Table, df: DataFrame, label_column: str | None, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows by key, using a preview schema common to all tables."""
    first_key, second_key = (*table.key, None)[:2]
    return paginate(df, table.key, limit).selectExpr(
        f"'{table.name}' AS table_name",
        "place AS row_no",
        f"{first_key} AS key_1",
        f"CAST({second_key or 'NULL'} AS bigint) AS key_2",
        f"CAST({label_column or 'NULL'} AS string) AS label",
    )


def mart_previews(
    warehouse: Warehouse, tables: Iterable[Table] = MART_PREVIEWS
) -> DataFrame:
    """Return the row count and first rows by key of each stored mart table, in a common schema."""
    return union_all(_mart_preview(warehouse, table) for table in tables)


def tier_report(snapshot: DataFrame, as_of: date) -> DataFrame:
    """Count total snapshot rows and rows dated ``as_of`` per tier, largest tier first."""
    counts = snapshot.groupBy("opportunity_tier").agg(
        count("*").alias("posting_count"),
        count_if(
            col("snapshot_date") == timestamp_ntz_literal(as_of).cast("date")
        ).alias("refreshed_count"),
    )
    size_rank = rank().over(Window.orderBy(desc("posting_count")))
    return counts.withColumn("size_rank", size_rank).orderBy(
        "size_rank", "opportunity_tier"
    )


def loaded_postings(star: StarSchema) -> DataFrame:
    """Enrich each posting with its company details and skill count."""
    skill_counts = star.pairs.groupBy("job_id").agg(count("*").alias("skill_count"))
    with_company = join_lookup_by_id(
        star.postings, star.companies, "company_id", row_id="job_id"
    )
    return with_company.join(skill_counts, "job_id", "left").fillna(0, ["skill_count"])


def find_insert_conflicts(
    table: Table, existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """List the keys that would be null or duplicated after appending ``batch_df``.

    For each key, ``row_count`` is the total row count and ``new_rows`` is the count from the batch.
    """
    keys_df = existing_df.select(*table.key, lit(False).alias("is_new")).union(
        batch_df.select(*table.key, lit(True))
    )
    return find_key_violations(
        keys_df, table.key, count_if("is_new").alias("new_rows")
    ).select(*table.key, "violation", "row_count", "new_rows")


def orphan_report(
    foreign_keys: Iterable[tuple[Table, DataFrame, str, DataFrame]],
) -> DataFrame:
    """List orphaned values for each ``(table, child_df, column, parent_df)`` foreign key."""
    return union_all(
        find_orphan_keys(child_df, parent_df, [column]).select(
            lit(table.name).alias("child_table"),
            lit(column).alias("child_column"),
            col(column).alias("missing_value"),
            "row_count",
        )
        for table, child_df, column, parent_df in foreign_keys
    )


def marts_by_title(
    flat_mart: DataFrame, demand: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Reconcile the three marts by job title. Tier counts should sum to the posting count."""
    join_key = "job_title_short"
    postings = flat_mart.groupBy(join_key).agg(count("*").alias("postings"))
    mentions = demand.groupBy(join_key).agg(
        F.sum("total_postings_count").alias("skill_mentions")
    )
    tiers = snapshot.groupBy(join_key).agg(*tier_counts())
    return (
        postings.join(mentions, join_key, "full")
        .join(tiers, join_key, "full")
        .fillna(0)
    )


def with_current_titles(snapshot: DataFrame, flat_mart: DataFrame) -> DataFrame:
    """Replace the snapshot's job titles with the current ones from the flat mart.

    A refresh keeps a posting's old title unless its tier changes. Rows that should have been
    deleted get a null title, which makes them easy to spot in ``marts_by_title``.
    """
    titles = flat_mart.select("job_id", "job_title_short")
    return snapshot.drop("job_title_short").join(titles, "job_id", "left")


def _mart_preview(warehouse: Warehouse, table: Table) -> DataFrame:
    limit, label_column = MART_PREVIEWS[table]
    df = warehouse.read(table)
    preview_df = paginate(df, table.key, limit)
    pair_count = lit(None)
    if table is SKILL_DEMAND:
        pair_count = col("total_postings_count")
    elif table is FLAT_MART:
        # Count from the bridge table: the skills array cannot distinguish a posting with no skills
        # from one whose only skill has a null name and type.
        pairs = warehouse.read(PAIRS).join(
            preview_df.select("job_id"), "job_id", "left_semi"
        )
        preview_df = preview_df.join(pairs.groupBy("job_id").count(), "job_id", "left")
        pair_count = coalesce("count", lit(0))
    return preview_df.select(
        lit(table.name).alias("table_name"),
        col("place").alias("row_no"),
        df.agg(count("*")).scalar().alias("table_rows"),
        *(
            (col(name) if name in table.key else lit(None).cast(sql_type)).alias(name)
            for name, sql_type in _PREVIEW_KEYS.items()
        ),
        col(label_column).alias("label"),
        pair_count.cast("bigint").alias("pair_count"),
        to_json(struct(*table.columns), {"ignoreNullFields": "false"}).alias(
            "row_text"
        ),
    )
