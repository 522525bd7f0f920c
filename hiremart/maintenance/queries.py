"""Table maintenance queries for a dataset directory, run on copies in a scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    size,
    sort_array,
)

from hiremart.functions.dates import timestamp_ntz_literal
from hiremart.maintenance import consolidation, history, intake, statements
from hiremart.maintenance.change_feed import (
    split_into_time_windows,
    get_current_postings,
    deduplicate_inserts,
)
from hiremart.operators.merge import DELETE, INSERT, UPDATE
from hiremart.sources.datasets import read_table, read_tables, create_scratch_warehouse
from hiremart.tables import (
    COMPANIES,
    NEW_PAIRS,
    PAIRS,
    POSTING_CHANGES,
    POSTINGS,
    SKILLS,
    STAR_SCHEMA,
)

# Late-arriving dimension: the feed may reference companies that only arrive in the next full load.
NOT_YET_DELIVERED = (COMPANIES,)


def apply_posting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored fact and bridge tables, and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, POSTINGS, PAIRS)
    with warehouse.transaction() as draft:
        intake.apply_posting_changes(
            draft, read_table(spark, data_dir, POSTING_CHANGES)
        )
    return warehouse.read(POSTINGS)


def append_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new pairs for current postings and known skills, and return each pair's outcome."""
    new_pairs, skills = read_tables(spark, data_dir, NEW_PAIRS, SKILLS)
    postings = get_current_postings(
        *read_tables(spark, data_dir, POSTINGS, POSTING_CHANGES)
    )
    with create_scratch_warehouse(spark, data_dir, PAIRS).transaction() as draft:
        return intake.append_pairs(draft, new_pairs, postings, skills)


def append_with_next_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the feed's inserts, with new ids continuing the fact table's sequence."""
    inserts_df = deduplicate_inserts(read_table(spark, data_dir, POSTING_CHANGES))
    warehouse = create_scratch_warehouse(spark, data_dir, POSTINGS)
    appended_df = statements.insert_with_sequential_keys(
        warehouse, POSTINGS, inserts_df, ["change_id"], NOT_YET_DELIVERED
    )
    return appended_df.select("change_id", *POSTINGS.columns)


def update_where(
    spark: SparkSession, data_dir: str, schedule: str = "Contractor"
) -> DataFrame:
    """Mark a schedule type's non-remote postings as remote and insured, and return the table."""
    warehouse = create_scratch_warehouse(spark, data_dir, POSTINGS)
    statements.update_where(
        warehouse,
        POSTINGS,
        ~col("job_work_from_home").eqNullSafe(True)
        & (col("job_schedule_type") == schedule),
        {"job_work_from_home": lit(True), "job_health_insurance": lit(True)},
    )
    return warehouse.read(POSTINGS)


def delete_with_children(
    spark: SparkSession, data_dir: str, before: date = date(2023, 7, 1)
) -> DataFrame:
    """Purge old postings and their pairs, and summarize each table's remaining rows per posting."""
    warehouse = create_scratch_warehouse(spark, data_dir, POSTINGS, PAIRS)
    is_expired = col("job_posted_date") < timestamp_ntz_literal(before)
    statements.delete_where(warehouse, POSTINGS, is_expired, children=[PAIRS])
    postings = warehouse.read(POSTINGS).select("job_id", lit(True).alias("is_posting"))
    remaining_df = postings.union(warehouse.read(PAIRS).select("job_id", lit(False)))
    return remaining_df.groupBy("job_id").agg(
        bool_or("is_posting").alias("in_fact"),
        count_if(~col("is_posting")).alias("pair_count"),
    )


def merge_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored fact table to the current postings, and report the changes to each row."""
    warehouse = create_scratch_warehouse(spark, data_dir, POSTINGS)
    postings, changes = read_tables(spark, data_dir, POSTINGS, POSTING_CHANGES)
    extract = get_current_postings(postings, changes, warehouse.buckets)
    return statements.sync_to_extract(
        warehouse, POSTINGS, extract, unchecked=NOT_YET_DELIVERED
    )


def merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge that adds current postings missing from the fact table."""
    return _run_merge_action(spark, data_dir, INSERT)


def merge_update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an update-only merge that sets matched postings to their current values."""
    return _run_merge_action(spark, data_dir, UPDATE)


def merge_delete_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a delete-only merge that removes stored postings that are no longer current."""
    return _run_merge_action(spark, data_dir, DELETE)


def posting_history(spark: SparkSession, data_dir: str, waves: int = 2) -> DataFrame:
    """Build SCD Type 2 posting history, ingesting the feed in ``waves`` batches by arrival time."""
    postings, changes = read_tables(spark, data_dir, POSTINGS, POSTING_CHANGES)
    warehouse = create_scratch_warehouse(spark, data_dir)
    history.initialize_history(warehouse, postings)
    for in_window in split_into_time_windows(changes.select("received_at"), waves):
        with warehouse.transaction() as draft:
            history.record_changes(draft, changes.filter(in_window("received_at")))
    return warehouse.read(history.VERSIONS)


def consolidate_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate companies and skills, and return each posting's old and new references."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_SCHEMA)
    before = warehouse.star()
    consolidation.consolidate(warehouse)
    after = warehouse.star()
    skill_ids = sort_array(collect_set("skill_id"))
    return (
        before.postings.select("job_id", col("company_id").alias("old_company_id"))
        .join(after.postings.select("job_id", "company_id"), "job_id", "left")
        .join(
            before.pairs.groupBy("job_id").agg(skill_ids.alias("old_ids")),
            "job_id",
            "left",
        )
        .join(
            after.pairs.groupBy("job_id").agg(skill_ids.alias("ids")), "job_id", "left"
        )
        .withColumn(
            "old_skill_count", size(coalesce("old_ids", array())).cast("bigint")
        )
        .withColumn("skill_ids", coalesce("ids", array()))
        .drop("old_ids", "ids")
    )


def _run_merge_action(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, POSTINGS)
    postings, changes = read_tables(spark, data_dir, POSTINGS, POSTING_CHANGES)
    extract = get_current_postings(postings, changes, warehouse.buckets)
    statements.sync_to_extract(
        warehouse, POSTINGS, extract, [action], NOT_YET_DELIVERED
    )
    return warehouse.read(POSTINGS)
