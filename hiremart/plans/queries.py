"""End-to-end builds and run reports for a dataset directory. Builds use a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from hiremart.functions.fields import LOSSLESS_FIELD_PATTERNS
from hiremart.maintenance.change_feed import compute_net_changes
from hiremart.marts.flat import build_flat_mart
from hiremart.marts.opportunity import build_snapshot
from hiremart.operators.joins import union_all
from hiremart.plans import run_reports
from hiremart.plans.audit import get_run_entries, run_steps
from hiremart.plans.build import REBUILD_STEPS, REFRESH_STEP, Build, steps_named
from hiremart.quality.reports import marts_by_title
from hiremart.runtime.session import run_concurrently
from hiremart.sources.datasets import read_star, read_table, open_warehouse
from hiremart.sources.deliveries import (
    read_dataset_delivery,
    star_to_delivery,
    write_delivery,
)
from hiremart.tables import (
    ARCHIVED_RUNS,
    FLAT_MART,
    POSTING_CHANGES,
    POSTINGS,
    SKILL_DEMAND,
    SNAPSHOT,
    STAGING,
)


def full_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the dataset's star schema to CSV, run all six steps and return the run's audit log.

    ``root`` is the path of a persistent warehouse to build into.
    """
    warehouse = open_warehouse(spark, data_dir, root)
    delivery_dir = write_delivery(spark, star_to_delivery(read_star(spark, data_dir)))
    run = run_steps(Build(warehouse, delivery_dir, formats=LOSSLESS_FIELD_PATTERNS))
    return get_run_entries(warehouse, run).select(
        "step_name", "table_name", "status", "rows_affected"
    )


def delivery_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the marts from a raw delivery, quarantining bad rows, and reconcile them by title."""
    warehouse = open_warehouse(spark, data_dir, root)
    delivery_dir = write_delivery(spark, read_dataset_delivery(spark, data_dir))
    run = run_steps(Build(warehouse, delivery_dir, quarantine=True), REBUILD_STEPS)
    if run.error:
        raise run.error
    return marts_by_title(*map(warehouse.read, (FLAT_MART, SKILL_DEMAND, SNAPSHOT)))


def rerun_single_step(
    spark: SparkSession,
    data_dir: str,
    step: str = REFRESH_STEP.name,
    root: str | None = None,
) -> DataFrame:
    """Build two marts, update the fact table and rerun one step; report which tables it refreshed.

    Returns each table's ``row_count`` and whether the rerun ``logged`` it in the audit log.
    """
    steps = steps_named(step)
    star = read_star(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, root)
    build = Build(warehouse)
    warehouse.store({POSTINGS: star.postings})
    # The stored postings have the same bucketing as the marts, which avoids another shuffle.
    star = star._replace(postings=warehouse.read(POSTINGS))
    run_concurrently(
        spark,
        [
            lambda: build_flat_mart(warehouse, star),
            lambda: build_snapshot(warehouse, star.postings, build.as_of),
        ],
    )
    with warehouse.transaction() as txn:
        txn.apply(
            POSTINGS, compute_net_changes(read_table(spark, data_dir, POSTING_CHANGES))
        )
    run = run_steps(build, steps)
    if run.error:
        raise run.error
    audit_df = get_run_entries(warehouse, run)
    row_counts_df = union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in (POSTINGS, FLAT_MART, STAGING, SNAPSHOT)
        if warehouse.has(table)
    )
    return row_counts_df.join(
        audit_df.select("table_name", "run_id"), "table_name", "left"
    ).select("table_name", "row_count", col("run_id").isNotNull().alias("logged"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each archived run: its status, failed step and duration."""
    return run_reports.run_history(read_table(spark, data_dir, ARCHIVED_RUNS))


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly execution counts, failure counts and durations for each step."""
    return run_reports.step_durations(read_table(spark, data_dir, ARCHIVED_RUNS))


def row_count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs in which a table's row count dropped by more than 10%."""
    return run_reports.row_count_regressions(read_table(spark, data_dir, ARCHIVED_RUNS))


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next successful run and the time to recovery for each failed step."""
    return run_reports.failure_recovery(read_table(spark, data_dir, ARCHIVED_RUNS))
