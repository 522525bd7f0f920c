"""Run build steps with audit logging, and resume from the audit log after a failure."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from hiremart.plans.build import STEPS, Build, Step, load_star_schema
from hiremart.runtime.scratch import scratch_scope
from hiremart.runtime.session import (
    default_settings,
    create_literal_df,
    run_concurrently,
)
from hiremart.sources.deliveries import resolve_delivery_paths
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import AUDIT_LOG, Table

logger = logging.getLogger(__name__)

SUCCESS, FAILED = "SUCCESS", "FAILED"


@dataclass(frozen=True)
class Run:
    """The result of a run: its id in the audit log and, on failure, the failed step and error.

    ``reports`` maps the name of each completed step to its validation report.
    """

    run_id: str
    reports: Mapping[str, DataFrame]
    failed_step: str | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None


class Attempt(NamedTuple):
    started_at: datetime
    finished_at: datetime
    error: Exception | None = None
    report: DataFrame | None = None


def run_steps(build: Build, steps: Sequence[Step] = STEPS) -> Run:
    """Run steps in order under a new run id, stopping at the first failure.

    The load step recomputes the bucket count for its delivery. Unless overridden in the session,
    the shuffle partition count matches the warehouse's bucket count.
    """
    run_id = str(uuid4())
    warehouse = build.warehouse
    reports = {}
    pending_logs = []
    for step in steps:
        # Count tables and write audit rows for the previous step concurrently with this step.
        attempt = run_concurrently(
            warehouse.spark, [partial(_attempt, build, step), *pending_logs]
        )[0]
        pending_logs = [
            partial(_record, warehouse, warehouse.as_published(), run_id, step, attempt)
        ]
        if attempt.error:
            run_concurrently(warehouse.spark, pending_logs)
            return Run(run_id, reports, step.name, attempt.error)
        if attempt.report is not None:
            reports[step.name] = attempt.report
    run_concurrently(warehouse.spark, pending_logs)
    return Run(run_id, reports)


def resume(build: Build, steps: Sequence[Step] = STEPS) -> Run:
    """Run the steps that are still pending according to the audit log."""
    return run_steps(build, get_pending_steps(build.warehouse, steps))


def get_pending_steps(
    warehouse: Warehouse, steps: Sequence[Step] = STEPS
) -> Sequence[Step]:
    """Return the steps starting at the first that has not succeeded since its predecessor last ran."""
    if not warehouse.has(AUDIT_LOG):
        return steps
    latest_df = (
        warehouse.read(AUDIT_LOG)
        .filter(col("step_name").isin([step.name for step in steps]))
        .groupBy("step_name")
        .agg(F.max("started_at"), max_by("status", "started_at").alias("status"))
    )
    succeeded_at = dict(
        latest_df.filter(col("status") == SUCCESS).drop("status").collect()
    )
    previous_started_at = datetime.min
    for index, step in enumerate(steps):
        if succeeded_at.get(step.name, datetime.min) <= previous_started_at:
            return steps[index:]
        previous_started_at = succeeded_at[step.name]
    return ()


def get_run_entries(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return the audit log entries for one run."""
    return warehouse.read(AUDIT_LOG).filter(col("run_id") == run.run_id)


def _attempt(build: Build, step: Step) -> Attempt:
    warehouse = build.warehouse
    spark = build.warehouse.spark
    started_at = _utc_now()
    try:
        if step.job is load_star_schema and build.delivery:
            warehouse.size_for(*resolve_delivery_paths(build.delivery))
        with scratch_scope(spark), default_settings(spark, warehouse.shuffle_settings):
            report = step.job(build)
    except Exception as error:
        logger.error("Step %s failed: %s", step.name, error)
        return Attempt(started_at, _utc_now(), error)
    return Attempt(started_at, _utc_now(), report=report)


def _record(
    warehouse: Warehouse, snapshot: Draft, run_id: str, step: Step, attempt: Attempt
) -> None:
    """Append one audit row per table in ``step.counted``, or a single row if there are none."""
    started_at, finished_at, error, _ = attempt
    entry = {
        "run_id": run_id,
        "step_name": step.name,
        "sql_file": f"{step.job.__module__}.{step.job.__name__}",
        "status": FAILED if error else SUCCESS,
        "started_at": started_at,
        "finished_at": finished_at,
        "duration_sec": (finished_at - started_at).total_seconds(),
        "error_message": error and f"{type(error).__name__}: {error}",
    }
    row_counts = dict.fromkeys(table.name for table in step.counted)
    if not error:
        count_jobs = [partial(_size_or_none, snapshot, table) for table in step.counted]
        row_counts = dict(
            zip(row_counts, run_concurrently(warehouse.spark, count_jobs))
        )
        logger.info(
            "Step %s took %.1f s. Rows: %s",
            step.name,
            entry["duration_sec"],
            row_counts,
        )
    rows = [
        entry | {"table_name": name, "rows_affected": count}
        for name, count in row_counts.items()
    ]
    with warehouse.transaction() as txn:
        txn.create(AUDIT_LOG)
        txn.append(
            AUDIT_LOG,
            create_literal_df(warehouse.spark, rows or [entry], AUDIT_LOG.ddl),
        )


def _size_or_none(snapshot: Draft, table: Table) -> int | None:
    """Return the row count, or None on error so that an already committed step does not fail."""
    try:
        return snapshot.read(table).count()
    except Exception as error:
        logger.warning("Could not count %s: %s", table.name, error)
        return None


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
