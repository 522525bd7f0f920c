"""Reports on past runs, derived from the audit log.

A step logs one row per counted table, and the log may contain duplicates. The reports therefore
aggregate the log into step executions first, with one row per run and step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, struct, when

from hiremart.functions.dates import month_start, seconds_between
from hiremart.operators.ordering import with_previous_non_null
from hiremart.operators.quantiles import exact_quantiles
from hiremart.plans.audit import FAILED, SUCCESS


def step_executions(audit_df: DataFrame) -> DataFrame:
    """Return one row per run and step, with ``failed`` set if any of its log rows is a failure."""
    is_failed = col("status") == FAILED
    return audit_df.groupBy("run_id", "step_name").agg(
        bool_or(is_failed).alias("failed"),
        F.min(when(is_failed, col("started_at"))).alias("failure_started_at"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.max("duration_sec").alias("duration_sec"),
    )


def run_history(audit_df: DataFrame) -> DataFrame:
    """Summarise each run: status, first failed step, start and end time, and total step duration."""
    failure = when(col("failed"), struct("failure_started_at", "step_name"))
    return (
        step_executions(audit_df)
        .groupBy("run_id")
        .agg(
            when(bool_or("failed"), FAILED).otherwise(SUCCESS).alias("status"),
            count("*").alias("steps_run"),
            F.min(failure)["step_name"].alias("failed_step"),
            F.min("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
            F.sum("duration_sec").alias("busy_sec"),
        )
    )


def step_durations(audit_df: DataFrame) -> DataFrame:
    """Count executions and failures per step and month, with duration quantiles for successes."""
    keys = ["step_name", "month_start_date"]
    quantiles = {"median_sec": 0.5, "p95_sec": 0.95, "max_sec": 1.0}
    executions_df = step_executions(audit_df).withColumn(
        "month_start_date", month_start("started_at")
    )
    counts_df = executions_df.groupBy(*keys).agg(
        count("*").alias("executions"), count_if("failed").alias("failures")
    )
    durations_df = exact_quantiles(
        executions_df.filter(~col("failed")), keys, "duration_sec", quantiles
    )
    return counts_df.join(durations_df.select(*keys, *quantiles), keys, "left")


def row_count_regressions(audit_df: DataFrame, threshold_pct: int = 90) -> DataFrame:
    """Find row counts below ``threshold_pct`` percent of the previous one for that step and table."""
    keys = ["step_name", "table_name"]
    row_counts_df = (
        audit_df.filter(col("status") == SUCCESS)
        .dropna(subset=["table_name", "rows_affected"])
        .groupBy("run_id", *keys)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("rows_affected").alias("rows_affected"),
        )
    )
    lag_value = struct(
        col("run_id").alias("previous_run_id"),
        col("rows_affected").alias("previous_rows"),
    )
    lagged_df = with_previous_non_null(
        row_counts_df, keys, ["started_at", "run_id"], lag_value, "previous"
    ).select(*row_counts_df.columns, "previous.*")
    current, previous = (
        col(name).cast("decimal(20)") for name in ("rows_affected", "previous_rows")
    )
    return lagged_df.filter(current * 100 < previous * threshold_pct)


def failure_recovery(audit_df: DataFrame) -> DataFrame:
    """Match each failed execution to the step's next success and compute the time to recovery.

    The event time is the end time for failures and the start time for successes. In descending
    event time order, the recovery is the closest success preceding the failure.
    """
    is_failed = col("failed")
    events_df = step_executions(audit_df).withColumn(
        "event_at", when(is_failed, col("finished_at")).otherwise(col("started_at"))
    )
    latest_first = [desc("event_at"), "failed", desc("run_id")]
    successful_run = when(~is_failed, struct("run_id", "finished_at"))
    return (
        with_previous_non_null(
            events_df, ["step_name"], latest_first, successful_run, "recovery"
        )
        .filter(is_failed)
        .select(
            "run_id",
            "step_name",
            col("event_at").alias("failed_at"),
            col("recovery.run_id").alias("recovered_by"),
            seconds_between(col("event_at"), col("recovery.finished_at")).alias(
                "recovery_sec"
            ),
        )
    )
