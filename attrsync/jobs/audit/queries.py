"""Maintain the audit log and analyze customer and run history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from attrsync.jobs.workspace import AS_OF, Data, Workspace
from attrsync.models import anomalies
from attrsync.operators.rowsets import pool
from attrsync.plans import activity, history
from attrsync.plans.reconcile import ReconcileHour, runs_by_local_hour
from attrsync.sources.scratch import materialize
from attrsync.sync.store import append_for_run


def audit_log_append(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Idempotently append the change set, stamped with the run time, to a copy of the audit log."""
    workspace = Workspace(spark, data, work_dir)
    audit_log = workspace.copy_of("audit_log")
    append_for_run(audit_log, workspace.changes(as_of), as_of)
    return audit_log.read()


def audit_log_retention(
    spark: SparkSession,
    data: Data,
    *,
    cutoff: datetime = datetime(2024, 4, 3, tzinfo=UTC),
    work_dir: str | None = None,
) -> DataFrame:
    """Prune a copy of the audit log, retaining the rows needed to restore any state since ``cutoff``."""
    audit_log = Workspace(spark, data, work_dir).copy_of("audit_log")
    return audit_log.rewrite(lambda df: history.get_retained_rows(df, cutoff))


def attribute_history(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with one validity period per version of each customer's attributes."""
    workspace = Workspace(spark, data, work_dir)
    return workspace.store(
        "attribute_history", history.build_validity_periods(workspace["audit_log"])
    )


def flapping_attributes(spark: SparkSession, data: Data) -> DataFrame:
    """Find attributes that flap between values, a sign of shared wallets or conflicting feeds."""
    return history.detect_flapping(Workspace(spark, data)["audit_log"])


def resend_waste(spark: SparkSession, data: Data) -> DataFrame:
    """Count the customers resent with unchanged attributes in each run."""
    return activity.count_redundant_sends(Workspace(spark, data)["audit_log"])


def missed_runs(spark: SparkSession, data: Data) -> DataFrame:
    """Find gaps of consecutive hours with no audit log entries, and the backlog after each gap."""
    return activity.find_log_gaps(Workspace(spark, data)["audit_log"])


def reconcile_hour_runs(
    spark: SparkSession,
    data: Data,
    *,
    zone: str = ReconcileHour.zone,
    hour: int = ReconcileHour.hour,
) -> DataFrame:
    """Flag past runs that fell in the local reconciliation hour, and count the updates sent by each run."""
    return runs_by_local_hour(
        Workspace(spark, data)["audit_log"], ReconcileHour(zone, hour)
    )


def approx_sync_reach(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the number of distinct customers sent per day and over the trailing week."""
    return activity.estimate_reach(Workspace(spark, data)["audit_log"])


def approx_resend_intervals(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate daily percentiles of the interval between a customer's updates, to evaluate the hourly schedule."""
    return activity.estimate_resend_intervals(Workspace(spark, data)["audit_log"])


def abnormal_run_detection(
    spark: SparkSession,
    data: Data,
    *,
    threshold: float = anomalies.DEFAULT_THRESHOLD,
    work_dir: str | None = None,
) -> DataFrame:
    """Fit and store a baseline of change volume and mix per run, then score every past run for anomalies."""
    workspace = Workspace(spark, data, work_dir)
    change_measures = anomalies.compute_change_measures(
        history.sends(workspace["audit_log"])
    )
    measures = materialize(
        pool(
            [
                change_measures,
                anomalies.compute_delivery_measures(workspace["receipts"]),
            ]
        )
    )
    baseline = workspace.store("run_baseline", anomalies.fit_baseline(measures))
    return anomalies.score_runs(measures, baseline, threshold)
