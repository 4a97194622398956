"""Diff, reconcile and rebuild the state table. Jobs that modify a table operate on a persisted copy."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from attrsync.columns import WALLET
from attrsync.crm.archive import detect_state_drift
from attrsync.crm.protocol import CUSTOMERS_PER_REQUEST
from attrsync.jobs.workspace import AS_OF, Data, Workspace
from attrsync.operators.rowsets import upsert
from attrsync.plans.changes import (
    changed_customers,
    get_full_refresh_rows,
    explode_attribute_changes,
    compute_run_sizes,
)
from attrsync.plans.eligibility import get_erased_wallets
from attrsync.plans.history import drift, mark_resends, get_state_as_of
from attrsync.plans.reconcile import (
    reconcile,
    summarize_reconcile_effects,
    find_unmatched_rows,
)
from attrsync.sources.schemas import CUSTOMER_SCHEMA, TIME, build_schema
from attrsync.sync.erasure import purge


def change_set(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Overwrite the changes table with the distinct snapshot rows that are missing from the state."""
    workspace = Workspace(spark, data, work_dir)
    return workspace.store("changes", workspace.changes(as_of))


def change_set_resend_all(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview a full refresh: return every snapshot row that has no duplicate, tagged with its origin."""
    return get_full_refresh_rows(Workspace(spark, data).snapshot(as_of))


def attribute_changes(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List each attribute that the next run would change, with its old and new values."""
    workspace = Workspace(spark, data)
    changes = explode_attribute_changes(
        changed_customers(workspace.snapshot(as_of), workspace["sync_state"])
    )
    return changes.selectExpr(
        WALLET, "attribute", "old_value", "new_value", "old IS NULL AS is_new"
    )


def run_counts(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count a run's state rows, snapshot rows, changed rows and required requests without sending anything."""
    workspace = Workspace(spark, data)
    return compute_run_sizes(
        workspace.snapshot(as_of), workspace["sync_state"], CUSTOMERS_PER_REQUEST
    )


def upsert_state(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the daily feed into the state by wallet, replacing whole rows and never deleting customers."""
    workspace = Workspace(spark, data, work_dir)
    state_table = workspace.copy_of("sync_state")
    return state_table.replace(
        upsert(state_table.read(), workspace["daily_feed"], [WALLET])
    )


def reconcile_daily(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Reconcile state attributes against the daily feed and overwrite the state with the result."""
    workspace = Workspace(spark, data, work_dir)
    state_table = workspace.copy_of("sync_state", CUSTOMER_SCHEMA)
    return state_table.replace(reconcile(state_table.read(), workspace["daily_feed"]))


def reconcile_report(spark: SparkSession, data: Data) -> DataFrame:
    """Count, per attribute, the values that reconciliation would override, leave unchanged or skip due to a null."""
    workspace = Workspace(spark, data)
    return summarize_reconcile_effects(workspace["sync_state"], workspace["daily_feed"])


def state_daily_mismatch(spark: SparkSession, data: Data) -> DataFrame:
    """List unmatched rows from the state and the daily feed, tagged with their source."""
    workspace = Workspace(spark, data)
    return find_unmatched_rows(workspace["sync_state"], workspace["daily_feed"])


def state_log_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Find wallets whose state differs from their latest audit log entry, which indicates a silent load failure."""
    workspace = Workspace(spark, data)
    return drift(workspace["audit_log"], workspace["sync_state"])


def crm_state_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Find attributes whose CRM value, according to the latest acknowledged archived request, differs from the state.

    Sync runs diff against the state, so they never repair this drift automatically. Only attributes that were sent are
    checked, and only if the wallet has no later acknowledged delivery. Wallets with conflicting state rows are skipped.
    """
    workspace = Workspace(spark, data)
    return detect_state_drift(
        workspace.inputs.spread("request_archive"),
        workspace["receipts"],
        workspace["sync_state"],
    )


def restore_state_from_log(
    spark: SparkSession,
    data: Data,
    *,
    restore_point: datetime = datetime(2024, 4, 3, 12, tzinfo=UTC),
    work_dir: str | None = None,
) -> DataFrame:
    """Restore the state at ``restore_point`` as a new version and flag the customers to resend after the rollback."""
    workspace = Workspace(spark, data, work_dir)
    table = workspace.copy_of(
        "sync_state", build_schema(CUSTOMER_SCHEMA, update_time=TIME)
    )
    current_state = table.read()
    return mark_resends(
        table.replace(
            get_state_as_of(workspace["audit_log"], restore_point), "restore"
        ),
        current_state,
    )


def erasure_purge(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Purge erased customers from the state, daily feed, audit log and receipts, and return deletion counts."""
    workspace = Workspace(spark, data, work_dir)
    tables = {
        "state_rows": workspace.copy_of("sync_state"),
        "daily_rows": workspace.copy_of("daily_feed"),
        "log_rows": workspace.copy_of("audit_log"),
        "receipt_entries": workspace.copy_of("receipts"),
    }
    return purge(get_erased_wallets(workspace["user_accounts"]), tables)
