"""Replay stored tables as streams and return each stream's output table.

When restarted with the same ``work_dir``, a job resumes from its checkpoint and processes the rows added to its
input tables since the previous run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from attrsync.crm.receipts import ATTEMPT_KEY
from attrsync.jobs.workspace import AS_OF, Data, Workspace
from attrsync.plans.eligibility import Eligibility, get_eligible_accounts
from attrsync.sources.schemas import SCHEMAS
from attrsync.streaming.attributes import live_review_groups, live_unclaimed_counts
from attrsync.streaming.events import live_change_events
from attrsync.streaming.monitors import live_error_rates, live_overdue_requests
from attrsync.streaming.replay import SnapshotReplayer, stream_table
from attrsync.streaming.snapshots import live_sync


def _read_as_stream(workspace: Workspace, role: str, *columns: str) -> DataFrame:
    """Read an input table as a stream, selecting ``columns`` (all by default)."""
    schema = StructType(
        [field for field in SCHEMAS[role] if not columns or field.name in columns]
    )
    return stream_table(
        workspace.spark,
        workspace.inputs.locations[role],
        schema,
        f"{workspace.folder}/replay/{role}",
    )


def stream_sync(
    spark: SparkSession, data: Data, *, stop_after: int = 3, work_dir: str | None = None
) -> DataFrame:
    """Sync the snapshot feed as a stream, stopping and restarting once, and return the final state."""
    workspace = Workspace(spark, data, work_dir)
    settings, _ = workspace.rehearsal(without=["audit_log"], reconcile_hour=None)
    feed_location = workspace.inputs.locations["snapshot_feed"]
    replayer = SnapshotReplayer(
        spark, feed_location, SCHEMAS["snapshot_feed"], f"{workspace.folder}/replay"
    )
    replayer.release(stop_after)
    live_sync(spark, settings, replayer.landing).catch_up()
    replayer.release()
    return live_sync(spark, settings, replayer.landing).catch_up()


def stream_change_log(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Emit one event per changed attribute from a stream of snapshot rows that may arrive out of order."""
    workspace = Workspace(spark, data, work_dir)
    return live_change_events(
        _read_as_stream(workspace, "snapshot_feed"), workspace.folder
    ).catch_up()


def stream_review_groups(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain each eligible customer's current review group from a stream of review versions."""
    workspace = Workspace(spark, data, work_dir)
    rules = Eligibility()
    accounts = get_eligible_accounts(
        workspace["user_accounts"], workspace["known_customers"], as_of, rules
    )
    reviews = _read_as_stream(workspace, "reviews").filter(rules.has_brand())
    return live_review_groups(reviews, accounts, workspace.folder).catch_up()


def stream_unclaimed_bonuses(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain each account's count of unclaimed active bonuses from a stream of offers and claims."""
    workspace = Workspace(spark, data, work_dir)
    return live_unclaimed_counts(
        _read_as_stream(workspace, "bonuses"), as_of, workspace.folder
    ).catch_up()


def stream_delivery_errors(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Compute the delivery error rate over three-hour sliding windows from a stream of receipts."""
    workspace = Workspace(spark, data, work_dir)
    return live_error_rates(
        _read_as_stream(workspace, "receipts", *ATTEMPT_KEY), workspace.folder
    ).catch_up()


def stream_unacknowledged_requests(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Join the request and receipt streams and flag requests not acknowledged before the next hourly run."""
    workspace = Workspace(spark, data, work_dir)
    requests = _read_as_stream(workspace, "request_archive", "request_id", "run_time")
    receipts = _read_as_stream(workspace, "receipts", *ATTEMPT_KEY)
    return live_overdue_requests(requests, receipts, workspace.folder).catch_up()
