"""Jobs that build CRM request payloads and parse archived requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from attrsync.crm import archive, payloads
from attrsync.crm.protocol import CUSTOMERS_PER_REQUEST, RequestFormat
from attrsync.jobs.workspace import AS_OF, Data, Workspace
from attrsync.operators import batching
from attrsync.plans.changes import changed_customers
from attrsync.sources.scratch import materialize


def _load_parsed_archive(workspace: Workspace) -> DataFrame:
    parsed = archive.parse_bodies(workspace.inputs.spread("request_archive"))
    return materialize(archive.drop_parsed_bodies(parsed))


def build_requests(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    request_format: RequestFormat = RequestFormat(),
) -> DataFrame:
    """Build CRM JSON requests from the change set, in balanced batches within the per-request customer limit."""
    changes = Workspace(spark, data).changes(as_of)
    return payloads.Payload.of(changes, request_format).requests().drop("customer_ids")


def sparse_requests(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    request_format: RequestFormat = RequestFormat(),
) -> DataFrame:
    """Build sparse requests that contain only each customer's changed attributes."""
    workspace = Workspace(spark, data)
    change_pairs = changed_customers(workspace.snapshot(as_of), workspace["sync_state"])
    return payloads.build_sparse_requests(change_pairs, request_format).drop(
        "customer_ids"
    )


def unpivot_attributes(spark: SparkSession, data: Data) -> DataFrame:
    """Unpivot the state to long format using CRM field names, preserving nulls and value types."""
    return payloads.long_rows(Workspace(spark, data)["sync_state"])


def nest_attributes(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate the daily feed into one ordered JSON attribute list per customer."""
    return payloads.build_attribute_lists(Workspace(spark, data)["daily_feed"])


def assign_batches(
    spark: SparkSession, data: Data, *, limit: int = CUSTOMERS_PER_REQUEST
) -> DataFrame:
    """Split all known CRM customers into ordered, balanced batches of at most ``limit`` customers."""
    customers = Workspace(spark, data)["known_customers"].dropna().distinct()
    return batching.assign_batches(customers, "playerid", limit)


def parse_request_archive(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Parse archived requests into one row per attribute, writing malformed requests to a quarantine table."""
    workspace = Workspace(spark, data, work_dir)
    parsed = _load_parsed_archive(workspace)
    workspace.store("quarantine", archive.get_malformed_requests(parsed))
    return archive.explode_attributes(parsed).select(
        "request_id",
        "customer_pos",
        "attribute_pos",
        "customer_id",
        "field_name",
        "value_type",
        "value_text",
    )


def validate_requests(spark: SparkSession, data: Data) -> DataFrame:
    """Validate archived requests against the CRM's rules for structure, size, duplicates, callback and field names."""
    return archive.validate(Workspace(spark, data).inputs.spread("request_archive"))


def replay_failed_requests(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Write replay requests to an outbox for customers whose latest archived values were never acknowledged.

    Unacknowledged requests that are malformed cannot be replayed and are reported in the ``beyond_replay`` table.
    """
    workspace = Workspace(spark, data, work_dir)
    parsed = _load_parsed_archive(workspace)
    receipts = workspace["receipts"]
    workspace.store("beyond_replay", archive.beyond_replay(parsed, receipts))
    return workspace.store(
        "outbox", archive.build_replay_requests(parsed, receipts)
    ).drop("customer_ids")


def crm_view_from_requests(spark: SparkSession, data: Data) -> DataFrame:
    """Reconstruct the CRM state by applying acknowledged archived requests in delivery order."""
    workspace = Workspace(spark, data)
    return archive.reconstruct_crm_state(
        workspace.inputs.spread("request_archive"), workspace["receipts"]
    )
