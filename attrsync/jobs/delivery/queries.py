"""Deliver requests to a stub endpoint that simulates failures, and report on past deliveries."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.columns import ATTRIBUTES, BONUSES_NOT_ALLOWED, WALLET
from attrsync.crm.archive import summarize_bodies
from attrsync.crm.callbacks import get_accepted_update_outcomes, find_unapplied_updates
from attrsync.crm.delivery import RECEIPT_SCHEMA, Delivery, get_last_attempts
from attrsync.crm.endpoints import Request, StandInEndpoint, cycle_status_codes
from attrsync.crm.payloads import Payload
from attrsync.crm.protocol import (
    ATTRIBUTE_LIST,
    CUSTOMER_LIST,
    FIELD_NAME,
    FIELD_NAMES,
    REJECTED,
    SUCCESS,
    VALUE,
)
from attrsync.crm.receipts import (
    acknowledged_customers,
    find_outages,
    get_request_outcomes,
    summarize_run_health,
    find_stale_deliveries,
    find_unacknowledged_updates,
)
from attrsync.crm.sending import Connection
from attrsync.functions.values import first_matching_label
from attrsync.jobs.workspace import AS_OF, Data, Workspace
from attrsync.operators.joins import lookup, mark_matching, matching
from attrsync.operators.rowsets import upsert
from attrsync.sync.run import resend

_TOO_MANY_REQUESTS = 429


def _create_delivery(
    workspace: Workspace, endpoint: StandInEndpoint, run_time: datetime, lanes: int = 0
) -> Delivery:
    connection = replace(Connection.to_stand_in(endpoint), lanes=lanes or None)
    return Delivery(connection, workspace.table("receipts", RECEIPT_SCHEMA), run_time)


def _throttle_every_other(request: Request) -> int:
    return _TOO_MANY_REQUESTS if (request.batch_id + request.attempt) % 2 else SUCCESS


def _reject_invalid_flags(request: Request) -> int:
    flags = {
        attribute[VALUE]
        for customer in json.loads(request.body)[CUSTOMER_LIST]
        for attribute in customer[ATTRIBUTE_LIST]
        if attribute[FIELD_NAME] == FIELD_NAMES[BONUSES_NOT_ALLOWED]
    }
    return SUCCESS if flags <= {"TRUE", "FALSE", None} else REJECTED


def deliver_requests(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    lanes: int = 0,
    work_dir: str | None = None,
) -> DataFrame:
    """Post the change set to a stub that cycles through response types, and join receipts to the received requests.

    If ``lanes`` is set, requests are sent in successive groups, as they are to a real CRM, but without rate limiting.
    """
    workspace = Workspace(spark, data, work_dir)
    responder = cycle_status_codes(200, 201, 202, 429, None, 500)
    endpoint = StandInEndpoint(responder).keeping_requests(
        spark, f"{workspace.folder}/received"
    )
    receipts = _create_delivery(workspace, endpoint, as_of, lanes).post(
        Payload.of(workspace.changes(as_of)).requests()
    )
    body_summaries = summarize_bodies(
        endpoint.received(spark).select("batch_id", "body")
    ).distinct()
    return lookup(receipts, body_summaries, ["batch_id"]).select(
        *body_summaries.columns, "status_code", "outcome"
    )


def retry_until_acknowledged(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Send the change set to a throttling stub, rebatching on retry, and return each wallet's acknowledged attempt."""
    workspace = Workspace(spark, data, work_dir)
    changes = workspace.store("changes", workspace.changes(as_of))
    delivery = _create_delivery(
        workspace, StandInEndpoint(_throttle_every_other), as_of
    )
    acknowledged = acknowledged_customers(
        delivery.post_until_acknowledged(Payload.of(changes))
    )
    state = workspace.copy_of("sync_state")
    state.replace(
        upsert(state.read(), matching(changes, acknowledged, [WALLET]), [WALLET])
    )
    return acknowledged.selectExpr(WALLET, "attempt AS attempts", "batch_id")


def isolate_rejected_customers(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Send the daily feed to a stub that rejects invalid flags, bisecting requests to isolate the invalid records.

    Rows for undelivered customers are written to a quarantine table.
    """
    workspace = Workspace(spark, data, work_dir)
    daily_feed = workspace["daily_feed"].distinct()
    delivery = _create_delivery(
        workspace, StandInEndpoint(_reject_invalid_flags), as_of
    )
    outcomes = get_last_attempts(
        delivery.post(Payload.of(daily_feed).requests(), split_rejected=True)
    )
    workspace.store(
        "quarantine", matching(daily_feed, outcomes.filter("NOT delivered"), [WALLET])
    )
    return outcomes


def callback_outcomes(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Use the CRM's callbacks to determine whether each wallet in an accepted (202) request was updated."""
    workspace = Workspace(spark, data)
    return get_accepted_update_outcomes(
        workspace["receipts"], workspace["callbacks"], as_of
    )


def resend_unapplied_updates(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Resend current values for customers whose last update was accepted but never confirmed as applied."""
    workspace = Workspace(spark, data, work_dir)
    unapplied = workspace.store(
        "unapplied",
        find_unapplied_updates(workspace["receipts"], workspace["callbacks"], as_of),
    )
    settings, _ = workspace.rehearsal(reconcile_hour=None)
    result = resend(spark, settings, as_of, unapplied)
    sent = lookup(
        result.changes,
        acknowledged_customers(result.receipts).select(WALLET, "batch_id"),
        [WALLET],
    )
    outcomes = mark_matching(
        lookup(unapplied, sent, [WALLET]), result.held_back, [WALLET], "conflicting"
    )
    action = first_matching_label(
        {"resent": F.isnotnull("batch_id"), "held_back": F.col("conflicting")},
        "ineligible",
    )
    return outcomes.select(
        *unapplied.columns, action.alias("action"), "batch_id", *ATTRIBUTES
    )


def request_outcomes(spark: SparkSession, data: Data) -> DataFrame:
    """Classify CRM responses and report each request's final outcome across all attempts."""
    return get_request_outcomes(Workspace(spark, data)["receipts"])


def delivery_health(spark: SparkSession, data: Data) -> DataFrame:
    """Report delivered request and customer counts and rate limit violations per run."""
    return summarize_run_health(Workspace(spark, data)["receipts"])


def lost_updates(spark: SparkSession, data: Data) -> DataFrame:
    """Find the customers whose latest logged update was never acknowledged."""
    workspace = Workspace(spark, data)
    return find_unacknowledged_updates(workspace["audit_log"], workspace["receipts"])


def stale_overwrites(spark: SparkSession, data: Data) -> DataFrame:
    """Find the customers for whom a late retry of an older request overwrote newer values in the CRM."""
    return find_stale_deliveries(Workspace(spark, data)["receipts"])


def delivery_outages(
    spark: SparkSession, data: Data, *, min_attempts: int = 1
) -> DataFrame:
    """List the periods with no CRM acknowledgements, with their failed attempt counts and recovery times."""
    return find_outages(Workspace(spark, data)["receipts"], min_attempts)
