"""Match CRM callbacks to requests that returned HTTP 202, which only means that the request was queued."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.columns import WALLET
from attrsync.crm.protocol import ACCEPTED, SUCCESS
from attrsync.crm.receipts import acknowledged_customers, explode_customers
from attrsync.functions.times import HOUR, instant, add_interval
from attrsync.functions.values import first_matching_label
from attrsync.operators.joins import lookup, mark_matching
from attrsync.operators.rowsets import get_latest_rows


def get_accepted_update_outcomes(
    receipts: DataFrame, callbacks: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the outcome at ``as_of`` for each wallet in each request that returned HTTP 202.

    ``accepted_at`` is the send time of the request's first accepted attempt. The latest callback between then and
    ``as_of`` is used, ignoring progress updates; failures take precedence on ties. The ``outcome`` is 'unconfirmed'
    if there is no callback, 'failed' if the CRM dropped the request, 'rejected' if it rejected the wallet, and
    'applied' otherwise.
    """
    accepted = receipts.filter(F.col("status_code") == ACCEPTED)
    requests = accepted.groupBy("request_id").agg(F.min("sent_at").alias("accepted_at"))
    terminal_callbacks = lookup(
        callbacks.dropna(subset="processed"), requests, ["request_id"], "inner"
    )
    in_window = F.col("received_at").between(F.col("accepted_at"), instant(as_of))
    latest_callbacks = get_latest_rows(
        terminal_callbacks.filter(in_window), ["request_id"], "received_at"
    )
    request_statuses = latest_callbacks.groupBy("request_id").agg(
        F.max("received_at").alias("called_back_at"),
        F.min("processed").alias("processed"),
    )
    rejected_wallets = latest_callbacks.select(
        "request_id", F.explode("rejected_ids").alias(WALLET)
    )

    updates = (
        explode_customers(accepted)
        .select("request_id", WALLET)
        .dropna(subset=WALLET)
        .distinct()
    )
    updates_with_status = lookup(
        updates, lookup(requests, request_statuses, ["request_id"]), ["request_id"]
    )
    outcomes = {
        "unconfirmed": F.isnull("processed"),
        "failed": ~F.col("processed"),
        "rejected": F.col("refused"),
    }
    return mark_matching(
        updates_with_status, rejected_wallets, ["request_id", WALLET], "refused"
    ).select(
        "request_id",
        WALLET,
        "accepted_at",
        "called_back_at",
        first_matching_label(outcomes, "applied").alias("outcome"),
    )


def find_unapplied_updates(
    receipts: DataFrame,
    callbacks: DataFrame,
    as_of: datetime,
    grace_period: timedelta = HOUR,
) -> DataFrame:
    """Find wallets whose latest delivery was queued, then failed, was rejected or is unconfirmed past ``grace_period``.

    Ties on delivery time are broken by the highest request ID, then by preferring an HTTP 200 response.
    """
    last_delivery = F.max(
        F.struct(
            "sent_at", "request_id", (F.col("status_code") == SUCCESS).alias("applied")
        )
    ).alias("last")
    queued = (
        acknowledged_customers(receipts)
        .groupBy(WALLET)
        .agg(last_delivery)
        .filter("NOT last.applied")
    )
    outcomes = get_accepted_update_outcomes(receipts, callbacks, as_of)
    is_overdue = (F.col("outcome") == "unconfirmed") & (
        add_interval("accepted_at", grace_period) <= instant(as_of)
    )
    unapplied = outcomes.filter(
        F.col("outcome").isin("failed", "rejected") | is_overdue
    )
    return lookup(
        unapplied,
        queued.select(WALLET, "last.request_id"),
        ["request_id", WALLET],
        "left_semi",
    ).select(WALLET, "request_id", "outcome")
