"""Derive delivery status per request, run and customer from CRM receipts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrsync.columns import UPDATE_TIME, WALLET
from attrsync.crm.protocol import (
    ACCEPTED,
    ACK_STATUS_CODES,
    DEFAULT_PAUSE_SECONDS,
    SUCCESS,
)
from attrsync.functions.times import HOUR, micros, micros_between, period_number
from attrsync.functions.values import (
    any_true,
    first_matching_label,
    newest_first,
    nulls_last,
    total,
)
from attrsync.operators.rowsets import pool
from attrsync.operators.sequences import scan

# Deduplication key for attempts; receipts that match on these columns are duplicates.
ATTEMPT_KEY = ("request_id", "sent_at", "status_code")


def is_acknowledged() -> Column:
    """Return true for status 200 or 202 and false otherwise, including for 201, 204 and no response."""
    return F.coalesce(F.col("status_code").isin(*ACK_STATUS_CODES), F.lit(False))


def is_in_doubt() -> Column:
    """Return true if a request's outcome is unknown: it was neither acknowledged nor rejected with a 4xx."""
    return ~is_acknowledged() & ~F.coalesce(
        F.col("status_code").between(400, 499), F.lit(False)
    )


def outcome(status_col: str = "status_code") -> Column:
    """Classify a status code as 'success' (200), 'accepted' (202) or 'error' (anything else)."""
    code = F.col(status_col)
    return first_matching_label(
        {"success": code == SUCCESS, "accepted": code == ACCEPTED}, "error"
    )


def explode_customers(receipts: DataFrame) -> DataFrame:
    """Explode each receipt into one row per entry in ``customer_ids``."""
    return receipts.withColumn(WALLET, F.explode("customer_ids")).drop("customer_ids")


def acknowledged_customers(receipts: DataFrame) -> DataFrame:
    """Explode each acknowledged receipt into one row per entry in ``customer_ids``."""
    return explode_customers(receipts.filter(is_acknowledged()))


def get_request_outcomes(receipts: DataFrame) -> DataFrame:
    """Return each request's attempt and error counts, final outcome and first acknowledgement time."""
    latest_first_key = F.struct(*newest_first("sent_at"), *nulls_last("status_code"))
    requests = (
        receipts.select(*ATTEMPT_KEY)
        .distinct()
        .groupBy("request_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~is_acknowledged()).alias("errors"),
            F.min_by("status_code", latest_first_key).alias("last_status"),
            F.min(F.when(is_acknowledged(), F.col("sent_at"))).alias("acknowledged_at"),
        )
    )
    last_outcome = outcome("last_status").alias("last_outcome")
    return requests.select(
        "request_id",
        "attempts",
        "errors",
        "last_status",
        last_outcome,
        "acknowledged_at",
    )


def summarize_run_health(
    receipts: DataFrame,
    min_interval: timedelta = timedelta(seconds=DEFAULT_PAUSE_SECONDS),
) -> DataFrame:
    """Summarize request and customer delivery per run, and count attempts sent less than ``min_interval`` apart."""

    def aggregate_acks_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
        acknowledged = F.max(is_acknowledged().cast("int")).alias(
            f"acknowledged_{count_col}"
        )
        return df.groupBy("run_time", key).agg(F.lit(1).alias(count_col), acknowledged)

    attempts_by_timestamp = receipts.groupBy("run_time", "sent_at").agg(
        F.count_distinct("request_id").alias("attempts"),
        F.max("elapsed_ms").alias("elapsed_ms"),
    )
    minute_bucket = period_number("sent_at", timedelta(minutes=1))
    exceeds_rate_limit = micros_between("previous_sent_at", "sent_at") < micros(
        min_interval
    )
    # When attempts share a timestamp, at most one of them can satisfy the rate limit.
    attempt_stats = scan(
        attempts_by_timestamp,
        ["run_time"],
        "sent_at",
        minute_bucket,
        previous=["sent_at"],
    ).withColumn(
        "hasty_attempts", F.col("attempts") - F.when(exceeds_rate_limit, 0).otherwise(1)
    )
    requests = aggregate_acks_by_key(receipts, "request_id", "requests")
    customers = aggregate_acks_by_key(
        explode_customers(receipts).dropna(subset=WALLET), WALLET, "customers"
    )
    return (
        pool([requests, customers, attempt_stats])
        .groupBy("run_time")
        .agg(
            *map(
                total,
                (
                    "requests",
                    "acknowledged_requests",
                    "customers",
                    "acknowledged_customers",
                ),
            ),
            F.avg("acknowledged_customers").alias("delivered_share"),
            *map(total, ("attempts", "hasty_attempts")),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )


def find_unacknowledged_updates(audit_log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find wallets whose latest logged send is unacknowledged, and count sends since the last acknowledged one."""
    ack_statuses = explode_customers(receipts).select(
        WALLET,
        F.col("run_time").alias(UPDATE_TIME),
        is_acknowledged().alias("acknowledged"),
    )
    sends = (
        pool(
            [
                audit_log.select(WALLET, UPDATE_TIME, F.lit(True).alias("logged")),
                ack_statuses,
            ]
        )
        .groupBy(WALLET, UPDATE_TIME)
        .agg(
            any_true("logged").alias("logged"),
            F.bool_or("acknowledged").alias("acknowledged"),
        )
        .filter("logged")
    )
    # ``sends`` has at most one row per wallet and run. ``acknowledged`` is null when there is no matching receipt.
    last_acknowledged = F.max(F.when(F.col("acknowledged"), F.col(UPDATE_TIME))).over(
        Window.partitionBy(WALLET)
    )
    has_receipt = F.max_by(F.isnotnull("acknowledged"), UPDATE_TIME)
    return (
        sends.withColumn("last_acknowledged", last_acknowledged)
        .filter(
            F.isnull("last_acknowledged")
            | (F.col(UPDATE_TIME) > F.col("last_acknowledged"))
        )
        .groupBy(WALLET)
        .agg(
            F.max(UPDATE_TIME).alias("last_update"),
            F.when(has_receipt, "failed").otherwise("no_receipt").alias("reason"),
            F.max("last_acknowledged").alias("last_acknowledged"),
            F.count("*").alias("lost_sends"),
        )
    )


def find_stale_deliveries(receipts: DataFrame) -> DataFrame:
    """Find wallets whose last acknowledged request was a late retry that overwrote the values of a newer run."""
    latest_deliveries = (
        acknowledged_customers(receipts)
        .dropna(subset=WALLET)
        .groupBy(WALLET)
        .agg(
            F.max(F.struct("sent_at", "run_time")).alias("last"),
            F.max("run_time").alias("overwritten_run"),
        )
    )
    return latest_deliveries.filter("last.run_time < overwritten_run").selectExpr(
        WALLET,
        "last.run_time AS stale_run",
        "overwritten_run",
        "last.sent_at AS overwritten_at",
    )


def find_outages(receipts: DataFrame, min_attempts: int = 1) -> DataFrame:
    """Find periods with at least ``min_attempts`` consecutive failed attempts, across all runs.

    ``recovered_at`` is the send time of the next acknowledged attempt, or null if the outage is ongoing.
    """
    attempts_by_timestamp = (
        receipts.select(*ATTEMPT_KEY)
        .distinct()
        .groupBy("sent_at")
        .agg(
            F.count("*").alias("attempts"),
            F.max(is_acknowledged().cast("int")).alias("answers"),
        )
    )
    # Gaps and islands: consecutive failures share the same running count of acknowledgements.
    with_totals = scan(
        attempts_by_timestamp,
        [],
        "sent_at",
        period_number("sent_at", HOUR),
        following=["sent_at"],
        totals=["answers"],
    )
    outages = (
        with_totals.filter("answers = 0")
        .groupBy("total_answers")
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max_by("next_sent_at", "sent_at").alias("recovered_at"),
            F.sum("attempts").alias("failed_attempts"),
        )
    )
    return outages.filter(F.col("failed_attempts") >= min_attempts).drop(
        "total_answers"
    )
