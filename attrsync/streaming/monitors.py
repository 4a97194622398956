"""Monitor deliveries from a stream of receipts. Micro-batch cost depends only on batch size."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.crm.receipts import ATTEMPT_KEY, is_acknowledged, outcome
from attrsync.functions.times import HOUR, period_number, add_interval
from attrsync.operators.rowsets import pool
from attrsync.streaming.sinks import KeyedTable, LiveTable, live_distinct_counts

_OUTCOME_COUNTS = {"successes": "success", "accepted": "accepted", "errors": "error"}


def live_error_rates(
    receipts: DataFrame,
    folder: str,
    window_duration: str = "3 hours",
    slide_duration: str = "1 hour",
) -> LiveTable:
    """Compute outcome counts and the error rate of distinct attempts per sliding window over ``sent_at``."""
    count_conditions = {
        name: outcome() == outcome_value
        for name, outcome_value in _OUTCOME_COUNTS.items()
    }
    live_table = live_distinct_counts(
        receipts.select(*ATTEMPT_KEY),
        F.window("sent_at", window_duration, slide_duration),
        count_conditions,
        folder,
    )
    columns = [
        "window.start AS window_start",
        "window.end AS window_end",
        *count_conditions,
        f"errors / ({' + '.join(count_conditions)}) AS error_rate",
    ]
    return replace(live_table, read=lambda: live_table.read().selectExpr(*columns))


def live_overdue_requests(
    requests: DataFrame,
    receipts: DataFrame,
    folder: str,
    grace_period: timedelta = HOUR,
) -> LiveTable:
    """Maintain alerts for requests that were not acknowledged within ``grace_period`` of their run.

    A stream-stream outer join requires a watermark, which would drop late receipts and never finalize the latest
    requests. Instead, both streams are unioned and aggregated by request and run period. Each receipt is assigned to
    the two run periods it could be on time for, so a state entry holds at most two periods of attempts. Each batch
    re-evaluates the entries it updated, so a late-arriving receipt for an on-time acknowledgement retracts its alert.
    """
    run_period = period_number("run_time", grace_period)
    sent_period = period_number("sent_at", grace_period)
    request_runs = requests.select("request_id", run_period.alias("period"), "run_time")
    attempts = receipts.select(
        *ATTEMPT_KEY, F.explode(F.array(sent_period - 1, sent_period)).alias("period")
    )
    request_state = (
        pool([request_runs, attempts])
        .groupBy("request_id", "period")
        .agg(
            F.collect_set("run_time").alias("runs"),
            F.collect_set("sent_at").alias("tried"),
            F.collect_set(F.when(is_acknowledged(), F.col("sent_at"))).alias(
                "answered"
            ),
        )
    )

    def filter_on_time(timestamps_column: str):
        return F.filter(
            timestamps_column,
            lambda ts: (ts >= F.col("run_time"))
            & (ts < add_interval("run_time", grace_period)),
        )

    request_statuses = request_state.withColumn("run_time", F.explode("runs")).select(
        "request_id",
        "run_time",
        add_interval("run_time", grace_period).alias("deadline"),
        F.size(filter_on_time("tried")).cast("long").alias("attempts"),
        F.array_max(filter_on_time("tried")).alias("last_attempt"),
        (F.size(filter_on_time("answered")) > 0).alias("in_time"),
    )
    alerts = KeyedTable(
        requests.sparkSession,
        f"{folder}/alerts",
        request_statuses.drop("in_time").schema,
        ["request_id", "run_time"],
    )
    return LiveTable(
        request_statuses,
        folder,
        lambda batch, batch_id: alerts.upsert(batch, batch_id, F.col("in_time")),
        alerts.read,
    )
