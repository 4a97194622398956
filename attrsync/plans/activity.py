"""Run metrics derived from the audit log: cadence, customer reach and redundant sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.columns import UPDATE_TIME, WALLET
from attrsync.functions.times import (
    DAY,
    HOUR,
    period_number,
    period_start,
    utc_date,
    whole_seconds_between,
)
from attrsync.operators.sequences import scan
from attrsync.plans.history import send_history_window, sends

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def count_redundant_sends(log: DataFrame) -> DataFrame:
    """Count the customers in each run that were sent for the first time, with changes, or unchanged."""
    runs = (
        sends(log)
        .groupBy(UPDATE_TIME)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.isnull("old")).alias("first_sends"),
            F.count_if(F.expr("old != new")).alias("changed"),
            F.count_if(F.expr("old = new")).alias("unchanged"),
        )
    )
    return runs.withColumn("unchanged_share", F.col("unchanged") / F.col("customers"))


def find_log_gaps(log: DataFrame) -> DataFrame:
    """Find ranges of UTC hours with no log entries, with the number of customers sent in the following hour."""
    hourly_counts = log.groupBy(period_start(UPDATE_TIME, HOUR).alias("gap_end")).agg(
        F.count_distinct(WALLET).alias("backlog_customers")
    )
    hourly_counts = hourly_counts.withColumn("hour", period_number("gap_end", HOUR))
    with_previous_hour = scan(
        hourly_counts, [], "hour", period_number("gap_end", DAY), previous=["hour"]
    )
    first_missed_hour = F.col("previous_hour") + 1
    return with_previous_hour.filter(first_missed_hour < F.col("hour")).select(
        F.timestamp_seconds(first_missed_hour * HOUR.seconds).alias("gap_start"),
        "gap_end",
        (F.col("hour") - first_missed_hour).alias("missed_hours"),
        "backlog_customers",
    )


def estimate_reach(log: DataFrame) -> DataFrame:
    """Return the row count and approximate daily and trailing 7-day distinct customer counts per UTC day.

    Daily HyperLogLog sketches are merged for the weekly counts, so wallet IDs are never shuffled.
    """
    # Hash the wallet because the sketch ignores empty strings.
    daily_sketches = log.groupBy(utc_date(UPDATE_TIME).alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64(WALLET), _SKETCH_PRECISION).alias("sketch"),
    )
    is_same_day = F.col("day") == F.col("log_date")
    return (
        daily_sketches.withColumn(
            "log_date",
            F.explode(F.array(*(F.date_add("day", offset) for offset in range(7)))),
        )
        .groupBy("log_date")
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("logged_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_customers"),
        )
        .dropna(subset="logged_rows")
    )


def estimate_resend_intervals(log: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the time since each customer's previous send, per UTC day."""
    seconds = whole_seconds_between(
        F.lag(UPDATE_TIME).over(send_history_window()), UPDATE_TIME
    )
    intervals = (
        log.select(WALLET, UPDATE_TIME)
        .distinct()
        .withColumn("seconds", seconds)
        .dropna(subset="seconds")
    )
    percentiles = F.percentile_approx(
        "seconds", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return intervals.groupBy(utc_date(UPDATE_TIME).alias("log_date")).agg(
        F.count("*").alias("intervals"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )
