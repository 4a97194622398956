"""Customer attribute history derived from the audit log.

A send is a wallet's entry in one run. The log is deduplicated to sends before applying any window partitioned by
wallet, so each window partition holds at most one row per run, however many log rows the wallet has.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from attrsync.columns import ATTRIBUTES, CUSTOMER_COLUMNS, UPDATE_TIME, WALLET
from attrsync.functions.times import instant, micros, micros_between
from attrsync.functions.values import is_distinct_from, newest_first, nulls_last
from attrsync.operators.joins import mark_matching
from attrsync.operators.rowsets import get_first_per_key, get_latest_rows, pool
from attrsync.plans.changes import explode_attribute_changes


def send_history_window() -> WindowSpec:
    """Return a window partitioned by wallet and ordered by update time."""
    return Window.partitionBy(WALLET).orderBy(UPDATE_TIME)


def sends(log: DataFrame) -> DataFrame:
    """Return one row per send, with its attributes as ``new`` and the wallet's previous ones, if any, as ``old``.

    Conflicts within a send resolve to the first row in ascending attribute order, nulls last.
    """
    deduplicated = get_first_per_key(
        log.select(*CUSTOMER_COLUMNS, UPDATE_TIME),
        [WALLET, UPDATE_TIME],
        nulls_last(*ATTRIBUTES),
    )
    packed = deduplicated.select(
        WALLET, UPDATE_TIME, F.struct(*ATTRIBUTES).alias("new")
    )
    return packed.withColumn("old", F.lag("new").over(send_history_window()))


def build_validity_periods(log: DataFrame) -> DataFrame:
    """Build SCD Type 2 history by merging a wallet's consecutive identical sends. Reverted values start a new version."""
    window = send_history_window()
    total_sends = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    remaining_sends = total_sends - F.row_number().over(window) + 1
    version_starts = (
        sends(log)
        .withColumn("remaining", remaining_sends)
        .filter(is_distinct_from("old", "new"))
    )
    return version_starts.select(
        WALLET,
        F.row_number().over(window).cast("long").alias("version"),
        "new.*",
        F.col(UPDATE_TIME).alias("valid_from"),
        F.lead(UPDATE_TIME).over(window).alias("valid_to"),
        (F.col("remaining") - F.lead("remaining", default=0).over(window)).alias(
            "sends"
        ),
    )


def detect_flapping(
    log: DataFrame, within: timedelta = timedelta(hours=3), min_reversals: int = 3
) -> DataFrame:
    """Find wallet attributes whose changes were reverted ``within`` a time limit at least ``min_reversals`` times."""
    changes = explode_attribute_changes(sends(log).filter("old != new"))
    window = Window.partitionBy(WALLET, "attribute").orderBy(UPDATE_TIME)
    is_reversal = F.equal_null("new_value", F.lag("old_value").over(window))
    is_within_limit = micros_between(
        F.lag(UPDATE_TIME).over(window), UPDATE_TIME
    ) <= micros(within)
    return (
        changes.withColumn(
            "reversed_at", F.when(is_reversal & is_within_limit, F.col(UPDATE_TIME))
        )
        .groupBy(WALLET, "attribute")
        .agg(
            F.count("*").alias("changes"),
            F.count("reversed_at").alias("reversals"),
            F.max("reversed_at").alias("last_reversal"),
        )
        .filter(F.col("reversals") >= min_reversals)
    )


def get_state_as_of(log: DataFrame, restore_point: datetime) -> DataFrame:
    """Return each wallet's latest log row at or before ``restore_point``, breaking ties by ascending attribute order."""
    history = log.filter(F.col(UPDATE_TIME) <= instant(restore_point)).select(
        *CUSTOMER_COLUMNS, UPDATE_TIME
    )
    return get_first_per_key(
        history, [WALLET], [*newest_first(UPDATE_TIME), *nulls_last(*ATTRIBUTES)]
    )


def mark_resends(restored: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``needs_resend``, which is true for restored rows that have no identical row in the current state."""
    flagged = mark_matching(
        restored, state, CUSTOMER_COLUMNS, "in_state", nulls_match=True
    )
    return flagged.select(*restored.columns, (~F.col("in_state")).alias("needs_resend"))


def get_retained_rows(log: DataFrame, cutoff: datetime, key: str = WALLET) -> DataFrame:
    """Return the distinct log rows needed to restore the state to any point at or after ``cutoff``."""
    is_recent = F.col(UPDATE_TIME) >= instant(cutoff)
    return pool(
        [
            log.filter(is_recent),
            get_latest_rows(log.filter(~is_recent), [key], UPDATE_TIME),
        ]
    ).distinct()


def drift(log: DataFrame, state: DataFrame) -> DataFrame:
    """Find wallets whose state rows differ from the rows sent in their latest logged run."""
    compared = (
        pool([get_latest_rows(log, [WALLET], UPDATE_TIME), state])
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(
            F.max(UPDATE_TIME).alias("logged_at"),
            F.bool_or(F.isnull(UPDATE_TIME)).alias("in_state"),
        )
    )
    wallets = compared.groupBy(WALLET).agg(
        F.max("logged_at").alias("last_update"),
        F.when(F.bool_or("in_state"), "different")
        .otherwise("missing_in_state")
        .alias("problem"),
        F.count_if(~F.col("in_state")).alias("only_in_log"),
        F.count_if(F.isnull("logged_at")).alias("only_in_state"),
    )
    return wallets.filter("last_update IS NOT NULL AND only_in_log + only_in_state > 0")
