"""Daily reconciliation. A separate daily load also writes to the CRM, so its values are merged into the state."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.columns import ATTRIBUTES, CUSTOMER_COLUMNS, UPDATE_TIME, WALLET
from attrsync.functions.times import in_utc, local_date, local_hour
from attrsync.functions.values import override_if_different
from attrsync.operators.joins import lookup
from attrsync.operators.partitions import estimate_num_partitions
from attrsync.operators.rowsets import (
    pool,
    drop_non_unique_rows,
    union_with_origin,
    count_by_table,
)
from attrsync.plans.changes import get_attribute_columns


@dataclass(frozen=True)
class ReconcileHour:
    """The local hour, shortly after the daily load, in which a run starts with reconciliation.

    Conflicting feed rows each produce a state row, so the run deduplicates afterwards. ``keep_repeats`` disables
    deduplication. The affected wallets' rows then multiply every day, so it is only suitable for a one-off test run.
    """

    zone: str = "Europe/Amsterdam"
    hour: int = 4
    keep_repeats: bool = False

    def includes(self, run_time: datetime) -> bool:
        """Return whether ``run_time`` falls in the reconciliation hour."""
        return in_utc(run_time).astimezone(ZoneInfo(self.zone)).hour == self.hour


def reconcile(state: DataFrame, feed: DataFrame, key: str = WALLET) -> DataFrame:
    """Overwrite state attributes with feed values where both are non-null.

    No wallets are added or removed, and nulls are not filled. Conflicting feed rows each produce a state row, since
    the CRM may hold any of them. Columns missing from the feed are unchanged.
    """
    feed_aliases = {
        name: f"_feed_{name}"
        for name in get_attribute_columns(feed, key)
        if name in state.columns
    }
    updates = (
        feed.select(key, *feed_aliases).distinct().withColumnsRenamed(feed_aliases)
    )
    update_exprs = {
        name: override_if_different(F.col(name), F.col(alias))
        for name, alias in feed_aliases.items()
    }
    return (
        lookup(state, updates, [key]).withColumns(update_exprs).select(*state.columns)
    )


def summarize_reconcile_effects(state: DataFrame, feed: DataFrame) -> DataFrame:
    """Count state/feed row pairs and wallets per attribute and reconciliation effect.

    Pair counts are computed by multiplying value frequencies on the two sides, which avoids a many-to-many join.
    Both inputs are counted eagerly to choose the partition count, so more wallets mean more tasks instead of larger
    ones. Rows are deduplicated before repartitioning by wallet, and are unpivoted only within their partition.
    """
    # Each attribute of a row is held twice: in the per-value aggregation and in the per-wallet totals.
    num_partitions = estimate_num_partitions(
        state.sparkSession, pool([state, feed]).count() * 2 * len(ATTRIBUTES)
    )
    row_counts = count_by_table(CUSTOMER_COLUMNS, state=state, feed=feed).withColumn(
        "feed", F.least("feed", F.lit(1))
    )
    # Unlike ``unpivot``, a generator preserves partitioning, so grouping by wallet needs no further shuffle.
    attribute_structs = (
        F.struct(
            F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value")
        )
        for name in ATTRIBUTES
    )
    value_counts = (
        row_counts.repartition(num_partitions, WALLET)
        .select(WALLET, "state", "feed", F.inline(F.array(*attribute_structs)))
        .groupBy(WALLET, "attribute", "value")
        .agg(
            F.sum("state").alias("state"),
            F.sum(F.nvl2(WALLET, "feed", F.lit(0))).alias("feed"),
        )
    )
    wallet_totals = value_counts.groupBy(WALLET, "attribute").agg(
        F.expr("sum(state) AS state_rows"),
        F.expr("sum(feed) AS feed_rows"),
        F.expr("sum(nvl2(value, state, 0)) AS state_known"),
        F.expr("sum(nvl2(value, feed, 0)) AS feed_known"),
        F.expr("sum(nvl2(value, state * feed, 0)) AS agreeing"),
    )
    effects = [
        F.expr("if(feed_rows = 0, state_rows, 0) AS no_feed_row"),
        F.expr("state_rows * (feed_rows - feed_known) AS feed_null"),
        F.expr("(state_rows - state_known) * feed_known AS state_null"),
        F.expr("agreeing AS same"),
        F.expr("state_known * feed_known - agreeing AS overridden"),
    ]
    return (
        wallet_totals.unpivot([WALLET, "attribute"], effects, "effect", "pairs")
        .filter("pairs > 0")
        .groupBy("attribute", "effect")
        .agg(F.sum("pairs").alias("pairs"), F.count(WALLET).alias("customers"))
    )


def find_unmatched_rows(state: DataFrame, feed: DataFrame) -> DataFrame:
    """Return rows that occur exactly once across the state and the feed, with their ``origin``."""
    combined = union_with_origin("origin", state=state, daily=feed).select(
        *CUSTOMER_COLUMNS, "origin"
    )
    return drop_non_unique_rows(combined, CUSTOMER_COLUMNS)


def runs_by_local_hour(
    log: DataFrame, schedule: ReconcileHour = ReconcileHour()
) -> DataFrame:
    """Return each logged run with its local date and hour, a reconciliation hour flag, and row and customer counts."""
    runs = log.groupBy(UPDATE_TIME).agg(
        F.count("*").alias("logged_rows"), F.count_distinct(WALLET).alias("customers")
    )
    hour = local_hour(UPDATE_TIME, schedule.zone)
    return runs.select(
        UPDATE_TIME,
        local_date(UPDATE_TIME, schedule.zone).alias("local_date"),
        hour.alias("local_hour"),
        (hour == schedule.hour).alias("reconciles"),
        "logged_rows",
        "customers",
    )
