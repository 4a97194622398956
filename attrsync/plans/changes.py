"""Change detection between a snapshot and the state table, which tracks what the CRM is assumed to hold.

Only the snapshot's columns are compared. State columns are matched by name, and missing ones are treated as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.columns import FROM_DATABASE, STATUS, WALLET
from attrsync.functions.values import is_distinct_from, total
from attrsync.operators.batching import required_batch_count
from attrsync.operators.joins import mark_matching
from attrsync.operators.rowsets import (
    flag_presence_by_table,
    drop_non_unique_rows,
    union_with_origin,
    count_by_table,
)


def get_attribute_columns(customers: DataFrame, key: str = WALLET) -> list[str]:
    """Return the non-key columns of a customer table."""
    return [name for name in customers.columns if name != key]


def get_changed_rows(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Return distinct snapshot rows that have no identical row in the state."""
    compared = flag_presence_by_table(
        snapshot.columns, in_snapshot=snapshot, in_state=state
    )
    return compared.filter("in_snapshot AND NOT in_state").select(*snapshot.columns)


def get_changed_or_conflicting_rows(
    snapshot: DataFrame, state: DataFrame, key: str = WALLET
) -> DataFrame:
    """Return changed rows, plus all distinct rows of wallets with more than one, which are flagged ``conflicting``.

    A conflicting wallet must not be sent: each run would overwrite one of its rows with another. Rows with a null
    wallet cannot be attributed to a customer, so they are also flagged as conflicting.
    """
    compared = flag_presence_by_table(
        snapshot.columns, in_snapshot=snapshot, in_state=state
    ).filter("in_snapshot")
    conflicts = (
        compared.groupBy(key).count().filter((F.col("count") > 1) | F.isnull(key))
    )
    flagged = mark_matching(compared, conflicts, [key], "conflicting", nulls_match=True)
    return flagged.filter("conflicting OR NOT in_state").select(
        *snapshot.columns, "conflicting"
    )


def get_full_refresh_rows(snapshot: DataFrame, key: str = WALLET) -> DataFrame:
    """Return snapshot rows with a non-null key that occur exactly once, changed or not, tagged with their origin."""
    return drop_non_unique_rows(snapshot.dropna(subset=key)).withColumn(
        STATUS, F.lit(FROM_DATABASE)
    )


def changed_customers(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` attributes of changed wallets with no conflicting rows on either side.

    ``old`` is null for a new customer. A side has no conflicts if its minimum and maximum rows are equal.
    """
    attributes = F.struct(*get_attribute_columns(snapshot))
    min_max_exprs = []
    for side in ("old", "new"):
        side_attributes = F.when(F.col("side") == side, attributes)
        min_max_exprs += [
            F.min(side_attributes).alias(side),
            F.max(side_attributes).alias(f"greatest_{side}"),
        ]
    wallets = (
        union_with_origin("side", new=snapshot, old=state)
        .groupBy(WALLET)
        .agg(*min_max_exprs)
    )
    return wallets.filter(
        "new = greatest_new AND old <=> greatest_old AND NOT old <=> new"
    ).select(WALLET, "old", "new")


def attribute_changed(attribute: str) -> Column:
    """Return whether ``attribute`` differs between the ``old`` and ``new`` structs. Always true if ``old`` is null."""
    return F.isnull("old") | is_distinct_from(f"old.{attribute}", f"new.{attribute}")


def explode_attribute_changes(pairs: DataFrame) -> DataFrame:
    """Explode each ``old``/``new`` pair into one row per changed ``attribute``, with both values cast to strings."""
    change_structs = [
        F.when(
            attribute_changed(name),
            F.struct(
                F.lit(name).alias("attribute"),
                F.col(f"old.{name}").cast("string").alias("old_value"),
                F.col(f"new.{name}").cast("string").alias("new_value"),
            ),
        )
        for name in get_paired_attributes(pairs)
    ]
    return pairs.select("*", F.inline(F.array(*change_structs))).dropna(
        subset="attribute"
    )


def get_paired_attributes(pairs: DataFrame) -> Sequence[str]:
    """Return the field names of the ``old`` and ``new`` structs."""
    return pairs.schema["new"].dataType.names


def compute_run_sizes(
    snapshot: DataFrame, state: DataFrame, request_limit: int
) -> DataFrame:
    """Compute a one-row summary of a run's row, customer and request counts in a single pass over both tables."""
    wallet_counts = (
        count_by_table(snapshot.columns, in_snapshot=snapshot, in_state=state)
        .groupBy(WALLET)
        .agg(
            F.sum("in_state").alias("state_rows"),
            F.sum("in_snapshot").alias("snapshot_rows"),
            F.count_if(F.expr("in_snapshot > 0 AND in_state = 0")).alias("change_rows"),
            F.count_if(F.expr("in_snapshot = 1")).alias("resend_all_rows"),
        )
    )
    run_totals = wallet_counts.agg(
        total("state_rows"),
        total("snapshot_rows"),
        total("change_rows"),
        F.count_if(F.expr("change_rows > 0")).alias("changed_customers"),
        F.count_if(F.expr("change_rows > 0 AND state_rows = 0")).alias("new_customers"),
        total("resend_all_rows"),
    )
    return run_totals.withColumn(
        "requests", required_batch_count(F.col("changed_customers"), request_limit)
    )
