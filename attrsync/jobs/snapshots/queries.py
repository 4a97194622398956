"""Jobs that determine sync eligibility and build attribute snapshots."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from attrsync.crm.protocol import CUSTOMERS_PER_REQUEST
from attrsync.functions.times import DAY, HOUR, in_utc
from attrsync.jobs.workspace import AS_OF, Data, Workspace
from attrsync.operators.rowsets import pool
from attrsync.plans.eligibility import (
    Eligibility,
    find_departed_wallets,
    find_wallet_near_matches,
    classify_eligibility,
)
from attrsync.plans.identity import find_attribute_conflicts, build_identity_clusters
from attrsync.plans.series import SnapshotSeries
from attrsync.plans.snapshot import (
    build_account_attributes,
    find_accounts_to_refresh,
    build_audience_cube,
    build_brand_snapshots,
    snapshot,
)
from attrsync.sources.tables import replace_tables_by_partition


def attribute_snapshot(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    brand_markers: tuple[str, ...] = Eligibility.brand_markers,
    erasure_mark: str = Eligibility.erasure_mark,
) -> DataFrame:
    """Derive the four attributes of every eligible account from accounts, reviews and bonuses."""
    return snapshot(
        Workspace(spark, data).sources(),
        as_of,
        Eligibility(brand_markers, erasure_mark),
    )


def multi_brand_snapshot(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    brand_markers: tuple[str, ...] = ("BETR", "KZNO", "LTQA"),
    work_dir: str | None = None,
) -> DataFrame:
    """Build and batch snapshots for several brands at once, writing each to its own directory."""
    workspace = Workspace(spark, data, work_dir)
    snapshots = build_brand_snapshots(
        workspace.sources(), as_of, Eligibility(brand_markers), CUSTOMERS_PER_REQUEST
    )
    partitions = {f"brand-{quote(marker, safe='')}": marker for marker in brand_markers}
    return pool(
        table.read()
        for table in replace_tables_by_partition(
            snapshots, "brand", workspace.folder, partitions
        )
    )


def snapshot_backfill(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill ``days`` daily snapshots ending at ``as_of``, using only the reviews known at each snapshot time.

    Each day has its own directory, so a rerun with the same ``work_dir`` overwrites only the days it covers.
    """
    workspace = Workspace(spark, data, work_dir)
    timestamps = [in_utc(as_of) - DAY * days_ago for days_ago in reversed(range(days))]
    snapshots = (
        SnapshotSeries.derive(workspace.sources(), timestamps, only_known_reviews=True)
        .stacked()
        .distinct()
    )
    partitions = {f"day-{timestamp:%Y-%m-%d}": timestamp for timestamp in timestamps}
    return pool(
        table.read()
        for table in replace_tables_by_partition(
            snapshots, "as_of", workspace.folder, partitions
        )
    )


def eligibility_verdicts(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Label each account row as eligible for sync or with the rule that excludes it."""
    workspace = Workspace(spark, data)
    return classify_eligibility(
        workspace["user_accounts"], workspace["known_customers"], as_of
    )


def held_back_customers(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report wallets excluded from a run due to conflicts, with their account counts and conflicting attributes."""
    return find_attribute_conflicts(
        build_account_attributes(Workspace(spark, data).sources(), as_of)
    )


def near_miss_wallets(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find wallets that are not synced only because their CRM ID differs in padding or case."""
    workspace = Workspace(spark, data)
    return find_wallet_near_matches(
        workspace["user_accounts"], workspace["known_customers"], as_of
    )


def departed_customers(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List customers who remain in the state and the CRM but are no longer eligible, with the reason."""
    workspace = Workspace(spark, data)
    return find_departed_wallets(
        workspace["sync_state"],
        workspace["user_accounts"],
        workspace["known_customers"],
        as_of,
    )


def due_for_resync(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF, hours: int = 24
) -> DataFrame:
    """List accounts that may have changed in the last ``hours`` due to a review, a bonus date or the signup cutoff."""
    return find_accounts_to_refresh(
        Workspace(spark, data).sources(), in_utc(as_of) - HOUR * hours, as_of
    )


def audience_sizes(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count customers per audience (combination of attribute values), including all subtotals."""
    return build_audience_cube(Workspace(spark, data).snapshot(as_of))


def linked_accounts(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster wallets linked by shared usernames, which cause conflicting customer rows."""
    return build_identity_clusters(Workspace(spark, data)["user_accounts"])
