"""Load and validate input tables before they are synced."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.columns import WALLET
from attrsync.functions.times import instant
from attrsync.jobs.workspace import AS_OF, Data, Workspace
from attrsync.operators.rowsets import pool
from attrsync.operators.sketches import MembershipFilter
from attrsync.plans.bonuses import with_load_verdict
from attrsync.plans.quality import (
    profile_columns,
    find_key_violations,
    find_orphan_usernames,
)
from attrsync.plans.snapshot import Sources
from attrsync.sources.csv_staging import load_through_csv
from attrsync.sources.statements import run_statement
from attrsync.sources.tables import replace_tables_by_partition

# For each wallet known to the CRM, aggregate its accounts and their reviews from the last 30 days.
RECENT_REVIEWS_PER_WALLET = """
WITH recent AS (
    SELECT username, count(*) AS reviews, max(dwh_insert_timestamp) AS last_review
    FROM (
        SELECT DISTINCT username, group_type, email_type, dwh_insert_timestamp
        FROM IDENTIFIER(:reviews)
        WHERE dwh_insert_timestamp >= timestamp_micros(unix_micros(timestamp(:run_time)) - 30 * 86400000000)
          AND dwh_insert_timestamp < timestamp(:run_time)
    )
    GROUP BY username
),
known_accounts AS (
    SELECT DISTINCT wallet_username, username
    FROM IDENTIFIER(:user_accounts)
    LEFT SEMI JOIN (SELECT DISTINCT playerid FROM IDENTIFIER(:known_customers) WHERE playerid IS NOT NULL)
        ON wallet_username <=> playerid
)
SELECT wallet_username,
       count(account.username) AS accounts,
       coalesce(sum(reviews), 0) AS recent_reviews,
       max(last_review) AS last_review
FROM known_accounts AS account
LEFT JOIN (SELECT * FROM recent WHERE username IS NOT NULL) AS recent ON account.username <=> recent.username
GROUP BY wallet_username
"""


def sql_extract(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    statement: str = RECENT_REVIEWS_PER_WALLET,
    tables: tuple[str, ...] = ("user_accounts", "known_customers", "reviews"),
) -> DataFrame:
    """Run parameterized SQL, binding ``tables`` to ``IDENTIFIER(:role)`` and ``as_of`` to ``timestamp(:run_time)``."""
    locations = Workspace(spark, data).inputs.locations
    return run_statement(
        spark, statement, {role: locations[role] for role in tables}, as_of
    )


def csv_staged_load(
    spark: SparkSession,
    data: Data,
    *,
    split_at: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    work_dir: str | None = None,
) -> DataFrame:
    """Load accounts via CSV staging in three steps: append all, overwrite with early signups, append the rest.

    The resulting table is identical to the input.
    """
    workspace = Workspace(spark, data, work_dir)
    accounts = workspace["user_accounts"]
    target = workspace.table("user_accounts", accounts.schema)
    is_early = F.coalesce(F.col("signup_date") < instant(split_at), F.lit(False))
    loads = [
        ("append", accounts),
        ("replace", accounts.filter(is_early)),
        ("append", accounts.filter(~is_early)),
    ]
    for mode, df in loads:
        load_through_csv(df, target, mode, f"{workspace.folder}/staged")
    return target.read()


def bonus_typed_load(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Load bonus rows into a table with typed dates, and quarantine rows with unparseable dates."""
    workspace = Workspace(spark, data, work_dir)
    validated = with_load_verdict(workspace.inputs.spread("bonuses"))
    table_partitions = {"typed_bonuses": True, "quarantine": False}
    return pool(
        table.read()
        for table in replace_tables_by_partition(
            validated, F.col("verdict") == "loaded", workspace.folder, table_partitions
        )
    )


def sync_key_check(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF, strict: bool = False
) -> DataFrame:
    """List null, duplicate and conflicting wallet keys in the snapshot, the sync state and the daily feed.

    Missing columns or type mismatches fail the job. With ``strict``, so do null and conflicting wallet keys.
    """
    workspace = Workspace(spark, data)
    workspace.inputs.check(*Sources._fields, "sync_state", "daily_feed")
    tables = {
        "snapshot": workspace.snapshot(as_of),
        "state": workspace["sync_state"],
        "daily": workspace["daily_feed"],
    }
    return find_key_violations(tables, strict)


def source_quality_report(spark: SparkSession, data: Data) -> DataFrame:
    """Profile every column of the sync's six input tables for nulls, string formatting issues and duplicate rows."""
    workspace = Workspace(spark, data)
    return profile_columns(
        {
            role: workspace[role]
            for role in (*Sources._fields, "sync_state", "daily_feed")
        }
    )


def orphan_source_rows(spark: SparkSession, data: Data) -> DataFrame:
    """Count orphaned review and bonus rows, whose username matches no account."""
    workspace = Workspace(spark, data)
    return find_orphan_usernames(
        workspace["user_accounts"],
        review_rows=workspace["reviews"],
        bonus_rows=workspace["bonuses"],
    )


def approx_known_customer_filter(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the CRM's customer list and test every wallet against it, with no false negatives."""
    workspace = Workspace(spark, data, work_dir)
    bloom_filter = MembershipFilter.build(workspace["known_customers"], "playerid")
    stored_filter = MembershipFilter(
        workspace.store("known_customer_filter", bloom_filter.words)
    )
    wallets = (
        workspace["user_accounts"]
        .dropna(subset=WALLET)
        .groupBy(WALLET)
        .agg(F.count("*").alias("account_rows"))
    )
    return stored_filter.screen(wallets, WALLET, "maybe_known")
