"""Bonus grant validity, current and historical unclaimed counts, and campaign performance.

A grant has one or more rows (offers, claims, extensions), and the data can be heavily skewed towards one house
account. Aggregation therefore runs in two stages: first by grant, then by account.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.columns import (
    LIMIT_REACHED,
    BONUSES_NOT_ALLOWED,
    GRANT_KEY,
    UNCLAIMED_BONUS_COUNT,
    UPDATE_TIME,
    USERNAME,
    WALLET,
)
from attrsync.functions.times import (
    HOUR,
    instant,
    pushdown_filter_since,
    parse_timestamp,
    period_number,
    utc_date,
)
from attrsync.functions.values import any_true, first_matching_label
from attrsync.operators.joins import as_of_join, lookup, matching
from attrsync.operators.sequences import scan
from attrsync.plans.identity import get_account_links
from attrsync.sources.scratch import materialize


def is_claim() -> Column:
    """Return whether a bonus row is a claim. Null and unexpected flag values evaluate to false."""
    return F.equal_null("is_bonus_claimed", F.lit(1))


def with_validity(bonuses: DataFrame) -> DataFrame:
    """Add ``starts_at`` and ``expires_at`` timestamps, which are null if the date string cannot be parsed."""
    return bonuses.withColumns(
        {
            "starts_at": parse_timestamp("insert_date"),
            "expires_at": parse_timestamp("expiration_date"),
        }
    )


def with_load_verdict(bonuses: DataFrame) -> DataFrame:
    """Add the parsed timestamps and a ``verdict`` that is 'loaded' or identifies the date that failed to parse."""
    parse_errors = {
        "bad_start": F.isnull("starts_at"),
        "bad_expiry": F.isnull("expires_at"),
    }
    return with_validity(bonuses).withColumn(
        "verdict", first_matching_label(parse_errors, "loaded")
    )


def is_active(start: datetime, end: datetime | None = None) -> Column:
    """Return whether a parsed row expires after ``start`` and starts before ``end`` (default ``start``), exclusive."""
    return (F.col("expires_at") > instant(start)) & (
        F.col("starts_at") < instant(end or start)
    )


def active_rows(
    bonuses: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Return parsed rows that are active at ``start``, or may be active between ``start`` and ``end``."""
    return with_validity(
        bonuses.filter(pushdown_filter_since("expiration_date", instant(start)))
    ).filter(is_active(start, end))


def get_active_grants(bonuses: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate the rows active at ``as_of`` to one row per grant. Claims on expired rows are ignored."""
    return (
        active_rows(bonuses, as_of)
        .groupBy(*GRANT_KEY)
        .agg(
            F.count("*").alias("active_rows"),
            F.count_if(is_claim()).alias("claimed_count"),
            F.max("expires_at").alias("expires_at"),
        )
    )


def count_unclaimed_grants(active_grants: DataFrame) -> DataFrame:
    """Count unclaimed active grants per username."""
    return active_grants.groupBy(USERNAME).agg(
        F.count_if(F.col("claimed_count") == 0).alias(UNCLAIMED_BONUS_COUNT)
    )


def grants_with_account_totals(bonuses: DataFrame, as_of: datetime) -> DataFrame:
    """Return active grants, each with its account's unclaimed grant count."""
    grants = materialize(get_active_grants(bonuses, as_of))
    totals = count_unclaimed_grants(grants).withColumnRenamed(
        UNCLAIMED_BONUS_COUNT, "account_unclaimed"
    )
    return lookup(grants, totals, [USERNAME], nulls_match=True)


def dated_grants(bonuses: DataFrame) -> DataFrame:
    """Return the claim status and latest expiry of each grant that has a username and a parseable start date."""
    grants = (
        bonuses.dropna(subset=USERNAME)
        .groupBy(*GRANT_KEY)
        .agg(
            F.min(parse_timestamp("insert_date")).alias("starts_at"),
            F.max(parse_timestamp("expiration_date")).alias("expires_at"),
            F.bool_or(is_claim()).alias("claimed"),
        )
    )
    return grants.dropna(subset="starts_at")


def build_unclaimed_timeline(bonuses: DataFrame) -> DataFrame:
    """Return each username's maximal intervals with a constant, positive count of unclaimed active grants.

    All rows of a grant share a start time, so each grant is unclaimed over a single interval: from its start, or the
    expiry of its last claim, until its last row expires. The count is a running sum over the interval boundaries.
    """
    intervals = (
        with_validity(bonuses.dropna(subset=USERNAME))
        .groupBy(*GRANT_KEY)
        .agg(
            F.min("starts_at").alias("starts_at"),
            F.max(F.when(is_claim(), F.col("expires_at"))).alias("claimed_until"),
            F.max("expires_at").alias("closes"),
        )
        .withColumn("opens", F.greatest("starts_at", "claimed_until"))
        .filter("starts_at IS NOT NULL AND opens < closes")
    )
    deltas = (
        intervals.selectExpr(USERNAME, "stack(2, opens, 1, closes, -1) AS (time, step)")
        .groupBy(USERNAME, "time")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    running_totals = scan(
        deltas,
        [USERNAME],
        "time",
        period_number("time", HOUR),
        following=["time"],
        totals=["step"],
    )
    return running_totals.filter("total_step > 0").selectExpr(
        USERNAME,
        "time AS valid_from",
        "next_time AS valid_to",
        "total_step AS unclaimed",
    )


def compute_claim_rates(bonuses: DataFrame, as_of: datetime) -> DataFrame:
    """Count claimed, open and lapsed grants made before ``as_of``, with the claim rate, per campaign and UTC week."""
    status = first_matching_label(
        {"claimed": F.col("claimed"), "open": F.col("expires_at") > instant(as_of)},
        "lapsed",
    )
    start_date = utc_date("starts_at")
    return (
        dated_grants(bonuses)
        .filter(F.col("starts_at") < instant(as_of))
        .groupBy(
            "tag_name",
            F.date_sub(start_date, F.weekday(start_date)).alias("week_start"),
        )
        .agg(
            F.count("*").alias("grants"),
            F.count_distinct(USERNAME).alias("accounts"),
            *(
                F.count_if(status == name).alias(f"{name}_grants")
                for name in ("claimed", "open", "lapsed")
            ),
        )
        .withColumn("claim_rate", F.col("claimed_grants") / F.col("grants"))
    )


def find_grants_to_blocked_customers(
    bonuses: DataFrame, accounts: DataFrame, log: DataFrame
) -> DataFrame:
    """Find grants that started while the wallet's latest log entry showed it as barred from bonuses or at a limit."""
    is_barred = F.col(BONUSES_NOT_ALLOWED) == "TRUE"
    blocked_entries = log.filter(is_barred | F.col(LIMIT_REACHED))
    # Grants before a wallet's first block cannot qualify, so most are filtered out ahead of the as-of join.
    first_blocks = blocked_entries.groupBy(WALLET).agg(
        F.min(UPDATE_TIME).alias("first_blocked")
    )
    links = lookup(get_account_links(accounts), first_blocks, [WALLET], "inner")
    grants = dated_grants(
        bonuses.filter(
            pushdown_filter_since(
                "insert_date", blocked_entries.agg(F.min(UPDATE_TIME)).scalar()
            )
        )
    )
    candidates = lookup(grants, links, [USERNAME], "inner").filter(
        "starts_at >= first_blocked"
    )
    candidates = materialize(
        candidates.select(*GRANT_KEY, WALLET, "starts_at", "claimed")
    )
    status_history = (
        matching(log, candidates, [WALLET])
        .groupBy(WALLET, F.col(UPDATE_TIME).alias("reported_at"))
        .agg(
            any_true(is_barred).alias("barred"),
            any_true(LIMIT_REACHED).alias("at_limit"),
        )
    )
    joined = as_of_join(
        candidates, status_history, [WALLET], "starts_at", "reported_at"
    )
    return joined.filter("barred OR at_limit").select(
        *GRANT_KEY, WALLET, "reported_at", "barred", "at_limit", "claimed"
    )


def find_double_counted_bonuses(
    bonuses: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Find active bonuses of ``accounts`` that are overcounted as unclaimed due to inconsistent start date formats."""
    overcounted = (
        get_active_grants(bonuses.dropna(subset=USERNAME), as_of)
        .groupBy(
            USERNAME, "tag_name", parse_timestamp("insert_date").alias("starts_at")
        )
        .agg(
            F.count("*").alias("spellings"),
            F.count_if(F.col("claimed_count") == 0).alias("counted"),
        )
        # After deduplication, the grant would count once, or not at all if any variant was claimed.
        .withColumn("overcount", F.expr("counted - if(counted = spellings, 1, 0)"))
        .filter("overcount > 0")
    )
    return matching(overcounted, accounts, [USERNAME])
