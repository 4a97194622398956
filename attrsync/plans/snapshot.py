"""Build the attribute snapshot of all eligible customers from accounts, reviews and bonuses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.columns import (
    LIMIT_REACHED,
    ATTRIBUTES,
    BONUSES_NOT_ALLOWED,
    CUSTOMER_COLUMNS,
    GROUP_TYPE,
    REVIEWED_AT,
    UNCLAIMED_BONUS_COUNT,
    USERNAME,
    WALLET,
)
from attrsync.functions.times import instant, pushdown_filter_since
from attrsync.functions.values import any_true, flag_to_text
from attrsync.operators.batching import assign_batches
from attrsync.operators.joins import lookup
from attrsync.operators.rowsets import pool
from attrsync.plans.bonuses import (
    get_active_grants,
    count_unclaimed_grants,
    with_validity,
)
from attrsync.plans.eligibility import (
    Eligibility,
    get_eligible_accounts,
    signed_up_before_day,
)
from attrsync.plans.reviews import REVIEW_COLUMNS, group_or_default, get_latest_reviews
from attrsync.sources.inputs import Inputs
from attrsync.sources.scratch import materialize


class Sources(NamedTuple):
    """The four source tables of a snapshot."""

    user_accounts: DataFrame
    known_customers: DataFrame
    reviews: DataFrame
    bonuses: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> Sources:
        """Read the source tables with their declared schemas."""
        return cls(*(inputs[role] for role in cls._fields))


def build_account_attributes(
    sources: Sources,
    as_of: datetime,
    rules: Eligibility = Eligibility(),
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return the username, wallet and ``attributes`` of each eligible account row, preserving duplicates."""
    review_columns = [
        name for name in REVIEW_COLUMNS if name == GROUP_TYPE or name in attributes
    ]
    reviews = get_latest_reviews(
        sources.reviews.filter(rules.has_brand()), review_columns
    )
    bonuses = count_unclaimed_grants(
        get_active_grants(sources.bonuses.filter(rules.has_brand()), as_of)
    )
    # Both sides are co-partitioned with one row per username. Joining them first means the accounts need only
    # one join, in which a skewed username can be split.
    user_attributes = reviews.join(bonuses, USERNAME, "full")
    accounts = get_eligible_accounts(
        sources.user_accounts, sources.known_customers, as_of, rules
    )
    return (
        lookup(accounts, user_attributes, [USERNAME])
        .withColumns(
            {
                BONUSES_NOT_ALLOWED: flag_to_text(BONUSES_NOT_ALLOWED),
                UNCLAIMED_BONUS_COUNT: F.zeroifnull(UNCLAIMED_BONUS_COUNT),
                GROUP_TYPE: group_or_default(),
            }
        )
        .select(USERNAME, WALLET, *attributes)
    )


def snapshot(
    sources: Sources,
    as_of: datetime,
    rules: Eligibility = Eligibility(),
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return the expected CRM state at ``as_of``. A wallet shared by multiple accounts has multiple rows."""
    return build_account_attributes(sources, as_of, rules, attributes).drop(USERNAME)


def build_brand_snapshots(
    sources: Sources, as_of: datetime, rules: Eligibility, batch_limit: int
) -> DataFrame:
    """Return deduplicated snapshot rows for each ``brand`` marker in ``rules``, with a per-brand ``batch_id``.

    The sources are read once for all brands. A username that matches multiple markers appears under each brand.
    """
    matched_markers = F.filter(
        F.lit(list(rules.brand_markers)), lambda marker: F.contains(USERNAME, marker)
    )
    brand_rows = build_account_attributes(sources, as_of, rules).select(
        F.explode(matched_markers).alias("brand"), *CUSTOMER_COLUMNS
    )
    deduplicated = materialize(brand_rows.distinct())
    batches = assign_batches(
        deduplicated.select("brand", WALLET).distinct(),
        WALLET,
        batch_limit,
        within="brand",
    )
    return lookup(
        deduplicated, batches.select("brand", WALLET, "batch_id"), ["brand", WALLET]
    )


def build_audience_cube(customers: DataFrame) -> DataFrame:
    """Count distinct customers for every combination of the flags and the review group, including all subtotals.

    ``rolled_up`` is a bitmask (4, 2, 1) of the aggregated dimensions, which distinguishes subtotals from actual nulls.
    """
    dimensions = (BONUSES_NOT_ALLOWED, LIMIT_REACHED, GROUP_TYPE)
    dimension_subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    memberships = customers.groupingSets(
        [(WALLET, *subset) for subset in dimension_subsets], WALLET, *dimensions
    ).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.bool_or(F.col(UNCLAIMED_BONUS_COUNT) > 0).alias("has_bonus"),
    )
    return memberships.groupBy("rolled_up", *dimensions).agg(
        F.count("*").alias("customers"),
        F.count_if("has_bonus").alias("customers_with_bonus"),
    )


def find_accounts_to_refresh(
    sources: Sources,
    since: datetime,
    until: datetime,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Return the brand's accounts whose attributes may have changed in ``[since, until]``, with a flag per reason."""

    def is_in_period(timestamp_col: str) -> Column:
        return F.col(timestamp_col).between(instant(since), instant(until))

    crossed_cutoff = signed_up_before_day(until) & ~signed_up_before_day(since)
    accounts = sources.user_accounts.withColumns(
        {"has_account": F.lit(True), "passed_cutoff": crossed_cutoff}
    )
    reviews = sources.reviews.filter(is_in_period(REVIEWED_AT)).withColumn(
        "new_review", F.lit(True)
    )
    is_recent = pushdown_filter_since(
        "insert_date", instant(since)
    ) | pushdown_filter_since("expiration_date", instant(since))
    bonuses = (
        with_validity(sources.bonuses.filter(rules.has_brand() & is_recent))
        .withColumns(
            {
                "bonus_started": is_in_period("starts_at"),
                "bonus_expired": is_in_period("expires_at"),
            }
        )
        .filter(
            "(bonus_started OR bonus_expired) AND starts_at IS NOT NULL AND expires_at IS NOT NULL"
        )
    )
    reason_columns = ["new_review", "bonus_started", "bonus_expired", "passed_cutoff"]
    return (
        pool([accounts, reviews, bonuses])
        .filter(rules.has_brand())
        .groupBy(USERNAME)
        .agg(*(any_true(flag).alias(flag) for flag in ["has_account", *reason_columns]))
        .filter(F.col("has_account") & F.greatest(*reason_columns))
        .drop("has_account")
    )
