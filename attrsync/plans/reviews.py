"""Review history transformations: latest versions, group transitions and CRM sync lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.columns import (
    GROUP_TYPE,
    NO_GROUP,
    REVIEWED_AT,
    UPDATE_TIME,
    USERNAME,
    WALLET,
)
from attrsync.functions.times import (
    HOUR,
    micros,
    micros_between,
    period_number,
    whole_seconds_between,
)
from attrsync.functions.values import is_distinct_from, newest_first, nulls_last
from attrsync.operators.joins import as_of_join, lookup, matching
from attrsync.operators.rowsets import get_first_per_key
from attrsync.operators.sequences import exact_median, scan
from attrsync.plans.identity import get_account_links
from attrsync.sources.scratch import materialize

# Review attributes, in tie-breaking order for versions with the same load timestamp.
REVIEW_COLUMNS = (GROUP_TYPE, "email_type")


def review_order(columns: Sequence[str] = REVIEW_COLUMNS) -> list[Column]:
    """Return sort keys that put the latest version first, breaking ties by ``columns`` ascending."""
    return [*newest_first(REVIEWED_AT), *nulls_last(*columns)]


def group_or_default(group_col: Column | str = GROUP_TYPE) -> Column:
    """Return the review group, defaulting to '-' when null."""
    return F.coalesce(group_col, F.lit(NO_GROUP))


def get_latest_reviews(
    reviews: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS
) -> DataFrame:
    """Return ``columns`` and the timestamp of the latest review version for each username.

    Future-dated versions are included and null timestamps rank as oldest. Nulls are not filled from older versions.
    """
    versions = reviews.select(USERNAME, *columns, REVIEWED_AT).dropna(subset=USERNAME)
    return get_first_per_key(versions, [USERNAME], review_order(columns))


def get_review_decisions(reviews: DataFrame) -> DataFrame:
    """Return one review group per username and ``reviewed_at``, taking the minimum group on conflict."""
    valid_reviews = reviews.dropna(subset=[USERNAME, REVIEWED_AT])
    grouped = valid_reviews.groupBy(USERNAME, F.col(REVIEWED_AT).alias("reviewed_at"))
    return grouped.agg(group_or_default(F.min(GROUP_TYPE)).alias(GROUP_TYPE))


def _scan_decisions(decisions: DataFrame, **scan_options: Sequence[str]) -> DataFrame:
    return scan(
        decisions,
        [USERNAME],
        "reviewed_at",
        period_number("reviewed_at", HOUR),
        **scan_options,
    )


def get_group_transitions(reviews: DataFrame) -> DataFrame:
    """Return each account's group transitions. ``stayed`` is the time in the previous group, in microseconds."""
    group_changes = _scan_decisions(
        get_review_decisions(reviews), previous=[GROUP_TYPE]
    ).filter(is_distinct_from(f"previous_{GROUP_TYPE}", GROUP_TYPE))
    return (
        _scan_decisions(group_changes, previous=["reviewed_at"])
        .dropna(subset="previous_reviewed_at")
        .select(
            USERNAME,
            F.col(f"previous_{GROUP_TYPE}").alias("from_group"),
            F.col(GROUP_TYPE).alias("to_group"),
            micros_between("previous_reviewed_at", "reviewed_at").alias("stayed"),
        )
    )


def summarize_transitions(reviews: DataFrame) -> DataFrame:
    """Count transitions and accounts per group pair, with the mean and median hours spent in the previous group."""
    group_keys = ["from_group", "to_group"]
    transitions = materialize(get_group_transitions(reviews))
    totals = transitions.groupBy(*group_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct(USERNAME).alias("accounts"),
        (F.avg("stayed") / micros(HOUR)).alias("mean_hours"),
    )
    medians = exact_median(transitions, group_keys, "stayed", cell_width=micros(HOUR))
    return totals.join(
        medians.select(
            *group_keys, (F.col("median") / micros(HOUR)).alias("median_hours")
        ),
        group_keys,
    )


def compute_sync_lags(
    reviews: DataFrame, accounts: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Return the first sync time and lag of each review decision, for each logged wallet of its account.

    Only decisions in the log's time range are included. ``synced_at`` is null for those superseded before being sent.
    """
    first_run, last_run = (
        audit_log.agg(agg_func(UPDATE_TIME)).scalar() for agg_func in (F.min, F.max)
    )
    recent_decisions = get_review_decisions(
        reviews.filter(F.col(REVIEWED_AT) >= first_run)
    )
    decisions_in_range = _scan_decisions(
        recent_decisions, following=["reviewed_at"]
    ).filter(F.col("reviewed_at") <= last_run)
    logged_links = matching(get_account_links(accounts), audit_log, [WALLET])
    expected_syncs = materialize(
        lookup(decisions_in_range, logged_links, [USERNAME], "inner")
    )

    sent_groups = matching(
        audit_log.select(WALLET, GROUP_TYPE, UPDATE_TIME),
        expected_syncs,
        [WALLET, GROUP_TYPE],
    ).distinct()
    matched = as_of_join(
        expected_syncs,
        sent_groups,
        [WALLET, GROUP_TYPE],
        "reviewed_at",
        UPDATE_TIME,
        forward=True,
    )
    is_superseded = F.col(UPDATE_TIME) >= F.col("next_reviewed_at")
    synced_at = F.when(is_superseded, None).otherwise(F.col(UPDATE_TIME))
    return matched.select(
        USERNAME,
        WALLET,
        "reviewed_at",
        GROUP_TYPE,
        synced_at.alias("synced_at"),
        whole_seconds_between("reviewed_at", synced_at).alias("lag_seconds"),
    )
