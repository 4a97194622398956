"""Incrementally update individual attributes between hourly runs. Micro-batch cost depends only on batch size."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.columns import (
    GRANT_KEY,
    GROUP_TYPE,
    REVIEWED_AT,
    UNCLAIMED_BONUS_COUNT,
    USERNAME,
)
from attrsync.operators.joins import lookup
from attrsync.plans.bonuses import active_rows, is_claim
from attrsync.plans.identity import get_account_links
from attrsync.plans.reviews import group_or_default, get_latest_reviews
from attrsync.streaming.sinks import KeyedTable, LiveTable, live_distinct_counts


def live_review_groups(
    reviews: DataFrame, accounts: DataFrame, folder: str
) -> LiveTable:
    """Track the latest review group per username and wallet in the static ``accounts`` from a stream of reviews.

    Streaming state holds each username's latest version, so a late-arriving older version never overwrites it. Groups
    are stored by username and joined to the accounts on read, which avoids scanning the accounts in every batch.
    """
    latest_groups = get_latest_reviews(reviews, [GROUP_TYPE]).select(
        USERNAME,
        group_or_default().alias(GROUP_TYPE),
        F.col(REVIEWED_AT).alias("reviewed_at"),
    )
    table = KeyedTable(
        reviews.sparkSession, f"{folder}/groups", latest_groups.schema, [USERNAME]
    )
    return LiveTable(
        latest_groups,
        folder,
        table.upsert,
        lambda: lookup(get_account_links(accounts), table.read(), [USERNAME], "inner"),
    )


def live_unclaimed_counts(
    bonuses: DataFrame, as_of: datetime, folder: str
) -> LiveTable:
    """Count each username's grants active at ``as_of``, and how many are unclaimed, from a stream of bonus rows.

    Every row emits an "exists" fact for its grant, and a claim also emits a "claimed" fact. Facts are deduplicated,
    so the difference between the two counts is correct even with out-of-order or duplicate rows.
    """
    fact_types = F.when(is_claim(), F.lit(["exists", "claimed"])).otherwise(
        F.lit(["exists"])
    )
    facts = active_rows(bonuses.dropna(subset=USERNAME), as_of).select(
        *GRANT_KEY, F.explode(fact_types).alias("fact")
    )
    count_conditions = {
        "active_grants": F.col("fact") == "exists",
        "claimed": F.col("fact") == "claimed",
    }
    live_table = live_distinct_counts(facts, F.col(USERNAME), count_conditions, folder)
    return replace(
        live_table,
        read=lambda: live_table.read().selectExpr(
            USERNAME,
            "active_grants",
            f"active_grants - claimed AS {UNCLAIMED_BONUS_COUNT}",
        ),
    )
