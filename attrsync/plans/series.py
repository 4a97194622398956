"""Build multiple point-in-time snapshots in a single pass over the sources."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.columns import (
    ATTRIBUTES,
    BONUSES_NOT_ALLOWED,
    GRANT_KEY,
    GROUP_TYPE,
    REVIEWED_AT,
    UNCLAIMED_BONUS_COUNT,
    USERNAME,
    WALLET,
)
from attrsync.functions.times import instant
from attrsync.functions.values import flag_to_text
from attrsync.operators.joins import lookup
from attrsync.plans.bonuses import active_rows, is_active, is_claim
from attrsync.plans.eligibility import (
    Eligibility,
    get_eligible_accounts,
    signed_up_before_day,
)
from attrsync.plans.reviews import REVIEW_COLUMNS, group_or_default, review_order
from attrsync.plans.snapshot import Sources
from attrsync.sources.scratch import materialize


@dataclass(frozen=True)
class SnapshotSeries:
    """Account attributes at a small number of snapshot ``times``, stored as one row per account.

    Each time maps to an array index instead of a row, so reviews and bonuses are shuffled once for all snapshots.
    """

    accounts: DataFrame
    times: tuple[datetime, ...]

    @classmethod
    def derive(
        cls,
        sources: Sources,
        times: Sequence[datetime],
        rules: Eligibility = Eligibility(),
        only_known_reviews: bool = False,
    ) -> SnapshotSeries:
        """Build the series. With ``only_known_reviews``, each snapshot excludes reviews loaded after its time."""
        reviews = _reviews_at(
            sources.reviews.filter(rules.has_brand()), times, only_known_reviews
        )
        bonuses = _unclaimed_at(sources.bonuses.filter(rules.has_brand()), times)
        accounts = get_eligible_accounts(
            sources.user_accounts, sources.known_customers, max(times), rules
        )
        enriched = lookup(accounts, reviews.join(bonuses, USERNAME, "full"), [USERNAME])
        return cls(enriched.drop(USERNAME, "name"), tuple(times))

    def materialized(self) -> SnapshotSeries:
        """Return a checkpointed copy of the series, to avoid recomputing it for each snapshot."""
        return replace(self, accounts=materialize(self.accounts))

    def at(self, as_of: datetime, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
        """Return the snapshot at ``as_of``, which must be one of ``times``."""
        eligible_accounts = self.accounts.filter(signed_up_before_day(as_of))
        return _select_snapshot(
            eligible_accounts, F.lit(self.times.index(as_of))
        ).select(WALLET, *attributes)

    def stacked(self, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
        """Return all snapshots in one DataFrame with an ``as_of`` column."""
        eligible_times = F.array(
            *(
                F.when(signed_up_before_day(as_of), instant(as_of))
                for as_of in self.times
            )
        )
        exploded = self.accounts.select(
            "*", F.posexplode(eligible_times).alias("position", "as_of")
        ).dropna(subset="as_of")
        return _select_snapshot(exploded, F.col("position")).select(
            "as_of", WALLET, *attributes
        )


def _select_snapshot(accounts: DataFrame, snapshot_index: Column) -> DataFrame:
    review = F.get("reviews", snapshot_index)
    return accounts.withColumns(
        {
            BONUSES_NOT_ALLOWED: flag_to_text(BONUSES_NOT_ALLOWED),
            UNCLAIMED_BONUS_COUNT: F.zeroifnull(F.get("unclaimed", snapshot_index)),
            GROUP_TYPE: group_or_default(review[GROUP_TYPE]),
            "email_type": review["email_type"],
        }
    )


def _reviews_at(
    reviews: DataFrame, times: Sequence[datetime], only_known_reviews: bool
) -> DataFrame:
    review = F.struct(*REVIEW_COLUMNS)
    sort_key = F.struct(*review_order())
    if only_known_reviews:
        # ``min_by`` ignores rows with a null sort key.
        latest_reviews = F.array(
            *(
                F.min_by(review, F.when(F.col(REVIEWED_AT) <= instant(as_of), sort_key))
                for as_of in times
            )
        )
    else:
        latest_reviews = F.array_repeat(F.min_by(review, sort_key), len(times))
    return reviews.groupBy(USERNAME).agg(latest_reviews.alias("reviews"))


def _unclaimed_at(bonuses: DataFrame, times: Sequence[datetime]) -> DataFrame:
    is_unclaimed = ~is_claim()
    # The flag is null for a grant with no active row at that time, so ``count_if`` ignores it.
    unclaimed_flags = {
        f"open_{index}": F.bool_and(F.when(is_active(as_of), is_unclaimed))
        for index, as_of in enumerate(times)
    }
    return (
        active_rows(bonuses, min(times), max(times))
        .groupBy(*GRANT_KEY)
        .agg(*(flag.alias(name) for name, flag in unclaimed_flags.items()))
        .groupBy(USERNAME)
        .agg(
            F.array(*(F.count_if(name) for name in unclaimed_flags)).alias("unclaimed")
        )
    )
