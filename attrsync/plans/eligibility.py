"""Eligibility rules for syncing accounts, and the reasons accounts are excluded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.columns import USERNAME, WALLET
from attrsync.functions.times import instant, utc_midnight
from attrsync.functions.values import any_true, first_matching_label
from attrsync.operators.joins import lookup, mark_matching, matching, not_matching
from attrsync.operators.rowsets import union_with_origin


@dataclass(frozen=True)
class Eligibility:
    """The rules that an account must pass. String comparisons are exact, and nulls fail every rule."""

    brand_markers: tuple[str, ...] = ("BETR",)
    erasure_mark: str = "deleted:gdpr"

    def __post_init__(self) -> None:
        if isinstance(self.brand_markers, str) or not self.brand_markers:
            raise ValueError("brand_markers must list at least one marker")

    def has_brand(self) -> Column:
        """Return whether the username contains one of the brand markers."""
        return reduce(
            or_, (F.contains(USERNAME, F.lit(marker)) for marker in self.brand_markers)
        )

    def is_erased(self) -> Column:
        """Return whether the account's name was replaced by the erasure marker."""
        return F.col("name") == self.erasure_mark

    def admits(self, as_of: datetime) -> Column:
        """Return whether the account passes all row-level rules."""
        return self.has_brand() & ~self.is_erased() & signed_up_before_day(as_of)


def signed_up_before_day(as_of: datetime) -> Column:
    """Return whether the account was opened before the UTC day of ``as_of``. Supports predicate pushdown."""
    return F.col("signup_date") < instant(utc_midnight(as_of))


def get_known_wallets(known_customers: DataFrame) -> DataFrame:
    """Select the CRM's customer IDs, aliased to the wallet column name."""
    return known_customers.select(F.col("playerid").alias(WALLET))


def get_eligible_accounts(
    accounts: DataFrame,
    known_customers: DataFrame,
    as_of: datetime,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Return account rows that pass ``rules`` and whose wallet exists in the CRM, preserving duplicates."""
    return matching(
        accounts.filter(rules.admits(as_of)),
        get_known_wallets(known_customers),
        [WALLET],
    )


def get_erased_wallets(
    accounts: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Return wallets with an erased account, regardless of brand."""
    return accounts.filter(rules.is_erased()).select(WALLET).dropna().distinct()


def classify_eligibility(
    accounts: DataFrame,
    known_customers: DataFrame,
    as_of: datetime,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Label each account row with 'eligible' or the first rule that excludes it."""
    exclusions = {
        "other_brand": F.isnull(USERNAME) | ~rules.has_brand(),
        "erased": rules.is_erased(),
        "no_name": F.isnull("name"),
        "no_signup_date": F.isnull("signup_date"),
        "too_new": ~signed_up_before_day(as_of),
        "unknown_to_crm": ~F.col("known"),
    }
    flagged = mark_matching(
        accounts, get_known_wallets(known_customers), [WALLET], "known"
    )
    return flagged.select(
        USERNAME, WALLET, first_matching_label(exclusions, "eligible").alias("verdict")
    )


def find_wallet_near_matches(
    accounts: DataFrame,
    known_customers: DataFrame,
    as_of: datetime,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Find otherwise eligible wallets that match a CRM ID only when ignoring padding and case, with the minimum match."""
    normalized_wallet = F.upper(F.trim(WALLET)).alias("tidy")
    crm_wallets = get_known_wallets(known_customers)
    unmatched = not_matching(
        accounts.filter(rules.admits(as_of)).select(WALLET).distinct(),
        crm_wallets,
        [WALLET],
    )
    variants = (
        crm_wallets.distinct()
        .groupBy(normalized_wallet)
        .agg(F.min(WALLET).alias("playerid"), F.count("*").alias("spellings"))
    )
    return lookup(
        unmatched.select(WALLET, normalized_wallet), variants, ["tidy"], "inner"
    ).drop("tidy")


def find_departed_wallets(
    state: DataFrame,
    accounts: DataFrame,
    known_customers: DataFrame,
    as_of: datetime,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Find wallets in the state that no longer have an eligible account. The sync never removes them from the CRM."""
    origin = F.col("origin")
    combined = union_with_origin(
        "origin",
        state=state.select(WALLET),
        account=accounts.select(
            WALLET,
            rules.is_erased().alias("erased"),
            rules.admits(as_of).alias("admitted"),
        ),
        known=get_known_wallets(known_customers),
    )
    wallets = (
        combined.dropna(subset=WALLET)
        .groupBy(WALLET)
        .agg(
            F.count_if(origin == "state").alias("state_rows"),
            any_true(origin == "account").alias("has_account"),
            any_true(origin == "known").alias("known"),
            any_true("erased").alias("erased"),
            any_true("admitted").alias("admitted"),
        )
    )
    reasons = {
        "no_account": ~F.col("has_account"),
        "erased": F.col("erased"),
        "unknown_to_crm": ~F.col("known"),
    }
    ineligible = wallets.filter("state_rows > 0 AND NOT (admitted AND known)")
    return ineligible.select(
        WALLET, first_matching_label(reasons, "other").alias("reason"), "state_rows"
    )
