"""Reports on review versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrsync.jobs.workspace import Data, Workspace
from attrsync.plans import reviews
from attrsync.plans.eligibility import Eligibility


def latest_review(
    spark: SparkSession,
    data: Data,
    *,
    brand_markers: tuple[str, ...] = Eligibility.brand_markers,
) -> DataFrame:
    """Return the latest review version for each username that matches ``brand_markers``."""
    return reviews.get_latest_reviews(
        Workspace(spark, data)["reviews"].filter(Eligibility(brand_markers).has_brand())
    )


def review_transitions(spark: SparkSession, data: Data) -> DataFrame:
    """Count transitions between review groups and measure the time accounts spent in the previous group."""
    return reviews.summarize_transitions(Workspace(spark, data)["reviews"])


def review_sync_lag(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the CRM sync lag of each review decision and identify decisions that were never sent."""
    workspace = Workspace(spark, data)
    return reviews.compute_sync_lags(
        workspace["reviews"], workspace["user_accounts"], workspace["audit_log"]
    )
