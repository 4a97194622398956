"""Reports and models for bonus grants."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.columns import GRANT_KEY, USERNAME
from attrsync.functions.times import instant
from attrsync.jobs.workspace import AS_OF, Data, Workspace
from attrsync.models import propensity, segments
from attrsync.operators.rowsets import union_with_origin
from attrsync.operators.sketches import find_frequent_values
from attrsync.plans import bonuses
from attrsync.plans.eligibility import Eligibility, get_eligible_accounts
from attrsync.sources.scratch import materialize

logger = logging.getLogger(__name__)


def active_grants(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the grants active at ``as_of``, with their claims and their account's unclaimed total."""
    return bonuses.grants_with_account_totals(Workspace(spark, data)["bonuses"], as_of)


def unclaimed_active_count(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count unclaimed active grants for every account with an active grant, regardless of eligibility."""
    bonuses_with_username = Workspace(spark, data)["bonuses"].dropna(subset=USERNAME)
    return bonuses.count_unclaimed_grants(
        bonuses.get_active_grants(bonuses_with_username, as_of)
    )


def double_counted_grants(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find bonuses that inflate the count sent to the CRM because their start date appears in multiple formats."""
    workspace = Workspace(spark, data)
    eligible_accounts = get_eligible_accounts(
        workspace["user_accounts"], workspace["known_customers"], as_of, Eligibility()
    )
    return bonuses.find_double_counted_bonuses(
        workspace["bonuses"], eligible_accounts, as_of
    )


def bonus_count_timeline(spark: SparkSession, data: Data) -> DataFrame:
    """Build each account's unclaimed bonus count timeline, showing when a grant's start or expiry requires a sync."""
    return bonuses.build_unclaimed_timeline(
        Workspace(spark, data).inputs.spread("bonuses")
    )


def campaign_claim_rates(
    spark: SparkSession, data: Data, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report claimed, open and expired grant counts per campaign and week."""
    return bonuses.compute_claim_rates(
        Workspace(spark, data).inputs.spread("bonuses"), as_of
    )


def grants_while_blocked(spark: SparkSession, data: Data) -> DataFrame:
    """Find grants to customers the sync had already reported as blocked from bonuses or at a limit."""
    workspace = Workspace(spark, data)
    return bonuses.find_grants_to_blocked_customers(
        workspace["bonuses"], workspace["user_accounts"], workspace["audit_log"]
    )


def approx_heavy_bonus_keys(
    spark: SparkSession, data: Data, *, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters, such as house accounts: accounts and campaigns with at least 1/``one_in`` of bonus rows."""
    bonuses_df = Workspace(spark, data)["bonuses"]
    heavy_hitters = union_with_origin(
        "dimension",
        **{
            name: find_frequent_values(bonuses_df, name, one_in)
            for name in (USERNAME, "tag_name")
        },
    )
    return heavy_hitters.selectExpr(
        "dimension",
        "value AS key_value",
        "rows AS estimated_rows",
        "total AS total_rows",
    )


def bonus_claim_propensity(
    spark: SparkSession,
    data: Data,
    *,
    learn_before: datetime = datetime(2024, 3, 15, tzinfo=UTC),
    settled_before: datetime = datetime(2024, 4, 1, tzinfo=UTC),
    work_dir: str | None = None,
) -> DataFrame:
    """Train and save a claim propensity model on grants starting before ``learn_before``, then score later grants.

    The ``quality`` table holds evaluation metrics for scored grants that start before ``settled_before``; newer
    grants have had too little time to be claimed.
    """
    workspace = Workspace(spark, data, work_dir)
    grants = materialize(
        bonuses.dated_grants(workspace.inputs.spread("bonuses")).drop("expires_at")
    )
    is_training = F.col("starts_at") < instant(learn_before)
    model_path = f"{workspace.folder}/model-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    propensity.train(grants.filter(is_training), model_path)
    scored = workspace.store(
        "scores",
        propensity.ClaimModel.load(spark, model_path).score(
            grants.filter(~is_training)
        ),
    )
    metrics = workspace.store(
        "quality",
        propensity.quality(scored.filter(F.col("starts_at") < instant(settled_before))),
    )
    logger.info("claim model on held-out grants: %s", metrics.first().asDict())
    return scored.select(*GRANT_KEY, "claimed", "claim_probability")


def bonus_habit_segments(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Cluster accounts into five segments by bonuses received and claimed, and store the centroids."""
    workspace = Workspace(spark, data, work_dir)
    features = materialize(segments.compute_bonus_features(workspace["bonuses"]))
    return segments.assign_segments(
        features, workspace.store("segments", segments.fit_segments(features))
    )
