"""Propensity model for the probability that a bonus grant is claimed.

Two features are estimated from past grants: a campaign effect, and an account effect that captures the residual
not explained by the account's campaigns. Both tables grow with the data, so they are joined and never collected.
A logistic regression combines the two. Scoring uses only a grant's username and tag, to avoid target leakage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.columns import USERNAME
from attrsync.concurrency import run_concurrently
from attrsync.operators.joins import lookup
from attrsync.sources.scratch import materialize

# Pseudo-count of grants used to smooth each campaign's claim rate towards the overall rate.
_CAMPAIGN_PRIOR_GRANTS = 10
# The precision of the normal prior on an account's effect, in log-odds.
_ACCOUNT_PRIOR_PRECISION = 1.0

_EFFECTS = ("campaign_effect", "account_effect")


@dataclass(frozen=True)
class ClaimModel:
    """A trained claim propensity model. Unseen campaigns and accounts get an effect of 0, the average."""

    campaigns: DataFrame
    accounts: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ClaimModel:
        """Load the model that ``train`` saved to ``model_dir``."""
        tables = (
            spark.read.parquet(f"{model_dir}/{name}")
            for name in ("campaigns", "accounts")
        )
        return cls(*tables, LogisticRegressionModel.load(f"{model_dir}/regression"))

    def score(self, grants: DataFrame) -> DataFrame:
        """Add the predicted ``claim_probability`` to each grant."""
        effects = lookup(
            lookup(grants, self.campaigns, ["tag_name"], nulls_match=True),
            self.accounts,
            [USERNAME],
        )
        terms = (
            float(weight) * F.zeroifnull(name)
            for weight, name in zip(self.regression.coefficients, _EFFECTS)
        )
        log_odds = sum(terms) + self.regression.intercept
        return effects.select(
            *grants.columns, (1 / (1 + F.exp(-log_odds))).alias("claim_probability")
        )


def train(grants: DataFrame, model_dir: str) -> None:
    """Train on grants (username, ``tag_name``, ``claimed``) and save to ``model_dir``, which must be new."""
    examples = grants.select(
        USERNAME, "tag_name", F.col("claimed").cast("double").alias("label")
    )
    campaigns = _compute_campaign_rates(examples)
    rate = F.col("rate")
    residuals = lookup(examples, campaigns, ["tag_name"], nulls_match=True).withColumns(
        {"surprise": F.col("label") - rate, "information": rate * (1 - rate)}
    )
    account_totals = materialize(
        residuals.groupBy(USERNAME).agg(
            F.sum("surprise").alias("all_surprise"),
            (F.sum("information") + _ACCOUNT_PRIOR_PRECISION).alias("all_information"),
        )
    )
    # Leave-one-out estimate: each example uses only its account's other grants, as at inference time.
    leave_one_out_effect = F.expr(
        "(all_surprise - surprise) / (all_information - information)"
    )
    training_data = lookup(residuals, account_totals, [USERNAME]).withColumn(
        "account_effect", leave_one_out_effect
    )
    account_effects = account_totals.selectExpr(
        USERNAME, "all_surprise / all_information AS account_effect"
    )
    run_concurrently(
        grants.sparkSession,
        lambda: _fit_logistic_regression(training_data).save(f"{model_dir}/regression"),
        lambda: campaigns.select("tag_name", "campaign_effect").write.parquet(
            f"{model_dir}/campaigns"
        ),
        lambda: account_effects.write.parquet(f"{model_dir}/accounts"),
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Evaluate ``claim_probability`` against ``claimed``, returning one row with the ROC AUC and Brier score."""
    labelled = predictions.select(
        F.col("claimed").cast("double").alias("label"), "claim_probability"
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="claim_probability", numBins=0
    )
    auc = None if predictions.isEmpty() else evaluator.evaluate(labelled)
    return labelled.agg(
        F.count("*").alias("grants"),
        F.avg("label").alias("claim_rate"),
        F.avg("claim_probability").alias("mean_probability"),
        F.when(F.min("label") < F.max("label"), F.lit(auc).cast("double")).alias(
            "area_under_roc"
        ),
        F.avg((F.col("label") - F.col("claim_probability")) ** 2).alias("brier_score"),
    )


def _fit_logistic_regression(examples: DataFrame) -> LogisticRegressionModel:
    """Fit on all examples, deduplicating identical ones and weighting them by their count."""
    # One zero-effect example per class keeps the fit finite when there is little or no training data.
    pseudo_rows = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", "0d", "0d"
    )
    weighted = materialize(
        examples.select("label", *_EFFECTS)
        .union(pseudo_rows)
        .groupBy("label", *_EFFECTS)
        .count()
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-4)
    return regression.fit(
        weighted.withColumn("features", array_to_vector(F.array(*_EFFECTS)))
    )


def _compute_campaign_rates(examples: DataFrame) -> DataFrame:
    counts = materialize(
        examples.groupBy("tag_name").agg(
            F.sum("label").alias("claims"), F.count("*").alias("grants")
        )
    )
    total_claims, total_grants = counts.agg(
        F.zeroifnull(F.sum("claims")), F.zeroifnull(F.sum("grants"))
    ).first()
    overall_rate = (total_claims + 1) / (total_grants + 2)
    rate = (F.col("claims") + _CAMPAIGN_PRIOR_GRANTS * overall_rate) / (
        F.col("grants") + _CAMPAIGN_PRIOR_GRANTS
    )
    effect = _log_odds(rate) - _log_odds(F.lit(overall_rate))
    return counts.select(
        "tag_name", rate.alias("rate"), effect.alias("campaign_effect")
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
