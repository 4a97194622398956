"""Segment accounts with k-means on their bonus grant count and claim rate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from attrsync.columns import GRANT_KEY, USERNAME
from attrsync.concurrency import run_concurrently
from attrsync.plans.bonuses import is_claim
from attrsync.sources.scratch import materialize

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 60
_TARGET_TRAINING_ROWS = 10_000


def compute_bonus_features(bonuses: DataFrame) -> DataFrame:
    """Compute each username's number of ``grants`` across all dates and the fraction claimed (``claim_share``)."""
    grants = (
        bonuses.dropna(subset=USERNAME)
        .groupBy(*GRANT_KEY)
        .agg(F.bool_or(is_claim()).alias("claimed"))
    )
    return grants.groupBy(USERNAME).agg(
        F.count("*").alias("grants"),
        (F.count_if("claimed") / F.count("*")).alias("claim_share"),
    )


def fit_segments(features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return one row per ``segment`` with its ``centre`` and the ``mean`` and ``spread`` used to standardise features.

    Most accounts have the same feature values as many others, so k-means runs on the distinct points, weighted by
    account count. Segments are numbered by centroid, in ascending order of grants.
    """
    points = materialize(
        features.groupBy("grants", "claim_share")
        .count()
        .orderBy("grants", "claim_share")
    )
    stats = features.agg(
        F.array(
            *(F.zeroifnull(F.avg(feature)) for feature in _feature_columns())
        ).alias("mean"),
        F.array(*(_stddev(feature) for feature in _feature_columns())).alias("spread"),
    ).first()
    centroids = sorted(
        _fit_centroids(
            points.select(
                F.array(*_standardise_features(stats)).alias("point"), "count"
            ),
            num_segments,
        )
    )
    return features.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(centroids).cast("array<array<double>>")).alias(
            "segment", "centre"
        ),
        F.lit(stats.mean).alias("mean"),
        F.lit(stats.spread).alias("spread"),
    )


def assign_segments(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid, where ``segments`` is the output of ``fit_segments``."""
    distances = [
        F.struct(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(
                    _standardise_features(segment), segment.centre
                )
            ).alias("distance"),
            F.lit(segment.segment).alias("segment"),
        )
        for segment in segments.collect()
    ]
    nearest = (
        F.array_min(F.array(*distances))["segment"]
        if distances
        else F.lit(None).cast("int")
    )
    return features.withColumn("segment", nearest)


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    first_points = points.take(num_segments + 1)
    if len(first_points) <= num_segments:
        return [row.point for row in first_points]
    # k-means initialisation samples rows regardless of weight and would waste a centroid on a single outlier, so
    # frequent points are replicated across several rows.
    copies = F.ceil(
        F.col("count") * _TARGET_TRAINING_ROWS / points.agg(F.sum("count")).first()[0]
    ).cast("int")
    weights = F.explode(F.array_repeat(F.col("count") / copies, copies))
    weighted = materialize(
        points.select(
            array_to_vector(F.col("point")).alias("features"), weights.alias("weight")
        )
    )
    estimators = (
        KMeans(k=num_segments, weightCol="weight", seed=seed, maxIter=_MAX_ITERATIONS)
        for seed in _SEEDS
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, weighted) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _stddev(feature: Column) -> Column:
    """Return the population standard deviation, or exactly 0 for a constant feature to avoid floating-point noise."""
    return F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)).otherwise(0.0)


def _feature_columns() -> list[Column]:
    return [F.log("grants"), F.col("claim_share")]


def _standardise_features(stats: Row) -> list[Column]:
    feature_stats = zip(_feature_columns(), stats.mean, stats.spread)
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in feature_stats
    ]
