"""Detect anomalous runs, particularly those caused by a broken source.

An empty or unreadable source does not fail the snapshot: its attribute falls back to the default for every
customer. Each run is therefore measured by its volume and by the number of values cleared and set per attribute.
Setting many values, as a campaign does, is only a surge; clearing many indicates a broken source.

Each measure's baseline is fitted per hour of day using medians, so that past incidents do not inflate it.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from attrsync.columns import (
    LIMIT_REACHED,
    BONUSES_NOT_ALLOWED,
    GROUP_TYPE,
    NO_GROUP,
    UNCLAIMED_BONUS_COUNT,
    UPDATE_TIME,
)
from attrsync.crm.receipts import is_acknowledged
from attrsync.functions.times import utc_hour
from attrsync.functions.values import first_matching_label
from attrsync.operators.joins import lookup
from attrsync.plans.changes import get_paired_attributes
from attrsync.sources.schemas import INT, LONG, TEXT, build_schema

# Each attribute's default when its source has no data for a customer. Null is treated as the default.
_DEFAULTS = {
    BONUSES_NOT_ALLOWED: "FALSE",
    LIMIT_REACHED: False,
    UNCLAIMED_BONUS_COUNT: 0,
    GROUP_TYPE: NO_GROUP,
    "email_type": "",
}
_CLEARED = "_cleared"
_FAILED = "failed_requests"

# The spread is estimated from this quantile of the runs, so that recurring events such as campaigns count as normal.
_INLIER_FRACTION = 0.95
# Minimum relative spread, so that even a historically constant measure is allowed some variation.
_MIN_SPREAD = 0.1
# Number of standard deviations above its baseline beyond which a measure is abnormal.
DEFAULT_THRESHOLD = 5.0

BROKEN_SOURCE = "broken_source"
BASELINE_SCHEMA = build_schema(measure=TEXT, hour=INT, usual=LONG, spread=DoubleType())


def compute_change_measures(pairs: DataFrame) -> DataFrame:
    """Compute the ``amount`` of each ``measure`` per run by comparing customers' ``old`` and ``new`` attributes."""
    counts = [F.count("*").alias("customers")]
    for attribute in get_paired_attributes(pairs):
        default = _DEFAULTS[attribute]
        old, new = (
            F.coalesce(f"{side}.{attribute}", F.lit(default)) for side in ("old", "new")
        )
        is_changed = F.isnotnull("old") & (old != new)
        is_default = new == default
        counts.append(F.count_if(is_changed & is_default).alias(attribute + _CLEARED))
        counts.append(F.count_if(is_changed & ~is_default).alias(f"{attribute}_set"))
    return (
        pairs.groupBy(UPDATE_TIME)
        .agg(*counts)
        .unpivot(UPDATE_TIME, None, "measure", "amount")
    )


def compute_delivery_measures(receipts: DataFrame) -> DataFrame:
    """Count the requests in each run that were never acknowledged, as an additional measure."""
    requests = receipts.groupBy(F.col("run_time").alias(UPDATE_TIME), "request_id")
    request_statuses = requests.agg(F.bool_or(is_acknowledged()).alias("acknowledged"))
    return request_statuses.groupBy(UPDATE_TIME).agg(
        F.lit(_FAILED).alias("measure"),
        F.count_if(~F.col("acknowledged")).alias("amount"),
    )


def fit_baseline(measures: DataFrame) -> DataFrame:
    """Estimate each measure's median (``usual``) per UTC ``hour`` and its relative ``spread`` beyond Poisson noise."""
    runs = measures.withColumn("hour", utc_hour(UPDATE_TIME))
    hourly_medians = runs.groupBy("measure", "hour").agg(
        _median(F.col("amount")).alias("usual")
    )
    overall_median = _median(F.col("amount"))
    residual_quantile = F.percentile_approx(
        F.log1p("amount") - F.log1p("usual"), _INLIER_FRACTION
    )
    observed_spread = residual_quantile / NormalDist().inv_cdf(_INLIER_FRACTION)
    spread = F.sqrt(
        F.greatest(observed_spread**2 - 1 / (overall_median + 1), F.lit(_MIN_SPREAD**2))
    )
    by_measure = lookup(runs, hourly_medians, ["measure", "hour"]).groupBy("measure")
    hourly_grid = by_measure.agg(
        overall_median.alias("all_day"), spread.alias("spread")
    ).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return lookup(hourly_grid, hourly_medians, ["measure", "hour"]).select(
        "measure", "hour", F.coalesce("usual", "all_day").alias("usual"), "spread"
    )


def score_runs(
    measures: DataFrame, baseline: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each run's anomaly ``score`` (the maximum over its measures), ``abnormal_measures`` and ``verdict``."""
    joined = lookup(
        measures.withColumn("hour", utc_hour(UPDATE_TIME)),
        baseline,
        ["measure", "hour"],
    )
    scored = joined.withColumn(
        "score", _anscombe_transform("amount") - _anscombe_transform("usual")
    )
    measure = F.col("measure")
    is_abnormal = F.col("score") > threshold
    verdicts = {
        BROKEN_SOURCE: F.bool_or(is_abnormal & measure.endswith(_CLEARED)),
        "delivery_outage": F.bool_or(is_abnormal & (measure == _FAILED)),
        "surge": F.bool_or(is_abnormal),
    }

    def get_measure_value(name: str, column: str) -> Column:
        return F.zeroifnull(F.max(F.when(measure == name, F.col(column))))

    return scored.groupBy(UPDATE_TIME).agg(
        get_measure_value("customers", "amount").alias("customers"),
        get_measure_value("customers", "usual").alias("usual_customers"),
        get_measure_value(_FAILED, "amount").alias(_FAILED),
        F.max("score").alias("score"),
        F.concat_ws(
            ",", F.sort_array(F.collect_set(F.when(is_abnormal, measure)))
        ).alias("abnormal_measures"),
        first_matching_label(verdicts, "normal").alias("verdict"),
    )


def _anscombe_transform(count_col: str) -> Column:
    """Apply the Anscombe transform for overdispersed counts: roughly sqrt for small counts and log for large ones."""
    return 2 / F.col("spread") * F.asinh(F.col("spread") * F.sqrt(count_col))


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5)
