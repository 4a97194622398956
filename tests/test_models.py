"""Tests for the ML models: holdout accuracy, label leakage and detection of injected anomalies."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrsync.columns import GRANT_KEY
from attrsync.functions.times import HOUR, instant, parse_timestamp
from attrsync.jobs.audit.queries import abnormal_run_detection
from attrsync.jobs.bonuses.queries import bonus_claim_propensity, bonus_habit_segments
from attrsync.jobs.catalog import get_reference_sql
from attrsync.models import segments
from tests.support import to_multiset, make_df, query_duckdb, utc, write_tables


def test_claim_propensity_exceeds_auc_threshold_on_holdout(
    spark, sample_data, tmp_path
):
    grants = query_duckdb(sample_data, get_reference_sql("dated_grants")).to_pandas()
    holdout = grants[grants.starts_at >= utc("2024-03-15")]
    scores = (
        bonus_claim_propensity(spark, sample_data, work_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    scored = holdout.merge(scores, on=[*GRANT_KEY, "claimed"])
    assert (
        len(scored) == len(holdout) == len(scores)
        and scored.claim_probability.between(0, 1).all()
    )

    eval_set = scored[scored.starts_at < utc("2024-04-01")]
    positives = eval_set.claimed.sum()
    auc = (
        eval_set.claim_probability.rank()[eval_set.claimed].mean() - (positives + 1) / 2
    ) / (len(eval_set) - positives)
    assert auc > 0.75
    assert spark.read.parquet(
        f"{tmp_path}/quality/*"
    ).first().area_under_roc == pytest.approx(auc, abs=0.002)


def test_holdout_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    bonuses_df = spark.read.parquet(f"{small_data}/bonuses.parquet")
    holdout_df = bonuses_df.where(
        parse_timestamp("insert_date") >= instant(utc("2024-03-15"))
    )
    bonuses_df.union(holdout_df.withColumn("is_bonus_claimed", F.lit(1))).write.parquet(
        f"{tmp_path}/bonuses.parquet"
    )
    before, after = (
        bonus_claim_propensity(spark, folder).drop("claimed")
        for folder in (small_data, str(tmp_path))
    )
    assert to_multiset(before) == to_multiset(after)


def test_segments_have_expected_features_and_low_inertia(spark, sample_data):
    result = bonus_habit_segments(spark, sample_data).toArrow()
    reference_sql = """
        SELECT username, count(*), avg(claimed::INT)
        FROM (SELECT username, tag_name, insert_date, bool_or(is_bonus_claimed = 1) IS TRUE AS claimed
              FROM bonuses WHERE username IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    """
    assert to_multiset(result.drop_columns("segment")) == to_multiset(
        query_duckdb(sample_data, reference_sql)
    )

    labels = result["segment"].to_numpy()
    points = np.column_stack(
        [np.log(result["grants"].to_numpy()), result["claim_share"].to_numpy()]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.column_stack(
        [
            ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=1) == labels).mean() > 0.99
    assert distances[np.arange(len(labels)), labels].sum() < 0.2 * (points**2).sum()


def test_identical_accounts_form_one_segment(spark):
    df = make_df(
        spark,
        "username string, grants bigint, claim_share double",
        [(name, 3, 1 / 3) for name in "abc"],
    )
    assert to_multiset(
        segments.assign_segments(df, segments.fit_segments(df)).select("segment")
    ) == {(0,): 3}


def test_classifies_injected_anomalies_without_false_positives(spark, tmp_path):
    # Synthetic ten-day log: bonuses expire every midnight, and three runs each have a different anomaly.
    rng, start = random.Random(5), utc("2024-04-01")
    surge_hour = 100
    broken_source_hour = 155
    outage_hour = 200
    bonus_counts, log = dict.fromkeys(range(600), 1), []
    for hour in range(240):
        updates = {
            wallet: rng.randrange(4)
            for wallet in rng.sample(range(600), rng.randrange(25, 40))
        }
        if hour % 24 == 0:
            updates |= dict.fromkeys(rng.sample(range(600), 120), 0)
        if hour in (surge_hour, broken_source_hour):
            updates = {
                wallet: count + 1 if hour == surge_hour else 0
                for wallet, count in bonus_counts.items()
            }
        bonus_counts |= updates
        log += [
            (f"w{wallet}", "FALSE", False, n, "-", None, start + hour * HOUR)
            for wallet, n in updates.items()
        ]
    receipts = [
        (
            hour * 20 + i,
            start + hour * HOUR,
            start,
            [],
            503 if hour == outage_hour else 200,
        )
        for hour in range(240)
        for i in range(20)
    ]
    classified_df = abnormal_run_detection(
        spark, write_tables(tmp_path, audit_log=log, receipts=receipts)
    )
    anomalies = {
        surge_hour: "surge",
        broken_source_hour: "broken_source",
        outage_hour: "delivery_outage",
    }
    expected = [
        (start + hour * HOUR, anomalies.get(hour, "normal")) for hour in range(240)
    ]
    assert to_multiset(classified_df.select("update_time", "verdict")) == to_multiset(
        expected
    )
