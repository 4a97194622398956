"""Tests for physical plan properties that affect job scalability."""

import pytest
from pyspark.sql import functions as F

from attrsync.jobs.catalog import get_all_jobs
from attrsync.jobs.workspace import AS_OF, Workspace
from attrsync.operators.joins import lookup, matching, not_matching
from attrsync.operators.sequences import scan
from attrsync.plans.changes import get_changed_or_conflicting_rows
from tests.support import get_final_plan, values

# Simulate large tables: disable auto broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark, configured):
    configured(LARGE_TABLE_CONF)
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id"
    )


@pytest.mark.parametrize("join", [lookup, matching, not_matching])
def test_skew_join_optimization_applies_with_aggregated_right_side(skewed, join):
    assert "skew=true" in get_final_plan(
        join(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_scan_distributes_hot_key_across_partitions(skewed):
    scanned_df = scan(
        skewed, ["key"], "id", F.floor(F.col("id") / 300), previous=["id"]
    )
    partition_counts_df = scanned_df.groupBy(F.spark_partition_id()).agg(
        F.count("previous_id").alias("hot_rows")
    )
    assert max(values(partition_counts_df, "hot_rows")) < 2_500


def test_snapshot_pushes_down_filters_and_prunes_columns(spark, configured, small_data):
    configured({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(Workspace(spark, small_data).snapshot(AS_OF))
    assert plan.count("StringContains(username,BETR)") == 3
    assert (
        "LessThan(signup_date" in plan
        and "GreaterThanOrEqual(expiration_date,2024-04-09)" in plan
    )
    assert "email_type" not in plan


def test_sync_run_scans_each_source_once(spark, configured, small_data):
    configured(LARGE_TABLE_CONF)
    workspace = Workspace(spark, small_data)
    plan = get_final_plan(
        get_changed_or_conflicting_rows(
            workspace.snapshot(AS_OF), workspace["sync_state"]
        )
    )
    assert plan.count("FileScan") == 5


@pytest.mark.parametrize(
    "name",
    [
        "attribute_changes",
        "build_requests",
        "bonus_count_timeline",
        "crm_view_from_requests",
        "missed_runs",
    ],
)
def test_plans_have_no_python_single_partition_cartesian_or_broadcast_nodes(
    spark, configured, small_data, name
):
    configured(LARGE_TABLE_CONF)
    plan = get_final_plan(get_all_jobs()[name](spark, small_data))
    for node in ("Python", "InArrow", "SinglePartition", "Cartesian", "Broadcast"):
        assert node not in plan


def test_request_body_is_parsed_once(spark, small_data):
    assert (
        get_final_plan(get_all_jobs()["validate_requests"](spark, small_data)).count(
            "from_json("
        )
        == 1
    )
