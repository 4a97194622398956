"""Tests that profiling keeps per-task memory bounded as the table grows."""

import pytest
from pyspark.sql import functions as F

from attrsync.operators.partitions import COPY_COUNT, deduplicate_with_counts
from attrsync.plans.quality import profile_columns
from tests.support import to_multiset, get_final_plan, max_groups_per_task


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("attrsync.operators.partitions._CELLS_PER_TASK", 2_000)


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_cells_per_task_are_bounded(spark, size):
    profile_df = profile_columns(
        {"table": spark.range(size).selectExpr("id", "concat(' ', id div 2) AS text")}
    )
    assert max_groups_per_task(profile_df) <= 2_000
    assert to_multiset(profile_df) == to_multiset(
        [
            ("table", "id", size, 0, 0, size, 0),
            ("table", "text", size, 0, 0, size // 2, size),
        ]
    )


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("value")
    )
    counts_df = deduplicate_with_counts(df, 10).select("value", COPY_COUNT)
    assert get_final_plan(counts_df).count("partial_sum") == 2
    assert to_multiset(counts_df) == to_multiset(
        [(None, 10_000), *((value, 1) for value in range(0, 20_000, 2))]
    )
