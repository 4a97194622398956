"""Tests that the reconciliation report keeps per-task memory bounded as the wallet count grows."""

import pytest

from attrsync.columns import ATTRIBUTES
from attrsync.plans.reconcile import summarize_reconcile_effects
from attrsync.sources.schemas import CUSTOMER_SCHEMA
from tests.support import to_multiset, make_df, max_groups_per_task


@pytest.mark.parametrize("size", [4_000, 16_000])
def test_attribute_values_per_task_are_bounded(spark, configured, monkeypatch, size):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("attrsync.operators.partitions._CELLS_PER_TASK", 4_000)
    customers_df = make_df(
        spark, CUSTOMER_SCHEMA, [(f"w{i}", "TRUE", False, i, "-") for i in range(size)]
    )
    effects_df = summarize_reconcile_effects(customers_df, customers_df)
    assert max_groups_per_task(effects_df) <= 4_000
    assert to_multiset(effects_df) == to_multiset(
        [(name, "same", size, size) for name in ATTRIBUTES]
    )
