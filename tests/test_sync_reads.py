"""Tests that sync runs avoid redundant table scans while handling edge-case rows correctly."""

import uuid
from unittest import mock

import pytest
from pyspark.sql import functions as F

from attrsync import Connection, RequestFormat, RunRefused, SyncRun, SyncSettings
from attrsync.columns import LIMIT_REACHED, WALLET
from attrsync.functions.times import DAY
from attrsync.jobs.sync.queries import initial_sync, sync_restart
from attrsync.jobs.workspace import AS_OF, Workspace
from attrsync.sources.inputs import get_input_locations
from attrsync.sources.schemas import CUSTOMER_SCHEMA
from attrsync.sync.guard import require_nothing_cleared
from tests.support import to_multiset, with_read_counter, make_df, write_tables

YESTERDAY = AS_OF - DAY


def account(username, wallet, barred=None, at_limit=None):
    return username, wallet, "Ann", YESTERDAY, barred, at_limit


def row(wallet, bonuses=0, barred="FALSE", at_limit=None):
    return wallet, barred, at_limit, bonuses, "-"


@pytest.fixture
def tables(tmp_path):
    # Synthetic customers covering null keys, duplicate rows and a wallet with conflicting accounts.
    input_dir = write_tables(
        tmp_path / "in",
        user_accounts=[
            *[account("BETR_changed", "changed")] * 2,
            account("BETR_same", "same"),
            account("BETR_blank", ""),
            account("BETR_one", "shared"),
            account("BETR_other", "shared", barred=True),
            account("BETR_no_wallet", None),
            account(None, "gone"),
        ],
        known_customers=[
            ("changed",),
            ("changed",),
            ("same",),
            ("",),
            ("shared",),
            ("gone",),
            (None,),
        ],
        reviews=[("BETR_same", None), (None, "A")],
        bonuses=[
            ("BETR_changed", "spins", "2024-04-01", "2024-05-01"),
            ("BETR_same", "spins", None, "n/a"),
        ],
        sync_state=[
            row("changed"),
            row("changed"),
            row("same"),
            row("same"),
            row("gone"),
            row(None),
        ],
        audit_log=[(*row("same"), None, YESTERDAY)] * 2,
    )
    return get_input_locations(input_dir)


def test_restarted_run_reads_sources_once_across_attempts(spark, tables):
    bonuses_df, read_counter = with_read_counter(Workspace(spark, tables)["bonuses"])
    sent = [("changed", 1, 1, AS_OF), ("", 1, 1, AS_OF)]
    unchanged = [("same", 2, 2, YESTERDAY), ("gone", 1, 0, None), (None, 1, 0, None)]
    assert to_multiset(
        sync_restart(spark, tables | {"bonuses": bonuses_df})
    ) == to_multiset(sent + unchanged)
    assert read_counter.value == 2


def test_sync_restart_reads_current_sources_when_work_dir_is_reused(
    spark, tables, tmp_path
):
    work_dir = str(tmp_path / "work")
    empty_df = make_df(spark, "known_customers", [])
    assert ("changed", 2, 0, None) in to_multiset(
        sync_restart(spark, tables | {"known_customers": empty_df}, work_dir=work_dir)
    )
    assert ("changed", 1, 1, AS_OF) in to_multiset(
        sync_restart(spark, tables, work_dir=work_dir)
    )


def test_guard_computes_and_checks_valid_snapshot_in_one_spark_job(spark):
    rows = [*[row("a", 1, "TRUE")] * 2, (None, None, True, None, "A")]
    snapshot_df, read_counter = with_read_counter(make_df(spark, CUSTOMER_SCHEMA, rows))
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        validated_df = require_nothing_cleared(
            snapshot_df, make_df(spark, CUSTOMER_SCHEMA, rows), WALLET
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1
    assert to_multiset(validated_df) == to_multiset(rows) and read_counter.value == len(
        rows
    )


def test_guard_counts_distinct_non_null_wallets(spark):
    snapshot_df = make_df(
        spark, CUSTOMER_SCHEMA, [row("a"), row("a"), row(""), ("unknown",), row(None)]
    )
    state_df = make_df(
        spark,
        CUSTOMER_SCHEMA,
        [row(wallet, 1, at_limit=True) for wallet in ("a", "a", "", "gone", None)],
    )
    error = pytest.raises(
        RunRefused, require_nothing_cleared, snapshot_df, state_df, WALLET
    ).value
    assert (error.cause, error.culprit, error.affected_customers) == (
        "cleared",
        LIMIT_REACHED,
        2,
    )


def test_guard_accepts_snapshot_found_empty_at_planning_or_runtime(spark, tables):
    state_df = make_df(spark, CUSTOMER_SCHEMA, [row("changed", 1)])
    empty_snapshot_df = Workspace(spark, tables).snapshot(YESTERDAY)
    for snapshot_df in (
        state_df.limit(0),
        make_df(spark, CUSTOMER_SCHEMA, []),
        empty_snapshot_df,
    ):
        assert require_nothing_cleared(snapshot_df, state_df, WALLET).isEmpty()


def test_initial_sync_checkpoints_once(spark, tables):
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as mock_checkpoint:
        state_df = initial_sync(spark, tables)
    assert to_multiset(state_df) == to_multiset(
        [(*row("changed", 1), 0), (*row("same"), 0), (*row(""), 0)]
    )
    assert mock_checkpoint.call_count == 1


@pytest.mark.parametrize("first_run", [True, False])
def test_batches_stay_sorted_across_partitions_with_skewed_conflicting_wallet(
    spark, configured, tmp_path, first_run
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings = SyncSettings(
        {},
        str(tmp_path),
        Connection.to_stand_in(),
        request_format=RequestFormat(limit=150),
    )
    if not first_run:
        SyncRun(spark, settings, YESTERDAY).execute(
            make_df(spark, CUSTOMER_SCHEMA, [row("gone")])
        )
    wallets = [f"{prefix}{i}" for i in range(100) for prefix in "zAéa"]
    conflicting = [row(None), *(row("hot", bonuses) for bonuses in range(400))]
    snapshot_df = make_df(
        spark, CUSTOMER_SCHEMA, [*map(row, wallets * 2), *conflicting]
    )

    result = SyncRun(spark, settings, AS_OF).execute(snapshot_df)
    sorted_wallets = tuple(sorted(wallets))
    expected_batches = [
        sorted_wallets[:134],
        sorted_wallets[134:267],
        sorted_wallets[267:],
    ]
    assert to_multiset(
        result.receipts.select("batch_id", "customer_ids")
    ) == to_multiset(list(enumerate(expected_batches)))
    assert to_multiset(result.held_back) == to_multiset(conflicting)
    assert (
        max(to_multiset(result.held_back.select(F.spark_partition_id())).values())
        < len(conflicting) / 2
    )
