"""End-to-end sync tests covering persisted output and failure recovery without lost updates."""

import shutil
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from attrsync import (
    Connection,
    RequestFormat,
    RunRefused,
    StandInEndpoint,
    SyncRun,
    SyncSettings,
    SyncStore,
    catch_up,
)
from attrsync.columns import CUSTOMER_COLUMNS, UNCLAIMED_BONUS_COUNT, WALLET
from attrsync.crm.endpoints import cycle_status_codes
from attrsync.functions.times import DAY, HOUR
from attrsync.models.anomalies import BASELINE_SCHEMA
from attrsync.sources.inputs import get_input_locations
from attrsync.sources.schemas import CUSTOMER_SCHEMA, SCHEMAS, SchemaMismatch
from attrsync.sources.tables import Table
from attrsync.sync.erasure import purge
from tests.support import to_multiset, make_df, utc, values, write_tables

NOON = utc("2024-04-10 12:00")


def row(wallet, bonuses=0):
    return wallet, "FALSE", None, bonuses, "-"


def make_stub_connection(status_fn):
    return Connection.to_stand_in(StandInEndpoint(status_fn))


@pytest.fixture
def settings(tmp_path):
    return SyncSettings(
        {},
        str(tmp_path / "store"),
        Connection.to_stand_in(),
        request_format=RequestFormat(limit=2),
    )


@pytest.fixture
def store(spark, settings):
    return SyncStore(spark, settings)


@pytest.fixture
def sync(spark, settings):
    """Return a function that runs a sync on a snapshot given as row tuples."""

    def run_sync(rows, run_time=NOON, **overrides):
        return SyncRun(spark, replace(settings, **overrides), run_time).execute(
            make_df(spark, CUSTOMER_SCHEMA, rows)
        )

    return run_sync


def collect_customers(table):
    return to_multiset(table.read().select(*CUSTOMER_COLUMNS))


def test_sync_populates_all_tables_and_is_idempotent(sync, store):
    valid = [row("a"), row("b"), row("c")]
    conflicting = [row("x", 1), row("x", 2)]
    assert to_multiset(sync(valid + valid + conflicting).summary()) == to_multiset(
        [(NOON, 2, 3, 3, 2, 0)]
    )
    assert (
        collect_customers(store.state)
        == collect_customers(store.changes)
        == collect_customers(store.log)
        == to_multiset(valid)
    )
    assert to_multiset(store.quarantine.read()) == to_multiset(
        [(*record, "conflict", NOON) for record in conflicting]
    )
    assert values(store.receipts.read(), "customer_ids") == [["a", "b"], ["c"]]

    versions_before = [
        table.versions() for table in (store.state, store.log, store.quarantine)
    ]
    assert sync(valid + conflicting).receipts.isEmpty()
    assert [
        table.versions() for table in (store.state, store.log, store.quarantine)
    ] == versions_before
    assert store.changes.read().isEmpty()


def test_next_run_resends_only_customers_from_failed_requests(sync, store):
    rows = [row(wallet) for wallet in "abcde"]
    sync(rows, connection=make_stub_connection(cycle_status_codes(None, 202, 204)))
    assert (
        collect_customers(store.state)
        == collect_customers(store.log)
        == to_multiset([row("c"), row("d")])
    )
    assert values(sync(rows).changes, WALLET) == ["a", "b", "e"]
    assert (
        collect_customers(store.state)
        == collect_customers(store.log)
        == to_multiset(rows)
    )


def test_resends_value_when_source_reverts_after_unacknowledged_update(sync):
    sync([row("a", 1), row("b", 1)])
    sync(
        [row("a", 2), row("b", 1)],
        NOON + HOUR,
        connection=make_stub_connection(cycle_status_codes(None)),
    )
    assert to_multiset(
        sync([row("a", 1), row("b", 1)], NOON + 2 * HOUR).changes
    ) == to_multiset([row("a", 1)])


@pytest.mark.parametrize(
    ("partial_snapshot", "resent"), [(True, ["a", "b"]), (False, ["b"])]
)
def test_retries_missing_customer_only_for_partial_snapshot(
    spark, settings, sync, partial_snapshot, resent
):
    sync(
        [row("a", 1), row("b", 1)],
        connection=make_stub_connection(cycle_status_codes(500)),
    )
    result = SyncRun(spark, settings, NOON + HOUR, partial_snapshot).execute(
        make_df(spark, CUSTOMER_SCHEMA, [row("b", 2)])
    )
    assert values(result.acknowledged, WALLET) == resent and row("b", 2) in to_multiset(
        result.acknowledged
    )


def test_skewed_partial_snapshot_sends_each_change_once(spark, settings, sync, store):
    sync([row("hot"), row("same"), row("absent")])
    snapshot_df = make_df(
        spark,
        CUSTOMER_SCHEMA,
        [*[row("hot", 1)] * 1000, row("same"), row("new"), row(None)],
    )
    result = SyncRun(spark, settings, NOON + HOUR, partial_snapshot=True).execute(
        snapshot_df
    )
    assert to_multiset(result.changes) == to_multiset(
        [row("hot", 1), row("new")]
    ) and to_multiset(result.held_back) == to_multiset([row(None)])
    assert collect_customers(store.state) == to_multiset(
        [row("hot", 1), row("same"), row("absent"), row("new")]
    )


def test_resend_stays_pending_while_customer_is_quarantined_or_missing(sync):
    sync([row("a", 1)])
    sync(
        [row("a", 2)],
        NOON + HOUR,
        connection=make_stub_connection(cycle_status_codes(None)),
    )
    snapshots = [[row("a", 1), row("a", 2)], [], [row("a", 1)], [row("a", 1)]]
    assert [
        sync(rows, NOON + (2 + hours) * HOUR).changes.count()
        for hours, rows in enumerate(snapshots)
    ] == [0, 0, 1, 0]


def test_resend_stays_pending_after_interrupted_run(spark, settings, sync):
    sync([row("a", 1)])
    SyncRun(spark, settings, NOON + HOUR).deliver_and_log(
        make_df(spark, CUSTOMER_SCHEMA, [row("a", 2)])
    )
    sync([], NOON + 2 * HOUR)
    assert to_multiset(sync([row("a", 1)], NOON + 3 * HOUR).changes) == to_multiset(
        [row("a", 1)]
    )


def test_restarted_delivery_skips_already_sent_batches(
    spark, sync, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("attrsync.crm.delivery._REQUESTS_PER_TASK", 1)
    rows = [row(wallet) for wallet in "abcde"]
    requests_dir = str(tmp_path / "inbox")
    failing_endpoint = StandInEndpoint(lambda request: (200, 200)[request.batch_id])
    with pytest.raises(PySparkException, match="IndexError"):
        sync(
            rows, connection=Connection(failing_endpoint, "", pause_seconds=0, lanes=1)
        )
    healthy_endpoint = StandInEndpoint().keeping_requests(spark, requests_dir)
    sync(rows, connection=Connection(healthy_endpoint, "", pause_seconds=0, lanes=1))
    assert values(healthy_endpoint.received(spark), "batch_id") == [
        2
    ] and collect_customers(store.state) == to_multiset(rows)


def test_sync_writes_only_sent_rows_to_state(spark, sync, store):
    sync([row("a"), row("b")])
    for hours, expected in ((1, ["b"]), (2, [])):
        sync([row("a"), row("b", 1)], NOON + hours * HOUR)
        assert (
            values(spark.read.parquet(store.state.versions()[-1].folder), WALLET)
            == expected
        )


def test_daily_reconciliation_with_conflicting_feed_keeps_state_bounded(
    sync, store, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in",
        sync_state=[row("a", 1)],
        daily_feed=[row("a", 1), row("a", 5)],
        audit_log=[],
    )
    for day in range(10):
        sync(
            [row("a", 1)],
            utc("2024-04-11 02:10") + day * DAY,
            tables=get_input_locations(input_dir),
        )
    assert collect_customers(store.state) == to_multiset([row("a", 1), row("a", 5)])


def test_guard_reports_invalid_source_and_writes_nothing(
    spark, settings, sync, store, empty_data, tmp_path
):
    def get_error_details(run_fn):
        error = pytest.raises(RunRefused, run_fn).value
        return error.cause, error.culprit, error.affected_customers

    sync([row("a", 1), row("b", 2), row("gone", 1)], NOON - HOUR)
    versions_before = [table.versions() for table in store.tables().values()]
    tables = get_input_locations(empty_data)
    invalid_settings = replace(
        settings, guard=True, tables=tables | {"bonuses": str(tmp_path / "missing")}
    )
    assert get_error_details(SyncRun(spark, invalid_settings, NOON).execute) == (
        "read_error",
        "bonuses",
        None,
    )
    assert get_error_details(
        SyncRun(spark, replace(invalid_settings, tables=tables), NOON).execute
    ) == ("empty", "user_accounts", None)
    assert get_error_details(
        lambda: sync([row("a"), row("b"), row("c")], guard=True)
    ) == ("cleared", UNCLAIMED_BONUS_COUNT, 2)
    assert [table.versions() for table in store.tables().values()] == versions_before
    assert sync([row("a"), row("b", 2)], guard=True).changes.count() == 1


def test_interruption_before_publish_preserves_state_without_duplicate_log_entries(
    spark, settings, sync, store
):
    sync([row("a")], NOON - HOUR)
    SyncRun(spark, settings, NOON).deliver_and_log(
        make_df(spark, CUSTOMER_SCHEMA, [row("a", 1)])
    )
    assert (
        collect_customers(store.state) == to_multiset([row("a")])
        and store.last_finished_run() == NOON - HOUR
    )
    sync([row("a", 1), row("b")])
    assert collect_customers(store.state) == to_multiset([row("a", 1), row("b")])
    assert collect_customers(store.log) == to_multiset(
        [row("a"), row("a", 1), row("b")]
    )
    with pytest.raises(RunRefused, match="would undo"):
        sync([row("a")], NOON - HOUR)


def test_rerun_skips_reconciliation(sync, store, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        sync_state=[row("a", 1)],
        daily_feed=[row("a", 5)],
        audit_log=[],
    )
    reconcile_time = utc("2024-04-11 02:10")
    assert to_multiset(
        sync(
            [row("a", 1)], reconcile_time, tables=get_input_locations(input_dir)
        ).changes
    ) == to_multiset([row("a", 1)])
    assert sync(
        [row("a", 1)], reconcile_time, tables=get_input_locations(input_dir)
    ).changes.isEmpty()


def test_sync_retries_until_acknowledged(sync, store):
    rows = [row(wallet) for wallet in "abc"]
    throttled_connection = make_stub_connection(
        lambda request: 200 if request.attempt > 1 or request.batch_id else 429
    )
    sync(rows, retry="until_acknowledged", connection=throttled_connection)
    assert (
        collect_customers(store.state)
        == collect_customers(store.log)
        == to_multiset(rows)
    )


def test_split_retry_quarantines_only_rejected_customer(sync, store):
    rejecting_connection = make_stub_connection(
        lambda request: 400 if '"bad"' in request.body else 200
    )
    sync(
        [row("bad"), row("good")],
        retry="split_rejected",
        connection=rejecting_connection,
    )
    assert collect_customers(store.state) == to_multiset([row("good")])
    assert to_multiset(store.quarantine.read().select(WALLET, "reason")) == to_multiset(
        [("bad", "rejected")]
    )


def test_full_refresh_sends_stores_and_logs_status_tag(spark, settings, sync, tmp_path):
    endpoint = StandInEndpoint().keeping_requests(spark, str(tmp_path / "inbox"))
    sync([row("a")], mode="resend_all", connection=Connection.to_stand_in(endpoint))
    store = SyncStore(spark, replace(settings, mode="resend_all"))
    assert (
        '{"RealFieldName":"status","Value":"database"}]'
        in endpoint.received(spark).first().body
    )
    assert [
        values(table.read(), "status")
        for table in (store.state, store.changes, store.log)
    ] == [["database"]] * 3


def test_sync_sends_nothing_when_cleared_count_is_anomalous(
    spark, sync, store, tmp_path
):
    baseline = Table(spark, str(tmp_path / "baseline"), BASELINE_SCHEMA)
    baseline_rows = [
        ("number_of_unclaimed_active_bonuses_cleared", hour, 2, 0.1)
        for hour in range(24)
    ]
    baseline.replace(make_df(spark, BASELINE_SCHEMA, baseline_rows))
    sync([row(f"w{i}", 1) for i in range(60)], baseline=baseline.path)
    versions_before = store.receipts.versions()
    with pytest.raises(RunRefused, match="bonuses_cleared"):
        sync([row(f"w{i}", 0) for i in range(60)], NOON + HOUR, baseline=baseline.path)
    assert store.receipts.versions() == versions_before


def test_missing_source_column_raises_schema_mismatch(
    spark, settings, store, empty_data
):
    tables = get_input_locations(empty_data)
    with pytest.raises(SchemaMismatch, match="bonuses: tag_name is missing"):
        SyncRun(
            spark,
            replace(settings, tables=tables | {"bonuses": tables["reviews"]}),
            NOON,
        ).execute()
    assert store.receipts.versions() == []


def test_catch_up_resumes_from_first_incomplete_run(spark, settings, store, tmp_path):
    tables = {table_name: [] for table_name in SCHEMAS} | {
        "user_accounts": [("BETR_a", "a", "Ann", utc("2024-01-01"))],
        "known_customers": [("a",)],
        "bonuses": [("BETR_a", "spins", "2024-04-01", "2024-04-10 12:30:00")],
    }
    settings = replace(
        settings, tables=get_input_locations(write_tables(tmp_path / "in", **tables))
    )
    catch_up(spark, settings, [NOON])
    assert [
        result.run_time for result in catch_up(spark, settings, [NOON + HOUR, NOON])
    ] == [NOON + HOUR]
    assert to_multiset(store.log.read().drop("status")) == to_multiset(
        [(*row("a", 1), NOON), (*row("a", 0), NOON + HOUR)]
    )


def test_store_retains_run_history_after_compaction_and_cleanup(spark, sync, store):
    sync([row("a"), row("b"), row("c")])
    sync(
        [row("a", 1), row("b", 1), row("c", 1)],
        NOON + HOUR,
        connection=make_stub_connection(cycle_status_codes(200, None)),
    )
    purge(make_df(spark, CUSTOMER_SCHEMA, [row("b")]), store.tables())
    store.compact(cutoff=NOON + 2 * HOUR)
    for folder in store.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert [len(table.versions()) for table in store.tables().values()] == [1] * 6
    assert (
        collect_customers(store.log) == to_multiset([row("a", 1), row("c")])
        and store.receipts.read().count() == 4
    )
    assert store.last_finished_run() == NOON + HOUR
    assert to_multiset(
        sync([row("a", 1), row("c")], NOON + 2 * HOUR).changes
    ) == to_multiset([row("c")])


def test_purge_removes_only_erased_wallets(spark, tmp_path):
    state = Table(spark, str(tmp_path / "state"), CUSTOMER_SCHEMA)
    state.replace(
        make_df(
            spark,
            CUSTOMER_SCHEMA,
            [row("gone"), row("gone"), row("GONE"), row(None), row(None)],
        )
    )
    receipts = Table(spark, str(tmp_path / "receipts"), SCHEMAS["receipts"])
    wallet_batches = [
        ["z", "gone", None, "a", "z", "gone"],
        ["gone"],
        ["gone"],
        [],
        ["b"],
    ]
    receipts.replace(
        make_df(
            spark, "receipts", [(1, NOON, NOON, wallets) for wallets in wallet_batches]
        )
    )
    erased_df = make_df(spark, CUSTOMER_SCHEMA, [row("gone"), row(None)])
    tables = {"rows": state, "entries": receipts}

    assert to_multiset(purge(erased_df, tables)) == to_multiset([("gone", 2, 4)])
    assert to_multiset(state.read()) == to_multiset([row("GONE"), row(None), row(None)])
    assert values(receipts.read(), "customer_ids") == [
        [],
        [],
        [],
        ["b"],
        ["z", None, "a", "z"],
    ]
    assert to_multiset(purge(erased_df, tables)) == to_multiset([("gone", 0, 0)])
