"""Tests for streaming queries across restarts, with late-arriving and duplicate rows."""

import uuid
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from attrsync import Connection, SyncRun, SyncSettings, SyncStore
from attrsync.columns import UNCLAIMED_BONUS_COUNT, WALLET
from attrsync.functions.times import HOUR
from attrsync.jobs.streams.queries import stream_sync
from attrsync.sources.files import HadoopFileSystem
from attrsync.sources.schemas import INT, SCHEMAS, TEXT, build_schema
from attrsync.streaming.attributes import live_review_groups, live_unclaimed_counts
from attrsync.streaming.events import live_change_events
from attrsync.streaming.monitors import live_error_rates, live_overdue_requests
from attrsync.streaming.replay import stream_table
from attrsync.streaming.sinks import KeyedTable, LiveTable
from attrsync.streaming.snapshots import live_sync
from tests.support import to_multiset, make_df, utc, write_tables

NOON = utc("2024-04-10 12:00")


class LandingFolder:
    """A landing directory used as the streaming file source for one input table."""

    def __init__(self, spark, folder, role):
        self.folder, self.role = folder / role, role
        self.folder.mkdir()
        reader = spark.readStream.schema(SCHEMAS[role]).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(str(self.folder))

    def receive(self, *rows):
        # Write to a staging directory and rename it so a running stream never reads a partial file.
        staging_dir = self.folder.parent / uuid.uuid4().hex
        write_tables(staging_dir, **{self.role: rows})
        staging_dir.rename(self.folder / staging_dir.name)


def make_observation(wallet, bonus_count, hour_offset):
    return wallet, "FALSE", None, bonus_count, "-", NOON + hour_offset * HOUR


def test_late_review_does_not_overwrite_newer_review(spark, tmp_path):
    reviews = LandingFolder(spark, tmp_path, "reviews")
    accounts_df = make_df(spark, "user_accounts", [("u", "w"), ("v", "x")])
    reviews.receive(
        ("u", "NEW", None, NOON),
        ("v", "OLD", None, None),
        ("stranger", "NEW", None, NOON),
    )
    live_review_groups(reviews.stream, accounts_df, str(tmp_path)).catch_up()
    reviews.receive(("u", "LATE", None, NOON - HOUR), ("v", None, None, NOON))
    groups_df = live_review_groups(
        reviews.stream, accounts_df, str(tmp_path)
    ).catch_up()
    assert to_multiset(groups_df) == to_multiset(
        [("u", "w", "NEW", NOON), ("v", "x", "-", NOON)]
    )


def test_claim_cancels_grant_regardless_of_arrival_order(spark, tmp_path):
    def make_bonus(tag, claimed_flag):
        return "u", tag, "2024-04-01", "2024-05-01", claimed_flag

    bonuses = LandingFolder(spark, tmp_path, "bonuses")
    counts = live_unclaimed_counts(bonuses.stream, NOON, str(tmp_path))
    bonuses.receive(
        make_bonus("claim first", 1), make_bonus("offer first", 0), make_bonus(None, 0)
    )
    assert to_multiset(counts.catch_up()) == to_multiset([("u", 3, 2)])
    bonuses.receive(
        make_bonus("claim first", 0),
        make_bonus("offer first", 1),
        make_bonus("offer first", 1),
        make_bonus(None, 0),
    )
    assert to_multiset(counts.catch_up()) == to_multiset([("u", 3, 1)])


def test_error_rates_count_late_attempts_and_ignore_duplicates(spark, tmp_path):
    receipts = LandingFolder(spark, tmp_path, "receipts")
    rates = live_error_rates(receipts.stream, str(tmp_path))
    receipts.receive((1, NOON, NOON, [], 200), (2, NOON, NOON + 999 * HOUR, [], 202))
    rates.catch_up()
    receipts.receive((1, NOON, NOON, [], 200), (1, NOON, NOON, [], None))
    windows_df = (
        rates.catch_up().filter("accepted = 0").select("window_start", "error_rate")
    )
    assert to_multiset(windows_df) == to_multiset(
        [(NOON - hours_ago * HOUR, 0.5) for hours_ago in range(3)]
    )


def test_running_stream_processes_new_rows(spark, tmp_path):
    receipts = LandingFolder(spark, tmp_path, "receipts")
    rates = live_error_rates(receipts.stream, str(tmp_path))
    query = rates.follow("1 second")
    try:
        receipts.receive((1, NOON, NOON, [], 500))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(rates.read().select("error_rate")) == {(1.0,): 3}


def test_late_receipt_clears_overdue_alert(spark, tmp_path):
    requests = LandingFolder(spark, tmp_path, "request_archive")
    receipts = LandingFolder(spark, tmp_path, "receipts")
    alerts = live_overdue_requests(requests.stream, receipts.stream, str(tmp_path))
    requests.receive((1, NOON))
    receipts.receive((2, NOON, NOON, [], 500), (2, NOON, NOON + HOUR, [], 200))
    assert to_multiset(alerts.catch_up()) == to_multiset(
        [(1, NOON, NOON + HOUR, 0, None)]
    )
    requests.receive((2, NOON))
    receipts.receive((1, NOON, NOON, [], 202))
    assert to_multiset(alerts.catch_up()) == to_multiset(
        [(2, NOON, NOON + HOUR, 1, NOON)]
    )


def test_late_observation_recomputes_adjacent_change_events(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("attrsync.streaming.sinks._COMPACT_AFTER", 2)
    feed = LandingFolder(spark, tmp_path, "snapshot_feed")
    events = live_change_events(feed.stream, str(tmp_path))
    feed.receive(make_observation("w", 1, 0), make_observation("w", 2, 2))
    assert to_multiset(events.catch_up()) == to_multiset(
        [("w", NOON + 2 * HOUR, UNCLAIMED_BONUS_COUNT, NOON, "1", "2")]
    )
    feed.receive(make_observation("w", 2, 1))
    updated_event = ("w", NOON + HOUR, UNCLAIMED_BONUS_COUNT, NOON, "1", "2")
    assert to_multiset(events.catch_up()) == to_multiset([updated_event])
    feed.receive(make_observation("w", 3, 3))
    assert to_multiset(events.catch_up()) == to_multiset(
        [
            updated_event,
            ("w", NOON + 3 * HOUR, UNCLAIMED_BONUS_COUNT, NOON + 2 * HOUR, "2", "3"),
        ]
    )


def test_sync_recovers_from_mid_batch_failure(spark, tmp_path):
    feed = LandingFolder(spark, tmp_path, "snapshot_feed")
    settings = SyncSettings(
        {}, str(tmp_path / "store"), Connection.to_stand_in(), reconcile_hour=None
    )
    store = SyncStore(spark, settings)
    state = live_sync(spark, settings, str(feed.folder))
    original_publish = SyncRun.publish

    def fail_on_second_run(run, result):
        if run.run_time > NOON:
            raise OSError("made-up crash")
        original_publish(run, result)

    final_rows = [
        make_observation("w", 2, 1),
        make_observation("only early", 1, 0),
        make_observation("only later", 1, 1),
    ]
    feed.receive(*final_rows, make_observation("w", 1, 0))
    with mock.patch.object(SyncRun, "publish", fail_on_second_run), pytest.raises(
        StreamingQueryException
    ):
        state.catch_up()
    assert to_multiset(state.catch_up()) == to_multiset(final_rows)
    assert to_multiset(store.log.read().drop("status")) == to_multiset(
        [make_observation("w", 1, 0), *final_rows]
    )


def test_sync_sends_late_rows_unless_superseded_and_rolls_back_late_conflicts(
    spark, tmp_path
):
    feed = LandingFolder(spark, tmp_path, "snapshot_feed")
    settings = SyncSettings(
        {}, str(tmp_path / "store"), Connection.to_stand_in(), reconcile_hour=None
    )
    store = SyncStore(spark, settings)
    state = live_sync(spark, settings, str(feed.folder))
    retained_rows = [
        make_observation("repeated", 1, 0),
        make_observation("overtaken", 1, 1),
        make_observation("taken back", 1, 0),
    ]
    rows_to_invalidate = [
        make_observation("taken back", 2, 1),
        make_observation("stranded", 1, 0),
    ]
    feed.receive(
        *retained_rows,
        *rows_to_invalidate,
        make_observation("ambiguous later", 1, 1),
        make_observation("ambiguous later", 2, 1)
    )
    state.catch_up()

    late_valid_rows = [
        make_observation("new", 5, 0),
        make_observation("ambiguous later", 5, 0),
    ]
    late_conflicting_rows = [
        make_observation("taken back", 3, 1),
        make_observation("stranded", 5, 0),
    ]
    feed.receive(
        *late_valid_rows,
        *late_conflicting_rows,
        make_observation("repeated", 1, 0),
        make_observation("overtaken", 5, 0)
    )
    assert to_multiset(state.catch_up()) == to_multiset(retained_rows + late_valid_rows)
    assert to_multiset(
        store.changes.read().select(WALLET, UNCLAIMED_BONUS_COUNT)
    ) == to_multiset([("new", 5), ("ambiguous later", 5), ("taken back", 1)])
    quarantined_rows = to_multiset(store.quarantine.read().select(WALLET, "reason"))
    expected_conflicts = {
        (wallet, "conflict"): 2
        for wallet in ("ambiguous later", "taken back", "stranded")
    }
    assert quarantined_rows == expected_conflicts | {
        ("stranded", "no_earlier_value"): 1
    }


def test_sync_recovers_from_failure_while_partitioning_snapshots(spark, tmp_path):
    rows = [make_observation("w", 1, 0), make_observation("w", 2, 1)]
    folder = write_tables(tmp_path / "in", sync_state=[], snapshot_feed=rows)
    work_dir = str(tmp_path / "work")
    write_tables(
        tmp_path / "work/replay/waiting/unfinished/snapshot=0",
        snapshot_feed=[make_observation("half written", 1, 0)],
    )
    with mock.patch.object(
        HadoopFileSystem, "create", side_effect=OSError("made-up crash")
    ), pytest.raises(OSError):
        stream_sync(spark, folder, work_dir=work_dir)
    assert to_multiset(stream_sync(spark, folder, work_dir=work_dir)) == to_multiset(
        rows[1:]
    )


def test_retried_batch_is_counted_once(spark, tmp_path):
    receipts = LandingFolder(spark, tmp_path, "receipts")
    rates = live_error_rates(receipts.stream, str(tmp_path))
    receipts.receive((1, NOON, NOON, [], 500))
    with mock.patch(
        "attrsync.streaming.sinks.compact", side_effect=OSError("made-up crash")
    ):
        pytest.raises(StreamingQueryException, rates.catch_up)
    receipts.receive((1, NOON, NOON, [], 500))
    assert to_multiset(rates.catch_up().select("errors")) == {(1,): 3}


@pytest.mark.parametrize("files", [1, 6])
def test_table_replay_delivers_all_rows_exactly_once_across_micro_batches(
    spark, tmp_path, files
):
    df = spark.range(600, numPartitions=files)
    location = str(tmp_path / "table")
    batch_sizes = []
    df.write.parquet(location)
    for _ in range(2):
        stream = stream_table(spark, location, df.schema, str(tmp_path / "dealt"))
        LiveTable(
            stream,
            str(tmp_path),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            lambda: df,
        ).catch_up()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 600


def test_upserts_are_idempotent_across_retries_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("attrsync.streaming.sinks._COMPACT_AFTER", 2)
    schema = build_schema(key=TEXT, value=INT)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for batch_id, rows in [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", None)]),
        (1, [("a", None)]),
    ]:
        table.upsert(make_df(spark, schema, rows), batch_id)
    assert to_multiset(table.read()) == to_multiset([("a", None), ("b", 1)])
