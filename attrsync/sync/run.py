"""Orchestrate a single sync run: reconcile if due, detect changes, deliver, log and publish.

The step order prevents lost updates. The state is updated after the other steps, in a single atomic write, and only
for customers the CRM acknowledged. Anything that fails before that write is detected as a change again when the run
is retried. A customer whose request has an unknown outcome is marked in doubt and is resent, regardless of the
state, until the CRM acknowledges them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.columns import IN_DOUBT, STATUS, SYNCED_AS_OF, WALLET
from attrsync.concurrency import run_concurrently
from attrsync.crm.delivery import Delivery, find_individually_rejected_wallets
from attrsync.crm.payloads import Payload
from attrsync.crm.receipts import (
    acknowledged_customers,
    is_acknowledged,
    is_in_doubt,
    explode_customers,
)
from attrsync.functions.times import in_utc, instant
from attrsync.operators.joins import mark_matching, matching, not_matching
from attrsync.operators.rowsets import pool, count_by_table, upsert
from attrsync.plans.changes import (
    get_changed_or_conflicting_rows,
    get_full_refresh_rows,
)
from attrsync.plans.reconcile import reconcile
from attrsync.plans.series import SnapshotSeries
from attrsync.sources.schemas import FLAG, build_schema
from attrsync.sources.scratch import materialize
from attrsync.sync import guard
from attrsync.sync.guard import RefusalReason, RunRefused
from attrsync.sync.records import RecordSource
from attrsync.sync.settings import Mode, Retry, SyncSettings
from attrsync.sync.store import SyncStore, append_for_run, new_delivery_label, run_label

logger = logging.getLogger(__name__)

# Number of snapshots a backfill derives from a single scan of the sources.
_RUNS_PER_PASS = 24


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run. All four DataFrames are backed by stored data, so reading them triggers no requests."""

    run_time: datetime
    held_back: DataFrame
    changes: DataFrame
    receipts: DataFrame
    acknowledged: DataFrame
    flawless: bool

    def summary(self) -> DataFrame:
        """Return a single row with the run's row and request counts."""
        counts = count_by_table(
            [],
            held_back_rows=self.held_back,
            change_rows=self.changes,
            acknowledged_rows=self.acknowledged,
            requests=self.receipts,
            failed_requests=self.receipts.filter(~is_acknowledged()),
        )
        return counts.select(instant(self.run_time).alias("run_time"), "*")


class SyncRun:
    """The steps of the sync run at ``run_time``. Each step is safe to retry after an interruption at any point.

    A customer missing from the snapshot is treated as no longer eligible. With ``partial_snapshot``, this is not
    assumed, so rows that earlier runs failed to deliver for such a customer are resent.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: SyncSettings,
        run_time: datetime,
        partial_snapshot: bool = False,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.run_time = in_utc(run_time)
        self.partial_snapshot = partial_snapshot
        self.records = RecordSource(spark, settings)
        self.store = SyncStore(spark, settings)
        self._label = run_label(run_time)
        self._keys = [settings.key]

    def execute(self, snapshot: DataFrame | None = None) -> RunResult:
        """Run all steps on ``snapshot``, which is derived from the sources by default."""
        result = self.deliver_and_log(snapshot)
        self.publish(result)
        return result

    def deliver_and_log(self, snapshot: DataFrame | None = None) -> RunResult:
        """Run every step except publishing the new state."""
        snapshot = self._admit(snapshot)
        self._reconcile_if_due()
        to_send, conflicts, presorted = self._select(snapshot)
        if self.settings.baseline:
            guard.require_changes_within_baseline(
                to_send.drop(STATUS),
                self.store.state.read(),
                self.settings.baseline,
                self.run_time,
            )
        (changes, receipts), _ = run_concurrently(
            self.spark,
            lambda: self._deliver(to_send, presorted),
            lambda: self.hold_back(conflicts, "conflict"),
        )
        if self.settings.retry == Retry.SPLIT_REJECTED:
            self.hold_back(
                matching(
                    changes,
                    self._keyed(find_individually_rejected_wallets(receipts)),
                    self._keys,
                ),
                "rejected",
            )
        all_acknowledged = receipts.filter(~is_acknowledged()).isEmpty()
        acknowledged_keys = self._keyed(acknowledged_customers(receipts))
        acknowledged = (
            changes
            if all_acknowledged
            else matching(changes, acknowledged_keys, self._keys)
        )
        append_for_run(self.store.log, acknowledged, self.run_time)
        return RunResult(
            self.run_time, conflicts, changes, receipts, acknowledged, all_acknowledged
        )

    def publish(self, result: RunResult) -> None:
        """Complete the run by merging the acknowledged rows into the state. Other rows are not rewritten."""
        state = self.store.state
        if not (state.has(self._label) and result.acknowledged.isEmpty()):
            state.merge(
                result.acknowledged.withColumn(SYNCED_AS_OF, instant(self.run_time)),
                self._label,
            )
            logger.info("%s: state published", self._label)
        self._settle(result)

    def hold_back(self, df: DataFrame, reason: str) -> None:
        """Append undelivered rows to the quarantine table with the given reason."""
        append_for_run(
            self.store.quarantine,
            df.to(self.store.record).withColumn("reason", F.lit(reason)),
            self.run_time,
        )

    def _admit(self, snapshot: DataFrame | None) -> DataFrame:
        """Run the pre-run checks and return the snapshot. Raise ``RunRefused`` if a check fails."""
        last_finished = self.store.last_finished_run()
        if last_finished and last_finished > self.run_time:
            raise RunRefused(
                f"the run at {self.run_time} would undo the later one at {last_finished}",
                RefusalReason.OUTDATED,
            )
        self.store.take_over()
        if snapshot is None:
            if self.settings.guard:
                guard.require_non_empty_sources(self.records)
            snapshot = self.records.at(self.run_time)
        snapshot = snapshot.select(*self.store.record.names)
        if self.settings.guard and not self.partial_snapshot:
            snapshot = guard.require_nothing_cleared(
                snapshot, self.store.current_state(), self.settings.key
            )
        return snapshot

    def _reconcile_if_due(self) -> None:
        # Reconcile at most once per run: repeating it would revert the state for rows this run has already sent.
        hour = self.settings.reconcile_hour
        label = f"reconcile-{self._label}"
        inputs = self.records.inputs
        uses_feed = "daily_feed" in inputs.locations or not self.settings.statement
        if (
            hour
            and uses_feed
            and hour.includes(self.run_time)
            and not self.store.state.has(label)
        ):
            state = self.store.current_state().select(
                *self.store.record.names, SYNCED_AS_OF
            )
            reconciled = reconcile(
                state, self.records.open("daily_feed"), self.settings.key
            )
            self.store.state.replace(
                reconciled if hour.keep_repeats else reconciled.distinct(), label
            )
            logger.info("%s: state reconciled with the daily feed", self._label)

    def _select(self, snapshot: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
        """Return the rows to send, the rows to quarantine, and whether they are materialized in key order."""
        state = self.store.current_state()
        key = self.settings.key
        if (pending := self.store.unsettled_rows()) is not None:
            # The CRM may have applied a request that got no response. If the source then reverted to the value in
            # the state, diffing against the state would leave the CRM permanently out of sync.
            state = not_matching(state, pending.filter(IN_DOUBT), self._keys)
            if self.partial_snapshot:
                snapshot = upsert(pending.drop(IN_DOUBT), snapshot, self._keys)
        if self.settings.mode == Mode.RESEND_ALL:
            return get_full_refresh_rows(snapshot, key), snapshot.limit(0), False
        if self.partial_snapshot:
            state = matching(state, snapshot, self._keys)
        diff = get_changed_or_conflicting_rows(snapshot, state, key)
        if presorted := self.store.state.is_blank():
            # With an empty state the diff contains every row, so shuffle only once, into the order batching needs.
            # Sort by the key first; the other columns spread a wallet with many conflicting rows over several tasks.
            record_schema = self.store.record
            diff = materialize(
                diff.to(build_schema(record_schema, conflicting=FLAG)).orderBy(
                    *record_schema.names
                )
            )
        else:
            # The diff is small but its partitions were sized for the full snapshot. Rebalance to avoid small files.
            diff = materialize(diff.hint("rebalance"))
        to_send = diff.filter("NOT conflicting")
        conflicts = diff.filter("conflicting")
        return to_send.drop("conflicting"), conflicts.drop("conflicting"), presorted

    def _store_changes(self, to_send: DataFrame) -> tuple[DataFrame, str]:
        """Store the changes and return them with their label. Resume an interrupted delivery if its rows match."""
        store = self.store
        if label := store.interrupted_delivery():
            stored = store.changes.read()
            differences = count_by_table(
                stored.columns, _stored=stored, _wanted=to_send
            ).filter("_stored != _wanted")
            if store.last_started_run() == self.run_time and differences.isEmpty():
                return stored, label
            store.doubt(stored)
        label = new_delivery_label(self.run_time)
        return store.changes.replace(to_send, label), label

    def _deliver(
        self, to_send: DataFrame, presorted: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Store the changes, send them to the CRM, and return them with their receipts."""
        settings = self.settings
        changes, label = self._store_changes(to_send)
        logger.info("%s: delivering", self._label)
        delivery = Delivery(
            settings.connection, self.store.receipts, self.run_time, label
        )
        request_format = self.records.request_format(changes.columns)
        # The stored changes contain the same rows, but reading a table back does not preserve the sort order.
        df = to_send if presorted else changes
        payload = Payload.of(
            df,
            request_format,
            unique_wallets=settings.mode == Mode.CHANGED,
            key=settings.key,
        )
        if settings.retry == Retry.UNTIL_ACKNOWLEDGED:
            return changes, delivery.post_until_acknowledged(payload)
        requests = payload.requests(presorted)
        return changes, delivery.post(
            requests, split_rejected=settings.retry == Retry.SPLIT_REJECTED
        )

    def _settle(self, result: RunResult) -> None:
        """Record unacknowledged rows as pending. Until this completes, all of the run's customers count as in doubt."""
        pending = self.store.pending
        label = self.store.changes.last_label()
        if result.flawless and pending.is_blank():
            pending.clear(label)
            return
        prior_in_doubt = pending.read().filter(IN_DOUBT)
        all_in_doubt = pool(
            [
                prior_in_doubt,
                self._keyed(explode_customers(result.receipts.filter(is_in_doubt()))),
            ]
        )
        attempted = mark_matching(
            result.changes.to(self.store.record), all_in_doubt, self._keys, IN_DOUBT
        )
        unacknowledged = not_matching(
            upsert(prior_in_doubt, attempted, self._keys),
            result.acknowledged,
            self._keys,
        )
        if pending.replace(unacknowledged, label).isEmpty():
            pending.clear(label)

    def _keyed(self, customers: DataFrame) -> DataFrame:
        """Cast and rename the string customer IDs from receipts to match the sync's key column."""
        key = self.settings.key
        return customers.select(
            F.col(WALLET).cast(self.store.record[key].dataType).alias(key)
        )


def run_sync(
    spark: SparkSession,
    settings: SyncSettings,
    run_time: datetime,
    snapshot: DataFrame | None = None,
) -> RunResult:
    """Sync the CRM with the sources as of ``run_time``. A missing state table is treated as empty.

    Pass a stored ``snapshot`` for that time to avoid recomputing it.
    """
    return SyncRun(spark, settings, run_time).execute(snapshot)


def resend(
    spark: SparkSession,
    settings: SyncSettings,
    run_time: datetime,
    customers: DataFrame,
) -> RunResult:
    """Run the sync for ``customers`` only, sending their current rows even if they match the state."""
    run = SyncRun(spark, settings, run_time, partial_snapshot=True)
    snapshot = materialize(
        matching(run.records.at(run_time), customers, [settings.key])
    )
    run.store.doubt(snapshot)
    return run.execute(snapshot)


def catch_up(
    spark: SparkSession, settings: SyncSettings, run_times: Iterable[datetime]
) -> list[RunResult]:
    """Backfill the ``run_times`` after the last finished run in order, each starting from the previous run's state."""
    last_finished = SyncStore(spark, settings).last_finished_run()
    pending = sorted(
        {
            time
            for time in map(in_utc, run_times)
            if last_finished is None or time > last_finished
        }
    )
    if settings.statement:
        return [run_sync(spark, settings, time) for time in pending]
    results = []
    records = RecordSource(spark, settings)
    for start in range(0, len(pending), _RUNS_PER_PASS):
        times = pending[start : start + _RUNS_PER_PASS]
        if settings.guard:
            guard.require_non_empty_sources(records)
        series = SnapshotSeries.derive(
            records.sources(), times, settings.eligibility
        ).materialized()
        results += [
            SyncRun(spark, settings, time).execute(series.at(time, settings.attributes))
            for time in times
        ]
    return results
