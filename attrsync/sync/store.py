"""Tables persisted between sync runs. They hold everything a run needs to resume where the last one stopped."""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.columns import IN_DOUBT, UPDATE_TIME
from attrsync.crm.delivery import RECEIPT_SCHEMA
from attrsync.functions.times import in_utc, instant
from attrsync.operators.joins import not_matching
from attrsync.operators.rowsets import upsert
from attrsync.plans.history import get_retained_rows
from attrsync.sources.inputs import Location
from attrsync.sources.schemas import FLAG, TEXT, TIME, build_schema
from attrsync.sources.tables import MergedTable, Table
from attrsync.sync.records import RecordSource
from attrsync.sync.settings import Mode, SyncSettings

_RUN_LABEL_FORMAT = "run-%Y%m%dT%H%M%S-%f"
_RUN_LABEL_PATTERN = re.compile(r"run-\d{8}T\d{6}-\d{6}")


def run_label(run_time: datetime) -> str:
    """Return the label that identifies a run's writes."""
    return in_utc(run_time).strftime(_RUN_LABEL_FORMAT)


def new_delivery_label(run_time: datetime) -> str:
    """Generate a unique label for a change set. A retried run may have several."""
    return f"{run_label(run_time)}-{uuid.uuid4().hex[:8]}"


def _get_written_run_times(table: Table) -> list[datetime]:
    """Return the times of the runs that wrote to ``table``, in write order."""
    labels = [
        match[0]
        for version in table.versions()
        if (match := _RUN_LABEL_PATTERN.match(version.label))
    ]
    return [
        datetime.strptime(label, _RUN_LABEL_FORMAT).replace(tzinfo=UTC)
        for label in labels
    ]


def append_for_run(table: Table, df: DataFrame, run_time: datetime) -> None:
    """Append ``df`` with the run timestamp, skipping rows already appended by an earlier attempt of the same run."""
    label = run_label(run_time)
    run_timestamp = instant(run_time)
    if table.has(label):
        df = not_matching(
            df,
            table.read().filter(F.col(UPDATE_TIME) == run_timestamp),
            df.columns,
            nulls_match=True,
        )
        if df.isEmpty():
            return
    table.append(df.withColumn(UPDATE_TIME, run_timestamp), label)


class SyncStore:
    """The six tables in a sync's storage directory.

    - ``state``: the values the CRM is assumed to hold, and the run that last sent each customer.
    - ``changes``: the rows the latest run staged for delivery.
    - ``pending``: rows that were sent but not acknowledged, flagged ``in_doubt`` if the CRM may have applied them.
    - ``receipts``: one row per request, with the CRM's response.
    - ``log``: every acknowledged row, with its run time.
    - ``quarantine``: conflicting or rejected rows, with the reason.
    """

    def __init__(self, spark: SparkSession, settings: SyncSettings) -> None:
        self.record = RecordSource(spark, settings).schema()
        schema_with_status = build_schema(self.record, status=TEXT)
        changes_schema = (
            schema_with_status if settings.mode == Mode.RESEND_ALL else self.record
        )
        log_schema = changes_schema if settings.statement else schema_with_status
        base_dir = settings.store
        get_name = settings.names.get
        self._inputs = settings.tables
        self._key = settings.key
        self.state = MergedTable(
            spark,
            f"{base_dir}/state",
            build_schema(changes_schema, synced_as_of=TIME),
            self._key,
            get_name("state"),
        )
        self.changes = Table(
            spark, f"{base_dir}/changes", changes_schema, get_name("changes")
        )
        self.pending = Table(
            spark, f"{base_dir}/pending", build_schema(self.record, in_doubt=FLAG)
        )
        self.receipts = Table(
            spark, f"{base_dir}/receipts", RECEIPT_SCHEMA, get_name("receipts")
        )
        self.log = Table(
            spark,
            f"{base_dir}/audit_log",
            build_schema(log_schema, update_time=TIME),
            get_name("log"),
        )
        quarantine_schema = build_schema(self.record, reason=TEXT, update_time=TIME)
        self.quarantine = Table(
            spark, f"{base_dir}/quarantine", quarantine_schema, get_name("quarantine")
        )

    def last_started_run(self) -> datetime | None:
        """Return the time of the run that last wrote to the changes table."""
        run_times = _get_written_run_times(self.changes)
        return run_times[-1] if run_times else None

    def last_finished_run(self) -> datetime | None:
        """Return the time of the latest run that published its state."""
        return max(_get_written_run_times(self.state), default=None)

    def current_state(self) -> DataFrame:
        """Read the current state, through its catalog name if it has one."""
        return (
            self.state.spark.table(self.state.name)
            if self.state.name
            else self.state.read()
        )

    def interrupted_delivery(self) -> str | None:
        """Return the label of the stored changes if their run stopped before recording the delivery outcome."""
        label = self.changes.last_label()
        return label if label and not self.pending.has(label) else None

    def unsettled_rows(self) -> DataFrame | None:
        """Return the pending rows, or None if there are none. Rows of an interrupted delivery count as in doubt."""
        if self.interrupted_delivery():
            return self._pending_with_doubt(self.changes.read())
        return None if self.pending.is_blank() else self.pending.read()

    def doubt(self, df: DataFrame) -> None:
        """Mark the customers in ``df`` as in doubt until acknowledged: their CRM values may differ from the state."""
        self.pending.replace(
            self._pending_with_doubt(df), self.pending.last_label() or ""
        )

    def _pending_with_doubt(self, df: DataFrame) -> DataFrame:
        return upsert(
            self.pending.read(),
            df.to(self.record).withColumn(IN_DOUBT, F.lit(True)),
            [self._key],
        )

    def tables(self) -> dict[str, Table]:
        """Return all six tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def take_over(self) -> None:
        """Bootstrap the state and the log from the ``sync_state`` and ``audit_log`` inputs, if configured.

        This supports migrating an existing sync. Each input is ignored once the store has its own table. Catalog
        names are also refreshed, in case they are new or a run stopped just before updating one.
        """
        for role, table in (("sync_state", self.state), ("audit_log", self.log)):
            if role in self._inputs:
                table.adopt(self._inputs[role])
        for table in self.tables().values():
            table.publish_name()

    def compact(self, cutoff: datetime) -> None:
        """Compact the tables that grow with every run.

        The log retains the rows needed to restore any state from ``cutoff`` onward.
        """
        self.take_over()
        self.log.rewrite(lambda df: get_retained_rows(df, cutoff, self._key))
        for table in (self.state, self.receipts, self.quarantine):
            table.rewrite(lambda df: df.hint("rebalance"))

    def superseded_folders(self) -> list[str]:
        """Return the directories, across all tables, that only earlier versions reference."""
        return [
            folder
            for table in self.tables().values()
            for folder in table.superseded_folders()
        ]

    def as_inputs(self) -> dict[str, Location]:
        """Return the sync's inputs plus its current state, log and receipts, for use by reports."""
        by_role = {
            "sync_state": self.state,
            "audit_log": self.log,
            "receipts": self.receipts,
        }
        stored = {
            role: table.read()
            for role, table in by_role.items()
            if table.versions() or role not in self._inputs
        }
        return {**self._inputs, **stored}
