"""Sync hourly snapshots as they arrive."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from attrsync.columns import SYNCED_AS_OF
from attrsync.functions.times import collect_distinct_timestamps, instant
from attrsync.operators.joins import mark_matching, matching, not_matching
from attrsync.operators.rowsets import (
    get_first_per_key,
    drop_non_unique_rows,
    count_by_table,
    upsert,
)
from attrsync.sources.files import HadoopFileSystem
from attrsync.sources.schemas import TIME, build_schema
from attrsync.sources.scratch import materialize
from attrsync.streaming.sinks import LiveTable
from attrsync.sync.run import SyncRun
from attrsync.sync.settings import SyncSettings
from attrsync.sync.store import SyncStore

# A correction is a separate run, timestamped this long after the previous run.
_CORRECTION_DELAY = timedelta(microseconds=1)


def live_sync(
    spark: SparkSession,
    settings: SyncSettings,
    landing_path: str,
    files_per_batch: int = 10_000,
) -> LiveTable:
    """Keep the state in sync with the snapshots arriving in ``landing_path``, with one run per ``as_of``, in order.

    The final state is always the same as if complete snapshots had arrived in order. Only late-arriving rows trigger
    reprocessing: the landed history of their customers is replayed and corrections are sent to the CRM.
    A customer whose sent value turns out to have conflicting rows, and who has no unambiguous earlier value to revert
    to, is reported in the quarantine table as 'no_earlier_value'.
    """
    store = SyncStore(spark, settings)
    keys = [settings.key]
    schema = build_schema(store.record, as_of=TIME)
    folder = f"{settings.store}/stream"
    initial_version = _get_or_record_initial_state_version(store, folder)

    def read_landing(reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(landing_path)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # No run may precede an interrupted run, or it would deliver that run's rows with the wrong run time.
        last_finished = store.last_finished_run()
        last_started = store.last_started_run()
        snapshot_times = collect_distinct_timestamps(batch, "as_of")
        late_times = [
            ts
            for ts in snapshot_times
            if (last_finished and ts <= last_finished)
            or (last_started and ts < last_started)
        ]
        for as_of in snapshot_times[len(late_times) :]:
            snapshot = batch.filter(F.col("as_of") == instant(as_of))
            SyncRun(spark, settings, as_of, partial_snapshot=True).execute(snapshot)
        if late_times:
            cutoff = max(filter(None, (store.last_finished_run(), last_started)))
            late_rows = batch.filter(F.col("as_of") <= instant(late_times[-1])).dropna(
                subset=keys
            )
            history = materialize(
                matching(
                    read_landing(spark.read).filter(F.col("as_of") <= instant(cutoff)),
                    late_rows,
                    keys,
                )
            )
            _quarantine_conflicts(
                settings, matching(history, late_rows, [*keys, "as_of"])
            )
            _apply_corrections(
                settings,
                cutoff + _CORRECTION_DELAY,
                late_rows,
                history,
                _read_state_version(store, initial_version),
            )

    return LiveTable(
        read_landing(spark.readStream.option("maxFilesPerTrigger", files_per_batch)),
        folder,
        process_batch,
        store.state.read,
    )


def _get_or_record_initial_state_version(store: SyncStore, folder: str) -> int:
    """Return the state version the stream started from, recording it in a marker file's name on the first call."""
    fs = HadoopFileSystem(store.state.spark, folder)
    if not fs.glob(f"{folder}/origin-*"):
        store.take_over()
        fs.create(
            f"{folder}/origin-{max((version.number for version in store.state.versions()), default=0)}"
        )
    return int(fs.glob(f"{folder}/origin-*")[0].rpartition("-")[2])


def _read_state_version(store: SyncStore, version: int) -> DataFrame:
    """Read an earlier state version. If it has expired, return only the rows that no run has since replaced."""
    try:
        return store.state.read(version)
    except LookupError:
        return store.state.read().filter(F.isnull(SYNCED_AS_OF))


def _quarantine_conflicts(settings: SyncSettings, df: DataFrame) -> None:
    """Quarantine conflicting rows under the run for their ``as_of``, unless that run already quarantined them."""
    observation_key = [settings.key, "as_of"]
    df = df.distinct()
    conflicts = materialize(
        not_matching(df, drop_non_unique_rows(df, observation_key), observation_key)
    )
    for as_of in collect_distinct_timestamps(conflicts, "as_of"):
        run_conflicts = conflicts.filter(F.col("as_of") == instant(as_of))
        SyncRun(df.sparkSession, settings, as_of).hold_back(run_conflicts, "conflict")


def _compute_last_sends(
    history: DataFrame, initial_state: DataFrame, key: str
) -> DataFrame:
    """Return the last row per customer that syncing ``history`` in order from ``initial_state`` would send."""
    record_columns = [name for name in history.columns if name != "as_of"]
    valid_rows = mark_matching(
        drop_non_unique_rows(history.distinct(), [key, "as_of"]),
        initial_state,
        record_columns,
        "_known",
        nulls_match=True,
    )
    # A customer has at most one valid row per snapshot. Until the first send, compare rows with the initial state.
    customer_window = Window.partitionBy(key).orderBy("as_of")
    has_prior_send = F.max(~F.col("_known")).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    should_send = F.when(
        has_prior_send,
        F.struct(*record_columns)
        != F.lag(F.struct(*record_columns)).over(customer_window),
    ).otherwise(~F.col("_known"))
    sent_rows = (
        valid_rows.withColumn("_sent", should_send)
        .filter("_sent")
        .select(*record_columns, F.col("as_of").alias(SYNCED_AS_OF))
    )
    return get_first_per_key(
        sent_rows, [key], [F.negative(F.unix_micros(SYNCED_AS_OF))]
    )


def _apply_corrections(
    settings: SyncSettings,
    run_time: datetime,
    late_rows: DataFrame,
    history: DataFrame,
    initial_state: DataFrame,
) -> None:
    """Correct the CRM and the state for the customers in ``late_rows`` to match a replay of their full ``history``."""
    run = SyncRun(
        late_rows.sparkSession,
        replace(settings, reconcile_hour=None),
        run_time,
        partial_snapshot=True,
    )
    keys = [settings.key]
    state = run.store.state
    initial_state = matching(initial_state, late_rows, keys)
    stored_state = matching(state.read(), late_rows, keys)
    desired_state = materialize(
        upsert(
            initial_state,
            _compute_last_sends(history, initial_state, settings.key),
            keys,
        )
    )
    mismatched_keys = materialize(
        count_by_table(state.schema.names, _stored=stored_state, _wanted=desired_state)
        .filter("_stored != _wanted")
        .select(*keys)
    )
    if mismatched_keys.isEmpty():
        return
    desired_state = matching(desired_state, mismatched_keys, keys)
    corrections = drop_non_unique_rows(
        desired_state.to(run.store.record).distinct(), keys
    )
    result = run.execute(corrections)
    uncorrectable_rows = not_matching(
        matching(stored_state, mismatched_keys, keys), corrections, keys
    )
    run.hold_back(uncorrectable_rows, "no_earlier_value")
    # A customer with no state rows always has their next row sent. One with several must be marked in doubt first.
    if not (ambiguous_rows := not_matching(desired_state, corrections, keys)).isEmpty():
        run.store.doubt(ambiguous_rows)
    failed_changes = not_matching(result.changes, result.acknowledged, keys)
    state.merge(
        not_matching(desired_state, failed_changes, keys),
        state.last_label(),
        removed=uncorrectable_rows,
    )
