"""Convert a stream of snapshot rows into change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrsync.columns import ATTRIBUTES, WALLET
from attrsync.functions.times import collect_distinct_timestamps, instant
from attrsync.functions.values import newest_first, nulls_last
from attrsync.operators.joins import matching
from attrsync.operators.rowsets import get_first_per_key, pool, union_with_origin
from attrsync.plans.changes import explode_attribute_changes
from attrsync.sources.scratch import materialize
from attrsync.sources.tables import MergedTable, Table
from attrsync.streaming.sinks import KeyedTable, LiveTable, compact


def live_change_events(snapshots: DataFrame, folder: str) -> LiveTable:
    """Emit one event per attribute that changed since the wallet's previous observation in a snapshot stream.

    In-order rows only need each wallet's latest stored observation. A late-arriving row can change or invalidate
    stored events, so the full observation history is retained and read for wallets with late rows.
    """
    spark = snapshots.sparkSession
    history = Table(spark, f"{folder}/observations", snapshots.schema)
    latest = MergedTable(spark, f"{folder}/latest", snapshots.schema, WALLET)
    events = KeyedTable(
        spark,
        f"{folder}/events",
        _build_change_events(history.read()).schema,
        [WALLET, "as_of", "attribute"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = history.append(batch)
        observations = union_with_origin(
            "origin",
            new=_deduplicate_observations(new_rows),
            stored=matching(latest.read(), new_rows, [WALLET]),
        )
        min_new_as_of = F.min(F.when(F.col("origin") == "new", F.col("as_of"))).over(
            Window.partitionBy(WALLET)
        )
        max_stored_as_of = F.max(
            F.when(F.col("origin") == "stored", F.col("as_of"))
        ).over(Window.partitionBy(WALLET))
        observations = materialize(
            observations.withColumn(
                "late", F.coalesce(min_new_as_of <= max_stored_as_of, F.lit(False))
            )
        )
        stored_events = events.read().limit(0)
        desired_events = _build_change_events(observations.filter("NOT late"))
        late_rows = observations.filter("late")
        for min_late_as_of in collect_distinct_timestamps(
            late_rows.agg(F.min("as_of").alias("as_of")), "as_of"
        ):
            is_affected = F.col("as_of") >= instant(min_late_as_of)
            stored_events = matching(
                events.read().filter(is_affected), late_rows, [WALLET]
            )
            desired_events = pool(
                [
                    desired_events,
                    _build_change_events(
                        _deduplicate_observations(
                            matching(history.read(), late_rows, [WALLET])
                        )
                    ).filter(is_affected),
                ]
            )
        events.revise(stored_events, desired_events, batch_id)
        # Write this last: if the batch is retried afterwards, all its rows count as late and yield the same events.
        latest.merge(
            get_first_per_key(
                observations,
                [WALLET],
                [*newest_first("as_of"), *nulls_last(*ATTRIBUTES)],
            )
        )
        compact(history, DataFrame.distinct)

    return LiveTable(snapshots, folder, process_batch, events.read)


def _deduplicate_observations(df: DataFrame) -> DataFrame:
    """Keep one row per wallet and snapshot, resolving conflicts by the lowest attribute values (nulls last)."""
    return get_first_per_key(df, [WALLET, "as_of"], nulls_last(*ATTRIBUTES))


def _build_change_events(observations: DataFrame) -> DataFrame:
    """Build change events by comparing each observation with the wallet's previous one."""
    wallet_window = Window.partitionBy(WALLET).orderBy("as_of")
    values = F.struct(*ATTRIBUTES)
    pairs = observations.withColumns(
        {
            "previous_as_of": F.lag("as_of").over(wallet_window),
            "old": F.lag(values).over(wallet_window),
            "new": values,
        }
    )
    changes = explode_attribute_changes(pairs.filter("old != new"))
    return changes.select(
        WALLET, "as_of", "attribute", "previous_as_of", "old_value", "new_value"
    )
