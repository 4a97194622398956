"""Streaming sinks that keep stored tables up to date."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from attrsync.operators.rowsets import get_first_per_key, flag_presence_by_table
from attrsync.sources.schemas import FLAG, LONG, build_schema
from attrsync.sources.tables import Table

# Minimum number of writes a table accumulates before it is compacted.
_COMPACT_AFTER = 32


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a stream: ``update`` applies each micro-batch and ``read`` returns the table.

    Checkpoints are stored under ``folder``. An interrupted batch is passed to ``update`` again on restart.
    """

    stream: DataFrame
    folder: str
    update: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Update the table every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self.update)
            .trigger(**trigger_options)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()


class KeyedTable:
    """A merge-on-read table: each batch appends only changed rows, and reads return the latest row per key.

    Batch writes are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._table = Table(
            spark, path, build_schema(schema, _batch=LONG, _withdrawn=FLAG)
        )
        self._columns = schema.names
        self._keys = keys

    def upsert(
        self, df: DataFrame, batch_id: int, delete_condition: Column | None = None
    ) -> None:
        """Upsert ``df``, which must be unique by key. Rows matching ``delete_condition`` delete their key instead."""
        self._write(
            df.withColumn(
                "_withdrawn",
                F.lit(False) if delete_condition is None else delete_condition,
            ),
            batch_id,
        )

    def revise(self, stored: DataFrame, desired: DataFrame, batch_id: int) -> None:
        """Replace the ``stored`` subset of this table with ``desired``: write new rows and tombstone removed ones."""
        differences = flag_presence_by_table(
            self._columns, _stored=stored, _wanted=desired
        ).filter("_stored != _wanted")
        self._write(differences.withColumnRenamed("_stored", "_withdrawn"), batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._standing(self._table.read()).select(*self._columns)

    def _write(self, df: DataFrame, batch_id: int) -> None:
        self._table.append(df.withColumn("_batch", F.lit(batch_id)))
        compact(self._table, self._standing)

    def _standing(self, df: DataFrame) -> DataFrame:
        return get_first_per_key(
            df, self._keys, [F.negative("_batch"), F.col("_withdrawn")]
        ).filter("NOT _withdrawn")


def live_distinct_counts(
    stream: DataFrame,
    group_key: Column,
    count_conditions: Mapping[str, Column],
    folder: str,
) -> LiveTable:
    """Count the stream's distinct rows that match each of ``count_conditions``, grouped by ``group_key``.

    Streaming deduplication would shuffle every duplicate of a row to the one task that holds its state. An
    aggregation combines duplicates map-side instead; a row is new if it was first and last seen in the same batch.
    Each batch appends the count increments from its new rows.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    deduplicated = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )

    def compute_increments(df: DataFrame) -> DataFrame:
        return df.groupBy(group_key).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )

    def sum_increments(df: DataFrame) -> DataFrame:
        return df.groupBy(df.columns[0]).agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )

    table = Table(
        stream.sparkSession, f"{folder}/counts", compute_increments(stream).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.has(label):
            # The counts are already written, but the streaming state only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            table.append(compute_increments(batch.filter("_new")), label)
            compact(table, sum_increments)

    return LiveTable(
        deduplicated, folder, process_batch, lambda: sum_increments(table.read())
    )


def compact(table: Table, transform: Callable[[DataFrame], DataFrame]) -> None:
    """Compact a table's small writes into one so that reads do not slow down with every batch.

    The threshold grows with the table's age, which bounds total compaction cost to a fixed multiple of write cost.
    """
    live_versions = table.live_versions()
    if len(live_versions) >= max(_COMPACT_AFTER, live_versions[0].number // 4):
        table.rewrite(transform)
