"""Replay a stored table as a stream, for backfills or testing.

Each start ingests the data added since the previous start, regardless of the table's size or layout.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attrsync.operators.rowsets import pool
from attrsync.sources.files import SUCCESS_MARKER, HadoopFileSystem
from attrsync.sources.inputs import Location, read_parts
from attrsync.sources.tables import Table

# Caps the micro-batch size regardless of table size.
_MAX_FILES_PER_BATCH = 4_000


def ingest_new_files(
    spark: SparkSession,
    location: Location,
    schema: StructType,
    ledger_path: str,
    write_rows: Callable[[DataFrame], object],
) -> None:
    """Pass rows from the table's new or modified files to ``write_rows``, then record the files in ``ledger_path``.

    Delivery is at-least-once: rows are passed again after an interruption between the two steps, and on every call
    for a table that is not file-based, such as a view. All streams in this library ignore duplicate rows.
    """
    fs = HadoopFileSystem(spark, ledger_path)
    entry_paths = (
        marker.removesuffix(SUCCESS_MARKER)
        for marker in fs.glob(f"{ledger_path}/*/{SUCCESS_MARKER}")
    )
    ingested_ids = {
        file_id
        for entry_path in entry_paths
        for file_id in json.loads(fs.read_text(f"{entry_path}files.json"))
    }
    new_parts, new_file_ids = [], []
    for part in read_parts(spark, location, schema):
        if (file_id_column := _file_identity(part)) is None:
            new_parts.append(part)
        elif unseen_ids := [
            file_id
            for (file_id,) in part.select(file_id_column).distinct().collect()
            if file_id not in ingested_ids
        ]:
            new_parts.append(part.filter(file_id_column.isin(unseen_ids)))
            new_file_ids += unseen_ids
    if new_parts:
        write_rows(pool(part.to(schema.toNullable()) for part in new_parts))
        entry_path = f"{ledger_path}/{uuid.uuid4().hex}"
        fs.create(f"{entry_path}/files.json", json.dumps(new_file_ids))
        fs.create(f"{entry_path}/{SUCCESS_MARKER}")


def _file_identity(df: DataFrame) -> Column | None:
    """Identify each row's source file by path, size and modification time, or return None without file metadata.

    Filtering on the returned column prunes whole files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        file_id_column = F.concat_ws(
            " ",
            metadata.file_path,
            metadata.file_size,
            F.unix_micros(metadata.file_modification_time),
        )
        df.select(file_id_column)
    except AnalysisException:
        return None
    return file_id_column


def stream_table(
    spark: SparkSession,
    location: Location,
    schema: StructType,
    folder: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream the table at ``location`` in several micro-batches by staging it as files under ``folder``."""
    staging_table = Table(spark, f"{folder}/rows", schema)

    def stage_rows(df: DataFrame) -> None:
        staging_table.append(
            df.repartition(
                max(
                    df.rdd.getNumPartitions(),
                    num_batches * spark.sparkContext.defaultParallelism,
                )
            )
        )

    HadoopFileSystem(spark, folder).make_folder(staging_table.path)
    ingest_new_files(spark, location, schema, f"{folder}/ledger", stage_rows)
    latest_file_count = sum(
        len(spark.read.schema(schema).parquet(version.folder).inputFiles())
        for version in staging_table.versions()[-1:]
    )
    files_per_batch = min(
        max(math.ceil(latest_file_count / num_batches), 1), _MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(staging_table.path)


class SnapshotReplayer:
    """Partitions a feed's new rows by ``as_of``, regardless of source layout, and replays them as whole snapshots."""

    def __init__(
        self, spark: SparkSession, feed: Location, schema: StructType, folder: str
    ) -> None:
        self.landing = f"{folder}/landing"
        self._waiting = f"{folder}/waiting"
        self._files = HadoopFileSystem(spark, folder)
        self._files.make_folder(self.landing)
        ingest_new_files(spark, feed, schema, f"{folder}/ledger", self._sort)

    def _sort(self, df: DataFrame) -> None:
        # Each ingestion writes to its own staging folder, which is ignored until it has a success marker.
        snapshots = df.dropna(subset="as_of").withColumn(
            "snapshot", F.unix_micros("as_of")
        )
        writer = snapshots.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy("snapshot").parquet(f"{self._waiting}/{uuid.uuid4().hex}")

    def release(self, count: int | None = None) -> None:
        """Move the next ``count`` snapshots, or all remaining ones, into the landing folder."""
        committed_folders = [
            path.removesuffix(SUCCESS_MARKER)
            for path in self._files.glob(f"{self._waiting}/*/{SUCCESS_MARKER}")
        ]
        pending_partitions = sorted(
            (int(path.rpartition("=")[2]), path)
            for folder in committed_folders
            for path in self._files.glob(f"{folder}snapshot=*")
        )
        snapshots_to_release = set(
            sorted({snapshot for snapshot, _ in pending_partitions})[:count]
        )
        for snapshot, path in pending_partitions:
            if snapshot in snapshots_to_release:
                self._files.move(path, f"{self.landing}/{snapshot}-{uuid.uuid4().hex}")
