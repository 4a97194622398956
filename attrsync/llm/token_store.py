"""Store token ids in ORC files, sorted by ascending ``doc_id``.

ORC stores the ids with integer run-length encoding, in stripes that tasks read independently. Each file covers its
own range of documents and has a row index with min/max statistics and a Bloom filter on ``doc_id`` for each row group,
so lookups can skip files, stripes and row groups using metadata alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrsync.llm.batches import replace_columns, slice_batches
from attrsync.llm.tokens import Vocabulary

_DOCUMENTS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long"
_PREFIX_CHARS = 32


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, with token ids under ``documents`` and each shard's start offset under ``shards``."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        stripe_bytes: int = 16 << 20,
        index_stride: int = 1000,
    ) -> TokenStore:
        """Tokenize each ``text`` in full and store it under its ``doc_id``. Fails if the store already exists.

        Null or empty text is stored as just the end token id. Null ``doc_id`` values sort first. Rows with the same
        ``doc_id`` are all stored, ordered by text prefix and then by hash, and may span multiple files. Other columns
        are ignored, and empty input creates an empty store.
        """
        encode = vocabulary.encoder(self.spark)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in slice_batches(batches):
                ids = encode(batch["text"])
                offsets = ids.offsets.to_numpy().astype(np.int64) + tokens_written
                tokens_written = offsets[-1]
                columns = [
                    batch["doc_id"],
                    np.full(len(ids), shard, np.int32),
                    offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "shard", "offset", "n_tokens", "ids"]
                )

        # Sort before tokenizing, since texts are smaller to shuffle than their token ids.
        sorted_docs = _sort_documents(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        )
        orc_options = {
            "compression": "zstd",
            "orc.compression.zstd.level": 1,
            "orc.write.format": "0.12",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": index_stride,
            "orc.row.index.stride": index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        sorted_docs.mapInArrow(encode_shard, _DOCUMENTS_SCHEMA).write.options(
            **orc_options
        ).orc(f"{self.path}/documents")
        # The shard index has one row per file. It is written last, so an incomplete store cannot be read.
        shard_sizes = (
            self._documents().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        )
        shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
            f"{self.path}/shards"
        )
        return self

    def read(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` without a shuffle.

        Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is decoded only if it is selected.
        """
        shards = self.spark.read.schema(_SHARDS_SCHEMA).orc(f"{self.path}/shards")
        joined = self._documents().join(F.broadcast(shards), "shard")
        return joined.select(
            "doc_id",
            (F.col("shard_start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )

    def checksums(self) -> DataFrame:
        """Like ``read``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
        return replace_columns(self.read(), ["ids"], _checksum, "ids_crc32 long")

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{self.path}/documents")


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Range-partition and sort ``doc_id`` and ``text``, avoiding skew even if most ids are identical or null.

    Range bounds are collected to the driver, so a short sort key is used instead of the full text. Exact duplicates,
    whose order does not matter, are salted with their source partition id, which is stable across task retries.
    """
    sort_cols = ["doc_id", "opening", "hash"]
    keyed = docs.withColumns(
        {
            "opening": F.substring("text", 1, _PREFIX_CHARS),
            "hash": F.xxhash64("text"),
            "part": F.spark_partition_id(),
        }
    )
    return (
        keyed.repartitionByRange(*sort_cols, "part")
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )


def _checksum(ids: np.ndarray) -> tuple[int]:
    return (zlib.crc32(ids.astype("<u4")),)
