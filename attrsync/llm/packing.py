"""Pack documents into training sequences with an island-model grouping genetic algorithm.

Pieces are ranked by length and assigned to shards round-robin, so every shard has the length distribution of the
whole corpus and packing it independently wastes less than one sequence. Each shard is evolved on several islands,
each a separate shuffle group. Between epochs, each island's best packing migrates to the next island in its ring.
Only lengths and packings are shuffled between epochs, never tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrsync.llm.batches import map_groups, get_shuffle_partitions, slice_batches
from attrsync.llm.bin_evolution import Island
from attrsync.llm.expressions import unwrap_row, wrap_row
from attrsync.llm.tokens import Vocabulary
from attrsync.operators.batching import with_rank
from attrsync.sources.scratch import materialize

_POPULATION_SCHEMA = "shard long, island int, lengths array<int>, packing array<int>, bins int, unevenness long"


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenize each ``text`` in full and split it into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). A null or empty text gives one piece containing only the end token. Rows are
    split independently, even if ``doc_id`` is null or duplicated, and other columns are ignored.
    """
    encode = vocabulary.encoder(docs.sparkSession)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids = encode(batch["text"])
            doc_lengths = np.diff(token_ids.offsets.to_numpy()).astype(np.int64)
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_index = (
                np.arange(len(doc_index))
                - (piece_counts.cumsum() - piece_counts)[doc_index]
            )
            stop = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(stop - capacity, 0)
            offsets = 4 * np.append(0, (stop - start).cumsum()).astype(np.int32)
            data = pa.py_buffer(token_ids.values.to_numpy().astype("<u4"))
            piece_bytes = pa.Array.from_buffers(
                pa.binary(), len(doc_index), [None, pa.py_buffer(offsets), data]
            )
            columns = [
                batch["doc_id"].take(doc_index),
                piece_index.astype(np.int32),
                start,
                stop - start,
                piece_bytes,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing each piece's ``offset``, ``doc_id`` and index in ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    ).alias("parts")
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids.alias("ids"), pieces.alias("pieces"))
    )


@dataclass(frozen=True)
class GeneticPacker:
    """Bin-packs pieces into sequences of ``capacity`` tokens, aiming to minimize the number of sequences.

    A shard has up to ``shard_size`` pieces. Each of its ``islands`` evolves a ``population`` of packings for
    ``generations`` in each of the ``epochs``, stopping early if it reaches the lower bound. Results are
    deterministic for a given ``seed``.
    """

    capacity: int = 1024
    shard_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 30
    seed: int = 0

    def place(self, pieces: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows with ``doc_id``, ``piece`` and ``length``.

        Every row is placed exactly once, including duplicates and rows with null ids. Ties in length are broken by
        ``doc_id`` and ``piece``. A null length counts as 0, and a piece over the capacity gets its own sequence.
        Empty input gives empty output. The added columns replace any of the same name.
        """
        length = F.greatest(F.col("length"), F.lit(0))
        sort_key = F.struct((-length).alias("shortness"), "doc_id", "piece")
        # Range partitioning reads its input twice, so materialize it to avoid tokenizing twice.
        rows = materialize(
            pieces.select(wrap_row(), length.alias("length"), sort_key.alias("order"))
        )
        ranked = with_rank(rows, "order")
        fills_sequence = F.col("length") >= self.capacity
        num_full, num_short = ranked.agg(
            F.count_if(fills_sequence), F.count_if(~fills_sequence)
        ).first()
        num_shards = max(math.ceil(num_short / self.shard_size), 1)

        by_shard = ranked.filter(~fills_sequence).groupBy(
            ((F.col("_rank") - num_full) % num_shards).alias("shard")
        )
        lengths_desc = F.sort_array(
            F.collect_list(F.col("length").cast("int")), asc=False
        )
        best_packings = self._evolve(
            by_shard.agg(lengths_desc.alias("lengths")), num_shards
        )
        assignments = best_packings.select(
            "shard", F.posexplode(F.arrays_zip("lengths", "packing"))
        ).select(
            (num_full + F.col("shard") + F.col("pos").cast("long") * num_shards).alias(
                "_rank"
            ),
            (
                num_full
                + F.col("shard")
                + F.col("col.packing").cast("long") * num_shards
            ).alias("sequence_id"),
            F.col("col.lengths").alias("size"),
        )
        offset = F.sum("size").over(
            Window.partitionBy("sequence_id").orderBy("_rank")
        ) - F.col("size")
        placed_pieces = ranked.join(
            assignments.withColumn("offset", offset), "_rank", "left"
        )
        return unwrap_row(
            placed_pieces,
            {
                "sequence_id": F.coalesce("sequence_id", "_rank"),
                "offset": F.zeroifnull("offset"),
            },
        )

    def _evolve(self, shards: DataFrame, num_shards: int) -> DataFrame:
        """Return each shard's ``lengths`` and the best ``packing`` found across its islands."""
        island = F.explode(F.sequence(F.lit(0), F.lit(self.islands - 1))).alias(
            "island"
        )
        individuals = shards.select(
            "shard", island, "lengths", F.array().cast("array<int>").alias("packing")
        )
        num_partitions = min(num_shards * self.islands, get_shuffle_partitions(shards))
        partition_id = (
            (F.col("shard") * self.islands + F.col("island")) % num_partitions
        ).cast("int")
        for epoch in range(self.epochs):
            partitioned = individuals.select(
                "shard", "island", "lengths", "packing"
            ).repartitionById(num_partitions, partition_id)
            ordered = partitioned.sortWithinPartitions("shard", "island", "packing")
            individuals = map_groups(
                ordered, 2, partial(self._run_epoch, epoch), _POPULATION_SCHEMA
            )
        best = F.min(F.struct("bins", "unevenness", "packing", "lengths")).alias("best")
        return (
            individuals.groupBy("shard")
            .agg(best)
            .select("shard", "best.lengths", "best.packing")
        )

    def _run_epoch(
        self, epoch: int, key: tuple, individuals: Iterator[tuple]
    ) -> Iterator[tuple]:
        (shard_id, island_id), (all_lengths, packings) = key, zip(*individuals)
        lengths = all_lengths[0]
        island = Island(lengths, self.capacity, [self.seed, shard_id, island_id, epoch])
        parents = packings if epoch else island.founders(self.population)
        survivors = island.evolve(parents, self.population, self.generations)
        yield shard_id, (island_id + 1) % self.islands, lengths, survivors[
            0
        ], *island.cost(survivors[0])
        if epoch + 1 < self.epochs:
            yield from (
                (shard_id, island_id, lengths, packing, *island.cost(packing))
                for packing in survivors
            )
