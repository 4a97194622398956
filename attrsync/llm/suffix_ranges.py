"""Plan range partitioning for the suffix sort from a sample. The plan affects load balance, never the result.

The plan is broadcast to every task, so its size is bounded regardless of corpus size: ``_SPLITTER_BYTES`` of
splitters, one extra splitter per shuffle partition, and ``_FILTER_BITS`` bits that mark hot cores (skewed keys).
"""

from __future__ import annotations

import math
import random
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.llm.batches import map_rows, get_shuffle_partitions
from attrsync.llm.suffix_pieces import ByteWindows
from attrsync.sources.scratch import materialize

# Memory overhead of one piece in a task, in bytes, excluding its content.
PIECE_OVERHEAD = 250

_SAMPLES_PER_RANGE = 32
_HOT_CORE_THRESHOLD = _SAMPLES_PER_RANGE // 2
_SPLITTER_BYTES = 16 << 20
_FILTER_BITS = 1 << 24


@dataclass(frozen=True)
class CoreFilter:
    """A single-hash Bloom filter of cores, stored in 64-bit ``words``. False positives only cause extra splitting."""

    words: Mapping[int, int] = field(default_factory=dict)

    def __contains__(self, core: bytes) -> bool:
        word, bit = divmod(crc32(core) % _FILTER_BITS, 64)
        return bool(self.words.get(word, 0) >> bit & 1)

    def including(self, cores: DataFrame) -> CoreFilter:
        """Return a copy with every ``core`` in ``cores`` added. Only the bitmap words are collected to the driver."""
        slots = cores.select((F.crc32("core") % _FILTER_BITS).cast("int").alias("slot"))
        new_words = (
            slots.groupBy(F.expr("slot div 64"))
            .agg(F.expr("bit_or(shiftleft(1L, slot % 64))"))
            .collect()
        )
        return CoreFilter(
            {
                **self.words,
                **{word: bits | self.words.get(word, 0) for word, bits in new_words},
            }
        )


@dataclass(frozen=True)
class RangePlan:
    """Maps each core to the range in which its suffixes are merged.

    If a corpus needs more ranges than the splitter size limit allows, cores are also hash-partitioned into ``zones``.
    Each zone is a uniform sample of the cores, so the same splitters divide every zone evenly.
    """

    crowded: CoreFilter = field(default_factory=CoreFilter)
    splitters: Sequence[bytes] = ()
    zones: int = 1

    @property
    def ranges(self) -> int:
        return self.zones * (len(self.splitters) + 1)

    def range_of(self, core: bytes) -> int:
        return (
            bisect_right(self.splitters, core) * self.zones + crc32(core) % self.zones
        )


def plan_ranges(texts: DataFrame, windows: ByteWindows, range_bytes: int) -> RangePlan:
    """Plan ranges of about ``range_bytes`` for the pieces of ``texts`` (``document``, ``version``, binary ``text``)."""
    num_windows, num_texts = texts.agg(
        F.sum(F.octet_length("text") - windows.length + 1), F.count("*")
    ).first()
    if not num_texts:
        return RangePlan()
    estimated_pieces = num_texts + 2 * num_windows / (windows.length - windows.gram + 2)
    estimated_bytes = num_windows + estimated_pieces * (windows.length + PIECE_OVERHEAD)
    num_ranges = max(
        math.ceil(estimated_bytes / range_bytes), get_shuffle_partitions(texts)
    )
    sample = materialize(
        _sample_pieces(
            texts, windows, min(1.0, _SAMPLES_PER_RANGE * num_ranges / estimated_pieces)
        )
    )
    hot_cores = CoreFilter()
    is_hot = F.col("pieces") >= _HOT_CORE_THRESHOLD
    while True:
        pieces_by_core = map_rows(
            sample,
            partial(_extract_cores, windows, hot_cores),
            "core binary, hull binary",
        ).groupBy("core")
        cores = materialize(
            pieces_by_core.agg(F.count_distinct(F.xxhash64("hull")).alias("pieces"))
        )
        num_sampled, num_hot = cores.agg(
            F.zeroifnull(F.sum("pieces")), F.count_if(is_hot)
        ).first()
        if not num_hot:
            break
        hot_cores = hot_cores.including(cores.filter(is_hot))
    # The window length is an upper bound on the size of a core.
    num_zones = max(
        math.ceil(num_sampled / _SAMPLES_PER_RANGE * windows.length / _SPLITTER_BYTES),
        1,
    )
    sorted_cores = cores.select(
        F.explode(F.array_repeat("core", F.col("pieces").cast("int"))).alias("core")
    ).sort("core")
    indexed_cores = sorted_cores.withColumn("number", F.monotonically_increasing_id())
    splitter_rows = indexed_cores.filter(
        F.col("number") % (_SAMPLES_PER_RANGE * num_zones) == 0
    ).collect()
    return RangePlan(
        hot_cores, sorted({bytes(row.core) for row in splitter_rows}), num_zones
    )


def _sample_pieces(texts: DataFrame, windows: ByteWindows, rate: float) -> DataFrame:
    """Sample a fraction ``rate`` of the pieces, spread over many texts so that a long text cannot dominate."""
    text_rate = min(1.0, 64 * rate)
    sampled_texts = texts.filter(
        F.pmod(F.xxhash64("document", "version"), F.lit(1 << 40))
        < text_rate * (1 << 40)
    )
    return map_rows(
        sampled_texts,
        partial(_sample_partition_pieces, windows, rate / text_rate),
        "hull binary, start int, cut int, end int",
    )


def _sample_partition_pieces(
    windows: ByteWindows, rate: float, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for document, version, text in texts:
        rand = random.Random(document ^ version).random
        yield from (piece for piece in windows.pieces(text) if rand() < rate)


def _extract_cores(
    windows: ByteWindows, crowded: CoreFilter, pieces: Iterator[tuple]
) -> Iterator[tuple]:
    for piece in pieces:
        yield from (
            (data[core_start:core_end], data)
            for data, _, core_start, core_end in windows.narrowed(piece, crowded)
        )
