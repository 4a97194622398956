"""Exact substring deduplication using a distributed merge sort of suffixes.

Each map task sorts the anchored suffixes of its documents, range-partitions them by sampled splitters and shuffles
them as front-coded runs. The reduce task merges the runs of each range with a loser tree. This yields that slice of
the sparse suffix array and its longest common prefix (LCP) lengths, which identify the repeats. Hashes are only used
to choose anchors; matches are made on the bytes, so the result is exact.

Skew is mitigated in two ways. Identical pieces, such as those from duplicate documents, are deduplicated map-side:
only one per run is shuffled, and only one per merge is kept. Hot cores shared by many distinct pieces, such as at the
boundary of a common passage, are detected by sampling, and their pieces are split until their cores differ.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.llm.batches import map_groups, map_rows, get_shuffle_partitions
from attrsync.llm.expressions import bind, null_to_empty, unwrap_row, wrap_row
from attrsync.llm.suffix_pieces import (
    LONGEST_WINDOW,
    SHORTEST_WINDOW,
    Span,
    ByteWindows,
)
from attrsync.llm.suffix_ranges import PIECE_OVERHEAD, plan_ranges
from attrsync.llm.suffix_runs import decode_run, encode_run, merge_runs, deduplicate_run
from attrsync.operators.joins import matching
from attrsync.sources.scratch import materialize_to_parquet

TEXT_KEY = ["document", "version"]

_RANGE_BYTES = 24 << 20
_FAN_IN = 256
_IS_BLANK = bytes(bytes([byte]).isspace() for byte in range(256))
_SPAN_SCHEMA = "document long, version long, start int, end int"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    range_bytes: int = _RANGE_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8. All occurrences are removed, even if they overlap or are in the same document, and
    matches never span documents. Every row is returned with these columns added, overwriting any with the same name:

    * ``removed``: the maximal removed byte ranges, as ``start`` and exclusive ``end``;
    * ``kept_bytes``: the remaining bytes;
    * ``kept_text``: the remaining text, without partial UTF-8 characters left at range boundaries.

    Null text is treated as empty. Duplicate rows count as repeats of each other, and a null or non-unique ``doc_id``
    does not affect a row's result. Long texts are not truncated; empty input gives empty output.
    ``range_bytes`` is the approximate amount of data a task buffers while sorting or merging.

    If ``min_words`` is set, repeated sequences of that many whole words are also removed, regardless of byte length.
    Sequences too short for the suffix sort are matched by a 128-bit digest of their bytes.
    """
    ranges = find_repeated_ranges(docs, min_bytes, range_bytes, min_words)
    joined = docs.select(*text_key(), wrap_row()).join(ranges, TEXT_KEY, "left")
    segments = bind(
        null_to_empty("text").cast("binary"),
        lambda text: _extract_remaining_segments(text, F.col("removed")),
    )
    return unwrap_row(
        joined, {"removed": F.coalesce("removed", F.array())}
    ).withColumns(
        {
            "kept_bytes": F.array_join(segments, "").cast("binary"),
            "kept_text": F.array_join(F.transform(segments, _trim_partial_utf8), ""),
        }
    )


def find_repeated_ranges(
    docs: DataFrame,
    min_bytes: int,
    range_bytes: int = _RANGE_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Return the ``removed`` column of ``remove_repeated_substrings``, one row per ``text_key`` that has a repeat."""
    if not SHORTEST_WINDOW <= min_bytes <= LONGEST_WINDOW:
        raise ValueError(
            f"min_bytes must lie between {SHORTEST_WINDOW} and {LONGEST_WINDOW}, not {min_bytes}"
        )
    key_cols = text_key()
    texts = docs.filter(F.octet_length("text") >= min_bytes).select(
        *key_cols, F.col("text").cast("binary")
    )
    spans = _find_repeated_spans(texts, ByteWindows(min_bytes), range_bytes)
    if min_words:
        all_texts = docs.select(
            *key_cols, null_to_empty("text").cast("binary").alias("text")
        )
        spans = spans.unionByName(
            _find_repeated_short_passages(all_texts, min_words, min_bytes)
        )
    spans_by_doc = spans.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return spans_by_doc.select(*TEXT_KEY, _union_spans(F.col("spans")).alias("removed"))


def text_key() -> list[Column]:
    """Return the ``TEXT_KEY`` columns, a join key that identifies texts even if ``doc_id`` is null or non-unique."""
    return [
        F.xxhash64("doc_id").alias("document"),
        F.hash("text").cast("long").alias("version"),
    ]


def _find_repeated_spans(
    texts: DataFrame, windows: ByteWindows, range_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows."""
    plan = plan_ranges(texts, windows, range_bytes)
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(plan)
    # A retried task must produce the same runs, even if its rows arrive in a different order.
    texts = texts.sortWithinPartitions("document", "version")
    map_output = map_rows(
        texts,
        partial(_build_sorted_runs, windows, broadcast_plan, 2 * range_bytes),
        f"range int, run binary, {_SPAN_SCHEMA}",
    )
    num_partitions = min(plan.ranges, get_shuffle_partitions(texts))
    shuffled = map_output.repartitionById(num_partitions, "range").sortWithinPartitions(
        "range"
    )
    return map_groups(
        shuffled, 1, partial(_merge_range, windows, _FAN_IN), _SPAN_SCHEMA
    )


def _find_repeated_short_passages(
    texts: DataFrame, words: int, below_bytes: int
) -> DataFrame:
    """Return the spans of repeated word n-grams of length ``words`` that are shorter than ``below_bytes`` bytes."""
    candidates = map_rows(
        texts,
        partial(_extract_short_passages, words, below_bytes),
        f"digest binary, {_SPAN_SCHEMA}",
    )
    passages = materialize_to_parquet(candidates, "short-passages")
    return matching(
        passages, passages.groupBy("digest").count().filter("count > 1"), ["digest"]
    ).drop("digest")


def _extract_short_passages(
    words: int, below_bytes: int, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for document, version, text in texts:
        is_space = np.frombuffer((b" " + text + b" ").translate(_IS_BLANK), bool)
        word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
        ends = word_bounds[2 * words - 1 :: 2]
        starts = word_bounds[: 2 * len(ends) : 2]
        is_short = ends - starts < below_bytes
        for start, end in zip(starts[is_short].tolist(), ends[is_short].tolist()):
            yield blake2b(
                text[start:end], digest_size=16
            ).digest(), document, version, start, end


def _build_sorted_runs(
    windows: ByteWindows, shared: Broadcast, most_bytes: int, texts: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield rows containing either a sorted run for a range or a span already known to be a duplicate."""
    plan = shared.value
    buffer = {}
    first_spans = set()
    duplicate_spans = []
    buffered_bytes = 0

    def flush() -> Iterator[tuple]:
        runs = defaultdict(list)
        while buffer:
            data, (document, version, start, core_start, core_end) = buffer.popitem()
            runs[plan.range_of(data[core_start:core_end])].append(
                (data[core_start:], data[:core_start], document, version, start)
            )
        for range_id, suffixes in runs.items():
            yield range_id, encode_run(sorted(suffixes)), None, None, None, None
        for span in _coalesce_spans([*duplicate_spans, *first_spans]):
            yield span[0] % plan.ranges, None, *span
        first_spans.clear()
        duplicate_spans.clear()

    for document, version, text in texts:
        for piece in windows.pieces(text):
            for data, start, core_start, core_end in windows.narrowed(
                piece, plan.crowded
            ):
                if first_seen := buffer.get(data):
                    first_spans.add((*first_seen[:3], first_seen[2] + len(data)))
                    duplicate_spans.append(
                        (document, version, start, start + len(data))
                    )
                else:
                    buffer[data] = document, version, start, core_start, core_end
                    buffered_bytes += len(data)
                buffered_bytes += PIECE_OVERHEAD
            if buffered_bytes >= most_bytes:
                yield from flush()
                buffered_bytes = 0
    yield from flush()


def _merge_range(
    windows: ByteWindows, fan_in: int, _: tuple, received: Iterator[tuple]
) -> Iterator[Span]:
    """Yield a range's repeated spans, merging ``fan_in`` runs at a time and deduplicating each level to save memory."""
    runs_by_level = defaultdict(list)
    for run, *span in received:
        if run is None:
            yield tuple(span)
            continue
        level = 0
        runs_by_level[level].append(decode_run(run))
        while len(runs_by_level[level]) == fan_in:
            merged, duplicates = deduplicate_run(merge_runs(runs_by_level.pop(level)))
            yield from (
                (*key, start, start + len(left_context) + len(text))
                for text, left_context, *key, start in duplicates
            )
            level += 1
            runs_by_level[level].append(merged)
    yield from _coalesce_spans(
        windows.repeats(
            merge_runs([run for runs in runs_by_level.values() for run in runs])
        )
    )


def _coalesce_spans(spans: Iterable[Span]) -> Iterator[Span]:
    """Merge overlapping or adjacent spans within each document."""
    current = None
    for span in sorted(spans):
        if current and span[:2] == current[:2] and span[2] <= current[3]:
            current = (*current[:3], max(current[3], span[3]))
            continue
        if current:
            yield current
        current = span
    if current:
        yield current


def _union_spans(spans: Column) -> Column:
    """Merge spans into maximal ranges. With starts and ends sorted separately, a start past the prior end is a gap."""

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_intervals,
    )


def _extract_remaining_segments(text: Column, removed: Column) -> Column:
    """Return the segments outside the removed ranges, as strings that may start or end mid-character."""
    starts = F.array_prepend(removed["end"], 0)
    stops = F.array_append(removed["start"], F.octet_length(text))
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(text, start + 1, stop - start).cast("string"),
    )


def _trim_partial_utf8(part: Column) -> Column:
    return F.when(F.is_valid_utf8(part), part).otherwise(
        F.btrim(F.make_valid_utf8(part), F.lit("\ufffd"))
    )
