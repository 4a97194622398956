"""Select the suffixes to sort using minimizers, and detect repeated windows from their sorted order.

A *window* is a substring of the minimum repeat length. Its *anchor* is the start of its minimizer, the n-gram with the
smallest hash. The anchor depends only on the window's content, so equal windows have anchors at the same offset, and
only suffixes that start at an anchor need sorting. Consecutive windows that share an anchor form a *piece*.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from attrsync.llm.suffix_runs import Run, Suffix, common_prefix

# (bytes covered by the windows, offset in the text, core start, core end), with core bounds relative to the piece.
# The *core* is a substring of all the piece's windows; any piece containing one of those windows has the same core.
Piece = tuple[bytes, int, int, int]
# (document, version, start, end): a document key and a byte range within that document.
Span = tuple[int, int, int, int]

_POSITION_BITS = 20
_WINDOWS_AT_ONCE = 1 << 17
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_NARROWING = 8
_FEW = 6

SHORTEST_WINDOW = 8
LONGEST_WINDOW = (1 << _POSITION_BITS) - _WINDOWS_AT_ONCE


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes."""

    length: int

    @property
    def gram(self) -> int:
        """The n-gram size, in bytes, used to select each window's minimizer."""
        return 32 if self.length >= 96 else 16 if self.length >= 48 else 8

    def pieces(self, text: bytes) -> Iterator[Piece]:
        """Split a text into pieces. Each window belongs to exactly one piece."""
        gram_size, overlap = self.gram, self.length - 1
        for chunk_start in range(0, len(text) - overlap, _WINDOWS_AT_ONCE):
            chunk = text[chunk_start : chunk_start + _WINDOWS_AT_ONCE + overlap]
            minimizers = self._least_grams(chunk)
            starts = [
                0,
                *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
            ]
            anchors = (minimizers[starts] % (1 << _POSITION_BITS)).tolist()
            for start, stop, anchor in zip(
                starts, [*starts[1:], len(minimizers)], anchors
            ):
                yield chunk[
                    start : stop + overlap
                ], chunk_start + start, anchor - start, anchor - start + gram_size

    def _least_grams(self, text: bytes) -> np.ndarray:
        """Return each window's minimizer, with its hash in the high bits and its position in the low bits."""
        hashes = (
            np.ndarray(len(text) - 7, "<u8", text, strides=1) * _HASH_MULTIPLIERS[0]
        )
        hashes ^= hashes >> 32
        for width, multiplier in (
            (8, _HASH_MULTIPLIERS[1]),
            (16, _HASH_MULTIPLIERS[2]),
        ):
            if width < self.gram:
                hashes = hashes[:-width] * multiplier + hashes[width:]
        minimizers = (hashes >> _POSITION_BITS << _POSITION_BITS) + np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        grams_per_window = self.length - self.gram + 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        return minimizers

    def narrowed(self, piece: Piece, hot_cores: Container[bytes]) -> list[Piece]:
        """Recursively split a piece, extending each core until it is not in ``hot_cores`` or fills a whole window.

        Windows are bucketed by how far before the core they start, which is the same for equal windows.
        """
        data, start, core_start, core_end = piece
        slack = self.length - (core_end - core_start)
        if not slack or data[core_start:core_end] not in hot_cores:
            return [piece]
        subpieces, step = [], slack // _NARROWING + 1
        for min_offset in range(0, slack + 1, step):
            max_offset = min(min_offset + step - 1, slack)
            first = max(core_start - max_offset, 0)
            last = min(core_start - min_offset, len(data) - self.length)
            if first <= last:
                core_bounds = (
                    core_start - min_offset - first,
                    core_start - max_offset + self.length - first,
                )
                subpieces += self.narrowed(
                    (data[first : last + self.length], start + first, *core_bounds),
                    hot_cores,
                )
        return subpieces

    def repeats(self, merged_run: Run) -> Iterator[Span]:
        """Yield spans that together cover every window shared by at least two of the sorted suffixes."""
        gram_size, group, lcps = self.gram, [], []
        for lcp, suffix in merged_run:
            if lcp >= gram_size:
                group.append(suffix)
                lcps.append(lcp)
                continue
            if lcps:
                yield from self._repeats_in_family(group, lcps)
            group, lcps = [suffix], []
        yield from self._repeats_in_family(group, lcps)

    def _repeats_in_family(
        self, group: Sequence[Suffix], lcps: Sequence[int]
    ) -> Iterator[Span]:
        """Find repeats among suffixes that start with the same n-gram by extending their common prefixes leftward."""
        if len(group) > _FEW:
            yield from self._bisect(
                list(zip([0, *lcps], group)), 0, self.length - self.gram
            )
            return
        for i, suffix in enumerate(group):
            for other, right_len in zip(group[i + 1 :], accumulate(lcps[i:], min)):
                left_len = common_prefix(suffix[1][::-1], other[1][::-1])
                if left_len + right_len >= self.length:
                    yield _span_around_suffix(suffix, left_len, right_len)
                    yield _span_around_suffix(other, left_len, right_len)

    def _bisect(
        self, group: Sequence[tuple[int, Suffix]], min_offset: int, max_offset: int
    ) -> Iterator[Span]:
        """Find repeated windows in near-linear time.

        Only considers windows that start ``min_offset`` to ``max_offset`` bytes before their suffix.
        """
        buckets, interval_start = defaultdict(list), 0
        for i, (lcp, (text, left_context, *_)) in enumerate(group):
            if lcp < self.length - max_offset:
                interval_start = i
            if (
                len(left_context) >= min_offset
                and len(text) >= self.length - max_offset
            ):
                buckets[
                    interval_start, left_context[len(left_context) - min_offset :]
                ].append(i)
        for indices in buckets.values():
            if len(indices) > 1:
                yield from self._settle(
                    [group[i][1] for i in indices], min_offset, max_offset
                )

    def _settle(
        self, suffixes: Sequence[Suffix], min_offset: int, max_offset: int
    ) -> Iterator[Span]:
        """Yield spans for suffixes that match across the offset range, then deduplicate and recurse on each half."""
        by_content = defaultdict(list)
        for suffix in suffixes:
            by_content[
                suffix[1][max(len(suffix[1]) - max_offset, 0) :],
                suffix[0][: self.length - min_offset],
            ].append(suffix)
        for (left_context, text), matches in by_content.items():
            if len(matches) > 1:
                yield from (
                    _span_around_suffix(suffix, len(left_context), len(text))
                    for suffix in matches
                )
        if len(by_content) > 1:
            distinct = [matches[0] for matches in by_content.values()]
            lcps = [
                common_prefix(prev[0], curr[0], self.length - max_offset)
                for prev, curr in pairwise(distinct)
            ]
            group = list(zip([0, *lcps], distinct))
            mid_offset = (min_offset + max_offset) // 2
            yield from self._bisect(group, min_offset, mid_offset)
            yield from self._bisect(group, mid_offset + 1, max_offset)


def _span_around_suffix(suffix: Suffix, left_len: int, right_len: int) -> Span:
    _, left_context, document, version, start = suffix
    return (
        document,
        version,
        start + len(left_context) - left_len,
        start + len(left_context) + right_len,
    )
