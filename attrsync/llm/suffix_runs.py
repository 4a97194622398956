"""Sorted runs of suffixes: front coding for the shuffle, and a loser tree that tracks longest common prefixes (LCPs).

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (suffix truncated to its piece, left context, document, version, start offset of the left context)
Suffix = tuple[bytes, bytes, int, int, int]
# (LCP length with the previous suffix, suffix) pairs, sorted by suffix.
Run = Iterator[tuple[int, Suffix]]

_NUM_FIELDS = 6
_EXHAUSTED = (-1, None)


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings. The first ``known`` bytes are assumed to match and are skipped."""
    limit = min(len(one), len(other))
    stop = known + 16
    if stop > limit or one[known:stop] == other[known:stop]:
        stop = limit
    diff_bits = int.from_bytes(one[known:stop]) ^ int.from_bytes(other[known:stop])
    return stop - (diff_bits.bit_length() + 7) // 8


def encode_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code sorted suffixes into a compressed block, omitting the prefix each shares with its predecessor."""
    fields, strings, previous = [], [], b""
    for text, left_context, document, version, start in suffixes:
        lcp = common_prefix(previous, text)
        fields.append(
            (lcp, len(text) - lcp, len(left_context), document, version, start)
        )
        strings += left_context, text[lcp:]
        previous = text
    header = len(fields).to_bytes(8) + np.array(fields, "<i8").T.tobytes()
    return zstandard.compress(header + b"".join(strings), 1)


def decode_run(block: bytes) -> Run:
    """Decode a ``block`` produced by ``encode_run``."""
    data = zstandard.decompress(block)
    fields = np.frombuffer(data, "<i8", _NUM_FIELDS * int.from_bytes(data[:8]), 8)
    offset, text = 8 + fields.nbytes, b""
    for lcp, tail_len, context_len, document, version, start in zip(
        *fields.reshape(_NUM_FIELDS, -1).tolist()
    ):
        left_context = data[offset : offset + context_len]
        text = text[:lcp] + data[offset + context_len : offset + context_len + tail_len]
        offset += context_len + tail_len
        yield lcp, (text, left_context, document, version, start)


def merge_runs(runs: Sequence[Run]) -> Run:
    """Perform a k-way merge of sorted runs using an LCP-aware loser tree.

    Each node stores the loser of its comparison and the loser's LCP with the winner. All candidates on the replayed
    path sort after the last emitted suffix, so the one with the longer LCP with that suffix is smaller. Bytes are
    compared only when the LCPs tie, and only beyond the common prefix.
    """
    num_runs = len(runs)
    heads = [None] * num_runs
    losers = [None] * num_runs
    lcps = [0] * num_runs
    pending_runs = iter(range(num_runs))
    winner = next(pending_runs, None)
    while winner is not None:
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (winner + num_runs) >> 1
        while node and (opponent := losers[node]) is not None:
            if lcps[node] > lcp:
                winner, losers[node], lcp, lcps[node] = (
                    opponent,
                    winner,
                    lcps[node],
                    lcp,
                )
            elif lcps[node] == lcp >= 0:
                winner_text = heads[winner][0]
                opponent_text = heads[opponent][0]
                lcps[node] = pos = common_prefix(winner_text, opponent_text, lcp)
                if opponent_text[pos : pos + 1] < winner_text[pos : pos + 1]:
                    winner, losers[node] = opponent, winner
            node >>= 1
        if node:
            # The tree is still being built: store this candidate until the sibling subtree has a winner.
            losers[node], lcps[node] = winner, lcp
            winner = next(pending_runs)
        elif lcp < 0:
            return
        else:
            yield lcp, heads[winner]


def deduplicate_run(run: Run) -> tuple[Run, set[Suffix]]:
    """Return the run deduplicated by suffix text and left context, plus all duplicates, including first occurrences."""
    unique = []
    duplicates = set()
    first_by_context = {}
    for lcp, suffix in run:
        text, left_context, *_ = suffix
        if lcp < len(text):
            first_by_context.clear()
        if left_context in first_by_context:
            duplicates.update((first_by_context[left_context], suffix))
        else:
            first_by_context[left_context] = suffix
            unique.append((lcp, suffix))
    return iter(unique), duplicates
