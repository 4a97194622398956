"""Extract each page's main text by diffing it against the pages with the nearest URLs on the same host.

Neighbouring pages share a site template, so lines they have in common, in the same order, are boilerplate.
Boilerplate whose text varies between pages, such as ads and comments, cannot be found by diffing and is detected
from its markup instead.

A first pass reduces pages to line hashes and deduplicates them to one candidate per address and per run of
consecutive duplicates. Distance is measured in candidates, so duplicates never crowd out the pages beyond them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from attrsync.llm.batches import map_groups
from attrsync.llm.expressions import null_to_empty, url_host, url_path
from attrsync.llm.neighbours import (
    range_partition_with_overlap,
    range_partition_with_run_heads,
)
from attrsync.llm.page_lines import (
    HEADING_TAGS,
    Line,
    extract_visible_lines,
    build_range_sum,
)
from attrsync.sources.scratch import materialize_to_parquet

# A line inside a marked-up article is removed only if all partners share it and there are at least this many.
_UNANIMOUS_PARTNERS = 3
# Minimum fraction of a page's remaining prose that an article without markup must contain.
_SHARE_NEAR_TITLE, _SHARE_WITHOUT_TITLE = 0.2, 0.5


@dataclass(slots=True)
class _PageSignature:
    """A page represented by its line hashes. ``content`` maps each non-boilerplate line's hash to its length."""

    title: int
    longest: int
    keys: list[int]
    content: dict[int, int]

    @classmethod
    def of(cls, lines: Sequence[Line]) -> _PageSignature:
        keys = [
            xxh3_64_intdigest(f"{line.block.tag} {line.text}".encode())
            for line in lines
        ]
        content = {
            key: len(line.text) for key, line in zip(keys, lines) if not line.furniture
        }
        title = next(
            (
                key
                for key, line in zip(keys, lines)
                if line.block.tag == "h1" and not line.furniture
            ),
            0,
        )
        return cls(title, max(content, key=content.get, default=0), keys, content)

    def packed(self) -> bytes:
        """Serialize to bytes that sort by title hash, longest-line hash and content size."""
        hashes = np.array(
            [self.title, self.longest, sum(self.content.values()), *self.keys], ">u8"
        )
        return (
            hashes.tobytes()
            + np.array([self.content.get(key, 0) for key in self.keys], ">u4").tobytes()
        )

    @classmethod
    def unpacked(cls, packed: bytes) -> _PageSignature:
        count = 3 + (len(packed) - 24) // 12
        title, longest, _, *keys = np.frombuffer(packed, ">u8", count).tolist()
        sizes = np.frombuffer(packed[8 * count :], ">u4").tolist()
        return cls(
            title, longest, keys, {key: size for key, size in zip(keys, sizes) if size}
        )

    def is_within(self, other: _PageSignature) -> bool:
        """Return whether ``other`` contains this page's article."""
        common = self.content.keys() & other.keys
        has_high_overlap = sum(map(self.content.get, common)) > 0.9 * sum(
            self.content.values()
        )
        return (
            len(common) == len(self.content)
            or {self.title, self.longest} <= common
            and has_high_overlap
        )


def extract_main_text(pages: DataFrame, max_partners: int = 6) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html``, ``partner_ids`` and ``n_shared_lines`` per row.

    Each page is aligned with up to ``max_partners`` pages on the same host (its partners) by the longest common
    subsequence of their lines. A line is removed if most partners share it; inside a marked-up article, there must
    be at least three partners and all must share it. Other captures of the same address and duplicates of the same
    article are excluded as partners, and each address or run of duplicates contributes at most one partner. A page
    without partners, for example one whose URL is null or has no host, is extracted from its markup alone.

    Lines are joined with ``\\n``. A null or empty page, or one without an article, gives empty text. Long pages are
    not truncated, duplicate rows are preserved, other columns are ignored, and empty input gives empty output. Large
    hosts are split across tasks, each of which keeps one page at a time and its candidates' line hashes in memory.
    """
    address = F.concat(
        url_path("url"),
        F.regexp_extract(null_to_empty("url"), r"\A[^?#]*+(\?[^#]*)", 1),
    )
    # Zero-pad numbers so that /9 sorts next to /10.
    padded_address = F.regexp_replace(
        F.regexp_replace(address, r"\d+", "00000000$0"), r"0*(\d{9,})", "$1"
    )
    rows = pages.select(
        url_host("url").alias("host"),
        padded_address.alias("address"),
        F.col("page_id").cast("long"),
        "url",
        "html",
    )
    keyed = rows.withColumn("key", F.concat_ws("\0", "host", "address", "page_id"))
    # Compress the HTML to leave disk space for the page signatures.
    compressed = keyed.withColumn(
        "html", F.arrow_udf(_compress_pages, "binary")(null_to_empty("html"))
    )
    partitioned = range_partition_with_run_heads(
        compressed, _candidates(rows), "key", max_partners
    )
    ordered = partitioned.sortWithinPartitions(
        "stretch", "host", F.isnull("versions"), "address"
    )
    schema = "page_id long, url string, text string, partner_ids array<long>, n_shared_lines long"
    diff_group = partial(_diff_pages, max_partners)
    return map_groups(
        ordered.select("stretch", *rows.columns, "versions"), 2, diff_group, schema
    )


def _compress_pages(pages: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(1)
    return pa.array(
        [compressor.compress(html.as_py().encode()) for html in pages], pa.binary()
    )


def _compute_signatures(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            _PageSignature.of(extract_visible_lines(html.as_py())).packed()
            for html in pages
        ],
        pa.binary(),
    )


def _candidates(rows: DataFrame) -> DataFrame:
    """Return the first address of each run of duplicate pages, with its ``versions``.

    If an address has differing captures, two are kept so that it can still be a partner for duplicates of either.
    """
    capture = F.struct(
        F.arrow_udf(_compute_signatures, "binary")("html").alias("outline"), "page_id"
    )
    captures = rows.filter(F.col("host") != "").select(
        "host", "address", capture.alias("capture")
    )
    versions = F.array_distinct(F.array(F.min("capture"), F.max("capture")))
    addresses = captures.groupBy("host", "address").agg(versions.alias("versions"))
    key = F.concat_ws("\0", "host", "address")
    ordered = range_partition_with_overlap(
        addresses.withColumn("key", key), "key", 1
    ).sortWithinPartitions("stretch", "key")
    schema = "host string, address string, versions array<struct<outline: binary, page_id: long>>"
    run_heads = map_groups(
        ordered.select("stretch", *addresses.columns, "own"), 2, _find_run_heads, schema
    )
    return materialize_to_parquet(run_heads, "partner-candidates").withColumn(
        "key", key
    )


def _find_run_heads(key: tuple, addresses: Iterator[tuple]) -> Iterator[tuple]:
    prev_signatures = []
    for address, versions, is_primary in addresses:
        signatures = [
            _PageSignature.unpacked(version["outline"]) for version in versions
        ]
        # Check both directions: a template-only page is contained in every page and must not merge adjacent runs.
        is_duplicate = prev_signatures and all(
            curr.is_within(prev) and prev.is_within(curr)
            for curr in signatures
            for prev in prev_signatures
        )
        if is_primary and not is_duplicate:
            yield key[1], address, versions
        prev_signatures = signatures


def _diff_pages(reach: int, _: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Diff a host's pages against their partners. ``rows`` must list the candidates first, sorted by address."""
    addresses, candidates = [], []

    @lru_cache(2 * reach + 1)
    def load_versions(index: int) -> list[tuple[int | None, _PageSignature]]:
        return [
            (version["page_id"], _PageSignature.unpacked(version["outline"]))
            for version in candidates[index]
        ]

    def iter_partners(
        page: _PageSignature, address: str
    ) -> Iterator[tuple[int | None, _PageSignature]]:
        for i in _nearest(addresses, bisect_right(addresses, address) - 1, reach):
            yield from islice(
                (
                    version
                    for version in load_versions(i)
                    if not page.is_within(version[1])
                ),
                1,
            )

    for address, page_id, url, html, versions in rows:
        if versions:
            addresses.append(address)
            candidates.append(versions)
            continue
        lines = extract_visible_lines(zstandard.decompress(html).decode())
        page = _PageSignature.of(lines)
        partners = list(islice(iter_partners(page, address), reach))
        shared_lines = _find_shared_lines(
            lines, page, [signature for _, signature in partners]
        )
        text = "\n".join(line.text for line in _select_main_lines(lines, shared_lines))
        yield page_id, url, text, [partner_id for partner_id, _ in partners], len(
            shared_lines
        )


def _nearest(addresses: Sequence[str], run_index: int, reach: int) -> list[int]:
    """Return the indices of neighbouring runs, sorted by longest common address prefix and then by distance."""
    neighbours = (
        i
        for i in range(
            max(run_index - reach, 0), min(run_index + reach + 1, len(addresses))
        )
        if i != run_index
    )
    return sorted(
        neighbours,
        key=lambda i: (
            -len(commonprefix([addresses[run_index], addresses[i]])),
            abs(i - run_index),
        ),
    )


def _find_shared_lines(
    lines: Sequence[Line], page: _PageSignature, partners: Sequence[_PageSignature]
) -> set[Line]:
    votes = Counter(
        i for partner in partners for i in find_lcs_indices(page.keys, partner.keys)
    )
    min_votes = {
        False: len(partners) // 2 + 1,
        True: max(len(partners), _UNANIMOUS_PARTNERS),
    }
    return {
        lines[i]
        for i, count in votes.items()
        if count >= min_votes[lines[i].in_article]
    }


def find_lcs_indices(
    left_keys: Sequence[Hashable], right_keys: Sequence[Hashable]
) -> list[int]:
    """Return the ``left_keys`` indices of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    codes = {
        key: code for code, key in enumerate(set(left_keys).intersection(right_keys))
    }
    left_indices = [i for i, key in enumerate(left_keys) if key in codes]
    left = [codes[left_keys[i]] for i in left_indices]
    right = [codes[key] for key in right_keys if key in codes]
    matches = []
    stack = [(0, len(left), 0, len(right))]
    while stack:
        top, bottom, start, stop = stack.pop()
        while top < bottom and start < stop and left[top] == right[start]:
            matches.append(top)
            top, start = top + 1, start + 1
        while top < bottom and start < stop and left[bottom - 1] == right[stop - 1]:
            bottom, stop = bottom - 1, stop - 1
            matches.append(bottom)
        if bottom - top == 1 and left[top] in right[start:stop]:
            matches.append(top)
        elif bottom - top > 1 and start < stop:
            middle = (top + bottom) // 2
            columns = np.array(right[start:stop])
            lengths = (
                _compute_lcs_lengths(left[top:middle], columns)
                + _compute_lcs_lengths(left[middle:bottom][::-1], columns[::-1])[::-1]
            )
            split = start + int(lengths.argmax())
            stack += (top, middle, start, split), (middle, bottom, split, stop)
    return sorted(left_indices[i] for i in matches)


def _compute_lcs_lengths(rows: Sequence[int], columns: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``rows`` and each prefix of ``columns``."""
    lengths = np.zeros(len(columns) + 1, np.int32)
    for row in rows:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (columns == row))
        )
    return lengths


def _select_main_lines(lines: Sequence[Line], shared_lines: set[Line]) -> list[Line]:
    """Return the article's lines after filtering out shared lines, boilerplate and link lists."""
    remaining = [
        line
        for line in lines
        if not (line in shared_lines or line.furniture or _is_link_list(line))
    ]
    titles = [line for line in remaining if line.block.tag == "h1"]
    if article_lines := [line for line in remaining if line.in_article]:
        preceding_titles = [
            line for line in titles if line.number < article_lines[0].number
        ]
        return (
            article_lines
            if any(line.in_article for line in titles)
            else preceding_titles[-1:] + article_lines
        )
    prose_lengths = {
        line: len(line.text) for line in remaining if line.block.tag not in HEADING_TAGS
    }
    chars_by_parent = Counter()
    for line, size in prose_lengths.items():
        chars_by_parent[line.block.parent or line.block] += size
    if not prose_lengths:
        return remaining
    # Without article markup, use the smallest element with enough prose that encloses the title or the densest text.
    densest = max(chars_by_parent, key=chars_by_parent.get)
    count_prose_chars = build_range_sum(lines, lambda line: prose_lengths.get(line, 0))
    candidate_titles = [line for line in titles if line.number < densest.stop]
    start_element, min_fraction = (
        (candidate_titles[-1].block, _SHARE_NEAR_TITLE)
        if candidate_titles
        else (densest, _SHARE_WITHOUT_TITLE)
    )
    min_chars = min_fraction * chars_by_parent.total()
    article = next(
        element
        for element in start_element.ancestry()
        if count_prose_chars(element) >= min_chars
    )
    while article.tag == "section" and article.parent.tag != "body":
        article = article.parent
    return [line for line in remaining if article.holds(line)]


def _is_link_list(line: Line) -> bool:
    is_text = line.block.tag == "p" or line.block.tag in HEADING_TAGS
    return (
        line.mostly_links
        and line.block.tag != "h1"
        and not (line.in_article and is_text)
    )
