"""Detect license notices using conditional compression.

A block of text compresses best when the compression dictionary contains the same notice. Each candidate block is
compressed once per template, using the template as a raw Zstandard dictionary. Templates are ranked by bytes saved
and then diffed against the block word by word in that order. The diff distinguishes licenses that differ by a single
word, which compression cannot. A short notice may save few or no bytes, so a template is skipped only if the block
is missing too many of its words to match. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from itertools import islice
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.llm.batches import map_rows
from attrsync.llm.license_templates import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    NEGATIONS,
    WORD_NORMALIZATIONS,
    TEMPLATES,
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\S{0,3}\s")
_KEYWORD_RADIUS = 400
_MAX_INSERTION_LENGTH = 8
_MIN_COVERAGE = 0.75
# Zstandard does not search for matches in the last few bytes of its input.
_PADDING = b"\n" * 12

_FINDINGS_SCHEMA = (
    "array<struct<license: string, status: string, start: long, end: long, saved_bytes: int, coverage: double, "
    "missing_words: array<string>, added_words: array<string>>>"
)


class Finding(NamedTuple):
    license: str
    status: str
    start: int
    end: int
    saved_bytes: int
    coverage: float
    missing_words: list[str]
    added_words: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Scan ``text`` and return ``doc_id``, the sorted confirmed ``licenses``, and all ``findings`` in text order.

    ``templates`` holds pairs of license name and notice text. Candidate blocks are the regions around any occurrence
    of the lowercase keywords in ``cues``. Each finding reports its range in code points, the bytes saved, the fraction
    of the template matched, and the differing words. Its status is ``exact``, ``variant`` (insignificant differences)
    or ``altered`` (a distinguishing word or version differs, or the notice is negated). Altered notices do not confirm
    a license.

    Returns one row per input row, with empty lists if the text is null, empty or has no notice. Null and duplicate IDs
    pass through, other columns are ignored, and empty input produces empty output.
    """

    def scan_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        scanner = LicenseScanner(templates, cues)
        for doc_id, text in rows:
            findings = scanner.scan(text or "")
            yield doc_id, sorted(
                {finding.license for finding in findings if finding.status != "altered"}
            ), findings

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_rows(
        texts,
        scan_texts,
        f"doc_id long, licenses array<string>, findings {_FINDINGS_SCHEMA}",
    )


class LicenseScanner:
    """Scans texts for license notices, reusing one set of compressors per task."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        cues: Sequence[str] = LICENSE_KEYWORDS,
    ) -> None:
        self._templates = [
            (name, list(map(_normalize_word, _WORD_PATTERN.findall(notice_text))))
            for name, notice_text in templates
        ]
        self._word_counts = [Counter(words) for _, words in self._templates]
        self._plain = _build_compressor(None)
        self._primed = [_build_compressor(words) for _, words in self._templates]
        self._cues = cues
        self._cue_pattern = re.compile("|".join(map(re.escape, cues)), re.IGNORECASE)
        self._stride = 2 * max((len(words) for _, words in self._templates), default=1)

    def scan(self, text: str) -> list[Finding]:
        findings = []
        for start, stop in self._regions(text):
            # Scan long regions with a sliding window whose overlap is longer than any notice.
            matches = _WORD_PATTERN.finditer(text, start, stop)
            word_spans = []
            words = []
            while new_matches := list(islice(matches, 2 * self._stride - len(words))):
                word_spans += [match.span() for match in new_matches]
                words += [_normalize_word(match[0]) for match in new_matches]
                next_match = _WORD_PATTERN.search(text, word_spans[-1][1], stop)
                negation_window_fn = partial(_get_negation_window, text, word_spans)
                for finding in self._notices(
                    words,
                    self._stride if next_match else len(words),
                    negation_window_fn,
                ):
                    findings.append(
                        finding._replace(
                            start=word_spans[finding.start][0],
                            end=word_spans[finding.end - 1][1],
                        )
                    )
                del word_spans[: self._stride], words[: self._stride]
        return sorted(findings, key=lambda found: found.start)

    def _regions(self, text: str) -> list[list[int]]:
        lowercase_text, regions = text.lower(), []
        if any(keyword in lowercase_text for keyword in self._cues):
            for match in self._cue_pattern.finditer(text):
                if not regions or match.start() - _KEYWORD_RADIUS > regions[-1][1]:
                    regions.append([max(match.start() - _KEYWORD_RADIUS, 0), 0])
                regions[-1][1] = match.end() + _KEYWORD_RADIUS
        return regions

    def ranking(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return ``(saved_bytes, template_index)`` pairs for a block, in descending order of bytes saved."""
        block = _encode_words(words)
        baseline_size = len(self._plain.compress(block))
        savings = (
            (baseline_size - len(compressor.compress(block)), idx)
            for idx, compressor in enumerate(self._primed)
        )
        return sorted(savings, key=lambda entry: -entry[0])

    def _candidates(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return the ranking, filtered to templates with enough of their words in the block, ignoring word order."""
        block_counts = Counter(words)
        is_candidate = [
            (counts & block_counts).total() >= _MIN_COVERAGE * counts.total()
            for counts in self._word_counts
        ]
        return (
            [entry for entry in self.ranking(words) if is_candidate[entry[1]]]
            if any(is_candidate)
            else []
        )

    def _notices(
        self,
        words: list[str],
        start_limit: int,
        negation_window_fn: Callable[[int], slice],
    ) -> Iterator[Finding]:
        """Yield the notices that start before word index ``start_limit``, masking them in ``words`` in place."""
        remaining_words = list(words)
        while self._cue_pattern.search(" ".join(remaining_words)):
            findings = [
                finding
                for saved_bytes, template_idx in self._candidates(remaining_words)
                if (
                    finding := _match_template(
                        *self._templates[template_idx],
                        remaining_words,
                        saved_bytes,
                        negation_window_fn,
                    )
                )
            ]
            if not findings:
                return
            best = max(findings, key=_score_finding)
            mask = [""] * (best.end - best.start)
            remaining_words[best.start : best.end] = mask
            if best.start < start_limit:
                words[best.start : best.end] = mask
                yield best


def _get_negation_window(
    text: str, places: Sequence[tuple[int, int]], start: int
) -> slice:
    """Return the slice of words that could negate a notice: up to two before ``start``, within the same sentence."""
    window_start = start
    while window_start > max(start - 2, 0) and not _SENTENCE_END_PATTERN.search(
        text, places[window_start - 1][1], places[window_start][0]
    ):
        window_start -= 1
    return slice(window_start, start)


def _score_finding(found: Finding) -> tuple[int, bool]:
    """Score a finding as matched words minus differing words, preferring unaltered notices on ties."""
    return (
        found.end - found.start - 2 * len(found.added_words) - len(found.missing_words),
        found.status != "altered",
    )


def _normalize_word(word: str) -> str:
    word = word.lower()
    return WORD_NORMALIZATIONS.get(word, word).removesuffix(".0")


def _encode_words(words: Sequence[str]) -> bytes:
    return _PADDING + f" {' '.join(words)} ".encode() + _PADDING


def _build_compressor(
    dictionary_words: Sequence[str] | None,
) -> zstandard.ZstdCompressor:
    content = _encode_words(dictionary_words or [])
    return zstandard.ZstdCompressor(
        6, zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    )


def _match_template(
    name: str,
    template: Sequence[str],
    words: Sequence[str],
    saved_bytes: int,
    negation_window_fn: Callable[[int], slice],
) -> Finding | None:
    """Diff a template against its best-matching span in a block. Return ``None`` if coverage is too low."""
    *matches, _ = SequenceMatcher(
        None, template, words, autojunk=False
    ).get_matching_blocks()
    groups = []
    for match in matches:
        gap = (
            words[groups[-1][-1].b + groups[-1][-1].size : match.b] if groups else [""]
        )
        if len(gap) > _MAX_INSERTION_LENGTH or "" in gap:
            groups.append([])
        groups[-1].append(match)
    matches = max(
        groups, key=lambda group: sum(match.size for match in group), default=[]
    )
    alignment = {
        match.a + offset: match.b + offset
        for match in matches
        for offset in range(match.size)
    }
    if len(alignment) < max(_MIN_COVERAGE * len(template), 1):
        return None
    start = matches[0].b
    end = matches[-1].b + matches[-1].size
    matched_indices = set(alignment.values())
    missing = [word for idx, word in enumerate(template) if idx not in alignment]
    added = [words[idx] for idx in range(start, end) if idx not in matched_indices]
    added[:0] = [word for word in words[negation_window_fn(start)] if word in NEGATIONS]
    is_version_missing = any(word[0].isdigit() for word in missing)
    is_altered = is_version_missing or not (
        DISTINGUISHING_WORDS | NEGATIONS
    ).isdisjoint(missing + added)
    status = "altered" if is_altered else "variant" if missing or added else "exact"
    return Finding(
        name,
        status,
        start,
        end,
        saved_bytes,
        len(alignment) / len(template),
        missing,
        added,
    )
