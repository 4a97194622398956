"""Check substring deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attrsync.llm import suffix_dedup, suffix_ranges, suffix_runs
from attrsync.llm.queries import find_repeated_passages
from attrsync.llm.suffix_dedup import remove_repeated_substrings
from attrsync.llm.suffix_pieces import ByteWindows
from attrsync.llm.suffix_ranges import CoreFilter, plan_ranges
from attrsync.llm.suffix_runs import decode_run, encode_run, merge_runs
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
)
from tests.support import to_multiset, make_df


def brute_force(texts, length):
    """Return the maximal ranges covered by repeated windows in each text."""
    counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    result = []
    for text in texts:
        ranges = []
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                start = (
                    ranges.pop()[0] if ranges and ranges[-1][1] >= offset else offset
                )
                ranges.append((start, offset + length))
        result.append(ranges)
    return result


def count_repeated_passage_bytes(texts):
    """Count the bytes of each text covered by repeats of at least 250 bytes or 51 whole words."""
    word_matches = [list(re.finditer(rb"\S+", text)) for text in texts]
    ngram_spans = [
        [(first.start(), last.end()) for first, last in zip(matches, matches[50:])]
        for matches in word_matches
    ]
    counts = Counter(
        text[start:end]
        for text, spans in zip(texts, ngram_spans)
        for start, end in spans
    )
    sizes = []
    for text, spans, ranges in zip(texts, ngram_spans, brute_force(texts, 250)):
        ranges += [(start, end) for start, end in spans if counts[text[start:end]] > 1]
        sizes.append(len(set().union(*(range(*span) for span in ranges))))
    return sizes


def remaining(text, ranges):
    boundaries = [0, *(boundary for span in ranges for boundary in span), len(text)]
    return [text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]


def as_run(strings):
    return decode_run(
        encode_run([(string, b"", 0, 0, 0) for string in sorted(strings)])
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture the range partitioning plans created during a test."""
    captured = []
    monkeypatch.setattr(
        suffix_dedup,
        "plan_ranges",
        lambda *args: captured.append(plan_ranges(*args)) or captured[-1],
    )
    return captured


def assert_matches_brute_force(spark, texts, length, **options):
    results = collect_by_id(
        remove_repeated_substrings(documents(spark, texts), length, **options)
    )
    encoded = [(text or "").encode() for text in texts]
    for doc_id, ranges in enumerate(brute_force(encoded, length)):
        parts = remaining(encoded[doc_id], ranges)
        assert [tuple(span.values()) for span in results[doc_id]["removed"]] == ranges
        assert results[doc_id]["kept_bytes"] == b"".join(parts)
        assert results[doc_id]["kept_text"] == "".join(
            part.decode(errors="ignore") for part in parts
        )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=40).map(str.encode), max_size=8), max_size=9
    )
)
def test_loser_tree_merge_yields_sorted_suffixes_and_lcp_lengths(runs):
    expected = sorted(string for run in runs for string in run)
    lcp_lengths = [len(commonprefix(pair)) for pair in zip([b"", *expected], expected)]
    assert [
        (lcp, suffix[0]) for lcp, suffix in merge_runs(list(map(as_run, runs)))
    ] == list(zip(lcp_lengths, expected))


def test_merge_does_not_recompare_known_common_prefix(monkeypatch):
    prefix = random.Random(1).randbytes(1000)
    bytes_compared = []
    strings = [prefix + b"%03d" % i for i in range(400)]
    runs = [iter(list(as_run(strings[run_index::8]))) for run_index in range(8)]

    def spy_common_prefix(left, right, known_lcp, original=suffix_runs.common_prefix):
        bytes_compared.append(original(left, right, known_lcp) - known_lcp)
        return bytes_compared[-1] + known_lcp

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert [suffix[0] for _, suffix in merge_runs(runs)] == strings
    assert sum(bytes_compared) < 8 * len(prefix)


@pytest.mark.parametrize("length", [8, 9, 20, 50, 100])
@pytest.mark.parametrize("crowded_share", [0, 0.6, 1])
def test_sorted_pieces_yield_exactly_the_repeated_windows(
    length, crowded_share, monkeypatch
):
    class FakeCoreFilter:
        def __contains__(self, core):
            return hashlib.md5(core).digest()[0] < 256 * crowded_share

    monkeypatch.setattr("attrsync.llm.suffix_pieces._WINDOWS_AT_ONCE", 150)
    rng = random.Random(length)
    windows = ByteWindows(length)
    base_text = bytes(rng.choices(b"ab", k=3 * length))

    def make_fragment():
        start = rng.randrange(len(base_text))
        return base_text[start : start + rng.randint(1, length + 9)] + rng.choice(
            [b"", b"c", b"abc" * 9]
        )

    texts = [
        b"".join(make_fragment() for _ in range(rng.randrange(6))) for _ in range(40)
    ]
    runs = [[], [], []]
    for doc_id, text in enumerate(texts):
        for piece in windows.pieces(text):
            for segment, start, core_start, _ in windows.narrowed(
                piece, FakeCoreFilter()
            ):
                rng.choice(runs).append(
                    (segment[core_start:], segment[:core_start], doc_id, 0, start)
                )
    spans = windows.repeats(
        merge_runs([decode_run(encode_run(sorted(run))) for run in runs])
    )
    expected = {
        (doc_id, offset)
        for doc_id, ranges in enumerate(brute_force(texts, length))
        for span in ranges
        for offset in range(*span)
    }
    assert (
        {
            (doc_id, offset)
            for doc_id, _, start, end in spans
            for offset in range(start, end)
        }
        == expected
        != set()
    )


def test_handles_edge_case_texts_and_minimum_length_repeats(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=1200))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(3000, 1),
        f"1{passage[:400]}2",
        f"3{passage[:400]}4",
        passage[400:799],
        passage[400:799],
    ]
    texts += [
        f"é{passage[800:]}é and Ĩ{passage[800:]}è or ĩ{passage[800:]}\ufffd",
        passage[500:700],
        passage[700:900],
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_high_frequency_passage_triggers_skew_handling_and_is_removed_exactly(
    spark, plans
):
    long_passage = generate_prose(30, "long")
    short_passage = generate_prose(30, "short")[:80]
    texts = [
        f"{generate_prose(20, seed)} {long_passage if seed % 2 else short_passage} {generate_prose(20, -seed)}"
        for seed in range(1, 300)
    ]
    assert_matches_brute_force(
        spark, texts + [generate_prose(50, 0)] * 100, 100, range_bytes=20_000
    )
    (plan,) = plans
    assert plan.crowded.words and len(plan.splitters) > 8


def test_zones_balance_ranges_when_corpus_exceeds_splitter_budget(
    spark, plans, monkeypatch
):
    monkeypatch.setattr(suffix_ranges, "_SPLITTER_BYTES", 1000)
    texts = [
        f"{generate_prose(150, seed)} {generate_prose(25, f'pair{seed // 2}')}"
        for seed in range(200)
    ]
    assert_matches_brute_force(spark, texts, 100, range_bytes=30_000)
    (plan,) = plans
    cores = (
        segment[core_start:core_end]
        for text in texts
        for segment, _, core_start, core_end in ByteWindows(100).pieces(text.encode())
    )
    range_counts = Counter(map(plan.range_of, cores))
    assert sum(map(len, plan.splitters)) <= 1000 and plan.zones > 4
    assert max(range_counts) < plan.ranges and max(
        range_counts.values()
    ) < 2 * range_counts.total() / len(range_counts)


@pytest.mark.parametrize("fan_in", [2, 5])
def test_multilevel_merge_removes_duplicates_across_many_runs(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(suffix_dedup, "_FAN_IN", fan_in)
    texts = [
        f"{generate_prose(120, seed)} {generate_prose(60, 'all')} {generate_prose(40, f'pair{seed // 2}')}"
        for seed in range(120)
    ]
    assert_matches_brute_force(
        spark, texts + [generate_prose(100, 0)] * 40, 100, range_bytes=10_000
    )


def test_merge_size_stays_bounded_when_many_runs_contain_same_piece(monkeypatch):
    merged = []

    def spy_merge_runs(runs):
        merged.append(list(merge_runs(runs)))
        return iter(merged[-1])

    monkeypatch.setattr(suffix_dedup, "merge_runs", spy_merge_runs)
    run_rows = (
        (encode_run([(b"a common piece", b"before ", doc_id, 0, 5)]),)
        for doc_id in range(1000)
    )
    spans = set(suffix_dedup._merge_range(ByteWindows(16), 4, (), run_rows))
    assert spans == {(doc_id, 0, 5, 26) for doc_id in range(1000)}
    assert max(map(len, merged)) < 16


def test_core_filter_has_no_false_negatives_and_few_false_positives(spark):
    cores = [random.Random(seed).randbytes(32) for seed in range(3000)]
    core_filter = CoreFilter()
    for batch in (cores[:1000], [], cores[1000:2000]):
        core_filter = core_filter.including(
            make_df(spark, "core binary", [(core,) for core in batch])
        )
    assert all(core in core_filter for core in cores[:2000])
    assert sum(core in core_filter for core in cores[2000:]) < 5


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    duplicate_text = generate_prose(40, 1)
    unique_text = generate_prose(40, 2)
    rows = [
        (1, duplicate_text, "x", 7),
        (1, duplicate_text, "y", 7),
        (1, unique_text, "z", 7),
        (None, "short", None, None),
    ]
    result_df = remove_repeated_substrings(
        make_df(spark, "doc_id long, text string, version string, removed int", rows),
        50,
    )
    assert to_multiset(
        result_df.select("doc_id", "version", "kept_text")
    ) == to_multiset(
        [(1, "x", ""), (1, "y", ""), (1, "z", unique_text), (None, None, "short")]
    )
    assert result_df.columns.count("removed") == 1
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_substrings(result_df, 7)


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    table = pq.read_table(f"{small_data}/documents.parquet")
    texts = [text.encode() for text in table["text"].to_pylist()]
    results = collect_by_id(find_repeated_passages(spark, small_data))
    expected = zip(
        table["doc_id"].to_pylist(),
        texts,
        brute_force(texts, 400),
        count_repeated_passage_bytes(texts),
    )
    for doc_id, text, ranges, n_passage_bytes in expected:
        kept_bytes = b"".join(remaining(text, ranges))
        assert tuple(results[doc_id].values()) == (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(ranges),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_passage_bytes,
        )


def test_query_reports_repeats_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    def make_passage(letter, n_words, word_length):
        return " ".join(f"{letter}{i:0{word_length - 1}}" for i in range(n_words))

    # Synthetic passages of 199, 203, 359 and 479 bytes, each in two documents with little other overlap.
    passages = [
        make_passage("a", 50, 3),
        make_passage("b", 51, 3),
        make_passage("c", 60, 5),
        make_passage("d", 80, 5),
    ]
    rows = [
        (
            n,
            f"{generate_prose(80, n)}{n} {passages[n // 2]} {n}{generate_prose(80, n + 10)}",
        )
        for n in range(8)
    ]
    rows += [
        (None, None),
        (None, passages[1]),
        (8, generate_prose(80, 30)),
        *[(8, make_passage("e", 51, 3))] * 2,
    ]
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = find_repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_bytes"
    )
    # A repeat of 250 bytes or more includes the space on either side.
    expected_pair_rows = [
        (n, *[(0, 0), (0, 203), (0, 361), (481, 481)][n // 2]) for n in range(8)
    ]
    assert to_multiset(result_df) == to_multiset(
        [
            *expected_pair_rows,
            (None, 0, 0),
            (None, 0, 203),
            (8, 0, 0),
            (8, 0, 203),
            (8, 0, 203),
        ]
    )
